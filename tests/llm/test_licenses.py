"""Tests for license scanning, using synthetic notices that are not in the training data."""

import re

import pytest

from hopstrata.llm.license_training import train_license_model
from hopstrata.llm.licenses import scan_licenses
from hopstrata.llm.tables import DOCUMENTS
from tests.llm.support import (
    PYTHON_UDF_PATTERN,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    physical_plan,
    collect_tuples,
)

HELD_OUT_NOTICES = {
    "Our tool is free software, released under the terms of the MIT licence.": "mit",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy of it.": "mit",
    'The file is licensed to you under the Apache\nLicense, Version 2.0 (the "License").': "apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "The program is distributed under the GNU General Public License version 2 or later.": "gpl",
    "The library is available under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "These photos are licensed under CC BY-NC-SA 2.5.": "cc-by-nc",
    "Content is available under CC BY-SA 4.0 unless otherwise noted.": "cc-by-sa",
    "The map is licensed under a Creative Commons Attribution 3.0 Unported License.": "cc-by",
    "The data is released under CC0 1.0.": "public-domain",
    "Copyright 2031 Nobody Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the Frobnicator Community License, version 7.": "unknown",
    "Distributed under the terms of the Quux Artistic License.": "unknown",
    "They studied at MIT and got a fishing license afterwards.": "none",
    "The Apache trail leads to a general store with a public well.": "none",
    "Er kam mit dem Rad und ging mit uns.": "none",
    "Is the GPL popular with many people?": "none",
}
SAMPLE_NOTICES = {
    "All rights reserved.": "proprietary",
    "CC BY-NC": "cc-by-nc",
    "General Public License": "gpl",
    "Apache License": "apache",
    "MIT License": "mit",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(DOCUMENTS.read(spark, data_dir("sf0.01")))


def test_classifies_held_out_notices_by_license_family(spark, model):
    actual = sorted(
        collect_tuples(
            scan_licenses(make_documents_df(spark, list(HELD_OUT_NOTICES)), model).drop(
                "findings"
            )
        )
    )
    assert (
        dict(zip(HELD_OUT_NOTICES, (family for _, family in actual), strict=True))
        == HELD_OUT_NOTICES
    )


def test_scans_sample_without_python_udfs_or_shuffle(spark, model, as_if_large):
    licenses_df = scan_licenses(DOCUMENTS.read(spark, data_dir("sf0.01")), model)
    assert not re.search(f"{PYTHON_UDF_PATTERN}|Exchange", physical_plan(licenses_df))
    expected = [
        (
            row["doc_id"],
            next(
                (
                    family
                    for notice, family in SAMPLE_NOTICES.items()
                    if notice in row["text"]
                ),
                "none",
            ),
        )
        for row in load_sample_rows(DOCUMENTS, "sf0.01")
    ]
    assert_same_rows(licenses_df.drop("findings"), expected)


def test_selects_most_restrictive_license_even_in_last_paragraph(spark, model):
    text = f"Released under the MIT License.\n{generate_text(1, 50_000)}\n\nLicensed under CC BY-NC 4.0."
    (row,) = collect_dicts(scan_licenses(make_documents_df(spark, [text]), model))
    findings = [
        (finding["paragraph"], finding["license"], finding["overlap"])
        for finding in row["findings"]
    ]
    assert (row["license"], findings) == (
        "cc-by-nc",
        [(0, "mit", 1), (2, "cc-by-nc", 1)],
    )


def test_prediction_without_matching_template_is_unknown(spark, model):
    (row,) = collect_dicts(
        scan_licenses(
            make_documents_df(spark, ["Licensed under Attribution-ShareAlike."]), model
        )
    )
    assert (row["findings"][0]["predicted"], row["license"]) == ("cc-by-sa", "unknown")


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_documents_have_no_license(spark, rows):
    docs_df = make_documents_df(spark, rows)
    expected = [(row["doc_id"], "none", []) for row in rows]
    assert_same_rows(scan_licenses(docs_df, train_license_model(docs_df)), expected)
