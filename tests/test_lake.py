"""End-to-end tests for the daily job. All records and malformed files are synthetic."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS
from hopstrata.history.changes import build_change_feed
from hopstrata.operators.conform import conform_feed
from hopstrata.plans.bronze import land_feed
from hopstrata.plans.lake import Status
from hopstrata.plans.publish import PublishedLayers
from hopstrata.plans.queries import split_bronze_arrays
from hopstrata.plans.raw_files import CsvBronze, JsonLinesBronze
from hopstrata.sources.tables import JSON_FILES, SNAPSHOTS
from hopstrata.storage.queries import export_raw_json
from tests.odd_tables import MALFORMED_JSON_ARRAYS, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    with_read_counter,
    day,
    make_json_files_df,
    make_feed_record,
    capture_plans,
    responses,
    make_snapshots_df,
    collect_tuples,
)

US = "United States"
BREWERY_RECORDS = [
    make_feed_record(
        id=listing_id,
        name=name,
        brewery_type=brewery_type,
        country=country,
        state=state,
        city=city,
    )
    for listing_id, name, brewery_type, country, state, city in [
        ("1", "Alder Works", "micro", US, "Oregon", "Portland"),
        ("2", "Birch Hall", "micro", US, "Oregon", "Portland"),
        ("3", "Cedar Room", "brewpub", US, "Oregon", "Bend"),
        ("4", None, "micro", US, "Maine", "Portland"),
        ("5", "Elm Yard", "large", US, "Maine", "Portland"),
        ("5", "Elm Yard", "large", US, "Maine", "Portland"),
        ("6", "Figueira", None, "Brazil", "São Paulo", "São Paulo"),
        ("7", "Gorse Mill", "micro", "Ireland", "Laois", "Port/Laoise"),
    ]
]


def read_report_files(lake, report):
    """Read a report's header and rows in filename order, as an external tool would."""
    part_files = sorted(Path(lake.gold(report).path(day(1))).glob("*.parquet"))
    tables = [pq.ParquetFile(path).read() for path in part_files]
    return [
        tuple(tables[0].column_names),
        *(row for table in tables for row in collect_tuples(table)),
    ]


def statuses(result):
    return list(result.statuses.values())


def test_bronze_preserves_source_text(spark, lake):
    raw_record = (
        '{"id": "a", "longitude": -122.60, "address_3": null, "new": {"n": [1e3]}}'
    )
    outcomes = land_feed(
        lake, responses(spark, [{"body": f"[{raw_record}]"}]), [day(1), day(2)]
    )
    part_files = Path(lake.bronze.path(day(1))).glob("part-*")
    lineage = (
        '"source":"feed","part":1,"element_no":1,"fetched_micros":1709251200000000'
    )
    assert [path.read_text() for path in part_files] == [
        f'{{{lineage},"record":{raw_record}}}\n'
    ]
    assert collect_tuples(lake.bronze.read().select("record")) == [(raw_record,)]
    assert outcomes[day(2)].status is Status.FAILED


def test_land_feed_does_not_shuffle_or_reparse_response_bodies(
    spark, lake, as_if_large
):
    response_rows = [
        {"records": BREWERY_RECORDS},
        {"records": []},
        {"page": 2, "body": "["},
        {"page": 2, "body": "[]"},
    ]
    with capture_plans() as plans:
        land_feed(lake, with_read_counter(responses(spark, response_rows))[0], [day(1)])
    downstream_plan = plans[-1].partition("MapInArrow")[0]
    assert not re.search("Exchange|SortMergeJoin|from_json", downstream_plan)
    assert lake.bronze.read().count() == len(BREWERY_RECORDS)


def test_split_bronze_arrays_preserves_all_fields(spark, odd_dir):
    expected = []
    for file in make_edge_case_tables()[JSON_FILES]:
        if file["content"] in MALFORMED_JSON_ARRAYS:
            expected.append(
                (
                    file["file_id"],
                    None,
                    file[DATE_COLUMN],
                    "quarantined",
                    None,
                    None,
                    None,
                )
            )
            continue
        for element_no, element in enumerate(json.loads(file["content"]), 1):
            listing_id = None if element.get("id") is None else str(element["id"])
            lineage = (file["file_id"], element_no, file[DATE_COLUMN])
            expected.append((*lineage, "converted", listing_id, len(element), element))
    rows = collect_tuples(split_bronze_arrays(spark, odd_dir))
    assert_same_rows(
        [(*row, text and json.loads(text)) for *row, text in rows], expected
    )


def test_json_export_preserves_null_fields(spark, odd_dir):
    source_rows = make_edge_case_tables()[SNAPSHOTS]
    expected = [
        (row[DATE_COLUMN], {name: row.get(name) for name in FEED_FIELDS})
        for row in source_rows
    ]
    rows = collect_tuples(export_raw_json(spark, odd_dir))
    assert_same_rows([(date, json.loads(text)) for date, text in rows], expected)


@pytest.mark.parametrize(
    ("bronze_type", "contents", "set_aside"),
    [
        (
            JsonLinesBronze,
            ['[{"id":"a"}]', '[{"id":\n"cut'],
            (2, day(1), '[{"id":\n"cut'),
        ),
        (CsvBronze, ['id,name\r\na,b\r\n"x\ny"\r\n'], (1, day(1), 2, '"x\ny"')),
    ],
)
def test_landing_is_idempotent_and_quarantines_rejects_verbatim(
    spark, lake, bronze_type, contents, set_aside
):
    bronze = bronze_type(lake)
    files_df = make_json_files_df(spark, [(day(1), text) for text in contents])
    assert bronze.land(files_df, [day(1)]) == [day(1)]
    assert bronze.land(files_df.union(files_df), [day(1)]) == []
    assert bronze.read().count() == 1
    assert collect_tuples(bronze.quarantine.read()) == [set_aside]


def test_reloading_published_date_overwrites_only_that_partition(spark, tmp_path):
    layers = PublishedLayers(spark, tmp_path / "the analysts' tables", "reload_test_")
    query = "SELECT ingestion_date, city, n FROM reload_test_by_city"
    layers.load(
        make_snapshots_df(spark, [{"city": "a"}, {DATE_COLUMN: day(2), "city": "b"}])
    )
    assert_same_rows(spark.sql(query), [(day(1), "a", 1), (day(2), "b", 1)])
    layers.load(make_snapshots_df(spark, [{DATE_COLUMN: day(2), "city": "c"}] * 2))
    assert_same_rows(spark.sql(query), [(day(1), "a", 1), (day(2), "c", 2)])
    assert set(collect_tuples(layers.reconcile().select(DATE_COLUMN, "records"))) == {
        (day(1), 1),
        (day(2), 2),
    }
