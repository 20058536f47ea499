"""Tests for each stage of the corpus pipeline. The injected texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from hopstrata.llm.tables import DOCUMENTS, LABELS
from hopstrata.storage.workspace import materialize_to_parquet
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    write_corpus,
)
from tests.support import collect_tuples


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rows, labels = load_sample_rows(DOCUMENTS, "sf0.01"), load_sample_rows(
        LABELS, "sf0.01"
    )
    clean_ids = {label["doc_id"] for label in labels if not label["toxic"]}
    original = max(
        (row for row in rows if row["doc_id"] in clean_ids),
        key=lambda row: row["n_chars"],
    )
    injected = {
        5001: generate_text(1, 80, "абвгд"),
        5002: f"{original['text'][:300]} you stupid, worthless morron",
        5003: original["text"] + " more",
    }
    rows += [
        original | {"doc_id": n, "text": text, "lang": None}
        for n, text in injected.items()
    ]
    corpus_dir = write_corpus(tmp_path, {DOCUMENTS: rows, LABELS: labels})

    df, stage_input_ids = DOCUMENTS.read(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == list(original)
        stage_input_ids.append(
            Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))
        )
        df = materialize_to_parquet(stage(spark, df, corpus_dir))
    raw, lang_filtered, non_toxic, deduplicated, resampled = stage_input_ids
    assert set(raw - lang_filtered) == {5001}
    assert 5002 in lang_filtered - non_toxic and len(
        clean_ids & set(lang_filtered - non_toxic)
    ) <= 0.02 * len(clean_ids)
    assert 5003 in non_toxic - deduplicated
    assert len({row["text"] for row in rows if row["doc_id"] in deduplicated}) == len(
        deduplicated
    )
    assert set(resampled) < set(deduplicated) and set(resampled.values()) == {1, 2}
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_tuples(df.filter("piece = 0").select("doc_id"))
        )
        == resampled
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, {DOCUMENTS: rows}))
    assert pieces_df.isEmpty() == (not rows)
