"""Tests for source mixing invariants. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hopstrata.llm.mixing import WORD, Mixture, named_weights
from hopstrata.llm.queries import STANDARD_MIXTURE, source_mix
from hopstrata.llm.tables import DOCUMENTS
from tests.llm.support import (
    PYTHON_UDF_PATTERN,
    make_documents_df,
    make_edge_case_documents,
    load_sample_rows,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    physical_plan,
    capture_plans,
    collect_tuples,
)


def expected_targets(docs):
    """Return (id, size, source size, target) per row, iteratively redistributing any over-cap excess."""
    word_counts = [len(re.findall(WORD, doc["text"] or "")) for doc in docs]
    source_sizes = Counter()
    for doc, size in zip(docs, word_counts, strict=True):
        source_sizes[doc["source"]] += size
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while weights:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * source_sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    docs_with_sizes = zip(docs, word_counts, strict=True)
    return [
        (doc["doc_id"], size, source_sizes[doc["source"]], targets[doc["source"]])
        for doc, size in docs_with_sizes
    ]


def test_exponentially_tilted_rates_meet_source_targets_without_python_udfs(spark):
    with capture_plans() as physical_plans:
        physical_plans.append(
            physical_plan(mix_plan_df := source_mix(spark, data_dir("sf0.01")))
        )
    assert not re.search(PYTHON_UDF_PATTERN, "".join(physical_plans))
    rows = collect_dicts(mix_plan_df)
    expected = expected_targets(load_sample_rows(DOCUMENTS, "sf0.01"))
    assert_same_rows([tuple(row.values())[:4] for row in rows], expected)
    for source in {row["source"] for row in rows}:
        source_rows = [row for row in rows if row["source"] == source]
        target = source_rows[0]["target"]
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.02
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
        for row in rows
    )


def test_small_skewed_sources_are_within_half_a_document_of_target(spark):
    rng = random.Random(1)
    rows_by_source = defaultdict(list)
    texts = ("w " * int(rng.lognormvariate(3, 2)) for _ in range(3000))
    rows = [
        {"doc_id": 1, "text": text, "source": str(rng.randrange(800))} for text in texts
    ]
    mix_plan = collect_dicts(STANDARD_MIXTURE.plan(make_documents_df(spark, rows)))
    assert_same_rows(
        [tuple(row.values())[:4] for row in mix_plan], expected_targets(rows)
    )
    for row in mix_plan:
        rows_by_source[row["source"], row["target"]].append(row)
    for (_, target), source_rows in rows_by_source.items():
        abs_error = abs(sum(row["taken"] for row in source_rows) - target)
        assert abs_error <= max(row["size"] for row in source_rows) / 2 + 0.5


def test_edge_case_documents_are_sampled_as_planned_regardless_of_order(spark):
    rows = make_edge_case_documents()
    mix_plan = collect_dicts(STANDARD_MIXTURE.plan(make_documents_df(spark, rows)))
    assert_same_rows(
        [tuple(row.values())[:4] for row in mix_plan], expected_targets(rows)
    )
    assert all(row["copies"] == 0 for row in mix_plan if row["size"] == 0)
    mixed_df = STANDARD_MIXTURE.apply(docs_df := make_documents_df(spark, rows[::-1]))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row["doc_id"],) for row in mix_plan for _ in range(row["copies"])],
    )


def test_heavily_duplicated_rows_are_sampled_to_exact_counts(spark, as_if_large):
    counts = {"hot": 200, None: 100, "unwanted": 20}
    rows = [
        {"doc_id": 1, "text": "a b", "source": source}
        for source in Counter(counts).elements()
    ]
    mixture = Mixture(named_weights({"hot": 1, None: 3}), scale=1, max_copies=3)
    sampled_counts_df = (
        mixture.apply(make_documents_df(spark, rows)).groupBy("source").count()
    )
    assert_same_rows(sampled_counts_df, [("hot", 80), (None, 240)])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_returns_empty_mix(spark, texts):
    assert collect_tuples(STANDARD_MIXTURE.apply(make_documents_df(spark, texts))) == []
