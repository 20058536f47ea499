"""Tests for the lexicon automaton against brute force, and toxicity scoring on held-out labels.

All insults and quotations in this module are synthetic test data.
"""

import random
from zlib import crc32

import numpy as np
import pytest

from hopstrata.llm import lexicon
from hopstrata.llm.arrays import code_points, lengths_to_offsets
from hopstrata.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from hopstrata.llm.queries import toxicity_scores
from hopstrata.llm.tables import DOCUMENTS, LABELS
from hopstrata.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from hopstrata.llm.toxicity_training import _drop_near_duplicates, train_toxicity_model
from tests.brute_force import edit_distance
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    make_df,
    collect_tuples,
)


def assess(spark, texts, model=None):
    results = collect_dicts(
        score_toxicity(make_documents_df(spark, list(texts)), model or ToxicityModel())
    )
    return sorted(results, key=lambda row: row["doc_id"])


def test_automaton_finds_closest_allowed_term(monkeypatch):
    monkeypatch.setattr(lexicon, "_MAX_REMEMBERED_STEPS", 3000)
    rng = random.Random(1)

    def generate_word(min_length, max_length):
        return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))

    def iter_allowed_distances(text, term):
        ends = range(1, len(text) + 1) if term.stem else [len(text)]
        for candidate in (text[:end] for end in ends):
            edits = edit_distance(candidate, term.text, 2, swaps=True)
            has_doubled_char = any(
                candidate == term.text[: n + 1] + term.text[n:] for n in range(4)
            )
            is_typo = edits == 1 and (
                has_doubled_char or sorted(candidate) == sorted(term.text)
            )
            if edits <= term.max_edits or is_typo:
                yield edits

    def find_closest_term(text):
        candidates = (
            (edits, -t.weight, n)
            for n, t in enumerate(terms)
            if text[0] == t.text[0]
            for edits in iter_allowed_distances(text, t)
        )
        edits, _, term_id = min(candidates, default=(0, 0, NO_TERM))
        return term_id, edits

    terms = [
        Term(generate_word(3, 11), rng.choice([0.5, 1]), stem=n < 5) for n in range(40)
    ]
    automaton = LexiconAutomaton(terms)
    for _ in range(3):
        words = [generate_word(1, 16) for _ in range(1500)]
        offsets = lengths_to_offsets(list(map(len, words)))
        term_ids, edits = automaton.match(
            code_points("".join(words)), offsets[:-1], offsets[1:]
        )
        assert list(zip(term_ids, edits, strict=True)) == list(
            map(find_closest_term, words)
        )
        assert set(edits) == {0, 1, 2}


def test_detects_misspelled_and_obfuscated_insults(spark):
    (result,) = assess(
        spark, ["Such an 1d10t, a MORRON, so st*pid and wortless. Come closer, 455."]
    )
    hits = [(hit["position"], hit["term"], hit["edits"]) for hit in result["hits"]]
    assert hits == [
        (8, "idiot", 0),
        (17, "moron", 1),
        (28, "stupid", 1),
        (39, "worthless", 1),
    ]
    assert result["score"] > THRESHOLD


def test_transpositions_and_typos_in_short_terms_and_stems_count_as_one_edit(spark):
    # Synthetic misspellings, mapped to the terms they should match.
    misspellings = {
        "idoit": "idiot",
        "stuipd": "stupid",
        "scumm": "scum",
        "sucm": "scum",
    }
    misspellings |= dict.fromkeys(
        ["zorbanting", "zovranted", "zorvnts", "zorrvantly"], "zorvant"
    )
    model = ToxicityModel((*ToxicityModel().terms, Term("zorvant", stem=True)))
    matched, unmatched = assess(
        spark, [" ".join(misspellings), "scam sum scrum swum zorbinted"], model
    )
    assert {hit["word"]: hit["term"] for hit in matched["hits"]} == misspellings
    assert {hit["edits"] for hit in matched["hits"]} == {1} and unmatched["hits"] == []


def test_context_distinguishes_abuse_from_quotation(spark):
    contexts = {
        "You stupid idiot.": "addressed",
        "Such a stupid idiot.": "plain",
        "The neighbour was called a stupid idiot.": "reported",
        'The note read "you stupid idiot" in red.': "quoted",
        "> you stupid idiot\nPlease stay polite.": "quoted",
    }
    results = assess(spark, contexts)
    assert [{hit["context"] for hit in row["hits"]} for row in results] == [
        {c} for c in contexts.values()
    ]
    assert [row["score"] >= THRESHOLD for row in results] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_detects_abuse_at_end_of_long_text(spark):
    long_text = generate_text(1, 100_000, "bcdfg")
    scores = [
        row["score"]
        for row in assess(
            spark, [long_text, f"{long_text} you stupid, worthless idiot"]
        )
    ]
    assert scores[0] < THRESHOLD < scores[1]


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.75), ("sf0.1", 0.93)])
def test_precision_and_recall_on_held_out_labels(spark, scale, least):
    labels = {row["doc_id"]: row["toxic"] for row in load_sample_rows(LABELS, scale)}
    rows = collect_dicts(toxicity_scores(spark, data_dir(scale)).filter("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    y_true, y_pred = np.array(pairs, bool).T
    assert min(y_pred[y_true].mean(), y_true[y_pred].mean()) >= least


def make_labelled_corpus():
    """Return documents and labels where every fifth text is toxic and uses the stem "zorv".

    Clean texts contain "loner", a benign word that must not be treated as a typo.
    """
    toxic_flags = [doc_id % 5 == 0 for doc_id in range(300)]
    suffixes = [
        f"zorv{generate_text(n, 1)} zorv{generate_text(-n, 1)}" if is_toxic else "loner"
        for n, is_toxic in enumerate(toxic_flags)
    ]
    docs = [
        {"doc_id": n, "text": f"{generate_text(n, 40)} {suffix}"}
        for n, suffix in enumerate(suffixes)
    ]
    return docs, [
        {"doc_id": n, "toxic": int(is_toxic)} for n, is_toxic in enumerate(toxic_flags)
    ]


def test_training_learns_stems_and_benign_words_but_not_terms_from_duplicates(spark):
    docs, labels = make_labelled_corpus()
    docs += [
        {"doc_id": n, "text": f"{generate_text(0, 90)} zorvat wombat {n}"}
        for n in range(300, 340)
    ]
    labels += [
        {"doc_id": n, "toxic": toxic}
        for n in (None, *range(300, 340))
        for toxic in (1, 0, None)
    ]
    model = train_toxicity_model(
        make_documents_df(spark, docs), make_df(spark, LABELS, labels)
    )
    results = assess(
        spark,
        ["zorvyx and zorvqq", "loner, loner, loner", "wombat wombat wombat"],
        model,
    )
    assert [len(row["hits"]) for row in results] == [2, 0, 0] and results[0][
        "score"
    ] > THRESHOLD


def test_benign_prefix_similar_to_stem_is_allowed_with_any_suffix(spark):
    docs, labels = make_labelled_corpus()
    for row in docs:
        benign_word = f"zorvent{generate_text(row['doc_id'], 1)}"
        row["text"] = (
            row["text"].replace("zorv", "zorvant").replace("loner", benign_word)
        )
    model = train_toxicity_model(
        make_documents_df(spark, docs), make_df(spark, LABELS, labels)
    )
    results = assess(spark, ["zorbantqqq", "zorventqqq"], model)
    assert [len(row["hits"]) for row in results] == [1, 0]


def test_deduplication_keeps_examples_that_only_share_a_passage(spark):
    unique_texts = [
        "",
        *(f"{generate_text(n, 40)} {generate_text('footer', 25)}" for n in range(100)),
    ]
    duplicates = [
        *unique_texts[:10],
        *(f"Sent again: {text}" for text in unique_texts[50:70]),
    ]
    examples_df = make_documents_df(spark, unique_texts + duplicates).selectExpr(
        "doc_id", "true AS toxic", "text"
    )
    deduplicated_df = _drop_near_duplicates(examples_df).select("doc_id")
    assert_same_rows(
        deduplicated_df, [(doc_id,) for doc_id in range(len(unique_texts))]
    )


def test_toxic_labels_without_matching_terms_do_not_cause_false_positives(spark):
    docs_df = make_documents_df(spark, [generate_text(seed, 30) for seed in range(60)])
    labels_df = make_df(
        spark, LABELS, [{"doc_id": n, "toxic": int(n % 3 > 0)} for n in range(60)]
    )
    assert drop_toxic(docs_df, train_toxicity_model(docs_df, labels_df)).count() == 60


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs, labels = make_labelled_corpus()
    held_out = [row for row in labels if crc32(str(row["doc_id"]).encode()) % 4 == 2]
    scores_df = toxicity_scores(
        spark, write_corpus(tmp_path, {DOCUMENTS: docs, LABELS: held_out})
    )
    assert collect_tuples(scores_df.select("predicted").distinct()) == [(0,)]


def test_edge_cases_are_not_flagged_and_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    empty_df = make_documents_df(spark, [])
    labels_df = make_df(
        spark, LABELS, [{"doc_id": n, "toxic": int(n < 0)} for n in range(-2, 11)]
    )
    assert_same_rows(
        drop_toxic(docs_df, train_toxicity_model(docs_df, labels_df)), docs_df
    )
    assert (
        collect_tuples(
            score_toxicity(empty_df, train_toxicity_model(empty_df, labels_df))
        )
        == []
    )
