"""Tests for language identification, including held-out accuracy. Inline texts are synthetic."""

import random
from base64 import b64encode
from itertools import count
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest

from hopstrata.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from hopstrata.llm.queries import language_predictions
from hopstrata.llm.tables import DOCUMENTS
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        DOCUMENTS.read(spark, data_dir("sf0.01")), examples_per_language=150
    )


def test_held_out_documents_are_classified_accurately_and_not_rejected(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_rows(DOCUMENTS, "sf0.01")
    }
    rows = [
        row
        for row in collect_dicts(language_predictions(spark, data_dir("sf0.01")))
        if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) >= 0.98
    assert len(rows) > 150 and not any(row["rejected"] for row in rows)


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(
        model.languages.count(language) > 1 for language in ("de", "en", "es", "fr")
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)


def test_rejects_out_of_distribution_texts_regardless_of_length(spark, model):
    unknown_texts = [
        generate_text(1, num_words, alphabet)
        for num_words in (4, 900)
        for alphabet in ("абвгдеж", "kjxwvz")
    ]
    docs_df = make_documents_df(
        spark, ["The thing is in there.", "Ein und der.", *unknown_texts, "市区", "42"]
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(filtered_df.select("doc_id"), [(0,), (1,)])


def test_rejects_unknown_latin_script_languages_and_noise(spark, model):
    # Synthetic samples: Italian, Polish, Dutch, filler text and encoded random bytes.
    noise = random.Random(1).randbytes(3000)
    texts = [
        "Ieri mattina siamo andati al mercato del paese per comprare frutta e verdura fresca. Dopo "
        "pranzo abbiamo fatto una lunga passeggiata lungo il fiume, parlando dei nostri progetti.",
        "Wczoraj rano poszliśmy na targ, żeby kupić świeże owoce i warzywa.",
        "Gisterochtend zijn we naar de markt in het dorp gegaan om vers fruit en groenten te "
        "kopen. Na de lunch maakten we een lange wandeling en spraken we over onze plannen.",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt "
        "ut labore et dolore magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation.",
        b64encode(noise).decode(),
        noise.hex(),
        *(generate_text(1, num_words, ascii_lowercase) for num_words in (40, 900)),
    ]
    assert (
        collect_tuples(
            filter_known_languages(make_documents_df(spark, texts), model).select(
                "doc_id"
            )
        )
        == []
    )


def test_keeps_short_and_out_of_domain_texts_in_known_languages(spark, model):
    texts = [
        "All rights reserved.",
        "Yesterday morning we went to the village market to buy fresh fruit and vegetables. After "
        "lunch we took a long walk along the river and talked about our plans for the holidays.",
        "Hier matin nous sommes allés au marché du village pour acheter des fruits et des légumes.",
        "El gobierno presentó un proyecto de ley para acelerar el desarrollo de las energías.",
    ]
    sample_texts = [row["text"] for row in load_sample_rows(DOCUMENTS, "sf0.01")]
    texts += sorted(sample_texts, key=len)[:100]
    assert filter_known_languages(
        make_documents_df(spark, texts), model
    ).count() == len(texts)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_documents()
    predictions = collect_dicts(
        identify_languages(make_documents_df(spark, rows), model)
    )
    expected = [
        (row["doc_id"], not any(map(str.isalpha, row["text"] or ""))) for row in rows
    ]
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"] == "und") for row in predictions], expected
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_training_excludes_held_out_documents_and_null_labels(spark, tmp_path):
    held_out_id = next(n for n in count(100) if crc32(str(n).encode()) % 5 == 0)
    rows = [
        *make_edge_case_documents(),
        {"doc_id": held_out_id, "text": generate_text(1, 50, "αβγ"), "lang": "el"},
    ]
    predictions = collect_dicts(
        language_predictions(spark, write_corpus(tmp_path, {DOCUMENTS: rows}))
    )
    assert len(predictions) == len(rows) and {
        row["lang_pred"] for row in predictions
    } == {"en", "und"}


def test_scores_are_independent_of_block_size(spark, model, monkeypatch):
    docs_df = make_documents_df(
        spark, [f"The thing,  is in there. {generate_text(n, n)}  " for n in range(30)]
    )
    expected = collect_tuples(identify_languages(docs_df, model))
    monkeypatch.setattr("hopstrata.llm.language._BLOCK_CHARACTERS", 3)
    assert_same_rows(identify_languages(docs_df, model), expected)


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    predictions_df = identify_languages(
        make_documents_df(spark, ["text", "42"]), untrained_model
    )
    assert_same_rows(predictions_df, [(0, "und", 0.0, False), (1, "und", 0.0, True)])
    assert (
        collect_tuples(
            identify_languages(make_documents_df(spark, []), untrained_model)
        )
        == []
    )
