"""Identify the language of a text with a nearest-centroid classifier.

Texts are represented as L2-normalized TF-IDF vectors of character n-grams. Each language has
several centroids, fitted with spherical k-means, to cover its different registers and scripts.

Prediction uses raw term frequencies so that mixed-language text gets its dominant language. These
cannot detect unknown languages, because they are dominated by spaces and single letters shared
across a script. Rejection therefore uses sublinear TF, 1 + log(count), with separate centroids.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, row_number

from hopstrata.llm.arrays import code_points, build_lowercase_table, iter_text_batches
from hopstrata.llm.rows import (
    nested_literal,
    sampling_threshold,
    prepare_for_python_udf,
    text_or_empty,
    uniform,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
NUM_FEATURES = 2**_FEATURE_BITS

# Every task holds a copy of the model, at 512 kB per pair of raw and sublinear TF centroids.
MAX_CENTROIDS = 1024
_MIN_EXAMPLES_PER_CENTROID = 25
_K_MEANS_ITERATIONS = 8
_NUM_COMMON_WORDS = 30
# About 25 distinct words. Shorter texts may lack the common words by chance.
_MIN_NGRAMS_FOR_WORD_CHECK = 250
_BLOCK_CHARACTERS = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_WORD_SHARES_TYPE = pa.map_(pa.string(), pa.float64())
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    ``centroids`` (raw TF) and ``damped_centroids`` (sublinear TF) each have one column per entry
    of ``languages``, which is sorted.

    A text with few distinct n-grams has low similarity to every centroid, so its sublinear cosine
    similarity is divided by the maximum achievable with that many n-grams. Its distance is one
    minus this ratio, and it is rejected if the distance exceeds ``max_distance``.

    Related languages fall within that threshold, but so do unusual topics in a known language.
    Sufficiently long texts are therefore also rejected above ``doubtful_distance`` if the nearest
    language's ``common_words`` occur at less than half their expected frequency.
    """

    languages: tuple[str, ...]
    centroids: np.ndarray
    damped_centroids: np.ndarray
    common_words: dict[str, dict[str, float]]
    idf: np.ndarray
    max_distance: float
    doubtful_distance: float

    def predict(self, text: Column | str) -> Column:
        """Return the nearest language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

        Ties resolve to the first language. Null texts and texts without letters are labelled
        ``und``, scored 0 and rejected. If the model has no languages, all other texts are also
        labelled ``und`` but are not rejected.
        """

        @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _NgramCounter()
            max_cosines = np.sqrt(
                np.cumsum(np.sort(self.damped_centroids.T**2)[:, ::-1], axis=1)
            )
            for texts in iter_text_batches(batches):
                rows = [
                    self._nearest(text, *counter.count(text), max_cosines)
                    for text in texts
                ]
                yield pa.array(rows, _PREDICTION_TYPE)

        return predict_batches(text_or_empty(text))

    def _nearest(
        self,
        text: str,
        features: np.ndarray,
        counts: np.ndarray,
        max_cosines: np.ndarray,
    ) -> tuple[str, float, bool]:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        nearest = cosines.argmax()
        score = min(float(cosines[nearest]), 1.0)
        return (
            self.languages[nearest],
            score,
            self._rejects(text, features, counts, max_cosines),
        )

    def _rejects(
        self,
        text: str,
        features: np.ndarray,
        counts: np.ndarray,
        max_cosines: np.ndarray,
    ) -> bool:
        weights = _sublinear_tfidf(features, counts, self.idf)
        cosines = weights @ self.damped_centroids.take(features, axis=0)
        nearest = cosines.argmax()
        distance = 1 - cosines[nearest] / max_cosines[nearest, len(features) - 1]
        if distance > self.max_distance:
            return True
        if (
            distance <= self.doubtful_distance
            or len(features) < _MIN_NGRAMS_FOR_WORD_CHECK
        ):
            return False
        words = _count_words(text)
        common = self.common_words[self.languages[nearest]]
        return (
            sum(words[word] for word in common)
            < words.total() * sum(common.values()) / 2
        )


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    max_distance: float = 0.85,
    doubtful_distance: float = 0.7,
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all such rows. Centroids and common words are fitted on a hash-based
    sample of at most ``examples_per_language`` distinct texts per language.
    """
    labelled = docs.select("lang", text_or_empty("text").alias("text"))
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    counts_by_language = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(counts_by_language.take(max_languages + 1))
    if len(text_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages; use fewer centroids for each"
        )

    idf = _compute_idf(prepare_for_python_udf(labelled.select("text")))

    def fit_language(examples: pa.Table) -> pa.Table:
        ngrams = examples.sort_by("draw")["grams"]
        term_counts = [
            (g["features"].values.to_numpy(), g["counts"].values.to_numpy())
            for g in ngrams
        ]
        raw = [
            (features, _normalized_tfidf(features, n, idf))
            for features, n in term_counts
        ]
        sublinear = [
            (features, _sublinear_tfidf(features, n, idf))
            for features, n in term_counts
        ]
        labels = _spherical_k_means(raw, centroids_per_language)
        stacked = np.stack(
            [
                _compute_unit_centroids(vectors, labels).T
                for vectors in (raw, sublinear)
            ],
            axis=1,
        )
        words = _find_common_words([dict(g["words"].as_py()) for g in ngrams])
        return pa.table(
            [
                examples["lang"][:1],
                [stacked.tobytes()],
                pa.array([words], _WORD_SHARES_TYPE),
            ],
            ["lang", "centroids", "words"],
        )

    examples = _sample_examples(labelled, text_counts, examples_per_language)
    fitted = examples.groupBy("lang").applyInArrow(
        fit_language, "lang string, centroids binary, words map<string, double>"
    )
    languages, centroids, common_words = [], [], {}
    for language, centroid_bytes, words in sorted(fitted.collect()):
        language_centroids = np.frombuffer(centroid_bytes, np.float32).reshape(
            -1, 2, NUM_FEATURES
        )
        languages += [language] * len(language_centroids)
        centroids += list(language_centroids)
        common_words[language] = words
    stacked = np.reshape(centroids, (-1, 2, NUM_FEATURES)).transpose(1, 2, 0)
    raw, sublinear = np.ascontiguousarray(stacked, np.float32)
    return LanguageModel(
        tuple(languages),
        raw,
        sublinear,
        common_words,
        idf,
        max_distance,
        doubtful_distance,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and a prediction from ``text`` alone for each row, including duplicates."""
    texts = prepare_for_python_udf(docs.select("doc_id", "text"))
    return texts.withColumn("found", model.predict("text")).select("doc_id", "found.*")


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows rejected by the model, preserving all columns."""
    return prepare_for_python_udf(docs).filter(~model.predict("text")["rejected"])


class _NgramCounter:
    def __init__(self) -> None:
        self.letters = build_lowercase_table(r"[\p{L}\p{M}]")

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's hashed n-grams and their counts, with one space around each word."""
        if not _LETTER.search(text):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        blocks = self._hashed_grams(padded := f" {text} ")
        if len(padded) <= _BLOCK_CHARACTERS:
            return np.unique(next(blocks), return_counts=True)
        counts = sum(
            np.bincount(features, minlength=NUM_FEATURES) for features in blocks
        )
        return np.int32(np.flatnonzero(counts)), counts[counts > 0]

    def _hashed_grams(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hashed n-grams ending in each text block, keeping memory use bounded."""
        overlap = np.empty(0, np.uint32)
        for start in range(0, len(text), _BLOCK_CHARACTERS):
            block = code_points(text[start : start + _BLOCK_CHARACTERS])
            letters = np.concatenate([overlap, self.letters.take(block)])
            is_letter = letters != 0
            letters = letters.compress(
                np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
            )
            ngrams = [(letters + 1) * _HASH_MULTIPLIER]
            for offset in range(1, MAX_NGRAM_LENGTH):
                ngrams.append(
                    (ngrams[-1][:-1] + letters[offset:] + 1) * _HASH_MULTIPLIER
                )
            new_ngrams = [
                hashes[max(len(overlap) - i, 0) :] for i, hashes in enumerate(ngrams)
            ]
            yield (np.concatenate(new_ngrams) >> (32 - _FEATURE_BITS)).view(np.int32)
            overlap = letters[1 - MAX_NGRAM_LENGTH :]


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.float32(counts) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _sublinear_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    return _normalized_tfidf(features, 1 + np.log(np.float32(counts)), idf)


def _count_words(text: str) -> Counter:
    return Counter(match[0] for match in _WORD.finditer(text.lower()))


def _top_word_shares(text: str) -> list[tuple[str, float]]:
    word_counts = _count_words(text)
    total = word_counts.total()
    return [
        (word, count / total)
        for word, count in word_counts.most_common(_NUM_COMMON_WORDS)
    ]


def _find_common_words(doc_shares: list[dict[str, float]]) -> list[tuple[str, float]]:
    """Return the words with the highest mean relative frequency, given each text's top words."""
    sums = Counter()
    for shares in doc_shares:
        sums.update(shares)
    return [
        (word, total / len(doc_shares))
        for word, total in sums.most_common(_NUM_COMMON_WORDS)
    ]


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for text_batch in iter_text_batches(batch["text"] for batch in batches):
            features = np.concatenate([counter.count(text)[0] for text in text_batch])
            doc_freqs += np.bincount(features, minlength=NUM_FEATURES)
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "documents": doc_freqs[seen_features]}
        )

    partial_counts = texts.mapInArrow(count_doc_freqs, "feature long, documents long")
    features, counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    # Every text contains the space unigram, so the maximum frequency equals the document count.
    return np.float32(1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs)))


def _sample_examples(
    labelled: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language and compute their ``grams``.

    Rows are pre-filtered so that little more than the sample itself is shuffled.
    """

    @arrow_udf(
        "struct<features: array<int>, counts: array<long>, words: map<string, double>>"
    )
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in iter_text_batches(batches):
            columns = zip(*map(counter.count, texts), strict=True)
            word_shares = pa.array(
                list(map(_top_word_shares, texts)), _WORD_SHARES_TYPE
            )
            fields = [*map(pa.array, columns), word_shares]
            yield pa.StructArray.from_arrays(fields, ["features", "counts", "words"])

    thresholds = {
        language: sampling_threshold(limit, n) for language, n in text_counts.items()
    }
    threshold = nested_literal(thresholds, "map<string,double>")[col("lang")]
    return (
        labelled.withColumn("draw", uniform("text"))
        .filter(col("draw") <= threshold)
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= limit)
        .select("lang", "draw", extract_features("text").alias("grams"))
    )


def _compute_unit_centroids(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
) -> np.ndarray:
    """Return the L2-normalized centroids of sparse vectors, one column per non-empty cluster."""
    sums = np.zeros((max(labels) + 1, NUM_FEATURES), np.float32)
    for cluster, (features, weights) in zip(labels, vectors, strict=True):
        sums[cluster][features] += weights
    sums = sums[sorted(set(labels))]
    return np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], max_k: int
) -> list[int]:
    """Return a cluster label for each sparse unit vector. The input must be in random order."""
    k = max(1, min(max_k, len(vectors) // _MIN_EXAMPLES_PER_CENTROID))
    labels = [i % k for i in range(len(vectors))]
    for _ in range(_K_MEANS_ITERATIONS - 1):
        centroids = _compute_unit_centroids(vectors, labels)
        new_labels = [
            (weights @ centroids.take(features, axis=0)).argmax()
            for features, weights in vectors
        ]
        if new_labels == labels:
            break
        labels = new_labels
    return labels
