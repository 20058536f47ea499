"""Train a toxicity model's lexicon, fuzzy-match exclusions and coefficients on labelled data."""

import math
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    get,
    inline,
    left,
    lit,
    log,
    lower,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from hopstrata.llm.arrays import lengths_to_offsets
from hopstrata.llm.lexicon import Term
from hopstrata.llm.rows import prepare_for_python_udf, hash_sample, text_or_empty
from hopstrata.llm.toxicity import INSULTS, ToxicityModel
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.storage.workspace import materialize_to_parquet, scoped_scratch_folder

# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
MIN_RATE_RATIO = 15
STEM_LENGTHS = range(3, 9)
MIN_WORDS_PER_STEM = 3
# Minimum Jaccard similarity of word trigrams for two texts to count as near duplicates.
MIN_COPY_SIMILARITY = 0.5

_MAX_TERM_LENGTH = 40
_SEED_PSEUDOCOUNT = 3
_STEM_REDUNDANCY_THRESHOLD = 0.9
# With two MinHash values per band, this misses about 0.1% of pairs at the similarity threshold.
_LSH_BANDS = 24
_PRIOR_STRENGTH = 0.3
_FIT_ITERATIONS = 50

# Regardless of the labels, a text without hits scores at most about 0.1 and no hit lowers a score.
_COEFFICIENT_BOUNDS = ((-np.inf, 0, 0), (-2.2, np.inf, np.inf))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    seeds: Collection[str] = INSULTS,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_examples`` documents with a ``toxic`` label.

    Documents are sampled by ``doc_id`` hash. Null labels are ignored, and an id with multiple
    labels is toxic if any of them is. Exact and near duplicates count once. If either class has no
    examples, the model uses only the ``seeds`` and the default coefficients.
    """
    model = ToxicityModel(tuple(map(Term, seeds)))
    with scoped_scratch_folder(docs.sparkSession):
        examples = _drop_near_duplicates(
            _sample_training_examples(docs, labels, max_examples)
        )
        if examples.select("toxic").distinct().count() < 2:
            return model
        model = replace(model, terms=_learn_terms(examples, seeds))
        model = replace(model, harmless=_learn_fuzzy_match_exclusions(examples, model))
        return replace(model, coefficients=_fit_coefficients(examples, model))


def _words(text_column: str) -> Column:
    return split(lower(text_column), r"[^\p{L}\p{M}\p{N}]+")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts with their ``toxic`` label, scanning the corpus once without shuffling it."""
    labels_by_doc = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    sampled_df = hash_sample(
        labels_by_doc.agg(F.max("toxic").alias("toxic")), ["doc_id"], max_examples
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    texts_by_doc = repartition_for_parallelism(texts_df, "doc_id").groupBy(
        "doc_id", "toxic"
    )
    return materialize_to_parquet(
        texts_by_doc.agg(text_or_empty(F.min("text")).alias("text"))
    )


def _trigram_hashes(text_column: str) -> Column:
    """Hash the word trigrams of a text. The result contains at least one hash."""

    def hash_trigrams(words: Column) -> Column:
        return transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )

    # Bind the words to a lambda argument so the text is split once rather than once per trigram.
    return transform(array(_words(text_column)), hash_trigrams)[0]


def _find_duplicate_candidates(examples: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the smallest same-label id (``earliest``) per MinHash LSH bucket."""

    def compute_lsh_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        multipliers = np.random.default_rng(0).integers(2**63, size=2 * _LSH_BANDS) | 1
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy()
            starts = lengths_to_offsets(batch["hashes"].value_lengths().to_numpy())[:-1]
            minhashes = np.column_stack(
                [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
            )
            bands = minhashes[:, ::2] * multipliers[0] + minhashes[:, 1::2]
            band_column = pa.array(list(bands), pa.list_(pa.int64()))
            yield batch.drop_columns("hashes").append_column("hashes", band_column)

    trigrams_df = prepare_for_python_udf(examples).select(
        "doc_id", "toxic", _trigram_hashes("text").alias("hashes")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "band"))
    return (
        trigrams_df.mapInArrow(compute_lsh_bands, trigrams_df.schema)
        .select("doc_id", "toxic", explode("hashes").alias("band"))
        .select("doc_id", min_doc_id.alias("earliest"))
        .filter("doc_id != earliest")
        .distinct()
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that are near duplicates, by trigram similarity, of one with a smaller id.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as a term.
    """
    # Safe to broadcast: at most one id pair per band per example, and none for most examples.
    pairs_df = broadcast(materialize_to_parquet(_find_duplicate_candidates(examples)))
    candidates_df = examples.join(pairs_df, "doc_id").withColumn(
        "own", _trigram_hashes("text")
    )
    reference_df = (
        examples.select(col("doc_id").alias("earliest"), "text")
        .join(pairs_df, "earliest", "left_semi")
        .select("earliest", _trigram_hashes("text").alias("other"))
    )
    similarity = size(array_intersect("own", "other")) / size(
        array_union("own", "other")
    )
    duplicates_df = candidates_df.join(reference_df, "earliest").filter(
        similarity >= MIN_COPY_SIMILARITY
    )
    return examples.join(
        broadcast(materialize_to_parquet(duplicates_df.select("doc_id"))),
        "doc_id",
        "left_anti",
    )


def _learn_terms(examples: DataFrame, seeds: Collection[str]) -> tuple[Term, ...]:
    """Select the words and stems that are significantly overrepresented in toxic texts.

    The significance threshold grows with vocabulary size to correct for multiple comparisons. A
    term's weight is the smoothed fraction of its occurrences that are in toxic texts. Seeds start
    with a small toxic pseudocount.
    """
    occurrences_df = examples.select(
        "doc_id", "toxic", explode(array_distinct(_words("text")))
    )
    toxic_id_hash = when(col("toxic"), xxhash64("doc_id"))
    word_counts_df = materialize_to_parquet(
        occurrences_df.groupBy(col("col").alias("text")).agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
            F.min(toxic_id_hash).alias("first_toxic"),
            F.max(toxic_id_hash).alias("last_toxic"),
        )
    )
    vocab_size, total_toxic, total_clean = word_counts_df.agg(
        F.count("*"), F.sum("in_toxic"), F.sum("in_clean")
    ).first()

    text = col("text")
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    alphabetic_df = word_counts_df.filter(
        text.rlike(rf"^[\p{{L}}\p{{M}}]{{2,{_MAX_TERM_LENGTH}}}$")
    )
    candidates_df = alphabetic_df.select(
        text, toxic_count, clean_count, lit(False).alias("stem")
    ).union(
        _aggregate_stem_counts(alphabetic_df).select(
            text, toxic_count, clean_count, lit(True)
        )
    )

    def log_likelihood_gain(count: Column, total: int) -> Column:
        expected = (toxic_count + clean_count) * (total / (total_toxic + total_clean))
        return when(count > 0, count * log(count / expected)).otherwise(0)

    gain = log_likelihood_gain(toxic_count, total_toxic) + log_likelihood_gain(
        clean_count, total_clean
    )
    is_overrepresented = (
        toxic_count / total_toxic >= MIN_RATE_RATIO * clean_count / total_clean
    )
    is_seed = text.isin(*seeds) & ~col("stem")
    selected_rows = candidates_df.filter(
        is_seed | (is_overrepresented & (gain > math.log(vocab_size)))
    ).collect()
    weights = {(seed, False): 1.0 for seed in seeds}
    for row in _prune_redundant_stems(selected_rows):
        key, count = (row.text, row.stem), row.in_toxic + row.in_clean
        pseudocount = _SEED_PSEUDOCOUNT if key in weights else 0
        weights[key] = (row.in_toxic + pseudocount) / (count + max(pseudocount, 1))
    return tuple(
        Term(text, weight, stem) for (text, stem), weight in sorted(weights.items())
    )


def _prune_redundant_stems(terms: list[Row]) -> list[Row]:
    """Drop stems whose toxic count comes almost entirely from a single more specific term."""
    max_count_by_prefix = Counter()
    for term in terms:
        for length in range(len(term.text) + (not term.stem)):
            max_count_by_prefix[term.text[:length]] = max(
                max_count_by_prefix[term.text[:length]], term.in_toxic
            )
    return [
        t
        for t in terms
        if not t.stem
        or max_count_by_prefix[t.text] < _STEM_REDUNDANCY_THRESHOLD * t.in_toxic
    ]


def _aggregate_stem_counts(word_counts: DataFrame) -> DataFrame:
    """Sum counts by prefix, keeping prefixes shared by several words across multiple toxic texts."""
    length = col("length")
    return (
        word_counts.withColumn("length", explode(lit(list(STEM_LENGTHS))))
        .filter(length <= F.length("text"))
        .groupBy(left("text", length).alias("text"))
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.sum("in_clean").alias("in_clean"),
            F.count("first_toxic").alias("toxic_words"),
            (F.min("first_toxic") != F.max("last_toxic")).alias("in_several"),
        )
        .filter(col("in_several") & (col("toxic_words") >= MIN_WORDS_PER_STEM))
    )


def _learn_fuzzy_match_exclusions(
    examples: DataFrame, model: ToxicityModel
) -> frozenset[str]:
    """Return fuzzy-matched words that occur at least as often in clean examples as in toxic ones.

    Prefixes that fuzzy-match a stem are also evaluated, since examples cannot cover every suffix.
    """
    fuzzy_hits_df = examples.select(
        "toxic", inline(model.assess("text")["hits"])
    ).filter("edits > 0")
    is_stem_match = col("term").isin([term.text for term in model.terms if term.stem])
    prefix = when(is_stem_match, left("word", F.length("term"))).otherwise(col("word"))
    word_forms = array_distinct(array("word", prefix))
    occurrences_df = fuzzy_hits_df.select("toxic", explode(word_forms).alias("word"))
    toxic_rates_df = occurrences_df.groupBy("word").agg(
        avg(col("toxic").cast("int")).alias("share")
    )
    return frozenset(
        row.word for row in toxic_rates_df.filter("share <= 0.5").collect()
    )


def _fit_coefficients(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression on peak and density, regularized towards the current coefficients."""
    assessed_df = examples.select("toxic", model.assess("text").alias("found"))
    feature_counts_df = assessed_df.groupBy(
        "toxic", "found.peak", "found.density"
    ).count()
    labels, peak, density, count = np.array(
        sorted(feature_counts_df.collect()), float
    ).T
    features = np.column_stack([np.ones_like(peak), np.log1p(peak), np.log1p(density)])
    coefficients = prior = np.array(model.coefficients)
    for _ in range(_FIT_ITERATIONS):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (count * (scores - labels)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * count * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return tuple(np.clip(coefficients, *_COEFFICIENT_BOUNDS).tolist())
