"""Train and calibrate the licence classifier. All data processing runs in the JVM."""

from collections import defaultdict
from dataclasses import replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hopstrata.llm.license_templates import (
    FAMILIES,
    NO_LICENSE,
    UNKNOWN,
    iter_labelled_paragraphs,
)
from hopstrata.llm.licenses import (
    CLASSES,
    FILLER_WORDS,
    LicenseModel,
    extract_ngrams,
    log_sum_exp,
    tokenize_paragraphs,
)
from hopstrata.llm.rows import nested_literal, literal_dataframe, hash_sample
from hopstrata.storage.workspace import materialize_to_parquet, scoped_scratch_folder

# Variants per notice: the original plus augmented copies. The last is held out for calibration.
_NUM_VARIANTS = 5
_WORD_DROPOUT_ONE_IN = 12
_CONTEXT_SIZE = 100
_L1_PENALTY = 2e-4
_TEMPERATURES = (0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_SHIFTS = (-1.0, -0.5, 0.0, 0.5, 1.0)


def train_license_model(
    docs: DataFrame, max_background_docs: int = 2000
) -> LicenseModel:
    """Train a classifier on the notices in ``license_templates``, with corpus text as negatives.

    Takes one paragraph from each of at most ``max_background_docs`` documents, sampled by hash.
    """
    spark = docs.sparkSession
    templates = _build_template_ngrams(spark)
    notices = literal_dataframe(
        spark, iter_labelled_paragraphs(), "class string, text string"
    ).select(
        "class",
        monotonically_increasing_id().alias("number"),
        flatten(tokenize_paragraphs("text")).alias("words"),
    )
    is_holdout = col("variant") == _NUM_VARIANTS - 1
    with scoped_scratch_folder(spark):
        background = materialize_to_parquet(
            _sample_background(docs, max_background_docs, templates)
        )
        examples = materialize_to_parquet(
            _build_examples(notices, background).coalesce(1)
        )
        model = LicenseModel(
            *_fit(examples.filter(~is_holdout), _build_vocabulary(notices)), templates
        )
        return _calibrate(model, examples.filter(is_holdout))


def _build_template_ngrams(spark: SparkSession) -> dict[str, list[list[str]]]:
    texts = [
        (label, text)
        for label, family in FAMILIES.items()
        for text in family.names + family.clauses
    ]
    texts_df = literal_dataframe(spark, texts, "class string, text string")
    templates = defaultdict(list)
    for label, ngrams in texts_df.select(
        "class", extract_ngrams(tokenize_paragraphs("text")[0])
    ).collect():
        templates[label].append(ngrams)
    return dict(templates)


def _build_vocabulary(notices: DataFrame) -> list[str]:
    """Build the n-gram vocabulary, excluding placeholder names so that ``unknown`` generalises."""
    ngrams_df = notices.filter(col("class") != UNKNOWN).select(
        explode(extract_ngrams(col("words")))
    )
    unique_ngrams = {ngram for (ngram,) in ngrams_df.collect()}
    return sorted(
        ngram for ngram in unique_ngrams if not FILLER_WORDS.issuperset(ngram.split())
    )


def _sample_background(
    docs: DataFrame, max_docs: int, templates: dict[str, list[list[str]]]
) -> DataFrame:
    """Sample corpus paragraphs that neither mention a licence nor match a template."""
    paragraphs = col("paragraphs")
    text_hash = col("draw")
    all_templates = nested_literal(
        [t for group in templates.values() for t in group], "array<array<string>>"
    )
    has_template = exists(
        all_templates, lambda ngrams: size(array_except(ngrams, "grams")) == 0
    )
    return (
        hash_sample(docs.select("doc_id", "text"), ["doc_id", "text"], max_docs)
        .select(
            xxhash64("text").alias("draw"),
            tokenize_paragraphs("text").alias("paragraphs"),
        )
        .select(
            text_hash,
            paragraphs[pmod(text_hash, size(paragraphs)).cast("int")].alias("words"),
        )
        # Use explode so that Spark does not re-evaluate the tokenisation inside the filter.
        .select(text_hash, explode(array("words")).alias("words"))
        .withColumn("grams", explode(array(extract_ngrams(col("words")))))
        .filter(
            ~has_template & ~exists("words", lambda word: word.startswith("licens"))
        )
        .select(text_hash, "grams")
    )


def _build_examples(notices: DataFrame, background: DataFrame) -> DataFrame:
    """Build examples (``label``, ``variant``, ``grams``) from notices and background text.

    Notices are augmented with word dropout and background context. Each variant also yields a hard
    negative that keeps about half of the notice's unigrams and none of its bigrams.
    """
    variant = col("variant")
    seed = xxhash64("number", variant)

    def drop_words(one_in: int) -> Column:
        return F.filter("words", lambda _, i: pmod(xxhash64(seed, i), one_in) > 0)

    def build_example(class_name: Column, ngrams: Column) -> Column:
        with_context = array_union(ngrams, coalesce("around", array()))
        return struct(class_name.alias("class"), variant, with_context.alias("grams"))

    contexts = background.groupBy(pmod("draw", _CONTEXT_SIZE).alias("place")).agg(
        min_by("grams", "draw").alias("around")
    )
    noisy_words = when(variant > 0, drop_words(_WORD_DROPOUT_ONE_IN)).otherwise(
        col("words")
    )
    notice = build_example(col("class"), extract_ngrams(col("damaged")))
    augmented = (
        notices.withColumn("variant", explode(lit(list(range(_NUM_VARIANTS)))))
        .withColumn("damaged", noisy_words)
        .withColumn("place", when(variant > 1, pmod(seed, _CONTEXT_SIZE)))
        .join(broadcast(contexts), "place", "left")
        .select(inline(array(notice, build_example(lit(NO_LICENSE), drop_words(2)))))
    )
    negatives = background.select(lit(NO_LICENSE), pmod("draw", _NUM_VARIANTS), "grams")
    label = array_position(lit(list(CLASSES)), col("class")).cast("int") - 1
    return augmented.union(negatives).select(label.alias("label"), variant, "grams")


def _fit(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[dict[str, list[float]], list[float]]:
    """Fit a logistic regression and return its non-zero n-gram weight vectors and intercepts."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=_L1_PENALTY,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    )
    model = estimator.fit(vectorizer.transform(examples))
    ngram_coefs = zip(
        vocabulary, model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    weights = {ngram: coefs for ngram, coefs in ngram_coefs if any(coefs)}
    return weights, model.interceptVector.toArray().tolist()


def _calibrate(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    """Grid-search and apply the temperature and ``unknown`` bias that minimise holdout log loss."""
    unknown_idx = CLASSES.index(UNKNOWN)
    grid = nested_literal(
        list(product(_TEMPERATURES, _UNKNOWN_SHIFTS)), "array<array<double>>"
    )
    trial = col("trial")
    adjusted_logits = transform(
        "logits", lambda z, i: z / trial[0] + trial[1] * (i == unknown_idx).cast("int")
    )
    loss = log_sum_exp(col("adjusted")) - col("adjusted")[col("label")]
    losses = (
        holdout.select("label", model.logits(col("grams")).alias("logits"))
        .withColumn("trial", explode(grid))
        .withColumn("adjusted", adjusted_logits)
        .groupBy(trial)
        .agg(avg(loss).alias("loss"))
    )
    temperature, shift = min(
        losses.collect(), key=lambda row: (row.loss, row.trial)
    ).trial
    intercepts = [z / temperature for z in model.intercepts]
    intercepts[unknown_idx] += shift
    weights = {
        ngram: [z / temperature for z in coefs]
        for ngram, coefs in model.weights.items()
    }
    return replace(model, weights=weights, intercepts=intercepts)
