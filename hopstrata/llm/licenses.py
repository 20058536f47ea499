"""Detect licence notices with a paragraph classifier, using only built-in DataFrame functions.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as a licence
family, ``unknown`` for other licences, or no licence. A predicted family is accepted only if its
calibrated probability meets the threshold and the paragraph matches one of its templates; otherwise
it falls back to ``unknown``. The model is embedded in the query plan, so scoring needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    concat_ws,
    element_at,
    exists,
    exp,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hopstrata.llm.license_templates import FAMILIES, NO_LICENSE, UNKNOWN
from hopstrata.llm.rows import nested_literal, text_or_empty
from hopstrata.operators.partitioning import repartition_for_parallelism

CLASSES = (*FAMILIES, UNKNOWN, NO_LICENSE)

# Stop words. N-grams made up entirely of these carry no signal and are not used as features.
FILLER_WORDS = frozenset(
    "0 2 3 4 a an and are as at be by for from if in is it "
    "of on or that the this to was with".split()
)

# Split only on blank lines or newlines that follow the end of a sentence, so that line-wrapped
# notices stay in one paragraph.
_PARAGRAPH_END = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


def tokenize_paragraphs(text: Column | str) -> Column:
    """Split text into paragraphs, each an array of lowercase words."""
    normalized = replace(lower(text_or_empty(text)), lit("licenc"), lit("licens"))
    pattern = lit(r"[\p{L}\p{N}]+")
    return transform(
        split(normalized, _PARAGRAPH_END), lambda p: regexp_extract_all(p, pattern, 0)
    )


def extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return array_union(words, bigrams)


def log_sum_exp(logits: Column) -> Column:
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda acc, z: acc + exp(z - max_logit))
    )


@dataclass(frozen=True)
class LicenseModel:
    """Linear classifier whose ``weights`` map each selected n-gram to coefficients for ``CLASSES``.

    ``templates`` maps each class to the n-grams of each of its names and clauses. A prediction is
    confirmed only if the paragraph contains at least a ``min_overlap`` fraction of one template.
    """

    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    templates: Mapping[str, Sequence[Sequence[str]]]
    min_probability: float = 0.5
    min_overlap: float = 0.8

    def logits(self, ngrams: Column) -> Column:
        weights = nested_literal(self.weights, "map<string,array<double>>")
        return aggregate(
            F.filter(ngrams, lambda ngram: ngram.isin(*self.weights)),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(
                acc, weights[ngram], lambda z, weight: z + weight
            ),
        )

    def findings(self, text: Column | str) -> Column:
        """Return an array with one finding for each paragraph classified as a licence notice.

        Each finding has the zero-based ``paragraph`` index, its ``license``, the ``predicted``
        class and its ``probability``, and the ``overlap`` with that class's best-matching template.
        """
        paragraphs = transform(
            tokenize_paragraphs(text),
            lambda words, i: struct(i.alias("at"), words.alias("words")),
        )
        # Skip paragraphs without any of these keywords: they have no features, hence no licence.
        keywords = sorted(
            {word for ngram in self.weights for word in ngram.split()} - FILLER_WORDS
        )
        candidates = F.filter(
            paragraphs, lambda p: exists(p.words, lambda w: w.isin(keywords))
        )
        scored = transform(
            candidates,
            lambda p: p.withField("logits", self.logits(extract_ngrams(p.words))),
        )
        notices = F.filter(
            scored, lambda p: p.logits[len(CLASSES) - 1] < array_max(p.logits)
        )
        return transform(transform(notices, self._predict), self._confirm)

    def _predict(self, paragraph: Column) -> Column:
        logits = paragraph.logits
        ngrams = extract_ngrams(paragraph.words)
        max_logit = array_max(logits)
        predicted = element_at(
            lit(list(CLASSES)), array_position(logits, max_logit).cast("int")
        )
        templates = nested_literal(self.templates, "map<string,array<array<string>>>")[
            predicted
        ]
        overlaps = transform(
            templates, lambda t: size(array_intersect(ngrams, t)) / size(t)
        )
        return struct(
            paragraph.at.alias("paragraph"),
            predicted.alias("predicted"),
            exp(max_logit - log_sum_exp(logits)).alias("probability"),
            coalesce(array_max(overlaps), lit(0.0)).alias("overlap"),
        )

    def _confirm(self, finding: Column) -> Column:
        is_confident = finding.probability >= self.min_probability
        is_confirmed = is_confident & (finding.overlap >= self.min_overlap)
        return finding.withField(
            "license", when(is_confirmed, finding.predicted).otherwise(UNKNOWN)
        )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the ``doc_id``, most restrictive ``license`` and all ``findings`` for each row.

    Known families take precedence over ``unknown``. Text with no findings, including null or empty
    text, is labelled ``none``. Duplicate rows are preserved. Only ``doc_id`` and ``text`` are read.
    """
    classes = lit(list(CLASSES))
    ranks = transform(
        "findings", lambda finding: array_position(classes, finding.license)
    )
    most_restrictive = element_at(classes, array_min(ranks).cast("int"))
    doc_license = coalesce(most_restrictive, lit(NO_LICENSE))
    scanned = repartition_for_parallelism(docs.select("doc_id", "text")).withColumn(
        "findings", model.findings("text")
    )
    return scanned.select("doc_id", doc_license.alias("license"), "findings")
