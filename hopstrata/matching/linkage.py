"""Unsupervised probabilistic record linkage between external rows and the directory.

Implements the Fellegi-Sunter model, fitted by expectation-maximisation. Each (row, listing) pair
has a comparison pattern of two bit masks: the fields populated on both sides, and the subset of
those fields that agree.

Pairs are never materialized, and none are excluded by blocking. Instead, listings are grouped and
counted by every subset of the fields. Looking up a row gives the number of listings that agree on
at least those fields, and inclusion-exclusion converts these into the exact count of each pattern
across all pairs. The same lookups are reused to find each row's best match.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    getbit,
    lit,
    transform,
    when,
    xxhash64,
)

from hopstrata.functions.geo import grid_index
from hopstrata.functions.text import match_key, phone_key
from hopstrata.operators.counts import count_by, sum_counts
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import COORDINATES, top_row_per_group, with_position
from hopstrata.session import create_local_dataframe
from hopstrata.storage.workspace import checkpoint

FIELDS = ("name", "address", "phone", "position")
SOURCE_FIELDS = ("name", "address_1", "phone", *COORDINATES)

# Positions agree if they fall in the same grid cell, about 30 metres across.
POSITION_CELLS_PER_DEGREE = 4096

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_ROW_KEYS = ["file_id", "row_no"]

# Comparison pattern: bit masks of the compared fields and the agreeing fields.
type Pattern = tuple[int, int]


@dataclass(frozen=True)
class LinkageModel:
    """The match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    agree_if_match: np.ndarray
    agree_by_chance: np.ndarray

    @property
    def agreement_weights(self) -> np.ndarray:
        return np.log2(self.agree_if_match / self.agree_by_chance)

    @property
    def disagreement_weights(self) -> np.ndarray:
        return np.log2((1 - self.agree_if_match) / (1 - self.agree_by_chance))

    def weigh(self, compared: np.ndarray, agreeing: np.ndarray) -> np.ndarray:
        """Return the match weight, in bits, of each pattern given as a row of 0/1 indicators."""
        return (
            agreeing @ self.agreement_weights
            + (compared - agreeing) @ self.disagreement_weights
        )

    @property
    def odds_against(self) -> float:
        """The prior odds against a match."""
        return (1 - self.match_share) / self.match_share


def _unpack_masks(masks: np.ndarray) -> np.ndarray:
    return (masks[:, None] >> np.arange(len(FIELDS))) & 1


def fit_model(
    pattern_counts: Mapping[Pattern, int], expected_matches: float
) -> LinkageModel:
    """Fit the model by EM to the pair counts per comparison pattern (at most 81 patterns)."""
    masks = np.array(list(pattern_counts), dtype=int).reshape(-1, 2)
    compared = _unpack_masks(masks[:, 0])
    agreeing = _unpack_masks(masks[:, 1])
    counts = np.array(list(pattern_counts.values()), dtype=float)

    def smoothed_rate(
        successes: np.ndarray | float, trials: np.ndarray | float
    ) -> np.ndarray | float:
        """Apply additive smoothing to avoid rates of 0 or 1, which would give infinite weights."""
        return (successes + 0.5) / (trials + 1)

    model = LinkageModel(
        smoothed_rate(min(expected_matches, counts.sum() / 2), counts.sum()),
        np.full(len(FIELDS), 0.9),
        np.minimum(smoothed_rate(counts @ agreeing, counts @ compared), 0.5),
    )
    previous_posterior = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        posterior = 1 / (1 + model.odds_against * 2 ** -model.weigh(compared, agreeing))
        matches = counts * posterior
        non_matches = counts * (1 - posterior)
        u_probs = smoothed_rate(non_matches @ agreeing, non_matches @ compared)
        # Enforce m >= u: if agreement lowered the weight, the best lookup could be a partial one.
        m_probs = np.maximum(
            smoothed_rate(matches @ agreeing, matches @ compared), u_probs
        )
        model = LinkageModel(
            smoothed_rate(matches.sum(), counts.sum()), m_probs, u_probs
        )
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
        previous_posterior = posterior
    return model


class Linkage:
    """Links CSV rows to directory listings using a model fitted on both datasets."""

    def __init__(self, rows: DataFrame, listings: DataFrame):
        self._rows = checkpoint(
            _with_match_keys(rows).select(*_ROW_KEYS, "name", "keys", "filled")
        )
        self._listings = checkpoint(
            _with_match_keys(listings).select("id", "keys", "filled")
        )
        index = (
            _explode_field_subsets(self._listings)
            .groupBy("agreeing", "values", col("filled").alias("listing_filled"))
            .agg(count("*").alias("n"), F.min("id").alias("id"))
        )
        compared = col("filled").bitwiseAND(col("listing_filled")).alias("compared")
        lookups = salted_join(
            _explode_field_subsets(self._rows.drop("name")),
            index,
            ["agreeing", "values"],
        )
        self._lookups = checkpoint(
            lookups.select(*_ROW_KEYS, compared, "agreeing", "n", "id")
        )

        row_mask_counts = _count_by_mask(self._rows)
        listing_mask_counts = _count_by_mask(self._listings)
        self.pairs = self._count_pairs(row_mask_counts, listing_mask_counts)
        self.model = fit_model(
            self.pairs, expected_matches=sum(row_mask_counts.values()) / 2
        )

    def _count_pairs(
        self, row_mask_counts: Mapping[int, int], listing_mask_counts: Mapping[int, int]
    ) -> dict[Pattern, int]:
        """Return the exact number of (row, listing) pairs for each comparison pattern."""
        totals = sum_counts(self._lookups, ["compared", "agreeing"]).collect()
        pattern_counts = Counter(
            {(compared, agreeing): n for compared, agreeing, n in totals}
        )
        for row_mask, row_count in row_mask_counts.items():
            for listing_mask, listing_count in listing_mask_counts.items():
                pattern_counts[row_mask & listing_mask, 0] += row_count * listing_count
        # Inclusion-exclusion, per field: convert "agrees on at least" counts to "agrees on exactly".
        for bit in (1 << i for i in range(len(FIELDS))):
            for compared, agreeing in list(pattern_counts):
                if agreeing & bit:
                    pattern_counts[compared, agreeing ^ bit] -= pattern_counts[
                        compared, agreeing
                    ]
        return {pattern: n for pattern, n in sorted(pattern_counts.items()) if n}

    def field_weights(self) -> DataFrame:
        """Return each field's fitted agreement probabilities and match weights (in bits)."""
        model = self.model
        columns = {
            "agree_if_match": model.agree_if_match,
            "agree_by_chance": model.agree_by_chance,
            "agreement_weight": model.agreement_weights,
            "disagreement_weight": model.disagreement_weights,
        }
        schema = ", ".join(["field string", *(f"{name} double" for name in columns)])
        rows = zip(FIELDS, *columns.values(), strict=True)
        return create_local_dataframe(self._rows.sparkSession, rows, schema)

    def best_matches(self) -> DataFrame:
        """Return each row's best-matching listing, taking the smallest id among tied ``candidates``.

        Rows that agree with no listing on any field get a null ``matched_id`` and probability 0.
        """
        compared, agreeing = np.divmod(np.arange(4 ** len(FIELDS)), 2 ** len(FIELDS))
        pattern_weights = lit(
            self.model.weigh(_unpack_masks(compared), _unpack_masks(agreeing))
        )
        weight = get(
            pattern_weights, col("compared") * 2 ** len(FIELDS) + col("agreeing")
        )
        top_matches = (
            self._lookups.groupBy(*_ROW_KEYS, weight.alias("weight"), "agreeing")
            .agg(F.min("id").alias("id"), F.sum("n").alias("n"))
            .transform(top_row_per_group, _ROW_KEYS, ["weight", "agreeing"])
        )
        odds_against = float(self.model.odds_against) * F.pow(2.0, -col("weight"))
        probability = coalesce(1 / (1 + odds_against), lit(0.0))
        agreeing_fields = F.filter(
            lit(list(FIELDS)), lambda _, i: getbit("agreeing", i) == 1
        )
        return self._rows.join(top_matches, _ROW_KEYS, "left").select(
            *_ROW_KEYS,
            "name",
            col("id").alias("matched_id"),
            coalesce("n", lit(0)).alias("candidates"),
            agreeing_fields.alias("agreeing_fields"),
            col("weight").alias("match_weight"),
            probability.alias("match_probability"),
            (probability >= 0.5).alias("is_match"),
        )


def _with_match_keys(rows: DataFrame) -> DataFrame:
    """Add ``keys`` (a hash per normalized field) and ``filled`` (a bit mask of non-null keys)."""
    cell_x, cell_y = (
        grid_index(col(axis), POSITION_CELLS_PER_DEGREE) for axis in COORDINATES
    )
    normalized_values = array(
        match_key(col("name")),
        match_key(col("address_1")),
        phone_key(col("phone")),
        concat(cell_x.cast("string"), lit(" "), cell_y.cast("string")),
    )
    keys = transform(
        normalized_values, lambda value: when(value.isNotNull(), xxhash64(value))
    )
    non_null_mask = sum(
        col("keys")[i].isNotNull().cast("int") * 2**i for i in range(len(FIELDS))
    )
    return (
        with_position(rows).withColumn("keys", keys).withColumn("filled", non_null_mask)
    )


def _explode_field_subsets(rows: DataFrame) -> DataFrame:
    """Emit a row per non-empty subset (``agreeing``) of populated fields, with its values hashed."""
    subset_mask = col("agreeing")
    subset_keys = (
        when(getbit(subset_mask, lit(i)) == 1, col("keys")[i])
        for i in range(len(FIELDS))
    )
    return (
        rows.withColumn("agreeing", explode(lit(list(range(1, 2 ** len(FIELDS))))))
        .filter(subset_mask.bitwiseAND(col("filled")) == subset_mask)
        .withColumn("values", xxhash64(*subset_keys))
        .drop("keys")
    )


def _count_by_mask(rows: DataFrame) -> dict[int, int]:
    """Count rows by their bit mask of populated fields (at most 16 distinct masks)."""
    return dict(count_by(rows, ["filled"]).collect())
