"""Null-safe equi-joins, including a salted join for skewed keys."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hopstrata.operators.partitioning import find_hot_keys, key_hash


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_aliases), conditions, how).drop(
        *right_key_aliases.values()
    )


def filter_to_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose keys occur in ``batch``.

    Spark can broadcast a small batch for this semi join, but not as the left side of an outer or
    anti join. Filtering the table first avoids shuffling all of it for every batch.
    """
    return join_on(table, batch.select(*keys).distinct(), keys, "left_semi")


def find_new_rows(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in ``table``. Reads ``batch`` twice."""
    return join_on(
        batch, filter_to_batch_keys(table.select(*keys), batch, keys), keys, "left_anti"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti ``join_on``, salting the hot keys of ``df``.

    Each hot key is split across as many tasks as it needs, and only that key's ``lookup`` rows
    are replicated to each. The salt is a hash of the whole row, so it is deterministic across
    task retries. Deduplicate identical rows first, as they get the same salt.
    """
    hot_keys = find_hot_keys(df, keys, rows_per_task)
    if not hot_keys:
        return join_on(df, lookup, keys, how)
    # The size of this literal is bounded by the capacity of the hot-key sketch.
    salt_counts_json = json.dumps(
        [{"_hash": key, "_salts": num_tasks} for key, num_tasks in hot_keys.items()]
    )
    salt_counts_array = from_json(
        lit(salt_counts_json), "array<struct<_hash: long, _salts: long>>"
    )
    salt_counts = broadcast(
        df.sparkSession.range(0, 1, numPartitions=1).select(inline(salt_counts_array))
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(salt_counts, key_hash(keys) == col("_hash"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    salted = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_on(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")
