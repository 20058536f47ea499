"""Keyed tables with one row per key and support for upserts and deletes."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from hopstrata.operators.joins import join_on, filter_to_batch_keys
from hopstrata.operators.listings import top_row_per_group
from hopstrata.operators.partitioning import cluster_by, get_shuffle_partitions
from hopstrata.storage.layout import TableLayout
from hopstrata.storage.versions import VERSION, VersionedTable

DELETED = "_deleted"
BUCKET = "bucket"
MIN_BUCKETS = 32
MAX_CHANGE_FOLDERS = 8


class KeyedTable(VersionedTable):
    """A hash-bucketed, merge-on-read table with a base folder and change folders per bucket.

    A merge writes only the changed rows, and a lookup scans only the matching buckets. A bucket
    with more than ``MAX_CHANGE_FOLDERS`` change folders is compacted into a new base without
    rewriting the other buckets. Key comparisons are null-safe.

    Rows are bucketed by a hash of ``bucket_by``, which is the key or a subset of its columns. The
    first write fixes the number of ``buckets``, which defaults to the shuffle partition count or
    ``MIN_BUCKETS``, whichever is larger.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        storage_schema = StructType.fromDDL(
            f"{schema}, {DELETED} boolean, {VERSION} int, {BUCKET} int"
        )
        super().__init__(spark, root, TableLayout(storage_schema, (BUCKET,)))
        self.key = tuple(key)
        self.bucket_by = tuple(bucket_by or key)
        self.columns = storage_schema.names[:-3]
        self.buckets = (
            self._current().buckets
            or buckets
            or max(MIN_BUCKETS, get_shuffle_partitions(spark))
        )

    def read(self) -> DataFrame:
        return self._resolve(self._folders().values())

    def lookup(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose ``bucket_by`` values occur in ``batch_df``, which is read twice."""
        folders_by_bucket = self._folders()
        batch_buckets = (
            batch_df.select(self._bucket()).distinct().collect()
            if folders_by_bucket
            else []
        )
        buckets = [folders_by_bucket.get(bucket, []) for (bucket,) in batch_buckets]
        df = filter_to_batch_keys(
            self._scan(list(chain(*buckets))), batch_df, self.bucket_by
        )
        if any(len(folders) > 1 for folders in buckets):
            df = top_row_per_group(df, self.key, [VERSION])
        return self._live(df)

    def replace(self, df: DataFrame, applied_inputs: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df`` and record ``applied_inputs`` in the same commit."""
        self._add(df.select(*self.columns), (), applied_inputs)

    def merge(self, changes_df: DataFrame, applied_inputs: Sequence[str] = ()) -> None:
        """Upsert ``changes_df`` (one row per key), deleting keys whose ``DELETED`` flag is true."""
        self._add(changes_df, self._current().folders, applied_inputs)
        buckets = self._folders().values()
        if to_compact := [
            folders for folders in buckets if len(folders) > MAX_CHANGE_FOLDERS + 1
        ]:
            self._add(
                self._resolve(to_compact), set(chain(*buckets)).difference(*to_compact)
            )

    def winners(
        self,
        candidates_df: DataFrame,
        order_by: Sequence[str],
        lowest: bool = False,
        carry: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Return the top candidate per key if the key is new or it outranks the stored row.

        The highest ``order_by`` value ranks first, or the lowest if ``lowest`` is set. The result
        includes the stored row's ``carry`` columns, which are null for new keys.
        ``candidates_df`` is read several times.
        """
        rank = struct(*order_by)
        stored_rank = col("_stored_rank")
        stored_df = self.lookup(candidates_df).select(
            *self.key, *carry, rank.alias("_stored_rank")
        )
        top_df = join_on(
            top_row_per_group(candidates_df, self.key, order_by, lowest),
            stored_df,
            self.key,
            "left",
        )
        outranks_stored = rank < stored_rank if lowest else rank > stored_rank
        return top_df.filter(stored_rank.isNull() | outranks_stored).drop(
            "_stored_rank"
        )

    def _bucket(self) -> Column:
        schema = self.layout.schema
        typed_keys = (col(name).cast(schema[name].dataType) for name in self.bucket_by)
        return pmod(xxhash64(*typed_keys), lit(self.buckets)).cast("int").alias(BUCKET)

    def _folders(self) -> dict[int, list[str]]:
        """Group the committed folders by bucket, ordered from the base to the latest changes."""
        folders_by_bucket = defaultdict(list)
        for name in sorted(self._current().folders):
            folders_by_bucket[int(name.partition(f"{BUCKET}=")[2])].append(name)
        return folders_by_bucket

    def _add(
        self,
        df: DataFrame,
        retained_folders: Iterable[str],
        applied_inputs: Sequence[str] = (),
    ) -> None:
        is_deleted = (
            col(DELETED) if DELETED in df.columns else lit(False).alias(DELETED)
        )
        bucketed_df = df.select(*self.columns, is_deleted, self._bucket())
        version = self._write_version(
            cluster_by(bucketed_df, [BUCKET]) if self.buckets > 1 else bucketed_df
        )
        self._commit(
            version,
            [*sorted(retained_folders), *self.folder.glob(f"{version}/{BUCKET}=*")],
            applied_inputs,
        )

    def _resolve(self, buckets: Collection[list[str]]) -> DataFrame:
        base_df = self._live(self._scan([folders[0] for folders in buckets]))
        if not (
            change_folders := [name for folders in buckets for name in folders[1:]]
        ):
            return base_df
        changes_df = self._scan(change_folders)
        if any(len(folders) > 2 for folders in buckets):
            changes_df = top_row_per_group(changes_df, self.key, [VERSION])
        unchanged_df = join_on(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(self._live(changes_df))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(DELETED)).select(*self.columns)
