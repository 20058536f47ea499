"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hopstrata.storage.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    If the setting is missing, a local session uses a temporary folder that is removed on exit.
    On a cluster the setting is required, because executors could not access that folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_local_temp_folder(spark)
        )
    return sc.getCheckpointDir()


def _get_local_temp_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="hopstrata-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that a plan can reuse it without recomputation."""
    if _scoped_scratch_folder.get():
        return materialize_to_parquet(df)
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Iterative jobs use this instead of ``checkpoint``, which retains the optimizer's size estimate.
    Every join multiplies that estimate, until arithmetic on the huge number stalls query planning.
    """
    spark = df.sparkSession
    folder = f"{_scoped_scratch_folder.get() or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(folder, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scoped_scratch_folder(spark: SparkSession) -> Iterator[None]:
    """Use a temporary folder for the block's checkpoints and scratch tables, removing it on exit.

    DataFrames derived from them must not be used after the block exits.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.staging() as staging_dir:
        token = _scoped_scratch_folder.set(shared_folder / staging_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
