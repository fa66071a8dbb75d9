"""SparkSession setup and execution helpers shared across jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gloomcast
from gloomcast.sources.paths import OwnedPath, StorePath

# Pickle executor-side functions by value so that executors need only NumPy, pandas and Arrow,
# and do not need this package installed.
cloudpickle.register_pickle_by_value(gloomcast)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; jobs do not require them."""
    builder = SparkSession.builder.appName("gloomcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> StorePath:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gloomcast-")
        OwnedPath(spark, checkpoint_dir).remove_on_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return StorePath(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, label: str) -> StorePath:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = get_shared_folder(spark).new_folder(f"gloomcast-{label}")
    scratch_dir.remove_on_exit()
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, limit: int = 500_000, weight: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to an already materialized ``df`` if it has at most ``limit`` rows.

    For rows containing arrays, pass ``weight`` to use its sum instead of the row count. Adaptive
    query execution (AQE) would also broadcast, but only after shuffling the join's large side.
    """
    size = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return broadcast(df) if size <= limit else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within a ``with`` block; lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left in progress.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_for_fanout(df: DataFrame, *range_columns: str) -> DataFrame:
    """Repartition a small DataFrame before an operation that greatly increases its row count.

    AQE sizes partitions by input size and would coalesce the rows into too few tasks. Uses range
    partitioning if ``range_columns`` are given.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return (
        df.repartitionByRange(num_partitions, *range_columns)
        if range_columns
        else df.repartition(num_partitions)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
