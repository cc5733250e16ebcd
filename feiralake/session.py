"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feiralake.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so byte size understates partition skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streaming state grows with the data, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

STARTUP_SETTINGS = {
    OVERWRITE_MODE: "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session. Set master, memory and shuffle partitions via spark-submit or `settings`."""
    builder = SparkSession.builder.appName("feiralake")
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: dict[str, str] = SQL_DEFAULTS
) -> None:
    """Apply the SQL defaults that the jobs rely on, without overriding existing settings."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="feiralake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = Folder(spark, checkpoint_root(spark)) / f"feiralake-{uuid.uuid4().hex}"
    folder.create_until_exit()
    return folder.path


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder in shared storage and delete it when the context exits."""
    folder = Folder(spark, create_scratch_folder(spark))
    try:
        yield folder.path
    finally:
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def compression(spark: SparkSession, table_format: str = "parquet") -> dict[str, str]:
    """Return Parquet writer options for Zstandard, which unlike Snappy compresses ids and hashes.

    A codec configured on the session takes precedence.
    """
    session_codec = spark.conf.get("spark.sql.parquet.compression.codec", None)
    return (
        {"compression": "zstd"}
        if table_format == "parquet" and session_codec is None
        else {}
    )


def scratch_table(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like `materialize`, but use Parquet to enable column pruning and planner size estimates."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    df.write.options(**compression(spark)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs use cores that large ones leave idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
