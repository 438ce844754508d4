"""Spark session configuration and the shared staging directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These take effect only at session startup. The model's last stage generates more classes than the
# default codegen cache size of 100, which would force every task to recompile them.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# These apply unless overridden by the cluster or the caller.
SESSION_DEFAULTS = {
    # Loans and packed series are small when shuffled but then expand to decades of values, so use
    # smaller partitions than the AQE defaults.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
}

# A log table partition of this size holds millions of rows, and the scan task also sorts them.
SCAN_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "16m"}
# Aggregating shuffled log rows takes about ten times their compressed size in memory.
REDUCE_DEFAULTS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster sizing are left to `spark-submit`."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("debtlens").config(map=options).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_scan_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply any `SCAN_DEFAULTS` that are not already set."""
    settings = {key: spark.conf.get(key, value) for key, value in SCAN_DEFAULTS.items()}
    return session_settings(spark, settings)


def apply_task_size_defaults(spark: SparkSession) -> None:
    """Use small partitions for log table scans and aggregations, unless sizes are already set.

    The settings are not restored, because Spark reads them only when an action runs.
    """
    for key, value in (SCAN_DEFAULTS | REDUCE_DEFAULTS).items():
        spark.conf.set(key, spark.conf.get(key, value))


def compute_task_count(spark: SparkSession, item_count: int, max_per_task: int) -> int:
    """Return enough tasks for at most `max_per_task` items each, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(item_count / (max_per_task * cores)), 1)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="debtlens-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to the staging directory and read it back, using `spark` or its own session.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    the actual data size instead of an estimate.
    """
    spark = spark or df.sparkSession
    path = new_work_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    A failure is raised only after all steps finish, so work completed by the others is preserved.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
