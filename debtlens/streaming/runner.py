"""Shared streaming infrastructure: file source, checkpointing and exactly-once micro-batches."""

import math
import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from debtlens.session import (
    SCAN_DEFAULTS,
    session_settings,
    compute_task_count,
    new_work_folder,
)
from debtlens.sources import files
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import SCHEMAS, Inputs

MAX_BATCH_BYTES = 64 * 2**30
# A single task sorts or hashes all rows of a micro-batch in its state partition.
ROWS_PER_STATE_PARTITION = 2_500_000

# Arbitrarily late rows are accepted, so no watermark evicts state. Store it on disk in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each executor holds off-heap write buffers for all of its state partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session's settings when it starts, so jobs start one at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Reads the table `source` as a stream of Parquet files and maintains `<output>/results`.

    All other tables come from `inputs` and are static. Checkpoints go to `<output>/progress`,
    so a job restarted with the same output resumes where the previous run stopped.
    """

    source: str
    key: tuple[str, ...]

    def __init__(self, inputs: Inputs, output: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.output = output
        self.results = ResultTable(self.spark, f"{output}/results", self.key)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process a micro-batch of `changes`. The last write must go to `results` with `label`."""

    def start(
        self,
        folder: str,
        every: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query on `folder` with trigger interval `every`, such as '5 minutes'.

        Without `every`, the query processes all available files and stops.
        A micro-batch contains whole files up to `batch_bytes`, but always at least one file.
        `state_partitions` is fixed on the first run and defaults to the shuffle partition count.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        writer = (
            self.changes(reader.parquet(folder))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._apply_once)
        )
        defaults = STATE_DEFAULTS | SCAN_DEFAULTS
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _QUERY_START_LOCK, session_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, folder: str, **options) -> DataFrame:
        """Process all new files in `folder` and return the results. Passes `options` to `start`."""
        self.start(folder, **options).awaitTermination()
        return self.results.read()

    def backfill(
        self, path: str, min_batches: int = 3, batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Replay a stored table through the stream and return the results.

        Each micro-batch holds about 1/`min_batches` of the table, capped at `batch_bytes`.
        Batches consist of whole files, so larger files are first split into a staging directory.
        """
        reader = self.spark.read.schema(SCHEMAS[self.source])
        source_df = reader.parquet(path)
        cores = self.spark.sparkContext.defaultParallelism
        row_count = source_df.count()
        total_bytes = files.size(self.spark, path)
        batch_count = max(min_batches, math.ceil(total_bytes / batch_bytes))
        if len(source_df.inputFiles()) < batch_count:
            path = new_work_folder(self.spark, "backfill")
            source_df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / batch_count / cores)
            ).parquet(path)
            source_df = reader.parquet(path)
            total_bytes = files.size(self.spark, path)
        # Add one file of headroom, or rounding down to whole files would leave a small extra batch.
        target_bytes = total_bytes // batch_count + total_bytes // max(
            len(source_df.inputFiles()), 1
        )
        return self.catch_up(
            path,
            batch_bytes=max(min(target_bytes, batch_bytes), 1),
            state_partitions=compute_task_count(
                self.spark, row_count, ROWS_PER_STATE_PARTITION
            ),
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if self.results.is_at(label):
            # The batch was committed but not checkpointed, so only the state store needs updating.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, label)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within and across micro-batches.

    Uses an aggregation instead of `dropDuplicates` to combine duplicates before the shuffle. In a
    streaming query, `current_timestamp` is the batch timestamp and is stable across retries.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
