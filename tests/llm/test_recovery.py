"""Test that the pipeline recovers from Python worker crashes."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext

import corpus_pipeline
from debtlens.session import build_session
from tests.builders import sorted_tuples


def run_with_crashes(folder: str, shared: Path) -> list[tuple]:
    """Run the pipeline, crashing each mapInArrow task's first attempt after it yields its output."""
    spark = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(shared),
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def crashing_map_in_arrow(df, func, schema):
        def run_then_crash(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        return map_in_arrow(df, run_then_crash, schema)

    dataframe_cls.mapInArrow = crashing_map_in_arrow
    with spark:
        return sorted_tuples(corpus_pipeline.run(spark, folder))


def test_task_retries_do_not_lose_or_duplicate_rows(spark, small_folder, tmp_path):
    # The retry limit is fixed at session startup, and a process can have only one session.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        crash_run_future = pool.submit(run_with_crashes, small_folder, tmp_path)
        expected = sorted_tuples(corpus_pipeline.run(spark, small_folder))
    assert expected and crash_run_future.result() == expected

    (store_dir,) = tmp_path.glob("token-store-*")
    manifest_count = spark.read.parquet(f"{store_dir}/manifest").count()
    assert len(list(store_dir.glob("*.ids"))) == 2 * manifest_count
