"""Queries that backfill the streaming jobs from stored history and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.session import new_work_folder
from debtlens.sources.tables import Inputs, table_path
from debtlens.streaming.borrowing import ForeignCurrencyService
from debtlens.streaming.revisions import CurrentCells, InputReadiness, RevisionActivity
from debtlens.streaming.runner import StreamJob
from debtlens.streaming.submissions import SheetAnalysis


def stream_current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current value of each cell, maintained from the revision stream."""
    return _backfill(CurrentCells, spark, folder)


def stream_revision_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of revisions and withdrawals by topic."""
    return _backfill(RevisionActivity, spark, folder)


def stream_input_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's count of submitted required series and when it became ready for analysis."""
    return _backfill(InputReadiness, spark, folder).drop("first_seen")


def stream_fc_service(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's foreign currency schedule, maintained from the tranche stream."""
    return _backfill(ForeignCurrencyService, spark, folder)


def stream_sheet_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return headline results for each entity's latest accepted sheet, updated as sheets arrive."""
    return _backfill(SheetAnalysis, spark, folder).drop("received_at")


def _backfill(job: type[StreamJob], spark: SparkSession, folder: str) -> DataFrame:
    source_path = table_path(folder, job.source)
    return job(Inputs(spark, folder), new_work_folder(spark, "stream")).backfill(
        source_path
    )
