"""Streaming jobs for reported series values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import is_finite, utc_date
from debtlens.operators.cells import CELL_KEY, IS_ANNUAL_SERIES, get_latest_cells
from debtlens.operators.joins import KeySet, broadcast_if_small
from debtlens.session import materialize
from debtlens.streaming.runner import StreamJob, deduplicate_stream


class CurrentCells(StreamJob):
    """Maintains each cell's latest value. A late-arriving revision never overwrites a newer one."""

    source = "series_cells"
    key = CELL_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_cells(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.results.upsert(batch_df, label)


class RevisionActivity(StreamJob):
    """Counts revisions and withdrawals by UTC day and topic. Late rows update past days."""

    source = "series_cells"
    key = ("report_day", "topic")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        withdrawn_expr = f"{is_finite('amount')} IS NOT TRUE AS withdrawn"
        revisions_df = stream_df.selectExpr(
            "revision_id", "series_code", "reported_at", withdrawn_expr
        )
        return deduplicate_stream(revisions_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        topics_df = self.inputs.series_catalog.select("series_code", "topic")
        counts_df = batch_df.join(
            broadcast_if_small(topics_df), "series_code", "left"
        ).selectExpr(
            f"{utc_date('reported_at')} AS report_day",
            "nvl(topic, 'unknown') AS topic",
            "1L AS revision_count",
            "bigint(withdrawn) AS withdrawal_count",
            "reported_at AS last_reported_at",
        )
        if self.results.last_commit():
            counts_df = counts_df.unionByName(self.results.read())
        # There is one row per day and topic regardless of input size, so a full overwrite is cheap.
        totals_df = counts_df.groupBy(*self.key).agg(
            F.expr("sum(revision_count) AS revision_count"),
            F.expr("sum(withdrawal_count) AS withdrawal_count"),
            F.expr("max(last_reported_at) AS last_reported_at"),
        )
        self.results.publish(totals_df, label)


class InputReadiness(StreamJob):
    """Tracks which required series each entity has reported, and when the set became complete.

    State is stored in each entity's result row: `first_seen` maps series to earliest report time.
    """

    source = "series_cells"
    key = ("entity_id",)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        required_series_df = self.inputs.series_catalog.where(IS_ANNUAL_SERIES)
        codes_df = required_series_df.selectExpr("series_code", "series_code AS code")
        # The left join keeps other series with a null code, so every reporting entity gets a row.
        first_seen_df = _get_earliest_reports(
            batch_df.join(broadcast_if_small(codes_df), "series_code", "left")
        )
        if self.results.last_commit():
            first_seen_df = materialize(first_seen_df, "first-reports", self.spark)
            existing_df = self.results.read(
                only=KeySet(first_seen_df.select("entity_id").distinct())
            )
            existing_df = existing_df.selectExpr(
                "entity_id", "explode(first_seen) AS (code, reported_at)"
            )
            first_seen_df = _get_earliest_reports(
                first_seen_df.unionByName(existing_df)
            )
        entries_expr = "collect_list(IF(code IS NULL, NULL, struct(code, reported_at)))"
        readiness_df = (
            first_seen_df.groupBy("entity_id")
            .agg(F.expr(f"map_from_entries({entries_expr}) AS first_seen"))
            .withColumn("required", F.lit(required_series_df.count()))
            .selectExpr(
                "entity_id",
                "bigint(size(first_seen)) AS present_count",
                "required - present_count AS missing_count",
                "IF(missing_count = 0, array_max(map_values(first_seen)), NULL) AS ready_at",
                "first_seen",
            )
        )
        self.results.upsert(readiness_df, label)


def _get_earliest_reports(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("entity_id", "code").agg(
        F.expr("min(reported_at) AS reported_at")
    )
