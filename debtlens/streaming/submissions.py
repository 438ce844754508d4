"""Streaming job that processes submitted input sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from debtlens.indicators import HEADLINE_INDICATORS
from debtlens.operators.joins import KeySet
from debtlens.operators.panel import PANEL_KEY, round_amounts
from debtlens.operators.sheets import get_latest_sheets, get_latest_accepted_sheets
from debtlens.plans.model import DebtModel
from debtlens.plans.submissions import (
    extract_selected_cells,
    build_inputs_from_sheets,
    rejected_sheets,
    materialize_sheet_verdicts,
)
from debtlens.session import materialize, run_concurrently
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import Inputs
from debtlens.streaming.runner import StreamJob


class SheetAnalysis(StreamJob):
    """Upserts results for each entity's latest accepted sheet and quarantines rejected sheets.

    Every result row includes `sheet_id` and `received_at`, so a single write updates both the
    results and the record of which sheet is current.
    """

    source = "input_sheets"
    key = ("entity_id",)

    def __init__(
        self, inputs: Inputs, output: str, series: Sequence[str] = HEADLINE_INDICATORS
    ):
        super().__init__(inputs, output)
        self.series = series
        quarantine_path = f"{output}/quarantine/rejected_sheets"
        self.rejected = ResultTable(self.spark, quarantine_path, key=["sheet_id"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        inputs = self.inputs.replace(input_sheets=batch_df)
        verdicts_df = materialize_sheet_verdicts(inputs)
        newer_sheets_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                self._not_yet_in_force(get_latest_accepted_sheets(verdicts_df)),
                "newer-sheets",
            ),
            lambda: self.rejected.upsert(rejected_sheets(inputs, verdicts_df), label),
        )
        if self.results.last_commit() and newer_sheets_df.isEmpty():
            return
        cells_df = materialize(
            extract_selected_cells(inputs, newer_sheets_df), "sheet-cells", self.spark
        )
        model = DebtModel(build_inputs_from_sheets(inputs, newer_sheets_df, cells_df))
        panel_df = round_amounts(model.series(*self.series)).join(
            newer_sheets_df, "entity_id"
        )
        results_df = panel_df.select(
            *PANEL_KEY, "sheet_id", *self.series, "received_at"
        )
        self.results.upsert(results_df, label)

    def _not_yet_in_force(self, candidates_df: DataFrame) -> DataFrame:
        if not self.results.last_commit():
            return candidates_df
        published_df = get_latest_sheets(self.results.read(only=KeySet(candidates_df)))
        published_df = published_df.selectExpr(
            "entity_id", "struct(received_at, sheet_id) AS published"
        )
        return (
            candidates_df.join(published_df, "entity_id", "left")
            .where("published IS NULL OR struct(received_at, sheet_id) > published")
            .drop("published")
        )
