"""Streaming job for booked and cancelled tranches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.operators.book import aggregate_by_year
from debtlens.operators.fc_debt import FC_MEASURES, build_fc_schedule
from debtlens.operators.joins import KeySet, broadcast_if_small
from debtlens.operators.ledgers import (
    HAS_VALID_YEAR_AND_AMOUNT,
    TRANCHE_COLUMNS,
    net_by_year,
)
from debtlens.plans.incremental import filter_entities
from debtlens.plans.model import DebtModel
from debtlens.session import materialize
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import Inputs
from debtlens.streaming.runner import StreamJob, deduplicate_stream

_DISBURSEMENT_KEY = ("entity_id", "instrument", "fiscal_year")


class ForeignCurrencyService(StreamJob):
    """Maintains yearly service, stock and present value of each entity's foreign currency debt.

    Schedules are floored at zero, so they are not additive across batches. Net disbursements are
    stored in `<output>/drawings` instead, and an entity's schedule is recomputed when they change.
    """

    source = "disbursements"
    key = ("entity_id",)

    def __init__(self, inputs: Inputs, output: str):
        super().__init__(inputs, output)
        self.drawings = ResultTable(self.spark, f"{output}/drawings", _DISBURSEMENT_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        fc_instruments_df = broadcast_if_small(
            self.inputs.instruments.where("currency = 'FC'")
        )
        tranches_df = stream_df.where(HAS_VALID_YEAR_AND_AMOUNT).join(
            fc_instruments_df, "instrument", "left_semi"
        )
        return deduplicate_stream(tranches_df.select(*TRANCHE_COLUMNS))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_totals_df = materialize(
            net_by_year(batch_df, "instrument"), "booked", self.spark
        )
        affected_entities = KeySet(
            materialize(batch_totals_df.select("entity_id").distinct(), "touched")
        )
        if not self.drawings.is_at(label):
            self.drawings.upsert(
                self._with_earlier(batch_totals_df, affected_entities), label
            )
        model = DebtModel(
            filter_entities(self.inputs, affected_entities, logs=["rate_quotes"])
        )
        schedule = build_fc_schedule(
            model.loans_from(self.drawings.read(only=affected_entities))
        )
        self.results.upsert(
            aggregate_by_year(schedule, {name: name for name in FC_MEASURES}), label
        )

    def _with_earlier(
        self, batch_totals_df: DataFrame, affected_entities: KeySet
    ) -> DataFrame:
        if not self.drawings.last_commit():
            return batch_totals_df
        existing_df = self.drawings.read(only=affected_entities).join(
            broadcast_if_small(batch_totals_df), list(_DISBURSEMENT_KEY), "semi"
        )
        return (
            batch_totals_df.unionByName(existing_df)
            .groupBy(*_DISBURSEMENT_KEY)
            .agg(
                F.expr("sum(amount) AS amount"), F.expr("sum(line_count) AS line_count")
            )
        )
