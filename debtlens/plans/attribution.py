"""Attribute debt burden differences between a copied analysis and its parent to input groups.

The copy is analysed once with its parent's inputs, then again after each input group is replaced
with its own. Effects interact, so each depends on the order of the groups, but they sum to the
total difference. Each of these cases is treated as an entity in a single model run.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.codes import FX_CODES
from debtlens.functions.scalar import literal, is_in
from debtlens.operators import ledgers
from debtlens.operators.joins import balanced_join, by_entity, skew_join
from debtlens.operators.old_debt import OLD_DEBT_SERIES
from debtlens.operators.settings import PLAUSIBLE_YEAR, SETTINGS
from debtlens.plans.model import BILL_QUOTE, DebtModel
from debtlens.session import materialize

EFFECTS = (
    "gdp_fx_effect",
    "series_effect",
    "old_debt_effect",
    "borrowing_effect",
    "rate_effect",
)


def attribute_changes(model: DebtModel, burdens: Sequence[str]) -> DataFrame:
    """Return start value, end value and `EFFECTS` per copied entity, projected year and burden."""
    cases = _build_attribution_cases(model.settings)
    attribution_model = _AttributionModel(model, cases)
    results = attribution_model.projected(*burdens).withColumnRenamed(
        "entity_id", "case_id"
    )
    group_columns = ("entity_id", "fiscal_year", "parent_id")
    results = results.join(cases, "case_id").select(*group_columns, "step", *burdens)
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in burdens)
    steps = range(len(EFFECTS) + 1)
    values_by_step = (
        F.array(*(F.expr(f"max(IF(step = {n}, {name}, NULL))") for n in steps)).alias(
            name
        )
        for name in burdens
    )
    # Repartition first: a copy's cases are in different tasks, so partial aggregation before the
    # shuffle would only widen the rows.
    return (
        by_entity(results, attribution_model.partitions)
        .groupBy(*group_columns)
        .agg(*values_by_step)
        .selectExpr(
            *group_columns, f"stack({len(burdens)}, {stack_args}) AS (burden, after)"
        )
        .selectExpr(
            *("entity_id", "fiscal_year", "burden", "parent_id"),
            "after[0] AS start_value",
            *(
                f"after[{n + 1}] - after[{n}] AS {name}"
                for n, name in enumerate(EFFECTS)
            ),
            f"after[{len(EFFECTS)}] AS end_value",
        )
    )


def _build_attribution_cases(settings: DataFrame) -> DataFrame:
    """Build one case per copied entity and `step`, the number of input groups replaced.

    The result is materialized so that the generated `case_id` values stay stable.
    """
    parents = settings.selectExpr("entity_id AS parent_id")
    copies = settings.where("parent_id != entity_id")
    cases = balanced_join(copies, parents, ["parent_id"], "entity_id").selectExpr(
        "entity_id",
        "parent_id",
        *SETTINGS,
        f"explode(sequence(0, {len(EFFECTS)})) AS step",
    )
    return materialize(
        cases.withColumn("case_id", F.monotonically_increasing_id()), "cases"
    )


class _AttributionModel(DebtModel):
    """Model that treats each attribution case as an entity.

    Each log is aggregated once, for the source entities. Only the required series are replicated
    to the cases, and they stay packed in arrays until shuffled to their case's partition.
    """

    def __init__(self, model: DebtModel, cases: DataFrame):
        params = cases.selectExpr("case_id AS entity_id", *SETTINGS)
        super().__init__(model.inputs.replace(entity_params=params), model.definitions)
        sources_expr = (
            "stack(2, parent_id, false, entity_id, true) AS (source_id, is_own)"
        )
        self._takers = materialize(
            cases.selectExpr("case_id", "step", sources_expr), "case-sources"
        )
        self._model = model

    def values(self, series: Sequence[str]) -> DataFrame:
        switch_step = f"""CASE
            WHEN {is_in("series_code", ["NGDPD", *FX_CODES])} THEN 1
            WHEN {is_in("series_code", OLD_DEBT_SERIES)} THEN 3
            WHEN series_code = {literal(BILL_QUOTE)} THEN 5
            ELSE 2 END"""
        return self._dealt(self._model.values(series), "series_code", switch_step)

    @cached_property
    def quotes(self) -> DataFrame:
        return self._dealt(self._model.quotes, "instrument", 5)

    @cached_property
    def loans(self) -> DataFrame:
        tranches = ledgers.deduplicate_tranches(self.inputs.disbursements)
        net_disbursements = ledgers.net_by_year(tranches, "instrument")
        return self.loans_from(self._dealt(net_disbursements, "instrument", 4))

    def loans_where(self, condition: str) -> DataFrame:
        return self.loans.where(condition)

    def _dealt(self, df: DataFrame, code: str, switch_step: str | int) -> DataFrame:
        """Replicate source rows to the cases, returning one row per case, `code` and year.

        Cases use the parent's rows before `switch_step` and the copy's rows from then on. Rows are
        shuffled as one array per column, which is far smaller than an array of structs.
        """
        yearly_columns = [
            column for column in df.columns if column not in ("entity_id", code)
        ]
        packed = (
            df.where(PLAUSIBLE_YEAR)
            .repartition("entity_id")
            .groupBy(F.col("entity_id").alias("source_id"), code)
            .agg(F.collect_list(F.struct(*yearly_columns)).alias("years"))
            .select(
                "source_id", code, *(f"years.{column}" for column in yearly_columns)
            )
        )
        case_rows = skew_join(self._takers, packed, "source_id").where(
            f"is_own = (step >= {switch_step})"
        )
        case_rows = by_entity(
            case_rows.selectExpr("case_id AS entity_id", code, *yearly_columns),
            self.partitions,
        )
        case_rows = case_rows.withColumn("years", F.arrays_zip(*yearly_columns))
        return case_rows.selectExpr("entity_id", code, "inline(years)")
