"""Expose instrument schedule columns as panel series."""

from pyspark.sql import DataFrame

from debtlens.functions.scalar import literal, is_in
from debtlens.functions.series import fill_projection_with_zero
from debtlens.operators import fc_debt, lc_debt
from debtlens.operators.book import aggregate_by_year
from debtlens.operators.joins import union_entity_tables
from debtlens.operators.panel import PANEL_KEY, attach_years, explode_entities
from debtlens.plans.model import DebtModel

# Measures available for foreign currency (FC) and local currency (LC) instruments.
FC_COLUMNS = (*fc_debt.FC_MEASURES, "cumulative", "service")
LC_COLUMNS = (*lc_debt.LC_MEASURES, "service_usd", "npv_usd")


def build_instrument_series(model: DebtModel, **series: tuple[str, str]) -> DataFrame:
    """Build one column per `name=(instrument, measure)` argument over each entity's horizon.

    Values are null in historical years, and 0 in projected years with no schedule row.
    """
    for name, (_, measure) in series.items():
        if measure not in (*FC_COLUMNS, *LC_COLUMNS):
            raise ValueError(
                f"Unknown measure {measure!r} for {name}. Foreign currency schedules have "
                f"{', '.join(FC_COLUMNS)}; local currency schedules have {', '.join(LC_COLUMNS)}"
            )
    loans = model.loans_where(
        is_in("instrument", (code for code, _ in series.values()))
    )
    fc_schedule = fc_debt.build_fc_schedule(loans).select(
        *PANEL_KEY, "instrument", *FC_COLUMNS
    )
    lc_schedule = lc_debt.lc_schedule(loans, model.exchange_rates)
    lc_schedule = lc_schedule.select(*PANEL_KEY, "instrument", *LC_COLUMNS)
    measure_exprs = {
        name: f"IF(instrument = {literal(code)}, {measure}, NULL)"
        for name, (code, measure) in series.items()
    }
    yearly_totals = aggregate_by_year(
        union_entity_tables(fc_schedule, lc_schedule), measure_exprs
    )
    entities, year_lookup = attach_years(
        model.settings, yearly_totals, "schedules", model.partitions
    )
    value_exprs = {
        name: fill_projection_with_zero(f"{year_lookup}.`{name}`") for name in series
    }
    return explode_entities(entities, value_exprs).select(*PANEL_KEY, *series)
