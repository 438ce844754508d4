"""What an analysis leaves out, and why. Jobs publish these reports beside their results."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from debtlens.operators import cells, ledgers, settings
from debtlens.operators.terms import TERMS
from debtlens.plans.model import DebtModel
from debtlens.sources.results import ResultTable

Report = Callable[[DebtModel], DataFrame]


def unusable_settings(model: DebtModel) -> DataFrame:
    """Entities whose horizon or discount rate rules an analysis out."""
    return settings.unusable_settings(model.inputs.entity_params)


def unusable_terms(model: DebtModel) -> DataFrame:
    """Instruments on which an entity cannot borrow."""
    unusable = model.screened_terms.where("reason IS NOT NULL")
    return unusable.select("entity_id", "instrument", *TERMS, "reason")


def rejected_tranches(model: DebtModel) -> DataFrame:
    """Lines of planned borrowing that enter no schedule."""
    tranches = model.inputs.disbursements
    instruments = model.inputs.instruments
    judged = ledgers.validate_tranches(
        tranches, model.settings, instruments, unusable_terms(model)
    )
    return ledgers.rejected(judged)


def rejected_payments(model: DebtModel) -> DataFrame:
    """Lines of existing debt service that enter no valuation."""
    payments = model.inputs.old_service
    catalog = model.inputs.series_catalog
    return ledgers.rejected(
        ledgers.validate_payments(payments, model.settings, catalog)
    )


def missing_inputs(model: DebtModel) -> DataFrame:
    """Required series that an entity never sent."""
    catalog = model.inputs.series_catalog
    sent = cells.collect_submitted_series(model.inputs.series_cells, catalog)
    return cells.missing_inputs(model.settings.join(sent, "entity_id", "left"), catalog)


def build_report_steps(
    model: DebtModel, output: str, *reports: Report
) -> list[Callable[[], DataFrame]]:
    """Steps that each publish a report as `<output>/quarantine/<its name>` and return its rows."""

    def step(report: Report) -> Callable[[], DataFrame]:
        table = ResultTable(
            model.inputs.spark, f"{output}/quarantine/{report.__name__}"
        )
        return lambda: table.publish(report(model))

    return [step(report) for report in reports]
