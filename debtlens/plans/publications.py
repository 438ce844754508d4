"""Jobs that each produce one part of the analysis, with quarantine reports for rejected records."""

from pyspark.sql import DataFrame

from debtlens.operators import cells, offers, old_debt
from debtlens.operators.book import BOOK_COLUMNS
from debtlens.operators.settings import SETTINGS
from debtlens.operators.terms import TERMS
from debtlens.plans import quarantine
from debtlens.plans.model import DebtModel
from debtlens.plans.quarantine import Report, build_report_steps
from debtlens.session import run_concurrently, use_scan_defaults
from debtlens.sources.results import ResultTable


def check_settings(model: DebtModel, output_dir: str) -> DataFrame:
    """Quarantine invalid settings and return the valid ones."""
    _publish_reports(model, output_dir, quarantine.unusable_settings)
    return model.settings.select(
        "entity_id", "economy_id", "scenario", "created_at", *SETTINGS
    )


def check_terms(model: DebtModel, output_dir: str) -> DataFrame:
    """Quarantine invalid borrowing terms and return the valid ones."""
    _publish_reports(model, output_dir, quarantine.unusable_terms)
    return model.terms.select("entity_id", "instrument", *TERMS)


def check_ledgers(model: DebtModel, output_dir: str) -> DataFrame:
    """Quarantine the invalid rows of both ledgers and return their union."""
    tranches, payments = _publish_reports(
        model, output_dir, quarantine.rejected_tranches, quarantine.rejected_payments
    )

    def align_schema(
        df: DataFrame, ledger: str, id_col: str, code_col: str
    ) -> DataFrame:
        id_exprs = (f"'{ledger}' AS ledger", f"{id_col} AS line_id")
        return df.selectExpr(
            *id_exprs, "entity_id", f"{code_col} AS code", "fiscal_year", "reason"
        )

    aligned_tranches = align_schema(
        tranches, "disbursements", "tranche_id", "instrument"
    )
    return aligned_tranches.union(
        align_schema(payments, "old_service", "payment_id", "creditor")
    )


def check_offers(model: DebtModel, output_dir: str) -> DataFrame:
    """Quarantine invalid loan offers with all their input columns and return the valid ones."""
    invalid_offers = get_validated_offers(model).where("reason IS NOT NULL")
    table = ResultTable(model.inputs.spark, f"{output_dir}/quarantine/invalid_offers")
    table.publish(invalid_offers.select(*model.inputs.loan_offers.columns, "reason"))
    return get_valid_offers(model)


def get_validated_offers(model: DebtModel) -> DataFrame:
    """Return all loan offers, with `reason` set on invalid rows."""
    inputs = model.inputs
    return offers.validate_offers(
        inputs.loan_offers, model.settings, inputs.repayment_profiles
    )


def get_valid_offers(model: DebtModel) -> DataFrame:
    """Return the loan offers that pass validation and can be valued."""
    return get_validated_offers(model).where("reason IS NULL")


def publish_valuation(model: DebtModel, output_dir: str) -> DataFrame:
    """Publish the debt service and present value of existing debt by creditor."""
    valuation = old_debt.value_existing_debt(model.payments, model.settings)
    return _publish_with_reports(
        model, output_dir, "old_debt_valuation", valuation, quarantine.rejected_payments
    )


def publish_book(model: DebtModel, output_dir: str) -> DataFrame:
    """Publish the yearly schedules of all new borrowing."""
    reports = (quarantine.unusable_terms, quarantine.rejected_tranches)
    with use_scan_defaults(model.inputs.spark):
        return _publish_with_reports(
            model,
            output_dir,
            "new_debt_book",
            model.book.select(*BOOK_COLUMNS),
            *reports,
        )


def export_series(model: DebtModel, output_dir: str) -> DataFrame:
    """Publish the latest value of every cell within its entity's horizon, with catalog labels."""
    observations = cells.observations(
        cells.get_latest_cells(model.inputs.series_cells), model.settings
    )
    labelled = cells.label_series(observations, model.inputs.series_catalog)
    return _publish_with_reports(model, output_dir, "export", labelled)


def _publish_reports(
    model: DebtModel, output_dir: str, *reports: Report
) -> list[DataFrame]:
    return run_concurrently(
        model.inputs.spark, *build_report_steps(model, output_dir, *reports)
    )


def _publish_with_reports(
    model: DebtModel, output_dir: str, table_name: str, df: DataFrame, *reports: Report
) -> DataFrame:
    table = ResultTable(model.inputs.spark, f"{output_dir}/{table_name}")
    steps = build_report_steps(model, output_dir, *reports)
    return run_concurrently(table.spark, lambda: table.publish(df), *steps)[0]
