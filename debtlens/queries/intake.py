"""Queries that ingest and validate settings, the revision log and submitted sheets."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.operators import cells, history, quality
from debtlens.plans import publications, quarantine, submissions
from debtlens.plans.model import DebtModel
from debtlens.session import new_work_folder
from debtlens.sources.tables import Inputs


def entity_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid entity's horizon, debt basis and discount rate, and quarantine invalid entities."""
    model = DebtModel.from_folder(spark, folder)
    return publications.check_settings(model, new_work_folder(spark, "settings"))


def current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current value and its source revision for each entity, series and year."""
    return cells.get_latest_cells(Inputs(spark, folder).series_cells)


def cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each cell with its validity interval (SCD Type 2)."""
    return history.cell_history(Inputs(spark, folder).series_cells)


def revision_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct entity and cell counts in each series' revisions, by year and overall."""
    return cells.estimate_revision_coverage(Inputs(spark, folder).series_cells)


def missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the required series that each entity has never submitted."""
    return quarantine.missing_inputs(DebtModel.from_folder(spark, folder))


def ledger_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows from both ledgers that are excluded from analysis, with their rejection reasons."""
    model = DebtModel.from_folder(spark, folder)
    return publications.check_ledgers(model, new_work_folder(spark, "ledgers"))


def accounting_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find entity-years in which a reported component exceeds its total."""
    model = DebtModel(Inputs(spark, folder), quality.ACCOUNTING_RULES)
    return quality.find_rule_violations(model.series(*quality.ACCOUNTING_RULES))


def series_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely unit errors: values far larger than those of adjacent years."""
    return quality.find_unit_errors(DebtModel.from_folder(spark, folder).observations)


def describe_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Export all current values with caption, units, scale and source metadata."""
    model = DebtModel.from_folder(spark, folder)
    return publications.export_series(model, new_work_folder(spark, "export"))


def read_wide_series(spark: SparkSession, folder: str) -> DataFrame:
    """Load all submitted sheets from landed files and unpivot their numeric values by series and year."""
    return submissions.load_sheets(
        Inputs(spark, folder).input_sheets, new_work_folder(spark, "sheets")
    )


def validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's validation result and identify the current sheet for each entity."""
    return submissions.validate_sheets(
        Inputs(spark, folder), new_work_folder(spark, "validation")
    )


def upsert_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each entity's current sheet into the current values table and return the result."""
    inputs = Inputs(spark, folder)
    target_table = submissions.store_current_cells(
        inputs, new_work_folder(spark, "merge")
    )
    return submissions.merge_sheets(target_table, inputs)
