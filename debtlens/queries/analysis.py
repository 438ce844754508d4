"""Queries that publish the end-to-end analysis and trace the lineage of analyses."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.functions.computed import Computed
from debtlens.indicators import HEADLINE_INDICATORS
from debtlens.operators import custom, lineage
from debtlens.operators.panel import PANEL_KEY
from debtlens.plans.analysis import run_analysis, run_sheet_analysis
from debtlens.plans.definitions import Definitions
from debtlens.plans.incremental import filter_as_of, refresh_analysis
from debtlens.plans.model import DebtModel
from debtlens.plans.report import export_reports, parse_report_amounts
from debtlens.session import new_work_folder
from debtlens.sources.tables import Inputs


def ledger_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full panel from the revision log and ledgers, and return headline indicators."""
    panel = run_analysis(spark, folder, new_work_folder(spark, "analysis"))
    return panel.select(*PANEL_KEY, *HEADLINE_INDICATORS)


def full_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full panel from the latest accepted sheets, and return headline indicators."""
    panel = run_sheet_analysis(spark, folder, new_work_folder(spark, "sheet-analysis"))
    return panel.select(*PANEL_KEY, "sheet_id", *HEADLINE_INDICATORS)


def extended_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full panel with a custom rate, input series, formulas and function."""
    formulas = {
        "port_fees": "memo_port_fees",
        "interest_load": "100 * ppg_interest / (revenue_usd + nvl(port_fees, 0) / ENDA)",
        "smooth_load": Computed(custom.smoothed, ["interest_load"], {"weight": 0.3}),
        "load_surprise": "interest_load - lag(smooth_load) OVER years",
    }
    definitions = Definitions(
        formulas, extra_series=["memo_port_fees"], short_term_rate=7
    )
    panel = run_analysis(
        spark, folder, new_work_folder(spark, "analysis"), definitions=definitions
    )
    return panel.select(
        *PANEL_KEY, "ppg_interest", "financing_gap", "residual_stock", *formulas
    )


def sustainability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export each entity's external debt table and memo items as CSV, and parse the amounts back."""
    model = DebtModel.from_folder(spark, folder)
    return parse_report_amounts(
        export_reports(model, new_work_folder(spark, "reports"))
    )


def incremental_reanalysis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish results as of the start of 2025, then incrementally refresh them with later data."""
    inputs = Inputs(spark, folder)
    output_dir = new_work_folder(spark, "refresh")
    refresh_analysis(filter_as_of(inputs, "2025-01-01T00:00:00Z"), output_dir)
    return refresh_analysis(inputs, output_dir)


def analysis_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root ancestor of each analysis by following its chain of copies."""
    return lineage.analysis_lineage(Inputs(spark, folder).entity_params)
