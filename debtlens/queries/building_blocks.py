"""Queries that apply each transformation used by the indicators to the reported series in isolation."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.codes import FX_CODES
from debtlens.functions.finance import runoff_balance
from debtlens.functions.scalar import cap_at, floor_at_zero
from debtlens.functions.series import (
    GrowthExtrapolation,
    by_debt_basis,
    yoy_change,
    last_observed_year,
    splice,
    value_in_year,
)
from debtlens.operators import book, offers, panel, trends
from debtlens.operators.cells import CELL_KEY, IS_ANNUAL_SERIES
from debtlens.operators.formulas import Formulas, derive_columns
from debtlens.operators.settings import SETTINGS
from debtlens.plans.model import DebtModel
from debtlens.plans.publications import get_valid_offers
from debtlens.sources.tables import Inputs


def attach_params(spark: SparkSession, folder: str) -> DataFrame:
    """Join entity settings to the current values of declared series within each entity's horizon."""
    return DebtModel.from_folder(spark, folder).observations.select(
        *CELL_KEY, "amount", *SETTINGS
    )


def densify_years(spark: SparkSession, folder: str) -> DataFrame:
    """Densify each declared series to one row per year, dropping years outside the horizon."""
    return _load_dense_series(spark, folder, IS_ANNUAL_SERIES).select(
        *CELL_KEY, "amount"
    )


def slice_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return GDP, exports and revenue from each entity's last actual year to the end of its horizon."""
    model = DebtModel.from_folder(spark, folder)
    base_series = model.series(*SETTINGS, "NGDPD", "BX", "GRG")
    return panel.slice_years(base_series, "projection_year - 1", "last_year").drop(
        *SETTINGS
    )


def merge_series(spark: SparkSession, folder: str) -> DataFrame:
    """Join GDP and exports with the annual debt service and stock of signed loan offers."""
    model = DebtModel.from_folder(spark, folder)
    sum_exprs = {"signed_service": "principal + interest", "signed_stock": "stock"}
    signed_totals = book.aggregate_by_year(
        offers.compute_signed_loan_service(get_valid_offers(model)), sum_exprs
    )
    return panel.merge_series(model.series("NGDPD", "BX"), signed_totals)


def series_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trade metrics, local currency GDP and import cover. Division by zero returns null."""
    formulas = {
        "total_trade": "BX + BM",
        "trade_balance": "BX - BM",
        "current_account_deficit": "-BCA",
        "gdp_lcu": "NGDPD * ENDA",
        "import_cover_months": "try_divide(12 * RES, BM)",
    }
    return _derive_series(spark, folder, formulas)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in one-off fiscal flows with 0, since a missing value means no flow occurred."""
    flow_codes = {
        "privatization": "GCFP",
        "called_guarantees": "G_CL",
        "debt_relief": "GCDRNM",
    }
    return _derive_series(
        spark, folder, {name: f"nvl({code}, 0)" for name, code in flow_codes.items()}
    )


def bound_values(spark: SparkSession, folder: str) -> DataFrame:
    """Floor the primary deficit at zero and cap short-term debt at the level of reserves."""
    formulas = {
        "deficit_to_finance": floor_at_zero("primary_deficit"),
        "covered_st_debt": cap_at("PPG_X_ST + P_X_ST", "RES"),
    }
    return _derive_series(spark, folder, formulas)


def round_values(spark: SparkSession, folder: str) -> DataFrame:
    """Round exchange rates, growth and the deflator to their published precision of six decimals."""
    model = DebtModel.from_folder(spark, folder)
    return panel.round_amounts(model.series(*FX_CODES, "real_growth", "deflator"))


def basis_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Return locally issued debt that is external under the entity's residency or currency basis."""
    exposure_expr = by_debt_basis(
        "try_divide(D_dom_nr_lc, ENDE) + D_dom_nr_fc", "D_dom_fc + D_dom_nr_fc"
    )
    return _derive_series(spark, folder, {"foreign_exposure": exposure_expr})


def splice_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Splice historical and scheduled principal, computing the annual change within each series."""
    formulas = {
        "principal_due": splice("X_PPG_AMT", "OLD_TOTAL_P"),
        "principal_change": splice(yoy_change("X_PPG_AMT"), yoy_change("OLD_TOTAL_P")),
    }
    return _derive_series(spark, folder, formulas)


def debt_runoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the runoff of public and private long-term external loans from their last actual stock."""
    formulas = {
        "public_loans_left": runoff_balance("PPG_X_MLT", "OLD_TOTAL_P"),
        "private_loans_left": runoff_balance("P_X_MLT", "X_P_AMT"),
    }
    return _derive_series(spark, folder, formulas)


def extrapolate(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate GDP, exports and revenue so that ratios can be computed over the full horizon."""
    base_codes = {
        "gdp_extended": "NGDPD",
        "exports_extended": "BX",
        "revenue_extended": "GRG",
    }
    return _derive_series(
        spark,
        folder,
        {name: GrowthExtrapolation(code) for name, code in base_codes.items()},
    )


def trailing_mean_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each declared series' last value and the mean of its five latest growth rates."""
    model = DebtModel.from_folder(spark, folder)
    return (
        panel.pack_horizon_series(model.cells_where(IS_ANNUAL_SERIES), model.settings)
        .selectExpr(
            "entity_id",
            "series_code",
            f"{GrowthExtrapolation('amount').trend('amounts')} AS trend",
        )
        .select("entity_id", "series_code", "trend.*")
        .toDF("entity_id", "series_code", "anchor_year", "anchor_amount", "mean_growth")
    )


def last_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest observations of each declared series."""
    latest = trends.get_latest_observations(
        DebtModel.from_folder(spark, folder).observations, count=5
    )
    return latest.select(*CELL_KEY, "amount", "recency")


def shift_series(spark: SparkSession, folder: str) -> DataFrame:
    """Add the opening balance (0 in the first year) and next year's closing balance to stock series."""
    formulas = {
        "opening": "lag(amount, 1, 0D) OVER years",
        "next_close": "lead(amount) OVER years",
    }
    return _derive_per_series(_load_dense_series(spark, folder, "is_stock"), formulas)


def anchor_value(spark: SparkSession, folder: str) -> DataFrame:
    """Add the last actual and last reported values to each real sector series."""
    formulas = {
        "last_actual": value_in_year("amount", "projection_year - 1"),
        "last_reported_year": last_observed_year("amount"),
        "last_reported": value_in_year("amount", "last_reported_year"),
    }
    return _derive_per_series(
        _load_dense_series(spark, folder, "topic = 'real'"), formulas
    )


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill both exchange rates from their last reported value instead of extrapolating."""
    model = DebtModel.from_folder(spark, folder)
    return trends.forward_fill_gaps(
        panel.densify(model.cells(FX_CODES), model.settings)
    )


def _derive_series(spark: SparkSession, folder: str, formulas: Formulas) -> DataFrame:
    return DebtModel(Inputs(spark, folder), formulas).series(*formulas)


def _load_dense_series(spark: SparkSession, folder: str, condition: str) -> DataFrame:
    model = DebtModel.from_folder(spark, folder)
    return panel.densify(model.cells_where(condition), model.settings)


def _derive_per_series(dense_series: DataFrame, formulas: Formulas) -> DataFrame:
    return derive_columns(dense_series, formulas, within=["series_code"]).select(
        *CELL_KEY, "amount", *formulas
    )
