"""Queries on reported series: panels, extrapolation, conversion, derived series and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.codes import FX_CODES, SERIES_CODES
from debtlens.functions.scalar import is_in, percent
from debtlens.functions.series import (
    GrowthExtrapolation,
    by_debt_basis,
    yoy_change,
    yoy_growth,
    splice,
)
from debtlens.operators import currency, custom, forecasts, panel, trends
from debtlens.operators.panel import PANEL_KEY
from debtlens.operators.settings import SETTINGS
from debtlens.plans.model import DebtModel
from debtlens.sources.tables import Inputs


def input_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot all declared series into columns over each entity's horizon, extrapolating exchange rates."""
    return DebtModel.from_folder(spark, folder).series(*SERIES_CODES)


def exchange_rate_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return both exchange rates over the full horizon, with the last reported year of each."""
    columns = {
        "fx_avg": panel.yearly_value_expr("ENDA"),
        "fx_end": panel.yearly_value_expr("ENDE"),
        "avg_anchor": "ENDA_trend.anchor",
        "end_anchor": "ENDE_trend.anchor",
    }
    rates = DebtModel.from_folder(spark, folder).exchange_rates
    return panel.explode_entities(rates, columns).select(*PANEL_KEY, *columns)


def extrapolate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate real sector series at their mean growth rate under three rules."""
    model = DebtModel.from_folder(spark, folder)
    rules = {
        "last_observed": GrowthExtrapolation("amount"),
        "projection_year": GrowthExtrapolation(
            "amount", anchor="projection_year", periods=3, offset=1
        ),
        "year_2020": GrowthExtrapolation("amount", anchor=2020, periods=10),
    }
    real_sector_series = panel.pack_horizon_series(
        model.cells_where("topic = 'real'"), model.settings
    )
    return trends.extrapolate(real_sector_series, rules)


def fill_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill gaps in stock series and report the staleness of each value."""
    model = DebtModel.from_folder(spark, folder)
    return trends.forward_fill_gaps(
        panel.densify(model.cells_where("is_stock"), model.settings)
    )


def year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each declared series' annual change, growth and index based on the last actual year."""
    return trends.year_on_year(DebtModel.from_folder(spark, folder).observations)


def compute_growth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of each series' annual growth across all entities, to benchmark projections."""
    return trends.compute_growth_percentiles(year_on_year(spark, folder))


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return every monetary series in both USD and local currency."""
    model = DebtModel.from_folder(spark, folder)
    cells = model.cells_where(
        f"({currency.IS_MONETARY}) OR {is_in('series_code', FX_CODES)}"
    )
    rates = panel.pack_entities(cells, model.settings, FX_CODES)
    return currency.convert_currency(
        panel.pack_series(cells), model.inputs.series_catalog, rates
    )


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive custom fiscal series from formulas over the panel."""
    formulas = {
        "own_revenue": "GRG - nvl(GRGG, 0)",
        "revenue_ratio": percent("own_revenue", "NGDPD * ENDA"),
        "ratio_change": yoy_change("revenue_ratio"),
        "foreign_coupons": by_debt_basis(
            "try_divide(nvl(DS_dom_nr_lc, 0), ENDA)", "nvl(DS_dom_fc, 0)"
        ),
        "principal_due": by_debt_basis(
            splice("X_PPG_AMT", "OLD_TOTAL_P"),
            splice("X_PPG_AMT", "OLD_TOTAL_P + nvl(DS_p_dom_fc, 0)"),
        ),
        "spending_step": splice(yoy_change("GE"), f"100 * {yoy_growth('GE')}"),
        "revenue_extended": GrowthExtrapolation("own_revenue"),
    }
    return DebtModel(Inputs(spark, folder), formulas).series(*formulas)


def compute_custom_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trend output and the output gap by applying a Python function to each entity's full panel."""
    full_panel = DebtModel.from_folder(spark, folder).series(*SETTINGS, *SERIES_CODES)
    output_columns = ["trend_output", "output_gap"]
    return custom.apply_per_entity(
        full_panel, custom.output_gap, output_columns, smoothing=100
    )


def extrapolation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest mean growth extrapolation on the last three actual years of exchange rates and GDP."""
    model = DebtModel.from_folder(spark, folder)
    cells = model.cells([*FX_CODES, "NGDPD", "NGDP_R"])
    return forecasts.backtest_extrapolation(
        panel.pack_horizon_series(cells, model.settings)
    )


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline growth forecast errors against the actuals reported in later analyses."""
    model = DebtModel.from_folder(spark, folder)
    baselines = model.settings.where("scenario = 'baseline' AND economy_id IS NOT NULL")
    baselines = baselines.select(
        "entity_id", "economy_id", "created_at", "projection_year"
    )
    return forecasts.forecast_errors(
        model.series("real_growth").join(baselines, "entity_id")
    )


def estimate_growth_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each entity's long-run growth from its history and compare it with projected growth."""
    columns = ("projection_year", "is_history", "real_growth")
    return forecasts.fit_growth_persistence(
        DebtModel.from_folder(spark, folder).series(*columns)
    )
