"""Evaluate forecast accuracy against actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.series import GrowthExtrapolation
from debtlens.operators.formulas import derive_columns
from debtlens.operators.joins import balanced_join
from debtlens.operators.medians import summarize_with_median
from debtlens.session import materialize


def backtest_extrapolation(
    packed_series: DataFrame, holdout_years: int = 3
) -> DataFrame:
    """Summarize the percentage errors of extrapolating over the last `holdout_years` of actuals.

    `packed_series` comes from `pack_horizon_series`.
    """
    model = GrowthExtrapolation("NULL", anchor=f"projection_year - {holdout_years + 1}")
    errors = (
        packed_series.selectExpr("*", f"{model.trend('amounts')} AS trend")
        .selectExpr("*", f"explode(sequence(1, {holdout_years})) AS years_ahead")
        .selectExpr("*", "trend.anchor + years_ahead AS fiscal_year")
        .selectExpr(
            "*",
            f"{model.value('trend')} AS predicted",
            "amounts[fiscal_year] AS actual",
        )
        .where("predicted IS NOT NULL AND actual > 0")
        .selectExpr(
            "series_code", "years_ahead", "100 * (predicted / actual - 1) AS error"
        )
    )
    return summarize_with_median(
        materialize(errors, "backtest-cases"),
        keys=["series_code", "years_ahead"],
        value="abs(error)",
        aggregates={
            "case_count": "count(*)",
            "mean_error": "avg(error)",
            "mean_abs_error": "avg(abs(error))",
        },
    ).withColumnRenamed("median", "median_abs_error")


def forecast_errors(growth: DataFrame) -> DataFrame:
    """Summarize growth forecast errors (projected minus actual) by economy and years ahead.

    `growth` is a panel of `real_growth` with `projection_year`, `economy_id` and `created_at`.
    Actual growth comes from the economy's latest analysis that reports the year as historical.
    """
    growth = materialize(growth.where("real_growth IS NOT NULL"), "growth")
    join_keys = ["economy_id", "fiscal_year"]
    actuals = (
        growth.where("fiscal_year < projection_year")
        .groupBy(*join_keys)
        .agg(
            F.expr(
                "max(struct(created_at, entity_id, real_growth)).real_growth AS outturn"
            )
        )
    )
    projections = growth.where("fiscal_year >= projection_year")
    errors = balanced_join(
        projections, actuals, join_keys, spread_by="entity_id"
    ).selectExpr(
        "economy_id",
        "fiscal_year - projection_year AS years_ahead",
        "real_growth - outturn AS error",
    )
    return summarize_with_median(
        materialize(errors, "forecast-cases"),
        keys=["economy_id", "years_ahead"],
        value="error",
        aggregates={
            "case_count": "count(*)",
            "mean_error": "avg(error)",
            "rmse": "sqrt(avg(error * error))",
        },
    ).selectExpr("* EXCEPT (median, rmse)", "median AS median_error", "rmse")


def fit_growth_persistence(growth: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Fit an AR(1) model to each entity's historical `real_growth`.

    A stable fit implies a long-run growth rate; `optimism` is the mean of the first five projected
    years minus that rate. Growth outside +/-50% is treated as a data error and ignored.
    """
    lag_formulas = {
        "plausible": "IF(real_growth BETWEEN -50 AND 50, real_growth, NULL)",
        "year_before": "IF(is_history AND plausible IS NOT NULL, lag(plausible) OVER years, NULL)",
    }
    is_near_term = "fiscal_year BETWEEN projection_year AND projection_year + 4"
    return (
        derive_columns(growth, lag_formulas)
        .groupBy("entity_id")
        .agg(
            F.expr("int(count(year_before)) AS pair_count"),
            F.expr("var_pop(year_before) AS spread"),
            F.expr("regr_intercept(plausible, year_before) AS intercept"),
            F.expr("regr_slope(plausible, year_before) AS slope"),
            F.expr(f"avg(IF({is_near_term}, plausible, NULL)) AS projected_growth"),
        )
        .where(f"pair_count >= {min_pairs} AND spread > 0.0001")
        .selectExpr(
            "* EXCEPT (spread, projected_growth)",
            "IF(abs(slope) <= 0.95, intercept / (1 - slope), NULL) AS long_run_growth",
            "projected_growth",
        )
        .selectExpr("*", "projected_growth - long_run_growth AS optimism")
    )
