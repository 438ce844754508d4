"""Growth rates and extrapolation for series in long format."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import literal, percent
from debtlens.functions.series import (
    GrowthExtrapolation,
    forward_fill,
    last_observed_year,
    value_in_year,
)
from debtlens.operators.cells import CELL_KEY
from debtlens.operators.formulas import derive_columns
from debtlens.operators.panel import explode_series


def _adjacent_year_expr(window_function: str, year_offset: int) -> str:
    return f"""IF({window_function}(fiscal_year) OVER years = fiscal_year + {year_offset},
        {window_function}(amount) OVER years, NULL)"""


_YEAR_ON_YEAR = {
    "previous_amount": _adjacent_year_expr("lag", -1),
    "next_amount": _adjacent_year_expr("lead", 1),
    "amount_change": "amount - previous_amount",
    "growth_pct": "100 * (try_divide(amount, previous_amount) - 1)",
    "index_value": percent("amount", value_in_year("amount", "projection_year - 1")),
}


def year_on_year(observations: DataFrame) -> DataFrame:
    """Compute year-on-year change and growth, and an index based on the last actual year.

    Change and growth are null when the previous year is missing.
    """
    changes = derive_columns(observations, _YEAR_ON_YEAR, within=["series_code"])
    return changes.select(*CELL_KEY, "amount", *_YEAR_ON_YEAR)


def compute_growth_percentiles(changes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles of `growth_pct` across entities.

    The relative rank error is at most 1 / `accuracy`.
    """
    return (
        changes.where("growth_pct IS NOT NULL")
        .groupBy("series_code", "fiscal_year")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(growth_pct, array(0.1, 0.5, 0.9), {accuracy}) AS bands"
            ),
        )
        .selectExpr(
            "* EXCEPT (bands)", "bands[0] AS p10", "bands[1] AS p50", "bands[2] AS p90"
        )
    )


def forward_fill_gaps(dense_series: DataFrame) -> DataFrame:
    """Forward-fill nulls in dense series and report each value's age in `years_stale`."""
    formulas = {
        "filled": forward_fill("amount"),
        "years_stale": f"fiscal_year - {last_observed_year('amount', 'to_date')}",
    }
    return derive_columns(dense_series, formulas, within=["series_code"]).select(
        *CELL_KEY, "amount", *formulas
    )


def extrapolate(
    packed_series: DataFrame, rules: Mapping[str, GrowthExtrapolation]
) -> DataFrame:
    """Extrapolate `pack_horizon_series` output, returning one row per series, rule and year."""
    trend_exprs = (
        f"{rule.trend('amounts')} AS trend_{n}" for n, rule in enumerate(rules.values())
    )
    stack_args = ", ".join(
        f"""{literal(name)}, {rule.value(f"trend_{n}")},
        trend_{n}.growth, fiscal_year > trend_{n}.anchor"""
        for n, (name, rule) in enumerate(rules.items())
    )
    stack_expr = f"stack({len(rules)}, {stack_args}) AS (rule_name, amount, mean_growth, is_extended)"
    return (
        explode_series(packed_series.selectExpr("*", *trend_exprs))
        .selectExpr(*CELL_KEY, stack_expr)
        .select(
            *CELL_KEY[:2],
            "rule_name",
            "fiscal_year",
            "amount",
            "mean_growth",
            "is_extended",
        )
    )


def get_latest_observations(observations: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` observations per series, ranked by `recency` (1 is the latest)."""
    recency = "row_number() OVER (PARTITION BY entity_id, series_code ORDER BY fiscal_year DESC)"
    return observations.selectExpr("*", f"{recency} AS recency").where(
        f"recency <= {count}"
    )
