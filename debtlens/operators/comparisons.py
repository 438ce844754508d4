"""Compare debt ratios against limits, across regions and with parent analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import finite_or_null, literal
from debtlens.operators.joins import broadcast_if_small
from debtlens.operators.panel import PANEL_KEY

# Maps each debt burden indicator to its limit column in `economies`.
LIMITS = {"pv_gdp": "pv_gdp_limit", "ppg_service_exports": "service_exports_limit"}


def with_economy(
    panel: DataFrame, settings: DataFrame, economies: DataFrame
) -> DataFrame:
    """Add each entity's scenario and left-join the attributes of its economy."""
    enriched = panel.join(
        settings.select("entity_id", "economy_id", "scenario"), "entity_id"
    )
    return enriched.join(broadcast_if_small(economies), "economy_id", "left")


def find_limit_breaches(indicators: DataFrame) -> DataFrame:
    """Find runs of consecutive years where an indicator, at four decimals, exceeds its limit."""
    stack_args = ", ".join(
        f"{literal(name)}, {name}, {finite_or_null(limit)}"
        for name, limit in LIMITS.items()
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    island_id = "fiscal_year - row_number() OVER (PARTITION BY entity_id, burden ORDER BY fiscal_year)"
    return (
        indicators.selectExpr(
            *PANEL_KEY,
            f"stack({len(LIMITS)}, {stack_args}) AS (burden, pct, limit_pct)",
        )
        .where("round(pct, 4) > limit_pct")
        .selectExpr("*", f"{island_id} AS spell")
        .groupBy("entity_id", "burden", "spell")
        .agg(
            F.expr("min(fiscal_year) AS start_year"),
            F.expr("max(fiscal_year) AS end_year"),
            F.expr("int(count(*)) AS year_count"),
            F.expr("max(limit_pct) AS limit_pct"),
            F.expr("max(pct) AS peak_pct"),
        )
        .drop("spell")
    )


def compute_risk_ratings(shock_paths: DataFrame) -> DataFrame:
    """Rate each entity by breaches of its economy's limits in the `compute_shock_paths` output.

    The rating is 'high' if the baseline breaches a limit, 'moderate' if only a shock does, and
    'low' if there is no breach. 'untested' replaces 'low' if any shock could not be fully sized.
    The rating is null if no indicator can be compared with a limit.
    """
    excess_exprs = ", ".join(
        f"round({name}, 4) - {finite_or_null(limit)}" for name, limit in LIMITS.items()
    )
    rating_expr = """CASE WHEN baseline_breach_years > 0 THEN 'high'
        WHEN breaching_shocks > 0 THEN 'moderate'
        WHEN headroom IS NOT NULL THEN IF(unsized_shocks > 0, 'untested', 'low') END"""
    return (
        shock_paths.selectExpr(
            "entity_id", "shock", "sizing", f"greatest({excess_exprs}) AS excess"
        )
        .groupBy("entity_id", "shock", "sizing")
        .agg(F.expr("count_if(excess > 0) AS years"), F.expr("max(excess) AS excess"))
        .groupBy("entity_id")
        .agg(
            F.expr("sum(IF(shock = 'baseline', years, 0)) AS baseline_breach_years"),
            F.expr("count_if(shock != 'baseline' AND years > 0) AS breaching_shocks"),
            F.expr("count_if(sizing != 'full') AS unsized_shocks"),
            F.expr("-max(excess) AS headroom"),
        )
        .selectExpr("*", f"{rating_expr} AS rating")
    )


def compute_regional_ratios(indicators: DataFrame) -> DataFrame:
    """Aggregate `pv_gdp` per year at three levels: region and scenario, region, and overall."""
    rollup_expr = """stack(3, 'region_scenario', region, case_name, 'region', region, 'all',
        'all', 'all', 'all') AS (breakdown, region_name, scenario)"""
    return (
        indicators.where("pv_gdp IS NOT NULL AND NGDPD > 0")
        .selectExpr(
            "*",
            "nvl(region_name, 'unknown') region",
            "nvl(scenario, 'unknown') case_name",
        )
        .selectExpr("fiscal_year", rollup_expr, "pv_gdp", "NGDPD")
        .groupBy("fiscal_year", "breakdown", "region_name", "scenario")
        .agg(
            F.expr("count(*) AS entity_count"),
            F.expr("avg(pv_gdp) AS mean_pv_gdp"),
            F.expr("sum(pv_gdp * NGDPD) / sum(NGDPD) AS weighted_pv_gdp"),
            F.expr("max(pv_gdp) AS max_pv_gdp"),
        )
    )


def filter_alternative_scenarios(settings: DataFrame) -> DataFrame:
    """Return the non-baseline entities that were copied from another entity."""
    alternatives = settings.where("scenario != 'baseline' AND parent_id != entity_id")
    return alternatives.select("entity_id", "scenario", "parent_id")


def compute_scenario_deviations(
    ratios: DataFrame, scenarios: DataFrame, ratio_names: Sequence[str]
) -> DataFrame:
    """Compute each scenario's projected ratios minus its parent's ratios for the same year.

    `ratios` is scanned twice. The parent join comes last in the plan so that adaptive query
    execution can split the skewed partitions of a parent with many scenarios.
    """
    parent_ratios = ratios.selectExpr(
        "entity_id AS parent_id",
        "fiscal_year",
        f"struct({', '.join(ratio_names)}) AS parent",
    )
    return (
        ratios.where("NOT is_history")
        .join(scenarios, "entity_id")
        .join(parent_ratios, ["parent_id", "fiscal_year"])
        .selectExpr(
            *PANEL_KEY,
            "scenario",
            "parent_id",
            *(f"{n} - parent.{n} AS {n}_diff" for n in ratio_names),
        )
    )
