"""What-if analyses. Each computes all of its variants in a single pass over the inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.finance import rollover_balance
from debtlens.functions.scalar import percent
from debtlens.operators.panel import PANEL_KEY
from debtlens.plans.model import DebtModel


def run_depreciation_stress(model: DebtModel, shock_pct: float = 30) -> DataFrame:
    """Compare debt burden and financing with and without a permanent currency depreciation.

    The shock applies after the first projected year and reduces GDP in dollars proportionally.
    """
    factor = f"IF(fiscal_year > projection_year, {1 + shock_pct / 100}D, 1)"
    shock = {
        "ENDA": f"ENDA * {factor}",
        "ENDE": f"ENDE * {factor}",
        "NGDPD": f"NGDPD / {factor}",
    }
    metrics = ("pv_gdp", "financing_gap", "residual_stock")
    variant_results = model.projected(*metrics, variants=[{}, shock])
    columns = {
        name + suffix: (name, variant)
        for name in metrics
        for variant, suffix in enumerate(("", "_stressed"))
    }
    return _pivot_variants(variant_results, columns)


def compute_discount_rate_sensitivity(
    model: DebtModel, grid: Sequence[float] = (0, 3, 5, 8)
) -> DataFrame:
    """Compute the present value of public external debt at each discount rate in `grid`.

    Results start from the last historical year.
    """
    metrics = ("pv_old", "pv_new", "pv_ppg")
    variants = [{"discount_rate": str(rate)} for rate in grid]
    grid_rate = f"array({', '.join(map(str, grid))})[variant] AS grid_rate"
    return (
        model.series("projection_year", *metrics, variants=variants)
        .where("fiscal_year >= projection_year - 1")
        .selectExpr("entity_id", grid_rate, "fiscal_year", *metrics)
    )


def compare_external_debt_bases(model: DebtModel) -> DataFrame:
    """Compare residency- and currency-based public external debt, with each entity's chosen basis."""
    bases = {
        "residency": {"residency_based": "true"},
        "currency": {"residency_based": "false"},
    }
    variant_results = model.series(
        "ppg_stock", "pv_ppg", "NGDPD", variants=list(bases.values())
    )
    columns = {
        f"{measure}_{basis}": (series, variant)
        for measure, series in (("stock", "ppg_stock"), ("pv", "pv_ppg"))
        for variant, basis in enumerate(bases)
    }
    difference = percent("stock_residency - stock_currency", "gdp")
    return (
        _pivot_variants(variant_results, columns | {"gdp": ("NGDPD", 0)})
        .join(model.settings.select("entity_id", "residency_based"), "entity_id")
        .selectExpr(
            *PANEL_KEY, "residency_based", *columns, f"{difference} AS stock_diff_gdp"
        )
    )


def compute_fiscal_adjustment_need(model: DebtModel, years: int = 10) -> DataFrame:
    """Compute the permanent spending cut (% of GDP) that eliminates residual bills after `years`.

    The stock of bills is linear in spending, so there is a closed-form solution: divide the stock
    by cumulative GDP compounded at the same interest rates.
    """
    formulas = {
        "target_year": f"least(projection_year + {years}, last_year)",
        "saved_gdp": rollover_balance("NGDPD * ENDA", "_bill_carry"),
        "is_solvable": """min(is_history OR (NGDPD > 0 AND ENDA > 0 AND _bill_carry > 0) IS TRUE)
            OVER to_date""",
        "adjustment_pct": percent("residual_stock", "saved_gdp"),
    }
    output_columns = ("target_year", "residual_stock", "adjustment_pct")
    return (
        model.with_formulas(formulas)
        .series("is_solvable", *output_columns)
        .where(
            "fiscal_year = target_year AND is_solvable AND residual_stock IS NOT NULL"
        )
        .select("entity_id", *output_columns)
    )


def _pivot_variants(
    variant_results: DataFrame, columns: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Pivot to one row per entity and year, with one column per (series, variant) pair."""
    agg_exprs = (
        F.expr(f"max(IF(variant = {variant}, {series}, NULL)) AS {name}")
        for name, (series, variant) in columns.items()
    )
    return variant_results.groupBy(*PANEL_KEY).agg(*agg_exprs)
