"""Debt service and present value of existing external loans by creditor, in USD."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.codes import CREDITOR_CLASSES, CREDITORS
from debtlens.functions.finance import discount_factor, remaining_pv
from debtlens.functions.scalar import literal, round_to_six_decimals
from debtlens.operators.formulas import derive_columns
from debtlens.operators.ledgers import net_by_year
from debtlens.operators.panel import densify
from debtlens.operators.settings import IN_PROJECTION, attach_settings

NEGLIGIBLE_AMOUNT = 1e-6
CLASS_SHARES = tuple(f"{name}_share" for name in CREDITOR_CLASSES)

# Maps each existing-debt series in the panel to a predicate selecting the payments it sums.
OLD_DEBT_SERIES = {
    **{code.lower(): f"creditor = {literal(code)}" for code in CREDITORS},
    **{f"svc_{name}": f"creditor_class = {literal(name)}" for name in CREDITOR_CLASSES},
    "svc_all_creditors": "true",
}


def service_pv_expr(
    service: str, lookback_years: int = 2, window: str = "later"
) -> str:
    """Return SQL for the PV of remaining service, from `lookback_years` before the projection."""
    pv_expr = remaining_pv(service, window=window)
    return f"IF(fiscal_year >= projection_year - {lookback_years}, {pv_expr}, NULL)"


def build_service_series(payments: DataFrame, names: Iterable[str]) -> DataFrame:
    """Build the named `OLD_DEBT_SERIES` in long format."""
    matching_codes = ", ".join(
        f"IF({OLD_DEBT_SERIES[name]}, {literal(name)}, NULL)" for name in names
    )
    entries = payments.selectExpr(
        "*", f"explode(array({matching_codes})) AS series_code"
    )
    return net_by_year(entries.where("series_code IS NOT NULL"), "series_code")


def value_existing_debt(
    payments: DataFrame, settings: DataFrame, lookback_years: int = 2
) -> DataFrame:
    """Compute debt service and the PV of remaining service for each creditor and horizon year."""
    annual_service = densify(
        net_by_year(payments, "creditor"), settings, series="creditor"
    )
    formulas = {
        "service": "nvl(amount, 0)",
        "pv": service_pv_expr("service", lookback_years, "from_end"),
    }
    valued = derive_columns(annual_service, formulas, within=["creditor"])
    return valued.select("entity_id", "creditor", "fiscal_year", *formulas)


def compute_creditor_concentration(
    payments: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute each entity's creditor concentration by present value in its last historical year."""
    pv_expr = f"sum(amount * {discount_factor('fiscal_year - projection_year + 1')})"
    sort_key = f"struct(-{round_to_six_decimals('claim')} AS place, creditor, claim)"
    top3_claims = "slice(sort_array(ranked.claim, false), 1, 3)"
    return (
        _get_projected_service(payments, settings, "creditor")
        .groupBy("entity_id", "creditor")
        .agg(F.expr(f"{pv_expr} AS claim"))
        .where(f"claim > {NEGLIGIBLE_AMOUNT}")
        .groupBy("entity_id")
        .agg(
            F.expr("sum(claim) AS total_pv"),
            F.expr(f"sort_array(collect_list({sort_key})) AS ranked"),
        )
        .selectExpr(
            "entity_id",
            "size(ranked) AS creditor_count",
            "total_pv",
            "aggregate(ranked, 0D, (total, r) -> total + pow(r.claim / total_pv, 2)) AS hhi",
            "ranked[0].creditor AS top_creditor",
            "ranked[0].claim / total_pv AS top_share",
            f"aggregate({top3_claims}, 0D, (total, c) -> total + c) / total_pv AS top3_share",
        )
    )


def compute_creditor_mix(payments: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute each creditor class's share of an entity's projected debt service."""
    class_totals = (
        F.expr(
            f"greatest(sum(IF(creditor_class = {literal(name)}, amount, 0)), 0) AS {name}"
        )
        for name in CREDITOR_CLASSES
    )
    total = " + ".join(CREDITOR_CLASSES)
    return (
        _get_projected_service(payments, settings, "creditor_class")
        .groupBy("entity_id")
        .agg(*class_totals)
        .where(f"{total} > {NEGLIGIBLE_AMOUNT}")
        .selectExpr(
            "entity_id", *(f"{c} / ({total}) AS {c}_share" for c in CREDITOR_CLASSES)
        )
    )


def _get_projected_service(
    payments: DataFrame, settings: DataFrame, code_column: str
) -> DataFrame:
    annual_service = net_by_year(payments, code_column).repartition("entity_id")
    return attach_settings(annual_service, settings).where(IN_PROJECTION)
