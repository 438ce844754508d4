"""Data quality checks to run on reported figures before an analysis is used."""

from pyspark.sql import DataFrame

from debtlens.codes import LOCAL_DEBT_KINDS
from debtlens.functions.scalar import let, literal, round_to_six_decimals
from debtlens.operators.cells import CELL_KEY
from debtlens.operators.formulas import derive_columns
from debtlens.operators.panel import PANEL_KEY

# Tolerance for input rounding. The last digit keeps six-decimal values off the boundary.
ROUNDING_TOLERANCE = 0.0500005
UNIT_ERROR_FACTOR = 200

# Each rule is a component minus its total, which is at most 0 for consistent inputs.
ACCOUNTING_RULES = {
    "grants": "GRGG - GRG",
    "commodity_exports": "nvl(Com_fuel_ex, 0) + nvl(Com_nfuel_ex, 0) - BX",
    "commodity_imports": "nvl(Com_fuel_im, 0) + nvl(Com_nfuel_im, 0) - BM",
    "short_term": f"greatest({', '.join(f'D_{kind}_st - D_{kind}' for kind in LOCAL_DEBT_KINDS)})",
    "old_principal": "OLD_TOTAL_P - svc_total",
    "arrears": "EXT_ARREARS - PPG_X_MLT",
}

_NEIGHBOUR_MEDIAN = (
    "get(nearby, (size(nearby) - 1) DIV 2) / 2 + get(nearby, size(nearby) DIV 2) / 2"
)


def find_rule_violations(
    excesses: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Unpivot a panel with one column per rule and return the excesses above `tolerance`."""
    rules = [column for column in excesses.columns if column not in PANEL_KEY]
    stack_args = ", ".join(f"{literal(rule)}, {rule}" for rule in rules)
    stack_expr = f"stack({len(rules)}, {stack_args}) AS (rule_name, excess)"
    return excesses.selectExpr(*PANEL_KEY, stack_expr).where(f"excess > {tolerance}")


def find_unit_errors(
    observations: DataFrame, factor: float = UNIT_ERROR_FACTOR
) -> DataFrame:
    """Find values over `factor` times the median magnitude of nonzero neighbours within 2 years."""
    neighbours = {
        f"{func}_{offset}": f"""IF(abs({func}(fiscal_year, {offset}) OVER years - fiscal_year) <= 2,
            {func}(nullif(abs(amount), 0), {offset}) OVER years, NULL)"""
        for func in ("lag", "lead")
        for offset in (1, 2)
    }
    magnitudes = ", ".join(neighbours)
    return (
        derive_columns(observations, neighbours, within=["series_code"])
        .where(
            f"abs(amount) >= {factor} * least({magnitudes})"
        )  # Skip the median for most rows.
        .selectExpr(
            *CELL_KEY,
            "amount",
            f"sort_array(array_compact(array({magnitudes}))) AS nearby",
        )
        .selectExpr(
            "* EXCEPT (nearby)",
            f"{_NEIGHBOUR_MEDIAN} AS typical",
            "try_divide(abs(amount), typical) AS ratio",
            "size(nearby) AS neighbour_count",
        )
        .where(f"neighbour_count >= 2 AND {round_to_six_decimals('ratio')} > {factor}")
    )


def build_unit_error_mask_formulas(series: str, name: str) -> dict[str, str]:
    """Build formulas for column `name`: `series` with values `find_unit_errors` flags nulled."""
    neighbours_column = f"_{name}_around"
    neighbours = (
        f"{func}({series}, {n}) OVER years" for func in ("lag", "lead") for n in (1, 2)
    )
    magnitudes = f"sort_array(filter(transform({neighbours_column}, other -> abs(other)), other -> other > 0))"
    is_outlier = f"size(nearby) >= 2 AND abs({series}) > {UNIT_ERROR_FACTOR} * ({_NEIGHBOUR_MEDIAN})"
    min_magnitude = (
        f"least({', '.join(f'abs({neighbours_column}[{n}])' for n in range(4))})"
    )
    is_candidate = f"abs({series}) > {UNIT_ERROR_FACTOR} * {min_magnitude}"
    return {
        neighbours_column: f"array({', '.join(neighbours)})",
        name: f"IF({is_candidate} AND {let('nearby', magnitudes, is_outlier)}, NULL, {series})",
    }
