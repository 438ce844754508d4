"""Macroeconomic shocks calibrated on each entity's history, and their impact on debt.

A shock applies in the second and third projected years. It sets a rate or ratio to the lower of its
historical mean and its projection, minus one historical standard deviation:

    growth           real growth; GDP and revenue are permanently lower, spending does not adjust
    exports          export growth; exports are permanently lower, imports adjust after the shock
    transfers        current transfers and direct investment, as shares of GDP
    primary_balance  the primary balance as a share of GDP, through higher spending
    combined         all of the above at half magnitude

Foreign exchange shortfalls are financed by external borrowing on the given terms. A wider fiscal
gap is financed with treasury bills, like any other gap.

Extreme outliers relative to adjacent years are treated as unit errors and excluded from
calibration. Calibration requires two historical rates and the projected ones, and fails if the
shock would eliminate all output or exports. `sizing` indicates whether all ('full'), some ('part')
or 'none' of a case's shocks were calibrated. With 'none', the debt burden indicators are null
rather than equal to the baseline.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import literal, percent, round_to_six_decimals
from debtlens.functions.series import forward_fill, yoy_growth
from debtlens.operators.fc_debt import FC_SCHEDULE, LOAN_YEARS, UNIT_PV
from debtlens.operators.formulas import (
    derive_columns,
    get_upstream_formulas,
    get_downstream_formulas,
)
from debtlens.operators.panel import PANEL_KEY
from debtlens.operators.quality import build_unit_error_mask_formulas
from debtlens.operators.variants import spread_variants
from debtlens.plans.model import DebtModel

# The weight of each individual shock in each case.
SHOCK_CASES = {
    "baseline": {},
    "growth": {"growth": 1},
    "exports": {"exports": 1},
    "transfers": {"transfers": 1},
    "primary_balance": {"primary_balance": 1},
    "combined": dict.fromkeys(
        ("growth", "exports", "transfers", "primary_balance"), 0.5
    ),
}

_CALIBRATION_SERIES = ("NGDP_R", "BX", "BIT", "BFD", "GRG", "GE", "NGDPD", "ENDA")

# The rates and ratios to shock, as fractions, from the calibration series with unit errors masked.
_SHOCKED_RATE_FORMULAS = {
    "growth": yoy_growth("sound_NGDP_R"),
    "exports": yoy_growth("sound_BX"),
    "transfers": "try_divide(sound_BIT, sound_NGDPD)",
    "investment": "try_divide(sound_BFD, sound_NGDPD)",
    "balance": "try_divide(sound_GRG - sound_GE, sound_NGDPD * sound_ENDA)",
}
_RATES_BY_SHOCK = {
    "growth": ["growth"],
    "exports": ["exports"],
    "transfers": ["transfers", "investment"],
    "primary_balance": ["balance"],
}

# Loans that finance the `shortfall` use the standard foreign currency loan schedule.
_FINANCING_FORMULAS = {
    "drawn": """map_from_entries(
        collect_list(IF(in_shock, struct(fiscal_year, shortfall), NULL)) OVER horizon)""",
    "loan_year": f"""get({forward_fill(f"IF(fiscal_year = projection_year, {LOAN_YEARS}, NULL)")},
        fiscal_year - projection_year)""",
    **FC_SCHEDULE,
}


@dataclass(frozen=True)
class FinancingTerms:
    """Terms of the external loans that finance a foreign exchange shortfall."""

    rate: float = 6.0
    grace: int = 2
    maturity: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.grace < self.maturity:
            raise ValueError(
                "The grace period must be at least 0 and shorter than the maturity"
            )


def compute_shock_paths(
    model: DebtModel, terms: FinancingTerms = FinancingTerms()
) -> DataFrame:
    """Compute the debt burden, in percent, for each entity, shock case and projected year.

    `burden_gdp` is the present value of public external debt plus the residual bills. Series not
    affected by any shock are computed once, before an entity's rows are replicated for each case.
    """
    burden_formulas = {
        "extra_borrowing": "disbursement",
        "shocked_pv_gdp": percent("pv_ppg + pv", "NGDPD"),
        "shocked_pv_exports": percent("pv_ppg + pv", "BX"),
        "shocked_ppg_service_exports": "ppg_service_exports + "
        + percent("service", "BX"),
        "residual_gdp": percent("residual_stock", "NGDPD * ENDA"),
        "burden_gdp": "shocked_pv_gdp + nvl(residual_gdp, 0)",
    }
    size_formulas = _build_shock_size_formulas(terms)
    variants = [_build_shock_variant(weights) for weights in SHOCK_CASES.values()]
    formulas = get_upstream_formulas(
        burden_formulas, {**model.formulas, **_FINANCING_FORMULAS, **burden_formulas}
    )
    override_exprs = [sql for variant in variants for sql in variant.values()]
    panel = model.panel_for(
        [*size_formulas.values(), *override_exprs, *formulas.values()]
    )
    shocked_formulas = get_downstream_formulas(["variant", *variants[0]], formulas)
    shared_formulas = {
        name: formula
        for name, formula in formulas.items()
        if name not in shocked_formulas
    }
    panel = spread_variants(
        derive_columns(panel, size_formulas | shared_formulas), variants
    )
    output_columns = [*PANEL_KEY, "variant", "is_history", "sizing", *burden_formulas]
    return (
        derive_columns(panel, shocked_formulas, select=output_columns)
        .where("NOT is_history")
        .selectExpr(
            "entity_id",
            f"array({', '.join(map(literal, SHOCK_CASES))})[variant] AS shock",
            "sizing",
            "fiscal_year",
            *(
                f"IF(sizing = 'none', NULL, {n}) AS {n.removeprefix('shocked_')}"
                for n in burden_formulas
            ),
        )
    )


def find_worst_cases(paths: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_shock_paths` to peak values per entity and case.

    `is_worst` flags the shock with the highest peak `burden_gdp`, breaking ties by the higher mean
    burden. An entity whose burden is null under every shock has no worst case.
    """
    metrics = (
        "pv_gdp",
        "pv_exports",
        "ppg_service_exports",
        "residual_gdp",
        "burden_gdp",
    )
    severity_rank = f"""row_number() OVER (PARTITION BY entity_id ORDER BY shock = 'baseline',
        {round_to_six_decimals("peak_burden_gdp")} DESC, {round_to_six_decimals("mean_burden_gdp")} DESC, shock)"""
    is_candidate = "shock != 'baseline' AND peak_burden_gdp IS NOT NULL"
    peak_year = """max_by(fiscal_year, struct(burden_gdp, -fiscal_year))
        FILTER (WHERE burden_gdp IS NOT NULL)"""
    return (
        paths.groupBy("entity_id", "shock", "sizing")
        .agg(
            F.expr("sum(extra_borrowing) AS extra_borrowing"),
            *(F.expr(f"max({name}) AS peak_{name}") for name in metrics),
            F.expr(f"{peak_year} AS peak_year"),
            F.expr("avg(burden_gdp) AS mean_burden_gdp"),
        )
        .selectExpr("*", f"{severity_rank} = 1 AND {is_candidate} AS is_worst")
    )


def _build_shock_size_formulas(terms: FinancingTerms) -> dict[str, str]:
    """Build formulas for the financing terms and each rate's full-shock decline, `<name>_fall`."""
    formulas = {
        "in_shock": "fiscal_year - projection_year IN (1, 2)",
        "rate": f"double({terms.rate})",
        "grace": str(terms.grace),
        "maturity": str(terms.maturity),
        "profile_name": "string(NULL)",
        "pct_by_age": "array(0D)",
        "unit_pv": f"IF(fiscal_year - projection_year IN (0, 1, 2), {UNIT_PV}, 0)",
        "shortfall": "0D",
        "sizing": "'full'",
    }
    for code in _CALIBRATION_SERIES:
        formulas |= build_unit_error_mask_formulas(code, f"sound_{code}")
    for name, rate_expr in _SHOCKED_RATE_FORMULAS.items():
        rate_col = f"{name}_rate"
        historical_rate = f"IF(is_history, {name}_rate, NULL)"
        floor = f"least(avg({historical_rate}) OVER horizon, {rate_col}) - stddev({historical_rate}) OVER horizon"
        is_growth_rate = name in ("growth", "exports")
        is_valid = f"{rate_col} IS NOT NULL AND {name}_floor {'> -1' if is_growth_rate else 'IS NOT NULL'}"
        formulas |= {
            rate_col: rate_expr,
            f"{name}_floor": floor,
            f"{name}_sized": f"min(IF(in_shock, ({is_valid}) IS TRUE, NULL)) OVER horizon IS TRUE",
            f"{name}_fall": f"IF(in_shock AND {name}_sized, {rate_col} - {name}_floor, 0)",
        }
        if is_growth_rate:
            level_factor = (
                f"IF({name}_fall > 0, (1 + {name}_floor) / (1 + {rate_col}), 1)"
            )
            formulas[f"{name}_log_level"] = f"sum(ln({level_factor})) OVER to_date"
    return formulas


def _build_shock_variant(weights: dict[str, float]) -> dict[str, str]:
    growth, exports, transfers, primary_balance = (
        weights.get(name, 0) for name in _RATES_BY_SHOCK
    )
    gdp_factor = f"exp({growth} * growth_log_level)"
    export_factor = f"exp({exports} * exports_log_level)"
    lost_exports = f"IF(in_shock, nvl(BX * (1 - {export_factor}), 0), 0)"
    lost_inflows = f"nvl({transfers} * (transfers_fall + investment_fall) * NGDPD, 0)"
    calibration_flags = [
        f"{rate}_sized" for shock in weights for rate in _RATES_BY_SHOCK[shock]
    ] or ["true"]
    return {
        "NGDPD": f"NGDPD * {gdp_factor}",
        "GRG": f"GRG - (GRG - nvl(GRGG, 0)) * (1 - {gdp_factor})",
        "GE": f"GE + nvl({primary_balance} * balance_fall * NGDPD * ENDA, 0)",
        "BX": f"BX * {export_factor}",
        "shortfall": f"greatest({lost_exports} + {lost_inflows}, 0)",
        "sizing": f"IF({' AND '.join(calibration_flags)}, 'full', IF({' OR '.join(calibration_flags)}, 'part', 'none'))",
    }
