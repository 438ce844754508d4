"""Schedules for new local currency borrowing. A vintage is one year's issue of one instrument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.codes import FX_CODES
from debtlens.functions.finance import remaining_pv, annual_yield
from debtlens.operators.formulas import get_analysis_keys, derive_columns
from debtlens.operators.panel import yearly_value_expr
from debtlens.operators.rates import rate_for_year_expr
from debtlens.operators.variants import (
    Variants,
    apply_variants,
    restrict_variants_to_columns,
)

SUMMED_MEASURES = (
    "principal_lcu",
    "interest_lcu",
    "stock_lcu",
    "principal_usd",
    "interest_usd",
    "stock_usd",
    "pv_usd",
)
LC_MEASURES = (
    "disbursement_lcu",
    "cumulative_lcu",
    "disbursement_usd",
    *SUMMED_MEASURES,
)


def _balance_at_age_expr(age: str) -> str:
    return f"issued * least((maturity - ({age})) / (maturity - grace), 1)"


# Convert flows at the annual average exchange rate and stocks at the year-end rate.
_VINTAGE_FORMULAS = {
    "disbursement_lcu": "IF(age = 0, issued, 0)",
    "principal_lcu": "IF(age > grace, issued / (maturity - grace), 0)",
    "stock_lcu": _balance_at_age_expr("age"),
    "interest_lcu": f"IF(age = 0, 0, rate / 100 * {_balance_at_age_expr('age - 1')})",
    "disbursement_usd": "try_divide(disbursement_lcu, ENDA)",
    "principal_usd": "try_divide(principal_lcu, ENDA)",
    "interest_usd": "try_divide(interest_lcu, ENDA)",
    "stock_usd": "try_divide(stock_lcu, ENDE)",
    "service_usd": "nvl(principal_usd, 0) + nvl(interest_usd, 0)",
    "npv_usd": remaining_pv("service_usd", time="age"),
    "pv_usd": "least(stock_usd, npv_usd)",
    "drawn_pv": "IF(age = 0, pv_usd, 0)",
}


def build_issuances(
    loans: DataFrame, years: str = "sort_array(map_keys(drawn))"
) -> DataFrame:
    """Return one row per vintage, with the amount `issued` in `issue_year` and its fixed `rate`."""
    return (
        loans.where("currency = 'LC'")
        .selectExpr(
            "*", "map_from_arrays(drawings.fiscal_year, drawings.amount) AS drawn"
        )
        .selectExpr("*", f"explode({years}) AS issue_year")
        .selectExpr(
            "* EXCEPT (rate)",
            "nvl(drawn[issue_year], 0) AS issued",
            f"{rate_for_year_expr('issue_year')} AS rate",
        )
    )


def expand_vintage_years(vintages: DataFrame, term: str = "maturity") -> DataFrame:
    """Explode each vintage into yearly rows, from issuance to the end of its term or the horizon.

    Years are generated in descending order, which makes the sort for present values cheap.
    """
    ages = f"explode(sequence(least({term}, last_year - issue_year), 0)) AS age"
    return vintages.selectExpr("*", ages).selectExpr(
        "*", "issue_year + age AS fiscal_year"
    )


def build_lc_vintage_schedules(
    loans: DataFrame, exchange_rates: DataFrame, variants: Variants = ()
) -> DataFrame:
    """Build each vintage's schedule, capping its present value at its outstanding stock.

    `exchange_rates` is the output of `pack_entities`. If `loans` has a `variant` column, `variants`
    may modify those rates.
    """
    return _derive_vintage_schedule(
        expand_vintage_years(
            build_issuances(_with_exchange_rates(loans, exchange_rates))
        ),
        variants,
    )


def lc_schedule(loans: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Sum vintage schedules into one row per local currency loan and projection year."""
    # Years with no issuance get a single-row, zero-amount vintage so the result has no gaps.
    vintages = build_issuances(
        _with_exchange_rates(loans, exchange_rates),
        years="sequence(projection_year, last_year)",
    )
    dimensions = ("currency", "sub_group", "creditor_group", "residency_based")
    measures = (
        "disbursement_lcu",
        *SUMMED_MEASURES,
        "service_usd",
        "npv_usd",
        "drawn_pv",
    )
    annual_totals = (
        _derive_vintage_schedule(
            expand_vintage_years(vintages, term="IF(issued = 0, 0, maturity)")
        )
        .groupBy(*get_analysis_keys(loans), "instrument", "fiscal_year", *dimensions)
        .agg(
            F.expr("sum(disbursement_usd) AS disbursement_usd"),
            *(F.expr(f"nvl(sum({measure}), 0) AS {measure}") for measure in measures),
        )
    )
    return derive_columns(
        annual_totals,
        {"cumulative_lcu": "sum(disbursement_lcu) OVER to_date"},
        ["instrument"],
    )


def dollar_cost(vintages: DataFrame) -> DataFrame:
    """Compute each loan's annual USD cost as a percentage, including currency depreciation.

    Only vintages whose USD payments are all known and positive can be priced.
    """
    repaid = vintages.where(
        "issued > 1e-6 AND rate >= 0 AND maturity <= last_year - issue_year"
    )
    can_be_priced = "min(nvl(ENDA, 0)) OVER horizon > 0"
    cash_flows_by_age = (
        derive_columns(repaid, {"priced": can_be_priced}, ["instrument", "issue_year"])
        .where("priced")
        .groupBy("entity_id", "instrument", "age")
        .agg(
            F.expr("count(*) AS vintage_count"),
            F.expr("sum(disbursement_usd) AS proceeds"),
            F.expr("sum(service_usd) AS due"),
        )
    )
    return (
        cash_flows_by_age.groupBy("entity_id", "instrument")
        .agg(
            F.expr("int(max(vintage_count)) AS vintage_count"),
            F.expr("sum(proceeds) AS proceeds_usd"),
            F.expr(
                "sort_array(collect_list(IF(age > 0, struct(age, due), NULL))).due AS dues"
            ),
        )
        .selectExpr(
            "* EXCEPT (dues)", f"{annual_yield('dues', 'proceeds_usd')} AS dollar_cost"
        )
    )


def _with_exchange_rates(loans: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    rates = exchange_rates.select(
        "entity_id", *FX_CODES, *(f"{code}_trend" for code in FX_CODES)
    )
    return loans.join(rates.hint("merge"), "entity_id", "left")


def _derive_vintage_schedule(years: DataFrame, variants: Variants = ()) -> DataFrame:
    rate_exprs = (f"{yearly_value_expr(code)} AS {code}" for code in FX_CODES)
    years = years.selectExpr("* EXCEPT (ENDA, ENDE)", *rate_exprs)
    years = apply_variants(years, restrict_variants_to_columns(variants, FX_CODES))
    return derive_columns(years, _VINTAGE_FORMULAS, within=["instrument", "issue_year"])
