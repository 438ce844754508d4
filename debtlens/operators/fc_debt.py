"""Amortization schedules for new foreign currency borrowing. Amounts are in USD."""

from pyspark.sql import DataFrame

from debtlens.functions.finance import discount_factor, remaining_pv
from debtlens.functions.scalar import (
    finite_or_null,
    floor_at_zero,
    round_to_six_decimals,
)
from debtlens.operators.formulas import derive_columns

FC_MEASURES = ("disbursement", "principal", "interest", "stock", "pv")

# Principal due at `age` on a loan of 100. Uses the repayment profile if there is one, otherwise
# equal installments after the grace period.
_UNIT_PRINCIPAL = f"""CASE
    WHEN profile_name IS NOT NULL THEN nvl({finite_or_null("get(pct_by_age, age)")}, 0)
    WHEN age > grace AND age <= maturity THEN 100 / (maturity - grace)
    ELSE 0 END"""

_UNIT_LOAN = {
    "principal": _UNIT_PRINCIPAL,
    "stock": "100 - sum(principal) OVER to_date",
    "interest": "nvl(rate / 100 * (100 - sum(principal) OVER earlier), 0)",
    "pv": remaining_pv("principal + interest", time="age"),
}

# Present value of a loan of 100 at disbursement. Equals the first `pv` of its schedule, but is
# computed without generating the schedule rows.
UNIT_PV = f"""aggregate(
    sequence(0, least(last_year - projection_year, IF(profile_name IS NULL, maturity, NULL))),
    struct(100D AS owed, 0D AS worth),
    (loan, age) -> struct(
        loan.owed - {_UNIT_PRINCIPAL} AS owed,
        loan.worth + IF(age = 0, 0, {_UNIT_PRINCIPAL} + rate / 100 * loan.owed)
            * {discount_factor("age")} AS worth),
    loan -> loan.worth)"""


def _stock_expr(balance: str) -> str:
    return round_to_six_decimals(floor_at_zero(balance))


# Principal due in a year: one equal installment for each disbursement currently in repayment.
_PRINCIPAL = (
    "(past.started + flow.starting - (past.finished + flow.ended)) / (maturity - grace)"
)
_INTEREST = f"rate / 100 * {_stock_expr('past.balance')}"

# Recurrence for a loan year, given the previous state (`past`) and the current flows (`flow`).
# Present value is rolled forward following its definition. A closed form would divide by the
# discount factor, which amplifies rounding errors without bound at high rates and long horizons.
_LOAN_YEAR = {
    "disbursement": "flow.disbursement",
    "starting": "flow.starting",
    "ended": "flow.ended",
    "cumulative": "past.cumulative + flow.disbursement",
    "started": "past.started + flow.starting",
    "finished": "past.finished + flow.ended",
    "principal": _PRINCIPAL,
    "interest": _INTEREST,
    "balance": f"past.balance + (flow.disbursement - {_PRINCIPAL})",
    "worth": f"""greatest(past.worth * (1 + discount_rate / 100) - {_PRINCIPAL} - {_INTEREST}, 0)
        + flow.disbursement * unit_pv / 100""",
}
_NEXT_YEAR = (
    f"struct({', '.join(f'{sql} AS {name}' for name, sql in _LOAN_YEAR.items())})"
)

# Computes all projected years of a loan in one fold, from its terms, `unit_pv` and the `drawn` map
# of disbursements by year.
LOAN_YEARS = f"""aggregate(
    transform(sequence(projection_year, last_year), year -> struct(
        nvl(drawn[year], 0) AS disbursement,
        nvl(drawn[year - grace - 1], 0) AS starting,
        nvl(drawn[year - maturity - 1], 0) AS ended)),
    array(struct({", ".join(f"0D AS {name}" for name in _LOAN_YEAR)})),
    (years, flow) -> concat(years, transform(slice(years, -1, 1), past -> {_NEXT_YEAR})),
    years -> slice(years, 2, size(years)))"""

# Schedule column expressions, where `loan_year` is one element of `LOAN_YEARS`.
FC_SCHEDULE = {
    **{
        name: f"loan_year.{name}"
        for name in ("disbursement", "cumulative", "starting", "ended")
    },
    "principal": "loan_year.principal",
    "interest": "loan_year.interest",
    "service": "loan_year.principal + loan_year.interest",
    "stock": _stock_expr("loan_year.balance"),
    "drawn_pv": "loan_year.disbursement * unit_pv / 100",
    "pv": _stock_expr("loan_year.worth"),
}


def expand_profiles_by_age(profiles: DataFrame) -> DataFrame:
    """Explode repayment profiles into one row per age, replacing null or non-finite `pct` by 0."""
    exploded = profiles.selectExpr(
        "profile_name", "posexplode(pct_by_age) AS (age, pct)"
    )
    return exploded.selectExpr(
        "profile_name", "age", f"nvl({finite_or_null('pct')}, 0) AS pct"
    )


def build_unit_loan_schedules(terms: DataFrame) -> DataFrame:
    """Build the schedule of a loan of 100 per foreign currency instrument, up to the horizon."""
    terms_by_age = terms.where("currency = 'FC'").selectExpr(
        "*", "explode(sequence(0, last_year - projection_year)) AS age"
    )
    return derive_columns(terms_by_age, _UNIT_LOAN, within=["instrument"], along="age")


def build_fc_schedule(loans: DataFrame) -> DataFrame:
    """Build a schedule with one row per foreign currency loan and projected year.

    Each disbursement is repaid in equal installments. A repayment profile affects only its present
    value at disbursement.
    """
    return (
        loans.where("currency = 'FC'")
        .selectExpr(
            "* EXCEPT (drawings, quotes, pct_by_age)",
            "map_from_arrays(drawings.fiscal_year, drawings.amount) AS drawn",
            f"{UNIT_PV} AS unit_pv",
        )
        .selectExpr(
            "* EXCEPT (drawn)", f"posexplode({LOAN_YEARS}) AS (elapsed, loan_year)"
        )
        .selectExpr(
            "* EXCEPT (elapsed, loan_year)",
            "projection_year + elapsed AS fiscal_year",
            *(f"{sql} AS {name}" for name, sql in FC_SCHEDULE.items()),
        )
    )
