"""Individual loan offers, each with its own terms. Schedules are in USD per 100 disbursed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.finance import annual_yield
from debtlens.functions.scalar import (
    finite_or_null,
    first_failed_check,
    is_finite,
    let,
    round_to_six_decimals,
)
from debtlens.operators.joins import balanced_join, broadcast_if_small
from debtlens.operators.settings import SETTINGS

MAX_MATURITY = 100

_CHECKS = {
    "entity": "last_year IS NOT NULL",
    "year": "draw_year BETWEEN projection_year AND last_year",
    "amount": f"amount > 0 AND {is_finite('amount')}",
    "rate": "rate BETWEEN 0 AND 100",
    "fee": "nvl(fee_pct, 0) BETWEEN 0 AND 50",
    "repayment_period": f"0 <= grace AND grace < maturity AND maturity <= {MAX_MATURITY}",
    "profile": "nvl(profile_name, '') = '' OR owed_by_age IS NOT NULL",
}

# A profile's outstanding balance by age. Repayments start at age 1 and are capped at the balance.
_BALANCE_BY_AGE = f"""aggregate(
    sequence(1, {MAX_MATURITY}),
    array(100D),
    (owed, age) -> array_append(owed,
        greatest(element_at(owed, -1) - greatest({finite_or_null("get(pct_by_age, age)")}, 0), 0)))"""


def _balance_at_age_expr(age: str) -> str:
    """Return SQL for the balance after the repayment at `age`. Any remainder is due at maturity."""
    return f"""CASE
        WHEN {age} >= maturity THEN 0
        WHEN owed_by_age IS NOT NULL THEN get(owed_by_age, {age})
        ELSE 100 * least((maturity - ({age})) / (maturity - grace), 1) END"""


_PAYMENTS = f"""transform(
    sequence(1, maturity), age -> {_balance_at_age_expr("age - 1")} * (1 + rate / 100) - {_balance_at_age_expr("age")})"""


def validate_offers(
    offers: DataFrame, settings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join offers to their settings and profile, and add a rejection `reason` (null if valid)."""
    balances = profiles.where("profile_name != ''")
    balances = balances.selectExpr("profile_name", f"{_BALANCE_BY_AGE} AS owed_by_age")
    entities = settings.select("entity_id", *SETTINGS)
    return (
        balanced_join(offers, entities, ["entity_id"], "offer_id", "left")
        .join(broadcast_if_small(balances), "profile_name", "left")
        .selectExpr("*", f"{first_failed_check(_CHECKS)} AS reason")
    )


def value_offers(valid_offers: DataFrame) -> DataFrame:
    """Add each offer's lifetime present value and grant element (its concessional share)."""
    unit_pv = f"""aggregate(
        reverse({_PAYMENTS}), 0D, (rest, due) -> (rest + due) / (1 + discount_rate / 100))"""
    return valid_offers.selectExpr("*", f"{unit_pv} AS unit_pv").selectExpr(
        "*",
        "100 - unit_pv - nvl(fee_pct, 0) AS grant_element",
        "amount * unit_pv / 100 AS pv",
    )


def compute_effective_rates(valid_offers: DataFrame) -> DataFrame:
    """Add the effective annual rate, including the fee, and its spread over the nominal rate."""
    yield_expr = annual_yield(_PAYMENTS, "100 - fee_pct")
    rate_with_fee = let("found", yield_expr, "IF(found < rate, rate, found)")
    return valid_offers.selectExpr(
        "*",
        f"IF(fee_pct > 0, {rate_with_fee}, rate) AS effective_rate",
        "effective_rate - rate AS fee_spread",
    )


def best_offers(valued_offers: DataFrame, places: int = 3) -> DataFrame:
    """Return the most concessional unsigned offers per entity and year; larger amounts win ties.

    Candidates are counted in a separate aggregation so the window only computes a rank. Spark can
    then apply the top-N limit before the shuffle, however many offers an entity has.
    """
    keys = ["entity_id", "draw_year"]
    candidates = valued_offers.where("is_signed IS NOT TRUE")
    rank = f"""row_number() OVER (PARTITION BY entity_id, draw_year
        ORDER BY {round_to_six_decimals("grant_element")} DESC, amount DESC, offer_id)"""
    counts = candidates.groupBy(*keys).agg(F.expr("count(*) AS candidate_count"))
    output_columns = ("offer_id", "lender", "amount", "grant_element")
    ranked = candidates.selectExpr(*keys, f"{rank} AS place", *output_columns)
    return ranked.where(f"place <= {places}").join(counts, keys)


def compute_signed_loan_service(valid_offers: DataFrame) -> DataFrame:
    """Sum flows and balances of signed loans by entity, lender and year, within the horizon."""
    principal = f"{_balance_at_age_expr('age - 1')} - {_balance_at_age_expr('age')}"
    interest = f"rate / 100 * {_balance_at_age_expr('age - 1')}"
    return (
        valid_offers.where("is_signed")
        .selectExpr(
            "*", "nvl(nullif(lower(trim(lender)), ''), 'unknown') AS lender_key"
        )
        .selectExpr(
            "*", "explode(sequence(0, least(maturity, last_year - draw_year))) AS age"
        )
        .groupBy("entity_id", "lender_key", F.expr("draw_year + age AS fiscal_year"))
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("sum(IF(age = 0, amount, 0)) AS disbursement"),
            F.expr(f"sum(IF(age = 0, 0, amount / 100 * ({principal}))) AS principal"),
            F.expr(f"sum(IF(age = 0, 0, amount / 100 * {interest})) AS interest"),
            F.expr(f"sum(amount / 100 * {_balance_at_age_expr('age')}) AS stock"),
        )
    )
