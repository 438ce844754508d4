"""Borrowing terms per entity and instrument."""

from pyspark.sql import DataFrame

from debtlens.functions.scalar import first_failed_check, is_finite
from debtlens.operators.joins import broadcast_if_small
from debtlens.operators.rates import MEAN_RATE

_LABEL_COLUMNS = ("profile_name", "sub_group", "creditor_group")
TERMS = ("currency", "is_external", "rate", "grace", "maturity", *_LABEL_COLUMNS)

_CHECKS = {
    "currency": "currency IN ('FC', 'LC')",
    "repayment_period": "0 <= grace AND grace < maturity",
    "rate": f"currency = 'LC' OR {is_finite('rate')}",
    "profile": "currency = 'LC' OR profile_name IS NULL OR profile_exists",
}


def resolve_terms(instrument_quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve and validate terms for rows holding entity settings, an instrument and its `quotes`.

    External loans use their stated rate, and locally issued foreign currency debt uses the mean of
    its rate curve. Local currency debt gets a null rate because each vintage has its own. `reason`
    holds the first failed check, or null if the terms are valid.
    """
    return (
        instrument_quotes.selectExpr(
            f"* EXCEPT (rate, {', '.join(_LABEL_COLUMNS)})",
            f"CASE WHEN currency = 'FC' THEN IF(is_external, rate, {MEAN_RATE}) END AS rate",
            *(f"nullif({column}, '') AS {column}" for column in _LABEL_COLUMNS),
        )
        .join(
            broadcast_if_small(profiles.selectExpr("*", "true AS profile_exists")),
            "profile_name",
            "left",
        )
        .selectExpr(
            "* EXCEPT (profile_exists)", f"{first_failed_check(_CHECKS)} AS reason"
        )
    )
