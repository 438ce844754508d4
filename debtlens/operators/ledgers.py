"""Validation and aggregation of the planned borrowing and existing debt service ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import first_failed_check, is_finite
from debtlens.operators.formulas import derive_columns
from debtlens.operators.joins import (
    balanced_join,
    by_entity,
    broadcast_if_small,
    union_entity_tables,
)
from debtlens.operators.rates import QUOTE, SORTED_QUOTES
from debtlens.operators.settings import (
    IN_HORIZON,
    IN_PROJECTION,
    PLAUSIBLE_YEAR,
    attach_settings,
)
from debtlens.operators.terms import resolve_terms
from debtlens.session import materialize

TRANCHE_COLUMNS = ("tranche_id", "entity_id", "instrument", "fiscal_year", "amount")
PAYMENT_COLUMNS = ("payment_id", "entity_id", "creditor", "fiscal_year", "amount")
HAS_VALID_YEAR_AND_AMOUNT = f"{PLAUSIBLE_YEAR} AND {is_finite('amount')}"


def creditors(catalog: DataFrame) -> DataFrame:
    """Return the code and class of each existing-debt creditor in the catalog."""
    creditor_entries = catalog.where("creditor_class IS NOT NULL")
    return creditor_entries.selectExpr("series_code AS creditor", "creditor_class")


def deduplicate_payments(old_service: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct valid payments to known creditors, with the creditor class."""
    payments = (
        old_service.where(HAS_VALID_YEAR_AND_AMOUNT).select(*PAYMENT_COLUMNS).distinct()
    )
    return payments.join(broadcast_if_small(creditors(catalog)), "creditor")


def deduplicate_tranches(disbursements: DataFrame) -> DataFrame:
    """Return distinct tranches with a valid year and amount."""
    return (
        disbursements.where(HAS_VALID_YEAR_AND_AMOUNT)
        .select(*TRANCHE_COLUMNS)
        .distinct()
    )


def net_by_year(entries: DataFrame, code_column: str, *extra_keys: Column) -> DataFrame:
    """Sum deduplicated entries by entity, code and year, net of cancellations and refunds."""
    return entries.groupBy("entity_id", code_column, "fiscal_year", *extra_keys).agg(
        F.expr("sum(amount) AS amount"), F.expr("count(*) AS line_count")
    )


def loans(
    drawings: DataFrame,
    quotes: DataFrame,
    settings: DataFrame,
    instruments: DataFrame,
    profiles: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Return one row per entity and valid instrument with disbursements in the projection period.

    `drawings` and `quotes` have one row per entity, instrument and year. The result has settings,
    terms and a `drawings` array of amounts and line counts by projection year.
    """
    keys = ("entity_id", "instrument")
    instrument_lookup = broadcast_if_small(instruments)
    facts = drawings.selectExpr(
        *keys, "struct(fiscal_year, amount, line_count) AS drawing"
    )
    facts = union_entity_tables(facts, quotes.selectExpr(*keys, QUOTE))
    grouped = (
        by_entity(facts.join(instrument_lookup, "instrument", "left_semi"), partitions)
        .groupBy(*keys)
        .agg(F.expr("collect_list(drawing) AS booked"), F.expr(SORTED_QUOTES))
    )
    return (
        resolve_terms(
            attach_settings(grouped, settings).join(instrument_lookup, "instrument"),
            profiles,
        )
        .selectExpr(
            "* EXCEPT (booked)", f"filter(booked, b -> b.{IN_PROJECTION}) AS drawings"
        )
        .where("reason IS NULL AND size(drawings) > 0")
        .drop("reason")
    )


def compute_annual_disbursements(loans: DataFrame) -> DataFrame:
    """Compute annual and cumulative disbursements for each loan and year with a valid entry."""
    keys = ("entity_id", "instrument")
    annual = loans.selectExpr(*keys, "currency", "inline(drawings)")
    annual = derive_columns(
        annual, {"cumulative": "sum(amount) OVER to_date"}, within=["instrument"]
    )
    return annual.select(
        *keys, "fiscal_year", "currency", "amount", "line_count", "cumulative"
    )


def validate_tranches(
    disbursements: DataFrame,
    settings: DataFrame,
    instruments: DataFrame,
    invalid_terms: DataFrame,
) -> DataFrame:
    """Return all tranches, with a rejection `reason` for those excluded from the schedules.

    `invalid_terms` pairs each entity with the known instruments whose terms are invalid for it.
    """
    invalid_by_entity = invalid_terms.groupBy("entity_id").agg(
        F.expr("collect_list(instrument) AS barred")
    )
    entities = settings.select("entity_id", "projection_year", "last_year")
    # Materialize for an accurate size, which determines whether the whole ledger is shuffled.
    entities = materialize(
        entities.join(invalid_by_entity, "entity_id", "left"), "borrowers"
    )
    instrument_lookup = broadcast_if_small(
        instruments.selectExpr("instrument", "true AS is_listed")
    )
    entries = balanced_join(
        disbursements, entities, ["entity_id"], "tranche_id", "left"
    )
    entries = entries.join(instrument_lookup, "instrument", "left")
    is_valid_instrument = "is_listed AND array_contains(barred, instrument) IS NOT TRUE"
    return entries.select(
        *disbursements.columns,
        _build_rejection_reason(is_valid_instrument, IN_PROJECTION),
    )


def validate_payments(
    old_service: DataFrame, settings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return all payments, with a rejection `reason` for those excluded from valuation."""
    entities = settings.select("entity_id", "first_year", "last_year")
    entries = balanced_join(old_service, entities, ["entity_id"], "payment_id", "left")
    entries = entries.join(broadcast_if_small(creditors(catalog)), "creditor", "left")
    return entries.select(
        *old_service.columns,
        _build_rejection_reason("creditor_class IS NOT NULL", IN_HORIZON),
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the distinct entries that have a rejection `reason`, with all columns."""
    return validated.where("reason IS NOT NULL").distinct()


def digest(validated: DataFrame, code_column: str) -> DataFrame:
    """Summarize a ledger: net valid entries by year and keep invalid ones as `rejected` structs."""
    rejected_entry = F.expr(
        f"IF(reason IS NULL, NULL, struct({', '.join(validated.columns)})) AS rejected"
    )
    return net_by_year(validated.distinct(), code_column, rejected_entry)


def _build_rejection_reason(is_valid_code: str, is_valid_year: str) -> Column:
    checks = {
        "entity": "last_year IS NOT NULL",
        "code": is_valid_code,
        "year": is_valid_year,
        "amount": is_finite("amount"),
    }
    return F.expr(first_failed_check(checks)).alias("reason")
