"""Queries for loan offer valuation, cost and ranking."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.learning.pricing import train_offer_rate_model
from debtlens.operators import offers
from debtlens.plans.model import DebtModel
from debtlens.plans.publications import check_offers, get_valid_offers
from debtlens.session import new_work_folder
from debtlens.sources.tables import Inputs


def offer_grant_element(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each valid offer's present value and grant element, and quarantine invalid offers."""
    valid_offers = check_offers(
        DebtModel.from_folder(spark, folder), new_work_folder(spark, "offers")
    )
    valuations = offers.value_offers(valid_offers)
    return valuations.select(
        "offer_id", "entity_id", "draw_year", "unit_pv", "grant_element", "pv"
    )


def offer_effective_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the effective annual rate of each valid offer, including its fee."""
    effective_rates = offers.compute_effective_rates(
        get_valid_offers(DebtModel.from_folder(spark, folder))
    )
    return effective_rates.select(
        "offer_id", "entity_id", "effective_rate", "fee_spread"
    )


def best_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most concessional open offers for each entity and year."""
    valuations = offers.value_offers(
        get_valid_offers(DebtModel.from_folder(spark, folder))
    )
    return offers.best_offers(valuations, places=3)


def signed_loan_service(spark: SparkSession, folder: str) -> DataFrame:
    """Compute debt service on signed loans by entity, lender and year."""
    return offers.compute_signed_loan_service(
        get_valid_offers(DebtModel.from_folder(spark, folder))
    )


def offer_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and predict each offer's rate, to impute missing rates and detect overpriced offers."""
    return train_offer_rate_model(
        Inputs(spark, folder).loan_offers, new_work_folder(spark, "pricing")
    )
