"""Queries for existing external loans, by creditor."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.codes import CREDITORS
from debtlens.learning.peers import cluster_creditor_mix
from debtlens.operators import old_debt
from debtlens.operators.formulas import derive_columns
from debtlens.operators.rescheduling import DebtTreatment, reschedule
from debtlens.plans import publications
from debtlens.plans.model import DebtModel
from debtlens.session import new_work_folder


def old_debt_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return annual debt service and the present value of remaining payments by creditor."""
    model = DebtModel.from_folder(spark, folder)
    return publications.publish_valuation(model, new_work_folder(spark, "valuation"))


def remaining_service_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the present value of remaining debt service as one panel column per declared creditor."""
    return DebtModel.from_folder(spark, folder).series(
        *(f"{c.lower()}_pv" for c in CREDITORS)
    )


def old_debt_pv_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total present value of existing external loans by entity and year."""
    return DebtModel.from_folder(spark, folder).series("old_ext_pv")


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative debt service due to each creditor since the start of the horizon."""
    model = DebtModel.from_folder(spark, folder)
    annual_service = old_debt.value_existing_debt(model.payments, model.settings).drop(
        "pv"
    )
    return derive_columns(
        annual_service,
        {"service_to_date": "sum(service) OVER to_date"},
        within=["creditor"],
    )


def debt_rescheduling(spark: SparkSession, folder: str) -> DataFrame:
    """Reschedule three years of bilateral and commercial debt service and compute each creditor's loss."""
    model = DebtModel.from_folder(spark, folder)
    creditor_classes = ("club", "non_club", "commercial")
    treatment = DebtTreatment(
        creditor_classes, years=range(3), forgiven_pct=20, rate=2, grace=3, maturity=10
    )
    return reschedule(
        model.payments, model.settings, model.inputs.series_catalog, treatment
    )


def creditor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the creditor concentration of each entity's existing debt."""
    model = DebtModel.from_folder(spark, folder)
    return old_debt.compute_creditor_concentration(model.payments, model.settings)


def creditor_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster entities into four peer groups by their mix of creditor classes."""
    model = DebtModel.from_folder(spark, folder)
    creditor_mix = old_debt.compute_creditor_mix(model.payments, model.settings)
    return cluster_creditor_mix(creditor_mix, new_work_folder(spark, "peers"))
