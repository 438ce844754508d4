"""Queries for risk assessment: debt limits, peer comparisons, scenarios, stress tests and early warning."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.learning.distress import train_distress_model
from debtlens.operators import comparisons
from debtlens.plans import shocks, stress
from debtlens.plans.attribution import attribute_changes
from debtlens.plans.fan_chart import build_fan_chart
from debtlens.plans.model import DebtModel
from debtlens.session import materialize, new_work_folder


def debt_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive projected years in which a debt burden exceeds the economy's limit."""
    return comparisons.find_limit_breaches(
        _load_projections_with_economy(spark, folder, *comparisons.LIMITS)
    )


def regional_debt_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the projected present value of debt to GDP by region and scenario, with subtotals."""
    return comparisons.compute_regional_ratios(
        _load_projections_with_economy(spark, folder, "pv_gdp", "NGDPD")
    )


def scenario_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deviation of each alternative scenario's debt ratios from its parent analysis."""
    model = DebtModel.from_folder(spark, folder)
    ratio_columns = ("pv_gdp", "ppg_service_exports", "debt_gdp")
    ratios = materialize(model.series("is_history", *ratio_columns), "ratios")
    return comparisons.compute_scenario_deviations(
        ratios, comparisons.filter_alternative_scenarios(model.settings), ratio_columns
    )


def change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute debt burden differences between an analysis and its parent to groups of inputs."""
    model = DebtModel.from_folder(spark, folder)
    return attribute_changes(model, ["pv_gdp", "ppg_service_exports"])


def debt_fan_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate external debt-to-GDP bands from history, with the probability of exceeding the projection."""
    return build_fan_chart(DebtModel.from_folder(spark, folder), years_ahead=10)


def depreciation_stress(spark: SparkSession, folder: str) -> DataFrame:
    """Compare debt burden and financing under a 30 percent exchange rate increase with the baseline."""
    return stress.run_depreciation_stress(
        DebtModel.from_folder(spark, folder), shock_pct=30
    )


def discount_rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the present value of public external debt at discount rates of 0, 3, 5 and 8 percent."""
    return stress.compute_discount_rate_sensitivity(
        DebtModel.from_folder(spark, folder), grid=(0, 3, 5, 8)
    )


def basis_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare results under the residency-based and currency-based definitions of external debt."""
    return stress.compare_external_debt_bases(DebtModel.from_folder(spark, folder))


def fiscal_adjustment_need(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the permanent spending cut, in percent of GDP, that repays residual financing in ten years."""
    return stress.compute_fiscal_adjustment_need(
        DebtModel.from_folder(spark, folder), years=10
    )


def macro_shock_reanalysis(spark: SparkSession, folder: str) -> DataFrame:
    """Find peak debt burdens under growth, export, transfer and fiscal shocks, and the worst case."""
    return shocks.find_worst_cases(
        shocks.compute_shock_paths(DebtModel.from_folder(spark, folder))
    )


def debt_risk_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each entity by when it breaches its economy's limits: at baseline, only under shock, or never."""
    model = DebtModel.from_folder(spark, folder)
    shock_paths = shocks.compute_shock_paths(model)
    economies = model.inputs.economies
    return comparisons.compute_risk_ratings(
        comparisons.with_economy(shock_paths, model.settings, economies)
    )


def distress_early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and predict the probability of debt distress for each labelled historical year."""
    return train_distress_model(
        DebtModel.from_folder(spark, folder), new_work_folder(spark, "distress")
    )


def _load_projections_with_economy(
    spark: SparkSession, folder: str, *names: str
) -> DataFrame:
    model = DebtModel.from_folder(spark, folder)
    return comparisons.with_economy(
        model.projected(*names), model.settings, model.inputs.economies
    )
