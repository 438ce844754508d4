"""Queries for debt analysis indicators. Each returns one row per entity and year in its horizon."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.codes import CREDITOR_CLASSES
from debtlens.indicators import (
    external_debt,
    local_debt,
    macro,
    get_output_names,
    public_debt,
    public_finance,
    sustainability,
)
from debtlens.plans.model import DebtModel


def macro_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return balance of payments, output, exchange rate and revenue series, filling nulls with 0."""
    return _compute_indicators(spark, folder, macro.BASE_SERIES)


def government_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue excluding grants (in USD and percent of GDP) and grants (in USD)."""
    return _compute_indicators(spark, folder, macro.GOVERNMENT_REVENUE)


def growth_and_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute real growth, the USD GDP deflator and deflator growth."""
    return _compute_indicators(spark, folder, macro.GROWTH_AND_INFLATION)


def deflator_and_depreciation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-on-year deflator ratio and the local currency's USD value and depreciation."""
    return _compute_indicators(spark, folder, macro.DEFLATOR_AND_DEPRECIATION)


def growth_and_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return growth, inflation and depreciation indicators in one table."""
    return _compute_indicators(
        spark, folder, macro.GROWTH_AND_INFLATION, macro.DEFLATOR_AND_DEPRECIATION
    )


def fiscal_and_trade_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute primary and trade balances, transfers and FDI, with GDP ratios for the external items."""
    return _compute_indicators(spark, folder, macro.BALANCES, macro.PERCENT_OF_GDP)


def percent_of_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trade, transfers and direct investment in percent of GDP."""
    return _compute_indicators(spark, folder, macro.PERCENT_OF_GDP)


def commodity_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fuel and other commodities as fractions of exports and imports."""
    return _compute_indicators(spark, folder, macro.COMMODITY_SHARES)


def domestic_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Compute domestic debt stock, interest and principal by maturity, in local currency."""
    return _compute_indicators(spark, folder, local_debt.DOMESTIC)


def domestic_debt_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert domestic debt and debt service to USD for comparison across economies."""
    return _compute_indicators(spark, folder, local_debt.DOMESTIC_IN_DOLLARS)


def locally_issued_external_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock, interest and principal of locally issued debt classified as external."""
    return _compute_indicators(spark, folder, local_debt.EXTERNAL)


def old_local_debt_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the runoff of existing locally issued debt by holder and currency, and its external part."""
    return _compute_indicators(spark, folder, local_debt.RUNOFF)


def old_service_by_creditor(spark: SparkSession, folder: str) -> DataFrame:
    """Return debt service on existing external loans by creditor class, with its total and interest."""
    class_columns = (f"svc_{name}" for name in CREDITOR_CLASSES)
    model = DebtModel.from_folder(spark, folder)
    return model.series(*class_columns, *external_debt.OLD_SERVICE_BY_CLASS)


def old_external_service(spark: SparkSession, folder: str) -> DataFrame:
    """Compute principal and interest on existing external debt, including its locally issued part."""
    return _compute_indicators(spark, folder, external_debt.OLD_SERVICE)


def short_term_external_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock, principal and interest of short-term loans and bills classified as external."""
    return _compute_indicators(spark, folder, external_debt.SHORT_TERM)


def external_debt_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical and projected public, private and total external debt by maturity."""
    return _compute_indicators(spark, folder, external_debt.STOCKS)


def debt_stock_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals of foreign currency debt, existing local debt, existing loans and long-term debt."""
    return _compute_indicators(spark, folder, external_debt.STOCK_TOTALS)


def external_debt_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the present value of public external debt: existing, arrears, new and short-term."""
    return _compute_indicators(spark, folder, external_debt.PRESENT_VALUE)


def external_amortization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute principal due on public, private and total external debt."""
    return _compute_indicators(spark, folder, external_debt.AMORTIZATION)


def external_financing_need(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gross external financing need, its private and public parts, and the financing gap."""
    return _compute_indicators(spark, folder, external_debt.FINANCING_NEED)


def public_debt_service(spark: SparkSession, folder: str) -> DataFrame:
    """Compute debt service on existing, new and short-term public debt, before residual financing."""
    return _compute_indicators(spark, folder, public_finance.DEBT_SERVICE)


def public_financing_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gross public financing need and the gap after all identified financing."""
    return _compute_indicators(spark, folder, public_finance.FINANCING_GAP)


def residual_financing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock and interest of the one-year treasury bills that close the financing gap."""
    return _compute_indicators(spark, folder, public_finance.RESIDUAL_FINANCING)


def residual_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest on residual financing bills and the rate at which each year's bills are issued."""
    model = DebtModel.from_folder(spark, folder).with_formulas(
        {"bill_rate": "100 * _bill_rate"}
    )
    return model.series("bill_rate", "residual_interest")


def service_with_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute debt service on new public debt, including residual financing bills."""
    return _compute_indicators(spark, folder, public_finance.SERVICE_WITH_ROLLOVER)


def interest_due(spark: SparkSession, folder: str) -> DataFrame:
    """Compute interest on external and domestic debt, and total public sector interest."""
    return _compute_indicators(spark, folder, public_finance.INTEREST_DUE)


def external_debt_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return external debt in percent of GDP, its annual change and its effective interest rate."""
    model = DebtModel.from_folder(spark, folder)
    return model.series(
        "ppg_gdp", "private_gdp", "debt_gdp", "debt_change", "effective_rate"
    )


def effective_interest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return external interest in USD and in percent of the previous year's debt."""
    return DebtModel.from_folder(spark, folder).series("ext_interest", "effective_rate")


def debt_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the annual change in external debt to GDP into its drivers and a residual."""
    return _compute_indicators(spark, folder, sustainability.DEBT_DYNAMICS)


def debt_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the present value and service of external debt as ratios to GDP, exports and revenue."""
    return _compute_indicators(spark, folder, sustainability.DEBT_BURDEN)


def key_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return nominal and trade growth, the change in present value, and grant-equivalent financing."""
    return DebtModel.from_folder(spark, folder).series(
        "issue_pv", *sustainability.KEY_ASSUMPTIONS
    )


def public_debt_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute public debt to GDP and split its annual change into deficit, interest and other factors."""
    model = DebtModel.from_folder(spark, folder).with_formulas(
        public_debt.PUBLIC_DEBT_DYNAMICS
    )
    return model.series(*get_output_names(public_debt.PUBLIC_DEBT_DYNAMICS))


def _compute_indicators(
    spark: SparkSession, folder: str, *sets: dict[str, str]
) -> DataFrame:
    return DebtModel.from_folder(spark, folder).series(*get_output_names(*sets))
