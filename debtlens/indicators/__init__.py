"""Indicator definitions, as Spark SQL expressions over the panel.

Upper-case names are input series, and names starting with `new_` are sums over the new borrowing
portfolio. Nulls propagate unless a formula fills them with `nvl`, and division by zero returns
null. See `debtlens.operators.formulas` for the named windows.
"""

from debtlens.indicators import (
    external_debt,
    local_debt,
    macro,
    public_finance,
    sustainability,
)

# In dependency order: each indicator follows the ones it references.
INDICATORS: dict[str, str] = {
    **macro.BASE_SERIES,
    **macro.GOVERNMENT_REVENUE,
    **macro.GROWTH_AND_INFLATION,
    **macro.DEFLATOR_AND_DEPRECIATION,
    **macro.BALANCES,
    **macro.PERCENT_OF_GDP,
    **macro.COMMODITY_SHARES,
    **local_debt.DOMESTIC,
    **local_debt.DOMESTIC_IN_DOLLARS,
    **local_debt.EXTERNAL,
    **local_debt.RUNOFF,
    **external_debt.OLD_LOAN_PRESENT_VALUES,
    **external_debt.OLD_SERVICE_BY_CLASS,
    **external_debt.OLD_SERVICE,
    **external_debt.SHORT_TERM,
    **external_debt.STOCKS,
    **external_debt.STOCK_TOTALS,
    **external_debt.PRESENT_VALUE,
    **external_debt.AMORTIZATION,
    **external_debt.FINANCING_NEED,
    **public_finance.DEBT_SERVICE,
    **public_finance.FINANCING_GAP,
    **public_finance.RESIDUAL_FINANCING,
    **public_finance.SERVICE_WITH_ROLLOVER,
    **public_finance.INTEREST_DUE,
    **sustainability.DEBT_RATIOS,
    **sustainability.DEBT_DYNAMICS,
    **sustainability.DEBT_BURDEN,
    **sustainability.KEY_ASSUMPTIONS,
    **sustainability.MEMO_ITEMS,
}

HEADLINE_INDICATORS = (
    "ppg_stock",
    "ext_stock",
    "pv_ppg",
    "ppg_interest",
    "ppg_amortization",
    "financing_gap",
    "residual_stock",
    "rolled_service",
    "gross_ext_need",
)


def get_output_names(*formula_sets: dict[str, str]) -> list[str]:
    """Return the output column names, excluding intermediate columns prefixed with `_`."""
    return [
        name
        for formulas in formula_sets
        for name in formulas
        if not name.startswith("_")
    ]
