"""External debt sustainability indicators: debt ratios, debt dynamics and memo items."""

from debtlens.functions.scalar import percent
from debtlens.functions.series import yoy_change, yoy_growth

# In percent. Public debt is valued at the end-of-period exchange rate, GDP at the average rate.
DEBT_RATIOS = {
    "ppg_gdp": percent("ppg_stock_lcu", "NGDPD * ENDA"),
    "debt_gdp": "ppg_gdp + private_gdp",
    "debt_change": yoy_change("debt_gdp"),
    "effective_rate": percent("ext_interest", "lag(debt_gdp / 100 * NGDPD) OVER years"),
}

# Decomposition of the change in debt-to-GDP, in percent of GDP. With real growth g and dollar
# inflation p, `_carried_debt` is the previous year's ratio scaled by 1 / ((1 + g)(1 + p)). The
# interest, growth and price effects are each proportional to it.
DEBT_DYNAMICS = {
    "_carried_debt": """try_divide(
        lag(debt_gdp) OVER years, (1 + real_growth / 100) * (1 + deflator_growth / 100))""",
    "current_deficit": percent("-(ext_interest + base_current_account)", "NGDPD"),
    "export_part": percent("base_exports", "NGDPD"),
    "import_part": percent("base_imports", "NGDPD"),
    "trade_part": "import_part - export_part",
    "transfer_part": percent("-base_transfers", "NGDPD"),
    "official_part": percent("-base_official_transfers", "NGDPD"),
    "other_part": "current_deficit - trade_part - transfer_part",
    "fdi_effect": percent("-base_fdi", "NGDPD"),
    "interest_effect": "effective_rate / 100 * _carried_debt",
    "growth_effect": "-real_growth / 100 * _carried_debt",
    "price_effect": """-_carried_debt * (
        deflator_growth / 100 * (1 + real_growth / 100)
        + lag(local_share) OVER years / 100 * depreciation / 100 * (1 + effective_rate / 100))""",
    "endogenous": "interest_effect + growth_effect + price_effect",
    "explained": "current_deficit + fdi_effect + endogenous",
    "unexplained": "debt_change - explained",
    "exceptional_part": percent("-base_exceptional", "NGDPD"),
    "stabilizing_deficit": "current_deficit - debt_change",
}

# In percent. Revenue excludes grants, and private debt is included at face value.
DEBT_BURDEN = {
    "_private_st_due": "lag(private_st) OVER years",
    "_private_service": "_private_st_due + nvl(X_P_INT, 0) + private_amortization",
    "pv_gdp": percent("pv_ppg", "NGDPD"),
    "total_pv_gdp": "pv_gdp + private_gdp",
    "pv_exports": "try_divide(pv_gdp * NGDPD, BX)",
    "pv_revenue": percent("pv_gdp", "revenue_gdp"),
    "service_exports": percent(
        "_private_st_due + ext_interest + ext_amortization", "BX"
    ),
    "ppg_service_exports": "service_exports - " + percent("_private_service", "BX"),
    "ppg_service_revenue": "try_divide(ppg_service_exports * BX, revenue_usd)",
}

# Growth is computed on the zero-filled series, so it is -100 in the year after a series ends.
# `pv_change` and `unfunded_share` are fractions.
KEY_ASSUMPTIONS = {
    "gdp_growth": f"100 * {yoy_growth('base_gdp')}",
    "export_growth": f"100 * {yoy_growth('base_exports')}",
    "import_growth": f"100 * {yoy_growth('base_imports')}",
    "pv_change": f"try_divide({yoy_change('pv_ppg')}, lag(NGDPD) OVER years)",
    "unfunded_share": "try_divide(unfunded_ext_need, NGDPD)",
    "total_financing": "grants_usd + new_mlt",
    "grant_equivalent_gdp": percent("total_financing - issue_pv", "NGDPD"),
}

# DEBT_DYNAMICS items restated for reports: inflows as positive numbers, and the export ratio
# scaled by GDP a second time.
MEMO_ITEMS = {
    "transfer_inflow_gdp": "-transfer_part",
    "fdi_inflow_gdp": "-fdi_effect",
    "export_part_per_gdp": percent("export_part", "NGDPD"),
}
