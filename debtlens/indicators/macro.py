"""Macroeconomic indicators: output, prices, government revenue and the balance of payments."""

from debtlens.functions.scalar import percent
from debtlens.functions.series import yoy_growth

# Zero-filled base series for reports. Each series keeps its unit and sign.
BASE_SERIES = {
    "base_current_account": "nvl(BCA, 0)",
    "base_exports": "nvl(BX, 0)",
    "base_imports": "nvl(BM, 0)",
    "base_transfers": "nvl(BIT, 0)",
    "base_official_transfers": "nvl(BITG, 0)",
    "base_fdi": "nvl(BFD, 0)",
    "base_exceptional": "nvl(BE, 0)",
    "base_gdp": "nvl(NGDPD, 0)",
    "base_real_gdp": "nvl(NGDP_R, 0)",
    "base_fx_avg": "nvl(ENDA, 0)",
    "base_fx_end": "nvl(ENDE, 0)",
    "base_revenue": "nvl(GRG, 0)",
    "base_grants": "nvl(GRGG, 0)",
}

# Grants and revenue excluding grants, in dollars. By convention, `aid_flows` adds local currency
# receipts to dollar grants without FX conversion.
GOVERNMENT_REVENUE = {
    "revenue_usd": "try_divide(base_revenue - base_grants, ENDA)",
    "revenue_gdp": percent("revenue_usd", "NGDPD"),
    "grants_usd": "try_divide(base_grants, ENDA)",
    "receipts_lcu": "base_revenue",
    "aid_flows": "grants_usd + receipts_lcu",
}

# In percent. `deflator` is the GDP deflator in dollar terms.
GROWTH_AND_INFLATION = {
    "real_growth": f"100 * {yoy_growth('NGDP_R')}",
    "deflator": percent("NGDPD", "NGDP_R"),
    "deflator_growth": f"100 * {yoy_growth('deflator')}",
}

# Depreciation is in percent, and positive when the local currency weakens.
DEFLATOR_AND_DEPRECIATION = {
    "deflator_filled": percent("base_gdp", "NGDP_R"),
    "deflator_ratio": "try_divide(deflator_filled, lag(deflator_filled) OVER years)",
    "usd_per_lcu": "try_divide(1, ENDA)",
    "depreciation": "100 * (1 - try_divide(usd_per_lcu, lag(usd_per_lcu) OVER years))",
}

# Fiscal balances are in local currency. External balances are in dollars, with inflows negative.
BALANCES = {
    "primary_deficit": "GE - GRG",
    "primary_balance": "GRG - GE",
    "other_debt_flows": "nvl(G_CL, 0) + nvl(G_DCF, 0) - nvl(GCFP, 0) - nvl(GCDRNM, 0)",
    "trade_deficit": "BM - BX",
    "net_transfers": "-BIT",
    "net_official": "-BITG",
    "net_fdi": "-BFD",
}

PERCENT_OF_GDP = {
    "exports_gdp": percent("BX", "NGDPD"),
    "imports_gdp": percent("BM", "NGDPD"),
    "trade_deficit_gdp": percent("trade_deficit", "NGDPD"),
    "net_transfers_gdp": percent("net_transfers", "NGDPD"),
    "net_official_gdp": percent("net_official", "NGDPD"),
    "net_fdi_gdp": percent("net_fdi", "NGDPD"),
}

# Fractions, not percentages.
COMMODITY_SHARES = {
    "fuel_export_share": "try_divide(Com_fuel_ex, BX)",
    "nonfuel_export_share": "try_divide(Com_nfuel_ex, BX)",
    "fuel_import_share": "try_divide(Com_fuel_im, BM)",
    "nonfuel_import_share": "try_divide(Com_nfuel_im, BM)",
    "fuel_imports_to_exports": "try_divide(Com_fuel_im, BX)",
    "nonfuel_imports_to_exports": "try_divide(Com_nfuel_im, BX)",
}
