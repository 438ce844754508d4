"""Existing locally issued debt, classified as domestic or external."""

from debtlens.functions.finance import runoff_balance
from debtlens.functions.series import by_debt_basis


def _domestic_holdings(code_template: str) -> str:
    """Sum residents' holdings in local currency. `{}` in `code_template` is the kind of debt."""
    lc_code = code_template.format("dom_lc")
    fc_code = code_template.format("dom_fc")
    return f"nvl({lc_code}, 0) + " + by_debt_basis("0", f"nvl({fc_code}, 0) * ENDE")


def _external_holdings(code_template: str, exchange_rate: str) -> str:
    """Return non-resident or resident foreign currency holdings in dollars, by debt basis."""
    lc_code = code_template.format("dom_nr_lc")
    fc_code = code_template.format("dom_nr_fc")
    return by_debt_basis(
        by_residency=f"try_divide(nvl({lc_code}, 0), {exchange_rate}) + nvl({fc_code}, 0)",
        by_currency=f"nvl({code_template.format('dom_fc')}, 0)",
    )


# In local currency. On the currency basis, residents' foreign currency debt is counted both here
# and in EXTERNAL.
DOMESTIC = {
    "dom_stock": _domestic_holdings("D_{}"),
    "dom_stock_st": _domestic_holdings("D_{}_st"),
    "dom_stock_mlt": "dom_stock - dom_stock_st",
    "dom_interest": _domestic_holdings("DS_{}"),
    "dom_principal": _domestic_holdings("DS_p_{}"),
    "dom_principal_st": """lag(nvl(D_dom_lc_st, 0)) OVER years
        + IF(residency_based, 0, lag(nvl(D_dom_fc_st, 0)) OVER years * ENDA)""",
    "dom_principal_mlt": "dom_principal - dom_principal_st",
}

DOMESTIC_IN_DOLLARS = {
    "stock_usd": "try_divide(dom_stock, ENDE)",
    "stock_st_usd": "try_divide(dom_stock_st, ENDE)",
    "stock_mlt_usd": "try_divide(dom_stock_mlt, ENDE)",
    "interest_usd": "try_divide(dom_interest, ENDA)",
    "principal_usd": "try_divide(dom_principal, ENDA)",
    "principal_st_usd": "try_divide(dom_principal_st, ENDA)",
    "principal_mlt_usd": "try_divide(dom_principal_mlt, ENDA)",
}

# In dollars.
EXTERNAL = {
    "local_ext_stock": _external_holdings("D_{}", "ENDE"),
    "local_ext_st": _external_holdings("D_{}_st", "ENDE"),
    "local_ext_mlt": "local_ext_stock - local_ext_st",
    "local_ext_interest": _external_holdings("DS_{}", "ENDA"),
    "local_ext_principal": _external_holdings("DS_p_{}", "ENDA"),
}

# Outstanding balances of the last actual stocks. Names ending in _lc or _lcu are in local currency.
RUNOFF = {
    "old_res_lc": runoff_balance("D_dom_lc", "DS_p_dom_lc"),
    "old_res_fc": runoff_balance("D_dom_fc", "DS_p_dom_fc"),
    "old_nr_lc": runoff_balance("D_dom_nr_lc", "DS_p_dom_nr_lc"),
    "old_nr_fc": runoff_balance("D_dom_nr_fc", "DS_p_dom_nr_fc"),
    "old_res_fc_lcu": "old_res_fc * ENDE",
    "old_nr_fc_lcu": "old_nr_fc * ENDE",
    "old_local_ext": by_debt_basis(
        "try_divide(old_nr_lc, ENDE) + old_nr_fc", "old_res_fc"
    ),
}
