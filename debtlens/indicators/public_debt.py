"""Total public debt (external and domestic) and the drivers of its debt-to-GDP ratio.

Some names collide with the external debt dynamics indicators, so this set is excluded from the
complete panel. Add it to a model with `with_formulas`.
"""

from debtlens.functions.scalar import percent
from debtlens.functions.series import yoy_change, yoy_growth, splice


def _percent_of_gdp(amount_lcu: str) -> str:
    return percent(amount_lcu, "_gdp_lcu")


# `fc_debt` is in dollars, `lc_debt` in local currency, and the rest in percent of GDP.
PUBLIC_DEBT_DYNAMICS = {
    "_gdp_lcu": "NGDPD * ENDA",
    "_dilution": "try_divide(lag(_gdp_lcu) OVER years, _gdp_lcu)",
    "fc_debt": "nvl(PPG_X_ST, 0) + "
    + splice(
        history="PPG_X_MLT + nvl(D_dom_fc, 0) + nvl(D_dom_nr_fc, 0)",
        projection="old_loans_stock + old_res_fc + old_nr_fc + new_fc_stock",
    ),
    "lc_debt": splice(
        history="nvl(D_dom_lc, 0) + nvl(D_dom_nr_lc, 0)",
        projection="old_res_lc + old_nr_lc + new_lc_stock_lcu + residual_stock",
    ),
    "public_gdp": _percent_of_gdp("fc_debt * ENDE + lc_debt"),
    "public_change": yoy_change("public_gdp"),
    "primary_effect": _percent_of_gdp("primary_deficit"),
    "interest_effect": _percent_of_gdp("public_interest_lcu"),
    "fx_effect": _percent_of_gdp(f"lag(fc_debt) OVER years * {yoy_change('ENDE')}"),
    "growth_effect": f"-lag(public_gdp) OVER years * _dilution * {yoy_growth('NGDP_R')}",
    "inflation_effect": "lag(public_gdp) OVER years * (_dilution - 1) - growth_effect",
    "other_effect": _percent_of_gdp("other_debt_flows"),
    "unexplained": """public_change - (primary_effect + interest_effect + fx_effect + growth_effect
        + inflation_effect + other_effect)""",
}
