"""Public debt service, the financing gap and residual financing. Mostly in local currency."""

from debtlens.functions.finance import rollover_balance
from debtlens.functions.series import forward_fill, splice


def _planned_domestic(measure: str) -> str:
    """Sum `measure` over new debt classified as domestic, converted back to local currency."""
    return f"""ENDA * (new_dom_lc_{measure} + new_dom_lc_st_{measure}
        + IF(residency_based, new_dom_fc_{measure} + new_dom_fc_st_{measure}, 0))"""


# Excludes residual financing. By convention, `st_service` includes service on non-residents' local
# currency bills in dollars, without FX conversion.
DEBT_SERVICE = {
    "old_dom_interest": "nvl(DS_dom_lc, 0) + IF(residency_based, nvl(DS_dom_fc, 0) * ENDA, 0)",
    "old_dom_principal": "nvl(DS_p_dom_lc, 0) + IF(residency_based, nvl(DS_p_dom_fc, 0) * ENDA, 0)",
    "old_dom_service": "old_dom_interest + old_dom_principal",
    "old_public_service": "old_dom_service + old_ext_service * ENDA",
    "planned_dom_interest": _planned_domestic("int"),
    "planned_dom_principal": _planned_domestic("dp"),
    "planned_dom_service": "planned_dom_interest + planned_dom_principal",
    "mlt_service_usd": "new_mlt_int + new_mlt_dp",
    "mlt_service": "mlt_service_usd * ENDA",
    "planned_service": "planned_dom_service + mlt_service",
    "st_service": """(nvl(lag(PPG_X_ST) OVER years, 0) + st_loan_interest) * ENDA
        + new_dom_nr_tbill_lc_dp + new_dom_nr_tbill_lc_int
        + (new_dom_nr_tbill_fc_dp + new_dom_nr_tbill_fc_int) * ENDA""",
}

# The gap is negative when financing exceeds the need. Locally issued foreign currency debt does
# not count as financing.
FINANCING_GAP = {
    "other_flows": "other_debt_flows",
    "gross_need": """primary_deficit + old_public_service + planned_service + st_service
        + other_flows""",
    "fund_net_payment": "(old_imf + new_imf_dp + new_imf_int - new_imf) * ENDA",
    "need_after_external": """gross_need - (new_ext + st_loan_stock) * ENDA - nvl(PBAF, 0)
        - fund_net_payment""",
    "local_financing": """ENDA * (new_dom_lc + new_dom_lc_st
        + IF(residency_based, new_dom_nr_lc + new_dom_nr_lc_st, 0))""",
    "financing_gap": "need_after_external - local_financing",
}

# One-year treasury bills close the gap, and are rolled over together with their interest.
RESIDUAL_FINANCING = {
    "_bill_rate": forward_fill("IF(is_history, NULL, bill_quote / 100)"),
    "_bill_carry": "IF(fiscal_year = projection_year, 1, 1 + lag(_bill_rate) OVER years)",
    "residual_stock": rollover_balance("financing_gap", "_bill_carry"),
    "residual_interest": "nvl(lag(residual_stock * _bill_rate) OVER years, 0)",
}

SERVICE_WITH_ROLLOVER = {
    "rolled_interest": "planned_dom_interest + residual_interest",
    "rolled_principal": "planned_dom_principal + lag(residual_stock) OVER years",
    "rolled_dom_service": "rolled_interest + rolled_principal",
    "rolled_service": "rolled_dom_service + mlt_service",
}

# In dollars, unless the name ends in _lcu.
INTEREST_DUE = {
    "ppg_interest": splice(
        history="nvl(X_PPG_INT, 0) + local_ext_interest",
        projection="old_ext_interest + new_mlt_int + st_interest",
    ),
    "ext_interest": "ppg_interest + nvl(X_P_INT, 0)",
    "projected_dom_interest_lcu": "old_dom_interest + rolled_interest",
    "dom_interest_due": f"try_divide({splice('dom_interest', 'projected_dom_interest_lcu')}, ENDA)",
    "public_interest_lcu": "(ppg_interest + dom_interest_due) * ENDA",
}
