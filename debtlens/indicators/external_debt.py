"""External debt stock, service and present value. In dollars, unless a name ends in _lcu.

PPG is public and publicly guaranteed debt, MLT is medium and long term, and ST is short term.
"""

from debtlens.codes import CREDITORS
from debtlens.functions.finance import runoff_balance
from debtlens.functions.scalar import percent
from debtlens.functions.series import by_debt_basis, yoy_change, splice
from debtlens.operators.old_debt import service_pv_expr

OLD_LOAN_PRESENT_VALUES = {
    **{f"{code.lower()}_pv": service_pv_expr(code.lower()) for code in CREDITORS},
    "old_ext_pv": f"nvl({service_pv_expr('svc_all_creditors')}, 0)",
}

OLD_SERVICE_BY_CLASS = {
    "svc_bilateral": "svc_club + svc_non_club",
    "svc_total": "svc_multilateral + svc_other_multilateral + svc_bilateral + svc_commercial",
    "svc_interest": "svc_total - nvl(OLD_TOTAL_P, 0)",
}

# Debt service on existing loans and on locally issued debt classified as external.
OLD_SERVICE = {
    "nr_lc_service": by_debt_basis(
        "try_divide(nvl(DS_dom_nr_lc, 0) + nvl(DS_p_dom_nr_lc, 0), ENDA)", "0"
    ),
    "nr_fc_service": by_debt_basis(
        "nvl(DS_dom_nr_fc, 0) + nvl(DS_p_dom_nr_fc, 0)", "0"
    ),
    "nr_service": "nr_lc_service + nr_fc_service",
    "res_fc_service": by_debt_basis("nvl(DS_dom_fc, 0) + nvl(DS_p_dom_fc, 0)", "0"),
    "old_local_principal": """nvl(DS_p_dom_nr_fc, 0)
        + IF(residency_based, try_divide(nvl(DS_p_dom_nr_lc, 0), ENDA), nvl(DS_p_dom_fc, 0))""",
    "old_local_interest": """nvl(DS_dom_nr_fc, 0)
        + IF(residency_based, try_divide(nvl(DS_dom_nr_lc, 0), ENDA), nvl(DS_dom_fc, 0))""",
    "old_local_service": "old_local_principal + old_local_interest",
    "old_ext_service": "svc_total + old_local_service",
    "old_ext_principal": "nvl(OLD_TOTAL_P, 0) + old_local_principal",
    "old_ext_interest": "old_ext_service - old_ext_principal",
}


def _fc_bills_due(issuance: str) -> str:
    return (
        f"try_divide(lag(nvl({issuance}, 0)) OVER years, ENDA) * lag(ENDA) OVER years"
    )


# Short-term loans, and treasury bills classified as external. By convention, local currency bills
# enter stock and principal without FX conversion, and bill issuance is included in interest.
SHORT_TERM = {
    "_st_loan_rate": "10",
    "bill_fc_due": _fc_bills_due("new_dom_tbill_fc"),
    "bill_nr_lc_due": "lag(nvl(new_dom_nr_tbill_lc, 0)) OVER years",
    "bill_nr_fc_due": _fc_bills_due("new_dom_nr_tbill_fc"),
    "_lc_bills_due": by_debt_basis("bill_nr_lc_due", "0"),
    "_fc_bills_due": by_debt_basis("bill_nr_fc_due", "bill_fc_due"),
    "bill_stock": """lead(_lc_bills_due) OVER years
        + try_divide(lead(_fc_bills_due) OVER years, ENDE)""",
    "bill_principal": "_lc_bills_due + try_divide(_fc_bills_due, ENDA)",
    "bill_issuance": by_debt_basis(
        "new_dom_nr_tbill_fc + try_divide(new_dom_nr_tbill_lc, ENDA)",
        "new_dom_tbill_fc",
    ),
    "st_loan_stock": "nvl(PPG_X_ST, 0)",
    "st_loan_interest": "_st_loan_rate / 100 * nvl(lag(PPG_X_ST) OVER years, 0)",
    "st_stock": "st_loan_stock + bill_stock",
    "st_principal": "lag(st_loan_stock) OVER years + bill_principal",
    "st_interest": "st_loan_interest + bill_issuance",
}

# Historical years use reported values, which count locally issued short-term debt in both MLT and
# ST. Projection years are the run-off of existing debt plus new borrowing.
STOCKS = {
    "_old_mlt_repaid": f"OLD_TOTAL_P - {yoy_change('old_local_ext')}",
    "old_mlt_stock": runoff_balance(
        "PPG_X_MLT + local_ext_mlt - nvl(EXT_ARREARS, 0)", "_old_mlt_repaid"
    ),
    "ppg_mlt": splice(
        history="nvl(PPG_X_MLT, 0) + local_ext_stock",
        projection="old_mlt_stock + nvl(EXT_ARREARS, 0) + new_mlt_nom",
    ),
    "ppg_st": "st_loan_stock + " + splice("local_ext_st", "bill_stock"),
    "ppg_stock": "ppg_mlt + ppg_st",
    "private_mlt": "nvl(P_X_MLT, 0)",
    "private_st": "nvl(P_X_ST, 0)",
    "private_stock": "private_mlt + private_st",
    "ext_st": "ppg_st + private_st",
    "ext_stock": "ppg_stock + private_stock",
    "ppg_stock_lcu": "ppg_stock * base_fx_end",
    "private_gdp": percent("private_stock", "NGDPD"),
    # Avoid dividing by the floating-point residue of a fully repaid stock.
    "local_share": by_debt_basis(
        percent("local_ext_stock", "IF(abs(ext_stock) > 1e-7, ext_stock, NULL)"), "0"
    ),
}

STOCK_TOTALS = {
    "fc_debt_total": "PPG_X_MLT + PPG_X_ST + D_dom_fc + D_dom_nr_fc",
    "old_local_total_lcu": "old_res_lc + old_res_fc_lcu + old_nr_lc + old_nr_fc_lcu",
    "old_loans_stock": runoff_balance("PPG_X_MLT", "OLD_TOTAL_P"),
    "mlt_debt_total": "ppg_mlt + private_mlt",
}

# Existing locally issued debt, arrears and short-term debt are included at face value.
PRESENT_VALUE = {
    "pv_old": "old_ext_pv + old_local_ext",
    "pv_arrears": "nvl(EXT_ARREARS, 0)",
    "pv_new": "nvl(new_mlt_pv, 0)",
    "pv_ppg": "pv_old + pv_arrears + pv_new + st_stock",
}

AMORTIZATION = {
    "projected_amortization": "old_ext_principal + new_mlt_dp + st_principal",
    "ppg_amortization": splice(
        "nvl(X_PPG_AMT, 0) + local_ext_principal", "projected_amortization"
    ),
    "private_amortization": "nvl(X_P_AMT, 0)",
    "ext_amortization": "ppg_amortization + private_amortization",
}

FINANCING_NEED = {
    "gross_ext_need": "ext_amortization + lag(ext_st) OVER years - base_current_account - base_fdi",
    "private_ext_need": f"{yoy_change('private_mlt')} + private_st + private_amortization",
    "public_ext_need": "gross_ext_need - private_ext_need",
    "unfunded_ext_need": "public_ext_need - ppg_st - new_mlt",
}
