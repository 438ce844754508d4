"""Check the indicators against hand-calculated values on the residency and currency bases.

The small synthetic economy has historical data for 2018 and 2019 and projections through 2022.
The discount rate is zero. In 2020 it takes a two-year external loan of 40 dollars at 10 percent
and issues treasury bills worth 20 in local currency to non-residents at 10 percent.
"""

import pytest
from pytest import approx

from tests import builders as make

YEARLY_SERIES = {
    "NGDPD": [800, 1000, 1000, 1250, 1250],
    "NGDP_R": [400, 400, 400, 500, 500],
    "ENDA": [2, 2, 2, 4, 4],
    "ENDE": [2, 2, 2, 5, 5],
    "BX": [200, 200, 200, 250, 250],
}
CONSTANT_SERIES = {
    **{"GRG": 440, "GRGG": 40, "GE": 500, "G_CL": 7, "GCFP": 3, "PBAF": 6},
    **{
        "BCA": -50,
        "BM": 300,
        "BIT": 25,
        "BITG": 10,
        "BFD": 20,
        "BE": 5,
        "Com_fuel_ex": 50,
    },
    **{"PPG_X_MLT": 100, "PPG_X_ST": 10, "EXT_ARREARS": 4, "OLD_TOTAL_P": 20},
    **{"P_X_MLT": 45, "P_X_ST": 5, "X_P_INT": 2, "X_P_AMT": 3},
    **{"D_dom_lc": 80, "D_dom_lc_st": 8, "DS_dom_lc": 4, "DS_p_dom_lc": 10},
    **{"D_dom_fc": 30, "D_dom_fc_st": 3, "DS_dom_fc": 1, "DS_p_dom_fc": 5},
    **{
        "D_dom_nr_lc": 60,
        "D_dom_nr_lc_st": 10,
        "DS_dom_nr_lc": 8,
        "DS_p_dom_nr_lc": 20,
    },
    **{"D_dom_nr_fc": 12, "D_dom_nr_fc_st": 1, "DS_dom_nr_fc": 2, "DS_p_dom_nr_fc": 3},
}

# Expected values for 2021. Tuples are (residency basis, currency basis).
EXPECTED = {
    # Locally issued debt.
    "dom_stock": (80, 230),
    "dom_stock_mlt": (72, 207),
    "dom_interest": (4, 9),
    "dom_principal_mlt": (2, 15),
    "stock_usd": (16, 46),
    "principal_st_usd": (2, 5),
    "local_ext_stock": (24, 30),
    "local_ext_mlt": (21, 27),
    "local_ext_interest": (4, 1),
    "local_ext_principal": (8, 5),
    "old_local_ext": (10, 20),
    "old_local_total_lcu": 210,
    # Debt service on existing debt.
    "svc_total": 26,
    "svc_interest": 6,
    "nr_service": (12, 0),
    "old_ext_service": (38, 37),
    "old_ext_principal": 28,
    "old_ext_interest": (10, 9),
    # Short-term debt, debt stocks and present value.
    "st_stock": 10,
    "st_principal": (30, 10),
    "st_interest": 1,
    "old_mlt_stock": (60, 73),
    "ppg_stock": (94, 107),
    "ext_stock": (144, 157),
    "local_share": (100 / 6, 0),
    "fc_debt_total": 152,
    "old_loans_stock": 60,
    "mlt_debt_total": (129, 142),
    "pv_new": 22,
    "pv_ppg": (72, 82),
    # Amortization and the external financing need.
    "ppg_amortization": (78, 58),
    "gross_ext_need": (146, 106),
    "private_ext_need": 8,
    "unfunded_ext_need": (128, 88),
    # Public finance. The 2020 financing gaps are 202 - 100 - 6 - 20 = 76 and 174 - 100 - 6 = 68.
    "old_public_service": (190, 162),
    "planned_service": 96,
    "st_service": 49.5,
    "gross_need": (399.5, 371.5),
    "financing_gap": (353.5, 325.5),
    "residual_stock": (437.1, 400.3),
    "residual_interest": (7.6, 6.8),
    "rolled_service": (179.6, 170.8),
    "ppg_interest": (15, 14),
    "public_interest_lcu": (75.6, 66.8),
    # Macroeconomic indicators.
    "base_official_transfers": 10,
    "revenue_usd": 100,
    "revenue_gdp": 8,
    "aid_flows": 450,
    "real_growth": 25,
    "deflator": 250,
    "deflator_growth": 0,
    "depreciation": 50,
    "primary_deficit": 60,
    "other_debt_flows": 4,
    "trade_deficit_gdp": 4,
    "net_fdi_gdp": -1.6,
    "fuel_export_share": 0.2,
    # Debt ratios and debt dynamics. In 2020, external debt is 22.3 and 20.2 percent of GDP.
    "ppg_gdp": (9.4, 10.7),
    "debt_gdp": (13.4, 14.7),
    "debt_change": (-8.9, -5.5),
    "effective_rate": (1700 / 223, 1600 / 202),
    "current_deficit": (2.64, 2.72),
    "other_part": (0.64, 0.72),
    "interest_effect": (1.36, 1.28),
    "growth_effect": (-4.46, -4.04),
    "price_effect": (-1.68 * 240 / 223, 0),
    "exceptional_part": -0.4,
    "stabilizing_deficit": (11.54, 8.22),
    # Debt burden indicators, key assumptions and memorandum items.
    "pv_gdp": (5.76, 6.56),
    "pv_exports": (28.8, 32.8),
    "pv_revenue": (72, 82),
    "service_exports": (41.2, 32.8),
    "ppg_service_revenue": (93, 72),
    "gdp_growth": 25,
    "import_growth": 0,
    "pv_change": (-0.089, -0.055),
    "grant_equivalent_gdp": 0.8,
    "transfer_inflow_gdp": 2,
    "fdi_inflow_gdp": 1.6,
    "export_part_per_gdp": 1.6,
}


@pytest.fixture(scope="module")
def by_basis(spark):
    amounts = YEARLY_SERIES | {
        code: [amount] * 5 for code, amount in CONSTANT_SERIES.items()
    }
    groups = {
        "New_dom_tbill_lc": "New_dom_lc_st",
        "New_dom_nr_tbill_lc": "New_dom_nr_lc_st",
    }
    logs = {
        "series_cells": [
            c for code in amounts for c in make.series(code, 2018, amounts[code])
        ],
        "old_service": [
            make.payment("OLD_PC1", year, 26.0) for year in (2020, 2021, 2022)
        ],
        "disbursements": [
            make.tranche("NEW_COM1", 2020, 40.0),
            make.tranche("New_dom_nr_tbill_lc", 2020, 20.0),
        ],
        "rate_quotes": [make.quote(bill, 2020, 10.0) for bill in groups],
    }
    model = make.model(
        spark,
        entity_params=[
            make.entity(i, last_year=2022, discount_rate=0, residency_based=i == 0)
            for i in (0, 1)
        ],
        instruments=[
            make.instrument("NEW_COM1", 10.0, 0, 2, creditor_group="NEW_COM"),
            *(
                make.local_instrument(bill, 0, 1, creditor_group=groups[bill])
                for bill in groups
            ),
        ],
        series_catalog=[make.declared("OLD_PC1", "old_service", creditor_class="club")],
        **{
            name: [row | {"entity_id": i} for row in logs[name] for i in (0, 1)]
            for name in logs
        },
    )
    rows = model.series(*EXPECTED).where("fiscal_year = 2021").collect()
    return {row.entity_id: {name: row[name] for name in EXPECTED} for row in rows}


@pytest.mark.parametrize("basis", [0, 1], ids=["by_residency", "by_currency"])
def test_2021_indicators_match_expected_values(by_basis, basis):
    expected = {
        name: x[basis] if isinstance(x, tuple) else x for name, x in EXPECTED.items()
    }
    assert by_basis[basis] == approx(expected, abs=1e-9)
