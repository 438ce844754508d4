"""Tests for loan schedules: hand-calculated examples and consistency between outputs."""

from collections import defaultdict

import pytest
from pytest import approx

from debtlens import DebtModel
from debtlens.codes import CREDITORS, INSTRUMENTS
from debtlens.operators import fc_debt, lc_debt, old_debt
from debtlens.operators.book import MEASURES, NEW_DEBT_SERIES, aggregate_new_debt
from debtlens.plans.instruments import build_instrument_series
from debtlens.queries import borrowing, existing_debt
from tests import builders as make
from tests.builders import values_by_year
from tests.comparison import run_cross_check

BACK_LOADED_PROFILE = {
    "profile_name": "back_loaded",
    "pct_by_age": [0.0] * 6 + [3.3] * 20 + [6.8] * 5,
}
LONG_HORIZON = [make.entity(last_year=2072)]


def close_to(expected):
    return approx(expected, abs=1e-6)


def test_unit_loan_present_value(spark):
    instruments = [
        make.instrument("a", 2.0, 1, 3),
        make.instrument("b", 5.0, 1, 5),
        make.instrument("c", 0.25, 5, 10),
        make.instrument("d", 9.0, 9, 12),
        make.instrument("e", 2.0, 5, 30),
        make.instrument("f", 2.0, 5, 30, profile_name="back_loaded"),
    ]
    model = make.model(
        spark,
        entity_params=LONG_HORIZON,
        instruments=instruments,
        repayment_profiles=[BACK_LOADED_PROFILE],
    )
    origination_df = fc_debt.build_unit_loan_schedules(model.terms).where("age = 0")
    pv_df = origination_df.selectExpr(
        "instrument", "pv", f"{fc_debt.UNIT_PV} AS unit_pv"
    )
    _, schedule_pv, unit_pv = zip(*make.sorted_tuples(pv_df))
    assert schedule_pv == close_to(
        [93.126012, 100, 69.452907, 133.188534, 66.503138, 64.549953]
    )
    assert unit_pv == approx(schedule_pv, rel=1e-12)


@pytest.mark.parametrize(
    ("discount_rate", "last_year", "year", "expected"),
    [(20.0, 2200, 2199, 62.986111), (100.0, 2072, 2072, 8.85)],
)
def test_present_value_is_stable_at_high_rates_and_long_horizons(
    spark, discount_rate, last_year, year, expected
):
    model = make.model(
        spark,
        entity_params=[make.entity(last_year=last_year, discount_rate=discount_rate)],
        instruments=[make.instrument("a", 2.0, 1, 5, profile_name="rising")],
        repayment_profiles=[
            {"profile_name": "rising", "pct_by_age": [0, 0, 10, 20, 30, 40]}
        ],
        disbursements=[
            make.tranche("a", draw_year, 100.0) for draw_year in (2020, last_year - 2)
        ],
    )
    assert values_by_year(fc_debt.build_fc_schedule(model.loans), "pv")[
        year - 2020
    ] == close_to(expected)


def test_expands_profiles_to_every_age_even_if_unused(spark):
    profiles = [{"profile_name": "long", "pct_by_age": [None, *[0.25] * 400]}]
    actual = make.sorted_tuples(
        fc_debt.expand_profiles_by_age(
            make.table(spark, "repayment_profiles", profiles)
        )
    )
    assert actual == [("long", 0, 0), *(("long", age, 0.25) for age in range(1, 401))]


def test_foreign_currency_schedule(spark):
    duplicate = make.tranche("a", 2021, 80.0)
    tranches = [
        make.tranche("a", 2020, 100.0),
        duplicate,
        duplicate,
        make.tranche("a", 2021, -30.0),
    ]
    model = make.model(
        spark, instruments=[make.instrument("a", 2.0, 1, 3)], disbursements=tranches
    )
    columns = ("fiscal_year", "principal", "stock", "interest", "pv")
    schedule_df = fc_debt.build_fc_schedule(model.loans)
    _, principal, stock, interest, pv = zip(*make.sorted_tuples(schedule_df, *columns))
    assert principal == (0, 0, 50, 75, 25)
    assert stock == (100, 150, 100, 25, 0)
    assert interest == (0, 2, 3, 2, 0.5)
    assert pv == close_to([93.126012, 142.345319, 96.462585, 24.285714, 0])


def test_present_value_is_floored_at_zero_and_restarts_on_new_disbursement(spark):
    model = make.model(
        spark,
        entity_params=LONG_HORIZON,
        instruments=[make.instrument("a", 2.0, 5, 30, profile_name="back_loaded")],
        repayment_profiles=[BACK_LOADED_PROFILE],
        disbursements=[make.tranche("a", 2020, 100.0), make.tranche("a", 2051, 100.0)],
    )
    pv = values_by_year(fc_debt.build_fc_schedule(model.loans), "pv")
    assert pv[27:32] == close_to([4.043662, 0.005845, 0, 0, 64.549953])


def test_local_currency_present_value_is_capped_per_vintage(spark):
    fx_rates = [10, 11, 12, 13]
    model = make.model(
        spark,
        entity_params=[make.entity(last_year=2023)],
        instruments=[make.local_instrument("bond", 0, 2)],
        rate_quotes=[make.quote("bond", 2020, 20.0), make.quote("bond", 2021, 4.0)],
        disbursements=[
            make.tranche("bond", 2020, 1000.0),
            make.tranche("bond", 2021, 500.0),
        ],
        series_cells=[
            *make.series("ENDA", 2020, fx_rates),
            *make.series("ENDE", 2020, [rate + 0.5 for rate in fx_rates]),
        ],
    )
    schedule_df = lc_debt.lc_schedule(model.loans, model.exchange_rates)
    columns = ("fiscal_year", "principal_usd", "interest_usd", "stock_usd", "pv_usd")
    _, principal, interest, stock, pv = zip(*make.sorted_tuples(schedule_df, *columns))
    assert principal == close_to([0, 45.454545, 62.5, 19.230769])
    assert interest == close_to([0, 18.181818, 10, 0.769231])
    assert stock == close_to([95.238095, 86.956522, 20, 0])
    assert pv == close_to([95.238095, 83.047422, 19.047619, 0])


def test_domestic_usd_debt_uses_eleven_year_mean_rate(spark):
    quotes = [
        make.quote("a", year, rate)
        for year, rate in enumerate([99, 5, 4, 3, 2, 1], 2019)
    ]
    model = make.model(
        spark,
        entity_params=LONG_HORIZON,
        instruments=[make.instrument("a", None, 0, 1, is_external=False)],
        rate_quotes=quotes,
    )
    assert model.terms.first().rate == approx(21 / 11)


def test_present_value_includes_debt_service_after_missing_year(spark):
    service_by_year = {2019: 10.0, 2020: 20.0, 2022: 30.0, 2023: 1000.0}
    model = make.model(
        spark,
        entity_params=[make.entity(projection_year=2021, last_year=2022)],
        series_catalog=[make.declared("lender", "old_service", creditor_class="club")],
        old_service=[
            make.payment("lender", year, amount)
            for year, amount in service_by_year.items()
        ],
    )
    pv = values_by_year(
        old_debt.value_existing_debt(model.payments, model.settings), "pv"
    )
    assert pv == close_to([None, 44.962747, 27.210884, 28.571429, 0])


def test_wide_measures_match_pivoted_rollup_and_totals(spark, odd_folder):
    expected = defaultdict(dict)
    for row in run_cross_check("creditor_rollup", odd_folder).to_pylist():
        if (
            row["node"] != "new_com"
        ):  # Skip the group that differs from a declared one only in case.
            measures = {
                row["node"].lower() + suffix: row[name]
                for name, suffix in MEASURES.items()
            }
            expected[row["entity_id"], row["fiscal_year"]] |= measures
    for row in run_cross_check("union_schedules", odd_folder).to_pylist():
        if row["instrument"] in INSTRUMENTS:
            expected[row["entity_id"], row["fiscal_year"]][
                row["instrument"].lower()
            ] = row["drawn"]
    for row in run_cross_check("borrowing_panel", odd_folder).to_pylist():
        expected[row["entity_id"], row["fiscal_year"]] |= row

    wide_rows = borrowing.measures_to_wide(spark, odd_folder).collect()
    assert len(wide_rows) == len(expected)
    for row in wide_rows:
        expected_row = expected[row.entity_id, row.fiscal_year]
        default = None if expected_row["is_history"] else 0
        assert list(row[2:]) == approx(
            [expected_row.get(n, default) for n in NEW_DEBT_SERIES], abs=2e-6
        )


def test_creditor_columns_match_pivoted_valuation(spark, odd_folder):
    valuation = run_cross_check("old_debt_valuation", odd_folder).to_pylist()
    wide_rows = existing_debt.remaining_service_pv(spark, odd_folder).collect()
    rows_by_key = {(row.entity_id, row.fiscal_year): row for row in wide_rows}
    actual = [
        rows_by_key[row["entity_id"], row["fiscal_year"]][
            f"{row['creditor'].lower()}_pv"
        ]
        for row in valuation
    ]
    assert len(wide_rows[0]) == 2 + len(CREDITORS)
    assert actual == approx([v["pv"] for v in valuation])
    assert sum(pv or 0 for row in wide_rows for pv in row[2:]) == approx(
        sum(filter(None, actual))
    )


def test_rejects_unknown_measure(spark, small_folder):
    with pytest.raises(ValueError, match="Unknown measure 'coupon' for paid"):
        build_instrument_series(
            DebtModel.from_folder(spark, small_folder), paid=("NEW_IMF", "coupon")
        )


def test_node_aggregation_skips_years_without_activity(spark):
    book_df = spark.createDataFrame(
        [(2020, 0.0, 0.0), (2021, -5.0, 0.0), (2022, 0.0, 2.0), (2023, 0.0, None)],
        "fiscal_year INT, drawn DOUBLE, interest DOUBLE",
    ).selectExpr(
        *("*", "1L AS entity_id", "'NEW_IMF' AS instrument", "true AS residency_based"),
        *(f"string(NULL) AS {name}" for name in ("sub_group", "creditor_group")),
        *(
            f"0D AS {name}"
            for name in ("disbursement", "principal", "pv", "stock", "drawn_pv")
        ),
    )
    totals_df, series_exprs = aggregate_new_debt(book_df, list(NEW_DEBT_SERIES))
    result_df = totals_df.selectExpr(
        "fiscal_year",
        f"{series_exprs['new_imf']} a",
        f"{series_exprs['new_imf_int']} b",
    )
    assert make.sorted_tuples(result_df) == [(2021, -5, 0), (2022, 0, 2)]


def test_dollar_cost_filters_vintages_maturing_beyond_horizon_before_window(
    spark, capsys
):
    vintages_df = spark.range(2).selectExpr(
        *(
            "1L AS entity_id",
            "'bill' AS instrument",
            "2020 AS issue_year",
            "2024 AS last_year",
        ),
        *(
            "100D AS issued",
            "5D AS rate",
            "1D AS ENDA",
            "id AS age",
            "2020 + id AS fiscal_year",
        ),
        *("100D * (1 - id) AS disbursement_usd", "105D * id AS service_usd"),
        "explode(array(1, 9)) AS maturity",
    )
    cost_df = lc_debt.dollar_cost(vintages_df)
    cost_df.explain()
    plan = capsys.readouterr().out
    assert "maturity" not in plan[: plan.index("Window")]
    assert make.sorted_tuples(cost_df, "vintage_count", "dollar_cost") == [
        (1, approx(5))
    ]


def test_vintage_years_are_ordered_by_issue_year_then_descending_age(spark):
    drawings_sql = ", ".join(
        f"struct({year} AS fiscal_year, 1D AS amount)" for year in (2023, 2020)
    )
    loans_df = spark.range(1).selectExpr(
        *(
            "'LC' AS currency",
            "2020 AS projection_year",
            "2024 AS last_year",
            "2 AS maturity",
        ),
        *("0D AS rate", "array(struct(2020 AS fiscal_year, 5D AS rate)) AS quotes"),
        f"array({drawings_sql}) AS drawings",
    )
    actual = (
        lc_debt.expand_vintage_years(lc_debt.build_issuances(loans_df))
        .select("issue_year", "age")
        .collect()
    )
    assert actual == [(2020, 2), (2020, 1), (2020, 0), (2023, 1), (2023, 0)]
