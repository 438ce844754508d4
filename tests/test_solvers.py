"""Tests comparing numerical solvers and approximations with brute-force implementations."""

from collections import defaultdict
from datetime import UTC
from math import ceil, floor, log

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from debtlens.functions import finance
from debtlens.functions.finance import annual_yield
from debtlens.operators import custom, lc_debt
from debtlens.queries import borrowing, intake, offers, series
from debtlens.sources.tables import table_path
from tests import builders as make
from tests.comparison import run_cross_check


def bisect_yield(payments: list[tuple[int, float]], price: float) -> float:
    low, high = -99.99, 1e6
    for _ in range(100):
        mid = (low + high) / 2
        present_value = sum(
            payment * (1 + mid / 100) ** -age for age, payment in payments
        )
        low, high = (mid, high) if present_value > price else (low, mid)
    return low


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.mark.parametrize(
    ("payments", "price"),
    [
        ([105], 100),
        ([1e-3] * 10, 1),
        ([0] * 99 + [100], 50),
        ([100] * 100, 50),
        ([9, 0, 1e9], 1),
    ],
)
def test_yield_converges_for_extreme_cash_flows(spark, payments, price):
    payments_sql = f"array({', '.join(f'{payment}D' for payment in payments)})"
    (actual,) = (
        spark.range(1).selectExpr(annual_yield(payments_sql, str(price))).first()
    )
    assert actual == approx(bisect_yield(list(enumerate(payments, 1)), price), rel=1e-9)


def test_effective_rates_match_bisection(spark, odd_folder):
    schedules = group_rows(
        run_cross_check("offer_schedules", odd_folder).to_pylist(), "offer_id"
    )
    rows = offers.offer_effective_rate(spark, odd_folder).collect()
    assert sorted((row.offer_id,) for row in rows) == sorted(schedules)
    for row in rows:
        schedule = schedules[row.offer_id,]
        payments = [
            (year["age"], year["repaid"] + year["charged"]) for year in schedule
        ]
        expected = bisect_yield(payments, 100 - schedule[0]["fee_pct"])
        assert (row.effective_rate, row.fee_spread) == approx(
            (expected, expected - schedule[0]["rate"]), abs=1e-8
        )


def test_dollar_costs_match_bisection(spark, odd_folder):
    fx_rows = run_cross_check("exchange_rate_paths", odd_folder).to_pylist()
    fx = {(row["entity_id"], row["fiscal_year"]): row["fx_avg"] or 0 for row in fx_rows}
    terms = group_rows(
        run_cross_check("instrument_terms", odd_folder).to_pylist(), "instrument"
    )
    schedule_rows = (
        run_cross_check("lc_vintage_schedule", odd_folder)
        .sort_by("fiscal_year")
        .to_pylist()
    )
    proceeds = defaultdict(list)
    payments = defaultdict(list)
    vintages = group_rows(schedule_rows, "entity_id", "instrument", "issue_year")
    for (entity_id, code, issue_year), schedule in vintages.items():
        amount = schedule[0]["stock_lcu"]
        rate = schedule[0]["rate"]
        reaches_maturity = len(schedule) == terms[code,][0]["maturity"] + 1
        has_fx_rates = all(fx[entity_id, year["fiscal_year"]] > 0 for year in schedule)
        if (
            amount > 1e-6
            and rate is not None
            and rate >= 0
            and reaches_maturity
            and has_fx_rates
        ):
            proceeds[entity_id, code].append(amount / fx[entity_id, issue_year])
            debt_service = (
                year["principal_usd"] + year["interest_usd"] for year in schedule
            )
            payments[entity_id, code] += enumerate(debt_service)

    costs_df = borrowing.local_debt_dollar_cost(spark, odd_folder)
    actual = {row[:2]: row[2:] for row in costs_df.collect()}
    assert actual.keys() == proceeds.keys()
    for loan_key, loan_proceeds in proceeds.items():
        cost = bisect_yield(payments[loan_key], sum(loan_proceeds))
        assert actual[loan_key] == approx(
            (len(loan_proceeds), sum(loan_proceeds), cost), abs=1e-8
        )


def test_dollar_cost_equals_interest_rate_under_fixed_exchange_rate(spark):
    model = make.model(
        spark,
        instruments=[make.local_instrument("bond", 1, 3)],
        rate_quotes=[make.quote("bond", 2020, 7.0)],
        disbursements=[
            make.tranche("bond", year, 100.0) for year in (2020, 2021, 2022)
        ],
        series_cells=make.series("ENDA", 2018, [4, 4]),
    )
    cost_df = lc_debt.dollar_cost(
        lc_debt.build_lc_vintage_schedules(model.loans, model.exchange_rates)
    )
    assert cost_df.first()[2:] == approx((2, 50, 7))


def test_output_gap_matches_least_squares(spark, odd_folder):
    panel = (
        run_cross_check("input_panel", odd_folder).sort_by("fiscal_year").to_pylist()
    )
    actual = {
        row[:2]: row[2:]
        for row in series.compute_custom_series(spark, odd_folder).collect()
    }
    assert len(actual) == len(panel)
    for (entity_id,), rows in group_rows(panel, "entity_id").items():
        log_gdp = {
            r["fiscal_year"]: log(r["NGDP_R"]) for r in rows if (r["NGDP_R"] or 0) > 0
        }
        trend = {}
        if len(log_gdp) >= 3:
            years = np.arange(min(log_gdp), max(log_gdp) + 1)
            fit_rows = [years == year for year in log_gdp]
            penalty_rows = [
                10 * ((abs(years - year) == 1) - 2 * (years == year))
                for year in years[1:-1]
            ]
            targets = [*log_gdp.values(), *[0] * len(penalty_rows)]
            trend = dict(
                zip(
                    years,
                    np.linalg.lstsq(np.array(fit_rows + penalty_rows, float), targets)[
                        0
                    ],
                )
            )
        for year in (r["fiscal_year"] for r in rows):
            level = approx(np.exp(trend[year]), rel=1e-8) if year in trend else None
            gap = (
                100 * (log_gdp[year] - trend[year])
                if year in trend and year in log_gdp
                else None
            )
            assert actual[entity_id, year] == (level, approx(gap, abs=1e-7))


def test_apply_per_entity_passes_full_panel_sorted_by_year(spark):
    def compute_position_and_total(pdf, start):
        return {"position": range(start, start + len(pdf)), "total": pdf["GE"].cumsum()}

    model = make.model(
        spark,
        entity_params=[make.entity(1, last_year=2020), make.entity(2, last_year=2021)],
        series_cells=make.series("GE", 2018, [1, 2, None]),
    )
    reversed_df = model.series("GE").orderBy("fiscal_year", ascending=False)
    result_df = custom.apply_per_entity(
        reversed_df, compute_position_and_total, ["position", "total"], start=10
    )
    assert make.sorted_tuples(result_df) == [
        *[(1, 2018, 10, 1), (1, 2019, 11, 3), (1, 2020, 12, None)],
        *[(2, 2018 + n, 10 + n, None) for n in range(4)],
    ]


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder, data_dir) -> str:
    return odd_folder if request.param == "odd" else f"{data_dir}/{request.param}"


def test_growth_quantiles_are_within_one_percent_rank_error(spark, folder):
    group_keys = ("series_code", "fiscal_year")
    growth = run_cross_check("year_on_year", folder).select([*group_keys, "growth_pct"])
    groups = group_rows(growth.drop_null().to_pylist(), *group_keys)
    rows = series.compute_growth_quantiles(spark, folder).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        values = sorted(cell["growth_pct"] for cell in groups[row[:2]])
        n = row.value_count
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            low = max(floor((quantile - 0.01) * n), 1)
            high = min(ceil((quantile + 0.01) * n + 1), n)
            assert values[low - 1] <= estimate <= values[high - 1]


def test_revision_coverage_estimate_is_within_five_percent(spark, folder):
    revisions = pq.read_table(table_path(folder, "series_cells")).to_pandas()
    revisions = revisions.dropna(subset=["series_code", "fiscal_year"])
    expected = {}
    for period in (revisions.reported_at.dt.tz_convert(UTC).dt.year.astype(str), "all"):
        for key, group in revisions.assign(period=period).groupby(
            ["series_code", "period"]
        ):
            cells = group[["entity_id", "fiscal_year"]].drop_duplicates()
            expected[key] = approx(
                (cells.entity_id.nunique(), len(cells)), rel=0.05, abs=2
            )
    assert {
        row[:2]: row[2:] for row in intake.revision_reach(spark, folder).collect()
    } == expected


def test_yield_is_null_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(finance, "MAX_YIELD_STEPS", 2)
    assert (
        spark.range(1)
        .selectExpr(annual_yield("array(50D, 0D, 900D)", "100"))
        .first()[0]
        is None
    )
