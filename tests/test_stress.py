"""Tests comparing shocks and adjustments with model reruns on manually modified inputs."""

from statistics import mean, stdev

import pytest
from pytest import approx

from debtlens import DebtModel
from debtlens.operators.comparisons import compute_risk_ratings
from debtlens.plans import shocks, stress
from debtlens.queries import risk
from tests import builders as make
from tests.builders import values_by_year
from tests.comparison import assert_same_rows, run_cross_check

# Five historical years from 2015, then six projected years. Shocks apply in years seven and eight.
BASELINE_SERIES = {
    "NGDP_R": [100, 104, 106, 112, 115, 120, 125, 130, 135, 140, 145],
    "NGDPD": [200, 210, 220, 235, 245, 260, 275, 290, 305, 320, 335],
    "BX": [40, 46, 44, 52, 55, 58, 62, 66, 70, 74, 78],
    "BIT": [8, 6, 9, 7, 10, 10, 10, 10, 10, 10, 10],
    "GRG": [80, 86, 88, 95, 99, 105, 111, 117, 123, 129, 135],
    "GE": [84, 85, 96, 97, 108, 110, 115, 120, 125, 130, 135],
    "ENDA": [2] * 11,
    "ENDE": [2] * 11,
    "D_dom_nr_lc": [30] * 11,
    "D_dom_nr_fc": [10] * 11,
}
SHOCK_YEARS = (6, 7)


def make_economy_model(spark, loans=(), **overrides):
    series = BASELINE_SERIES | overrides
    return make.model(
        spark,
        entity_params=[make.entity(first_year=2015, last_year=2025)],
        series_cells=[
            cell for code in series for cell in make.series(code, 2015, series[code])
        ],
        instruments=[
            make.local_instrument("New_dom_tbill_lc", 0, 1),
            make.instrument("extra", 6.0, 0, 2, creditor_group="NEW_COM"),
        ],
        rate_quotes=[make.quote("New_dom_tbill_lc", 2020, 10.0)],
        disbursements=[
            make.tranche("extra", 2015 + n, x) for n, x in zip(SHOCK_YEARS, loans)
        ],
    )


def apply_shock(rates: list[float | None]) -> list[float | None]:
    historical_rates = [rate for rate in rates[:5] if rate is not None]
    return [
        (
            min(mean(historical_rates), rate) - stdev(historical_rates)
            if n in SHOCK_YEARS
            else rate
        )
        for n, rate in enumerate(rates)
    ]


def project_shocked_levels(code: str) -> list[float]:
    amounts = BASELINE_SERIES[code]
    levels = amounts[:1]
    for rate in apply_shock([None, *(b / a - 1 for a, b in zip(amounts, amounts[1:]))])[
        1:
    ]:
        levels.append(levels[-1] * (1 + rate))
    return levels


def changed_inputs(shock: str) -> dict:
    gdp, revenue, spending = (BASELINE_SERIES[code] for code in ("NGDPD", "GRG", "GE"))
    if shock == "growth":
        factors = [
            shocked / base
            for shocked, base in zip(
                project_shocked_levels("NGDP_R"), BASELINE_SERIES["NGDP_R"]
            )
        ]
        return {
            code: [x * k for x, k in zip(BASELINE_SERIES[code], factors)]
            for code in ("NGDPD", "GRG")
        }
    if shock == "exports":
        exports = project_shocked_levels("BX")
        return {
            "BX": exports,
            "loans": [BASELINE_SERIES["BX"][n] - exports[n] for n in SHOCK_YEARS],
        }
    if shock == "transfers":
        ratios = apply_shock([x / y for x, y in zip(BASELINE_SERIES["BIT"], gdp)])
        return {
            "loans": [
                BASELINE_SERIES["BIT"][n] - ratios[n] * gdp[n] for n in SHOCK_YEARS
            ]
        }
    if shock == "primary_balance":
        ratios = apply_shock(
            [(r - s) / (2 * y) for r, s, y in zip(revenue, spending, gdp)]
        )
        return {"GE": [r - ratio * 2 * y for r, ratio, y in zip(revenue, ratios, gdp)]}
    if shock == "combined":
        growth, exports, transfers, balance = map(
            changed_inputs, list(shocks.SHOCK_CASES)[1:5]
        )
        half_shock_series = {
            code: [
                (shocked * base) ** 0.5
                for shocked, base in zip(levels, BASELINE_SERIES[code])
            ]
            for code, levels in {**growth, "BX": exports["BX"]}.items()
        }
        export_losses = [
            BASELINE_SERIES["BX"][n] - half_shock_series["BX"][n] for n in SHOCK_YEARS
        ]
        return half_shock_series | {
            "GE": [
                (shocked + base) / 2 for shocked, base in zip(balance["GE"], spending)
            ],
            "loans": [
                loss + transfer_loss / 2
                for loss, transfer_loss in zip(export_losses, transfers["loans"])
            ],
        }
    return {}


@pytest.fixture(scope="module")
def paths(spark):
    terms = shocks.FinancingTerms(rate=6, grace=0, maturity=2)
    return spark.createDataFrame(
        shocks.compute_shock_paths(make_economy_model(spark), terms).toArrow()
    )


@pytest.mark.parametrize("shock", shocks.SHOCK_CASES)
def test_shock_path_matches_rerun_on_modified_inputs(spark, paths, shock):
    overrides = changed_inputs(shock)
    columns = ["pv_gdp", "pv_exports", "ppg_service_exports"]
    if (
        "loans" not in overrides
    ):  # Planned loans also finance the budget; shock borrowing does not.
        columns.append("residual_gdp")
    formulas = {"residual_gdp": "100 * residual_stock / (NGDPD * ENDA)"}
    expected_df = (
        make_economy_model(spark, **overrides)
        .with_formulas(formulas)
        .projected(*columns)
    )
    actual = make.sorted_tuples(
        paths.where(paths.shock == shock), "fiscal_year", *columns
    )
    assert actual == [
        approx(row) for row in make.sorted_tuples(expected_df.drop("entity_id"))
    ]


def test_shocks_accept_large_ratios_ignore_unit_errors_and_flag_missing_history(spark):
    large_transfers = [
        inflow + gdp / 2
        for inflow, gdp in zip(BASELINE_SERIES["BIT"], BASELINE_SERIES["NGDPD"])
    ]
    misscaled_exports = [40_000, *BASELINE_SERIES["BX"][1:]]
    model = make_economy_model(
        spark,
        BIT=large_transfers,
        BX=misscaled_exports,
        NGDP_R=[None] * 3 + BASELINE_SERIES["NGDP_R"][3:],
    )
    cases = {
        row.shock: row
        for row in shocks.find_worst_cases(shocks.compute_shock_paths(model)).collect()
    }

    exports = BASELINE_SERIES["BX"]
    rates = apply_shock(
        [None, None, *(b / a - 1 for a, b in zip(exports[1:], exports[2:]))]
    )
    first_shocked_level = exports[5] * (1 + rates[6])
    assert cases["exports"].extra_borrowing == approx(
        sum(exports[6:8]) - first_shocked_level * (2 + rates[7])
    )
    assert cases["transfers"].extra_borrowing == approx(
        sum(changed_inputs("transfers")["loans"])
    )
    assert [
        cases[name].sizing for name in shocks.SHOCK_CASES
    ] == "full none full part full part".split()
    assert cases["growth"].peak_burden_gdp is None and not cases["growth"].is_worst


def test_worst_case_has_highest_peak_burden(paths):
    peaks = {
        shock: max(
            filter(
                None, values_by_year(paths.where(paths.shock == shock), "burden_gdp")
            )
        )
        for shock in shocks.SHOCK_CASES
    }
    cases = shocks.find_worst_cases(paths).collect()
    assert {row.shock: row.peak_burden_gdp for row in cases} == peaks
    assert [row.shock for row in cases if row.is_worst] == [max(peaks, key=peaks.get)]
    assert min(peaks, key=peaks.get) == "baseline"


def test_edge_case_entities_have_all_shock_cases_and_unchanged_baseline(
    spark, odd_folder
):
    cases = risk.macro_shock_reanalysis(spark, odd_folder).toPandas()
    peaks = (
        run_cross_check("stress_results", odd_folder)
        .to_pandas()
        .groupby("entity_id")
        .pv_gdp.max()
    )
    baseline = cases[cases.shock == "baseline"].set_index("entity_id").sort_index()
    assert len(cases) == len(peaks) * len(shocks.SHOCK_CASES)
    assert baseline.peak_pv_gdp.to_numpy() == approx(peaks.to_numpy(), nan_ok=True)
    shocked_cases = cases[cases.shock != "baseline"].groupby("entity_id")
    assert (
        shocked_cases.is_worst.sum() == shocked_cases.peak_burden_gdp.max().notna()
    ).all()
    assert ((cases.extra_borrowing >= 0) == (cases.sizing != "none")).all()
    assert not baseline.is_worst.any() and (cases.sizing == "full").mean() > 0.6


def test_risk_rating_depends_on_which_cases_breach_limits(spark):
    paths_df = spark.createDataFrame(
        [
            (
                entity_id,
                shock,
                "part" if entity_id == 5 else "full",
                pv_gdp,
                None,
                limit,
                15.0,
            )
            for entity_id, limit in enumerate([25.0, 30.0, 45.0, make.NAN, None, 45.0])
            for shock, pv_gdp in (
                ("baseline", 30.00001),
                ("growth", 40.0),
                ("exports", None),
            )
        ],
        """entity_id BIGINT, shock STRING, sizing STRING, pv_gdp DOUBLE,
        ppg_service_exports DOUBLE, pv_gdp_limit DOUBLE, service_exports_limit DOUBLE""",
    )
    assert make.sorted_tuples(compute_risk_ratings(paths_df)) == [
        (0, 1, 1, 0, -15, "high"),
        (1, 0, 1, 0, -10, "moderate"),
        (2, 0, 0, 0, 5, "low"),
        (3, 0, 0, 0, None, None),
        (4, 0, 0, 0, None, None),
        (5, 0, 0, 3, 5, "untested"),
    ]


def test_high_risk_ratings_match_baseline_breaches(spark, odd_folder):
    ratings = risk.debt_risk_rating(spark, odd_folder).collect()
    breaching_ids = set(
        run_cross_check("debt_limit_breaches", odd_folder)["entity_id"].to_pylist()
    )
    assert {row.entity_id for row in ratings if row.rating == "high"} == breaching_ids


def test_fiscal_adjustment_eliminates_residual_stock(spark):
    adjustment = stress.compute_fiscal_adjustment_need(
        make_economy_model(spark), years=4
    ).first()
    cuts = [
        adjustment.adjustment_pct / 100 * 2 * gdp for gdp in BASELINE_SERIES["NGDPD"]
    ]
    adjusted_model = make_economy_model(
        spark, GE=[spending - cut for spending, cut in zip(BASELINE_SERIES["GE"], cuts)]
    )
    assert adjustment.target_year == 2024 and adjustment.residual_stock > 0
    assert values_by_year(adjusted_model.projected("residual_stock"), "residual_stock")[
        4
    ] == approx(0, abs=1e-9)


def test_zero_depreciation_matches_baseline(spark):
    rows = stress.run_depreciation_stress(
        make_economy_model(spark), shock_pct=0
    ).collect()
    assert len(rows) == 6 and all(row[2::2] == row[3::2] for row in rows)


def test_relative_variant_is_applied_once(spark, small_folder):
    model = DebtModel.from_folder(spark, small_folder)
    higher_rate_df = model.settings.withColumn(
        "discount_rate", model.settings.discount_rate + 20
    )
    expected_df = DebtModel(model.inputs.replace(entity_params=higher_rate_df)).series(
        "new_mlt_pv"
    )
    variant_df = model.series(
        "new_mlt_pv", variants=[{"discount_rate": "discount_rate + 20"}]
    )
    assert_same_rows(variant_df.drop("variant"), expected_df)


def test_variant_can_override_only_inputs(spark):
    with pytest.raises(ValueError, match="cannot change last_year, pv_gdp"):
        make_economy_model(spark).series(
            "pv_gdp", variants=[{"pv_gdp": "1"}, {"last_year": "2030"}]
        )
