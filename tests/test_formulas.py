"""Tests for panel formulas: null handling, windows, extrapolation and validation."""

import pytest
from pytest import approx

from debtlens import Computed, DebtModel, Definitions
from debtlens.functions.finance import rollover_balance, runoff_balance
from debtlens.functions.scalar import (
    cap_at,
    floor_at_zero,
    literal,
    percent,
    round_to_six_decimals,
    utc_date,
)
from debtlens.functions.series import (
    GrowthExtrapolation,
    by_debt_basis,
    yoy_change,
    splice,
)
from debtlens.operators.formulas import (
    FormulaError,
    derive_columns,
    get_referenced_names,
    get_upstream_formulas,
)
from debtlens.operators.panel import merge_series
from debtlens.session import session_settings
from tests import builders as make
from tests.builders import values_by_year


def make_panel(spark, amounts):
    """Build a single-entity panel with series `x` starting in 2018 and projections from 2020."""
    values = ("NULL" if amount is None else amount for amount in amounts)
    rows_sql = ", ".join(
        f"({year}, double({x}))" for year, x in enumerate(values, 2018)
    )
    return spark.sql(f"""
        SELECT 1L AS entity_id, fiscal_year, x, 2018 AS first_year, 2020 AS projection_year,
            fiscal_year < 2020 AS is_history, false AS residency_based
        FROM VALUES {rows_sql} AS years(fiscal_year, x)""")


@pytest.mark.parametrize(
    ("formula", "amounts", "expected"),
    [
        (percent("1", "x"), [4, 0, None], [25, None, None]),
        (floor_at_zero("x"), [-1, 2, None], [0, 2, None]),
        (cap_at("x", "2"), [1, 3, None], [1, 2, None]),
        (cap_at("2", "x"), [1, 3, None], [1, 2, None]),
        (
            round_to_six_decimals("x"),
            [0.0078125, 0.0234375, 1e300],
            [0.007812, 0.023438, 1e300],
        ),
        ("lag(nvl(x, 0)) OVER years", [None, 1, 2], [None, 0, 1]),
        ("nvl(lag(x) OVER years, 0)", [None, 1, 2], [0, 0, 1]),
        ("lag(x, 1, 0D) OVER years", [None, 1, 2], [0, None, 1]),
        ("sum(x) OVER earlier", [1, 2, 4], [None, 1, 3]),
        ("sum(x) over LATER", [1, 2, 4], [6, 4, None]),
        (by_debt_basis("x", "-x"), [1, 2], [-1, -2]),
        (splice(yoy_change("x"), yoy_change("x")), [1, 2, 4, 8], [None, 1, None, 4]),
        (runoff_balance("x", "x"), [5, 100, 30, None, 80], [None, 100, 70, 70, -10]),
        (runoff_balance("x", "x"), [5, None, 30], [None, None, None]),
        (
            rollover_balance("x", "1.1"),
            [1, 1, 100, 50, None, 10],
            [None, 0, 100, 160, None, None],
        ),
        (rollover_balance("x", "0"), [1, 1, 100, 50], [None, 0, 100, 50]),
        (
            GrowthExtrapolation("x"),
            [100, 110, 132, None, None],
            [100, 110, 132, 151.8, 174.57],
        ),
        (GrowthExtrapolation("x"), [0, 5, None, 7, None], [0, 5, None, 7, None]),
        (GrowthExtrapolation("x"), [None, None], [None, None]),
        (GrowthExtrapolation("x"), [1, 1e200, None], [1, 1e200, None]),
        (
            GrowthExtrapolation("x", "projection_year", 1, 1),
            [10, 20, 30, 1, 1],
            [10, 20, 30, 60, 120],
        ),
    ],
)
def test_formula_returns_expected_values(spark, formula, amounts, expected):
    derived_df = derive_columns(make_panel(spark, amounts), {"y": formula})
    assert derived_df.columns[-2:] == ["residency_based", "y"]
    assert values_by_year(derived_df, "y") == approx(expected, abs=1e-10)


@pytest.mark.parametrize(
    ("formulas", "complaint"),
    [
        ({"a": "x +* 2"}, "Cannot compute a"),
        ({"a": "nowhere + 1"}, "nowhere"),
        ({"a": "b", "b": "x"}, "uses b before it is defined"),
        ({"a": "lag(a) OVER years"}, "uses a before it is defined"),
        ({"X": "1"}, "already exists"),
        ({"a": "1", "A": "2"}, "defined twice"),
        ({"a b": "1"}, "not a valid series name"),
        ({"a": 5}, "must be a SQL expression"),
    ],
)
def test_rejects_invalid_definitions(spark, formulas, complaint):
    with pytest.raises(FormulaError, match=complaint):
        derive_columns(make_panel(spark, [1]), formulas)


def test_rejects_unknown_series(spark):
    with pytest.raises(FormulaError, match="Unknown series: pv_gpd"):
        make.model(spark).series("pv_gpd")


def test_extrapolation_requires_at_least_one_period():
    with pytest.raises(ValueError, match="at least one period"):
        GrowthExtrapolation("x", periods=0)


def test_referenced_names_include_only_series():
    formula = (
        "aggregate(GE, 0D, (a, b) -> a + b.c) + lag(x) OVER years + cast('y' AS z)"
    )
    assert get_referenced_names([formula]) == {"ge", "x"}


def test_prunes_unused_formulas():
    assert list(
        get_upstream_formulas(["C"], {"a": "x", "b": "x", "c": "a + 1", "d": "c"})
    ) == ["a", "c"]


def test_preserves_order_and_values_of_many_derived_columns(spark):
    panel_df = make_panel(spark, [1, 2])
    formulas = {f"s{n}": f"x * {n}" for n in range(40)} | {
        "last": "lag(s39) OVER years"
    }
    derived_df = derive_columns(panel_df, formulas)
    assert derived_df.columns == [*panel_df.columns, *formulas]
    assert make.sorted_tuples(derived_df, *formulas)[-1] == (*range(0, 80, 2), 39)


def test_builtin_indicator_can_be_overridden(spark):
    model = make.model(spark, series_cells=make.series("PPG_X_ST", 2018, [200]))
    low_rate_model = DebtModel(
        model.inputs, Definitions(replacing={"_st_loan_rate": "4"})
    )
    assert values_by_year(model.series("st_loan_interest"), "st_loan_interest")[1] == 20
    assert (
        values_by_year(low_rate_model.series("st_loan_interest"), "st_loan_interest")[1]
        == 8
    )


@pytest.fixture(scope="module")
def budget(spark):
    amounts = {"GRG": [10, 20, 30], "ENDA": [2, 0, 4], "NGDPD": [100, 100, 0]}
    cells = [
        cell for code in amounts for cell in make.series(code, 2018, amounts[code])
    ]
    return make.model(
        spark, entity_params=[make.entity(last_year=2020)], series_cells=cells
    )


def test_formula_shadowing_builtin_preserves_definition_order(budget):
    model = budget.with_formulas({"own": "GRG + 2", "revenue_usd": "own / ENDA"})
    actual = make.sorted_tuples(model.series("revenue_usd", "revenue_gdp"))
    assert actual[0] == (1, 2018, 6, 5)


@pytest.mark.parametrize(
    ("formulas", "complaint"),
    [
        ({"a": "deflator + 1", "deflator": "7D"}, "uses deflator before it is defined"),
        ({"a": "explode(array(1, 2))"}, "generator"),
        ({"a": "lag(GE) OVER (ORDER BY fiscal_year)"}, "named windows"),
        ({"a": GrowthExtrapolation("(SELECT 1)")}, "named windows"),
        ({"a": "1", "GE": "2"}, "GE already exists"),
        ({"a": Computed(sum, ["b"]), "b": "1"}, "uses b before it is defined"),
        ({"a": Computed(sum, ["nowhere"])}, "nowhere"),
    ],
)
def test_model_rejects_invalid_definitions(budget, formulas, complaint):
    with pytest.raises(FormulaError, match=complaint):
        budget.with_formulas(formulas).series("a")


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        ("GRG -- not b", [10, 20, 30]),
        ("GRG /* b / 0 */ + length('--/ b')", [15, 25, 35]),
        ("GRG / NGDPD", [0.1, 0.2, None]),
        ("GRG/ENDA/-2e-1*2", [-50, None, -75]),
        ("GRG / (NGDPD / nvl(ENDA, length(')')) - 50) + GRG % ENDA", [None, None, 1.4]),
        ("GRG / lag(ENDA) OVER years", [None, 10, None]),
    ],
)
def test_ignores_comments_and_returns_null_on_division_by_zero(
    budget, formula, expected
):
    model = budget.with_formulas({"a": formula, "b": "a"})
    assert values_by_year(model.series("b"), "b") == approx(expected)


def test_merge_keeps_existing_column_on_name_conflict(spark):
    series_df = spark.sql(
        "SELECT 1L AS entity_id, 2019 AS fiscal_year, 9D AS X, 7D AS added"
    )
    merged_df = merge_series(make_panel(spark, [1, 2]), series_df)
    assert make.sorted_tuples(merged_df, "x", "added") == [(1, None), (2, 7)]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ back'slash"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = (
        "TIMESTAMP '2020-12-31T23:59:59.9Z'",
        "TIMESTAMP '1969-12-31T23:59:59.9Z'",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = spark.range(1).selectExpr(*map(utc_date, timestamps)).first()
    assert list(map(str, dates)) == ["2020-12-31", "1969-12-31"]
