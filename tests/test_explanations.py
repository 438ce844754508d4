"""Test attribution against reruns on mixed inputs, and fan charts against full path enumeration."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from debtlens import DebtModel
from debtlens.operators.rescheduling import DebtTreatment, reschedule
from debtlens.plans.attribution import EFFECTS, attribute_changes
from debtlens.plans.fan_chart import build_fan_chart
from tests import builders as make
from tests.builders import sorted_tuples
from tests.comparison import run_cross_check


def make_input_blocks(scale: float) -> list[tuple[str, list[dict]]]:
    """Build an entity's five input blocks, in the order attribution substitutes them."""

    def make_constant_series(**amounts: float) -> list[dict]:
        return [
            cell
            for code in amounts
            for cell in make.series(code, 2018, [amounts[code]] * 7)
        ]

    return [
        (
            "series_cells",
            make_constant_series(NGDPD=100 * scale, ENDA=scale, ENDE=scale),
        ),
        (
            "series_cells",
            make_constant_series(D_dom_nr_lc=6 * scale, D_dom_nr_fc=scale),
        ),
        ("old_service", [make.payment("OLD_IMF", 2023, 40.0)] if scale == 2 else []),
        ("disbursements", [make.tranche("bond", 2020, 10 * scale)]),
        ("rate_quotes", [make.quote("bond", 2020, 4 * scale)]),
    ]


def test_each_effect_equals_change_from_substituting_one_input_block(
    spark, no_broadcasts
):
    """Entity 10 + n takes its first n input blocks from child 15 and the rest from parent 10."""
    tables = {name: [] for name, _ in make_input_blocks(2)}
    for step in range(6):
        for name, rows in make_input_blocks(3)[:step] + make_input_blocks(2)[step:]:
            tables[name] += [row | {"entity_id": 10 + step} for row in rows]
    parent_ids = {15: 10, 14: 14, 13: 99}
    model = make.model(
        spark,
        entity_params=[
            make.entity(n, parent_id=parent_ids.get(n)) for n in range(10, 16)
        ],
        instruments=[
            make.local_instrument("bond", 1, 4, currency="FC", creditor_group="NEW_COM")
        ],
        series_catalog=[
            make.declared("OLD_IMF", "old_service", creditor_class="multilateral")
        ],
        **tables,
    )
    values = [
        row[2]
        for row in sorted_tuples(model.projected("pv_gdp").where("fiscal_year = 2021"))
    ]
    rows = attribute_changes(model, ["pv_gdp"]).collect()
    (row,) = (row for row in rows if row.fiscal_year == 2021)
    assert len(rows) == 5 and (row.entity_id, row.parent_id) == (15, 10)
    assert (row.start_value, row.end_value) == approx((values[0], values[5]))
    assert [row[name] for name in EFFECTS] == approx(np.diff(values)) and np.diff(
        values
    ).all()


def test_fan_chart_bands_approximate_exact_percentiles(spark, small_folder):
    def load_reference(query_name):
        return (
            run_cross_check(query_name, small_folder)
            .to_pandas()
            .set_index(["entity_id", "fiscal_year"])
        )

    panel = load_reference("debt_dynamics").join(
        [load_reference("external_debt_ratios"), load_reference("panel")]
    )
    bands = build_fan_chart(
        DebtModel.from_folder(spark, small_folder), years_ahead=2
    ).toPandas()
    bands = bands.set_index(["entity_id", "fiscal_year"])
    expected_keys = []
    for entity_id, entity_rows in panel.sort_index().groupby("entity_id"):
        history = entity_rows[entity_rows.is_history]
        projected = entity_rows[~entity_rows.is_history].debt_gdp.iloc[:3]
        factors = 1 + history.endogenous / history.debt_gdp.shift()
        flows = history.current_deficit + history.fdi_effect
        shocks = [shock for shock in zip(factors, flows) if np.isfinite(shock).all()]
        debt_ratios = history.debt_gdp.to_numpy()[-1:]
        if len(shocks) < 5 or not np.isfinite(debt_ratios[0]):
            continue
        for key, projected_ratio in projected.items():
            debt_ratios = np.array(
                [
                    x * factor + flow
                    for x, (factor, flow) in product(debt_ratios, shocks)
                ]
            )
            band = bands.loc[key]
            expected_keys.append(key)
            assert band.year_count == len(shocks), entity_id
            for percentile in (10, 50, 90):
                low, high = np.percentile(
                    debt_ratios, [percentile - 5, percentile + 5], method="inverted_cdf"
                )
                assert np.clip(band[f"p{percentile}"], low, high) == approx(
                    band[f"p{percentile}"]
                )
            exceedance_prob = (
                np.nan
                if np.isnan(projected_ratio)
                else np.mean(debt_ratios > projected_ratio)
            )
            assert band.chance_above == approx(exceedance_prob, abs=0.05, nan_ok=True)
    assert expected_keys and sorted(bands.index) == expected_keys


def test_rescheduling_matches_manual_calculation_with_payments_beyond_horizon(spark):
    model = make.model(
        spark,
        entity_params=[make.entity(last_year=2021, discount_rate=100.0)],
        series_catalog=[make.declared("OLD_PC1", "old_service", creditor_class="club")],
        old_service=[make.payment("OLD_PC1", year, 80.0) for year in (2020, 2021)],
    )
    # Half of the 80 is rescheduled at 10% interest: 24 is due in 2021 and 22 after the horizon.
    treatment = DebtTreatment(
        ["club"], range(1), forgiven_pct=50, rate=10, grace=0, maturity=2
    )
    rescheduled_df = reschedule(
        model.payments, model.settings, model.inputs.series_catalog, treatment
    )
    assert sorted_tuples(rescheduled_df.drop("entity_id", "creditor")) == [
        approx((2019, 0, 0, 0, 60, 28.75, 31.25)),
        approx((2020, 80, 80, 0, 40, 57.5, -17.5)),
        approx((2021, 80, 0, 104, 0, 11, -11)),
    ]
    with pytest.raises(ValueError, match="grace period"):
        DebtTreatment(["club"], range(1), forgiven_pct=50, rate=10, grace=2, maturity=2)
