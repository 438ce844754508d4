"""Percentile bands for external debt to GDP, bootstrapped from each entity's historical years."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from debtlens.operators.custom import apply_per_entity
from debtlens.operators.panel import PANEL_KEY
from debtlens.plans.model import DebtModel

# Pickle `_simulate_percentile_bands` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PAST_YEARS = 5

_RESULT_COLUMNS = ("year_count", "debt_gdp", "p10", "p50", "p90", "chance_above")
# Each year updates the debt ratio x to x * factor + flow.
_YEARLY_CHANGE_FORMULAS = {
    "factor": "1 + try_divide(endogenous, lag(debt_gdp) OVER years)",
    "flow": "current_deficit + fdi_effect",
}


def build_fan_chart(
    model: DebtModel, years_ahead: int = 10, paths: int = 4000
) -> DataFrame:
    """Return percentiles of `paths` simulated debt ratios and the share above the projected ratio.

    Each path starts from the last actual ratio and samples one historical year, with replacement,
    per projected year. Entities without that ratio or with fewer than `MIN_PAST_YEARS` valid years
    are omitted. Sampling is seeded by entity ID, so results are reproducible. The standard error
    of the share is about 0.5 / sqrt(paths).
    """
    panel = model.with_formulas(_YEARLY_CHANGE_FORMULAS).series(
        "projection_year", "debt_gdp", *_YEARLY_CHANGE_FORMULAS
    )
    panel = panel.where(f"fiscal_year <= projection_year + {years_ahead}")
    bands = apply_per_entity(
        panel, _simulate_percentile_bands, _RESULT_COLUMNS, paths=paths
    ).where("year_count IS NOT NULL")
    return bands.selectExpr(
        *PANEL_KEY, "int(year_count) AS year_count", *_RESULT_COLUMNS[1:]
    )


def _simulate_percentile_bands(
    years: pd.DataFrame, paths: int
) -> dict[str, np.ndarray]:
    ratio, factor, flow = years[["debt_gdp", "factor", "flow"]].to_numpy(float).T
    projection_start = int((years.index < years["projection_year"]).sum())
    valid_indices = np.flatnonzero(
        np.isfinite(factor[:projection_start]) & np.isfinite(flow[:projection_start])
    )
    results = np.full((len(years), len(_RESULT_COLUMNS)), np.nan)
    if len(valid_indices) >= MIN_PAST_YEARS and np.isfinite(
        ratio[projection_start - 1]
    ):
        rng = np.random.default_rng(int(years["entity_id"].iloc[0]) % 2**64)
        simulated_ratios = np.full(paths, ratio[projection_start - 1])
        for year_index in range(projection_start, len(years)):
            sampled_indices = rng.choice(valid_indices, paths)
            simulated_ratios = (
                simulated_ratios * factor[sampled_indices] + flow[sampled_indices]
            )
            p10, p50, p90 = np.sort(simulated_ratios)[
                [paths // 10, paths // 2, paths * 9 // 10]
            ]
            share_above = (
                np.nan
                if np.isnan(ratio[year_index])
                else np.mean(simulated_ratios > ratio[year_index])
            )
            results[year_index] = (
                len(valid_indices),
                ratio[year_index],
                p10,
                p50,
                p90,
                share_above,
            )
    return dict(zip(_RESULT_COLUMNS, results.T))
