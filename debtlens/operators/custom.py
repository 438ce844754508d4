"""Compute series that cannot be expressed in SQL with user-defined Python functions."""

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from debtlens.operators.formulas import get_analysis_keys

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_per_entity(
    panel: DataFrame,
    function: Callable[..., Mapping],
    output_columns: Sequence[str],
    **kwargs,
) -> DataFrame:
    """Call `function(years, **kwargs)` with each entity's full panel as a pandas DataFrame.

    `years` is indexed and sorted by year. The function must return a mapping or DataFrame with one
    value per year for each of `output_columns`, using NaN for missing values. The result contains
    the panel keys and those columns. An entity has at most 301 rows, so it always fits in one task.
    """
    keys = [*get_analysis_keys(panel), "fiscal_year"]

    def apply_to_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("fiscal_year")
        years = group.to_pandas().set_index("fiscal_year")
        result = function(years, **kwargs)
        arrays = {
            name: pa.array(pd.Series(result[name], years.index, float))
            for name in output_columns
        }
        return pa.table({key: group[key] for key in keys} | arrays)

    dtypes = dict(panel.select(*keys).dtypes) | dict.fromkeys(output_columns, "double")
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    return panel.groupBy(*get_analysis_keys(panel)).applyInArrow(apply_to_group, schema)


def output_gap(years: pd.DataFrame, smoothing: float) -> dict[str, np.ndarray]:
    """Compute trend real GDP and the output gap in percent with the Hodrick-Prescott (1997) filter.

    Years with missing or non-positive GDP also get a trend if they fall between observed years.
    """
    real_gdp = years["NGDP_R"].to_numpy(dtype=float)
    log_gdp = np.log(np.where(real_gdp > 0, real_gdp, np.nan))
    observed_indices = np.flatnonzero(real_gdp > 0)
    trend = np.full(len(years), np.nan)
    if len(observed_indices) >= 3:
        span = slice(observed_indices[0], observed_indices[-1] + 1)
        weights = np.diag((real_gdp[span] > 0).astype(float))
        second_diff = np.diff(np.eye(len(weights)), n=2, axis=0)
        penalty = smoothing * second_diff.T @ second_diff
        trend[span] = np.linalg.solve(weights + penalty, np.nan_to_num(log_gdp[span]))
    return {"trend_output": np.exp(trend), "output_gap": 100 * (log_gdp - trend)}


def smoothed(years: pd.DataFrame, weight: float) -> pd.Series:
    """Return the first column's exponential moving average. NaNs are skipped and remain NaN."""
    return (
        years.iloc[:, 0]
        .dropna()
        .ewm(alpha=weight, adjust=False)
        .mean()
        .reindex(years.index)
    )
