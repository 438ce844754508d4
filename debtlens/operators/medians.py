"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.operators.joins import balanced_join
from debtlens.session import materialize

SKETCH_ACCURACY = 100_000


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    aggregates: Mapping[str, str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the named SQL `aggregates` and the exact `median` of `value` for each group.

    A quantile sketch with a rank error of at most 1 / `accuracy` first bounds each group's median.
    Clamping all values to those bounds preserves the median and leaves only about 6 / `accuracy`
    of the group as distinct values to sort. `df` is read twice and must have no nulls in `keys`
    or `value`.
    """
    margin = 2 / accuracy
    bounds = (
        f"percentile_approx({value}, array({0.5 - margin}, {0.5 + margin}), {accuracy})"
    )
    aggregates = {**aggregates, "_size": "count(*)", "_bracket": bounds}
    summary = df.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    summary = materialize(summary, "median-brackets")
    clamped = f"least(greatest({value}, _bracket[0]), _bracket[1])"
    rank = f"sum(count) OVER (PARTITION BY {', '.join(keys)} ORDER BY _value)"
    lower, upper = (
        f"min(IF(2 * _rank {op} _size, _value, NULL))" for op in (">=", ">")
    )
    medians = (
        balanced_join(
            df, summary.select(*keys, "_size", "_bracket"), keys, spread_by="*"
        )
        .groupBy(*keys, "_size", F.expr(f"{clamped} AS _value"))
        .count()
        .selectExpr("*", f"{rank} AS _rank")
        .groupBy(*keys)
        .agg(F.expr(f"{lower} / 2 + {upper} / 2 AS median"))
    )
    return summary.drop("_size", "_bracket").join(medians, list(keys))
