"""Panel construction: one row per entity and horizon year, one column per series.

Inputs are already reduced to one value per series and year, so a series has at most 301 values
regardless of the raw row count. Series are packed into year-to-amount maps and exploded into yearly
rows only after the last shuffle and join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.codes import FX_CODES
from debtlens.functions.scalar import literal, round_to_six_decimals
from debtlens.functions.series import GrowthExtrapolation
from debtlens.operators.formulas import get_analysis_keys
from debtlens.operators.joins import by_entity
from debtlens.operators.settings import PLAUSIBLE_YEAR, SETTINGS, attach_settings
from debtlens.operators.variants import Variants, apply_variants, expand_variants

PANEL_KEY = ("entity_id", "fiscal_year")
NO_YEAR = (
    0  # Sentinel year that marks a series as submitted without contributing a value.
)

_HORIZON_YEARS = "explode(sequence(first_year, last_year)) AS fiscal_year"
_IS_HISTORY = "fiscal_year < projection_year AS is_history"


def pack_series(
    df: DataFrame, series: str = "series_code", partitions: int | None = None
) -> DataFrame:
    """Return one row per entity and series, with `amounts` mapping sorted years to values.

    The series must come from a fixed list. This bounds the number of values per entity, so a single
    shuffle by entity is enough for this and all downstream steps.
    """
    valid_entry = f"IF(amount IS NOT NULL AND {PLAUSIBLE_YEAR}, struct(fiscal_year, amount), NULL)"
    amounts = f"map_from_entries(sort_array(collect_list({valid_entry})))"
    # Downstream joins imply the entity_id filter for only some consumers. Applying it explicitly
    # keeps their plans identical, so Spark reuses one scan and shuffle for all of them.
    filtered = df.where(
        f"entity_id IS NOT NULL AND ({PLAUSIBLE_YEAR} OR fiscal_year = {NO_YEAR})"
    )
    return (
        by_entity(filtered, partitions)
        .groupBy("entity_id", series)
        .agg(F.expr(f"{amounts} AS amounts"))
    )


def pack_horizon_series(
    df: DataFrame, settings: DataFrame, series: str = "series_code"
) -> DataFrame:
    """Apply `pack_series`, attach settings, filter to the horizon and drop empty series."""
    return (
        attach_settings(pack_series(df, series), settings)
        .selectExpr(
            "* EXCEPT (amounts)", f"{_filter_to_horizon_expr('amounts')} AS amounts"
        )
        .where("size(amounts) > 0")
    )


def explode_series(packed: DataFrame) -> DataFrame:
    """Explode each `pack_horizon_series` row into one row per horizon year, with its `amount`."""
    return packed.selectExpr("*", _HORIZON_YEARS).selectExpr(
        "* EXCEPT (amounts)", _IS_HISTORY, "amounts[fiscal_year] AS amount"
    )


def densify(
    df: DataFrame, settings: DataFrame, series: str = "series_code"
) -> DataFrame:
    """Return one long-format row per horizon year for each series with a value in the horizon."""
    return explode_series(pack_horizon_series(df, settings, series))


def pack_entities(
    df: DataFrame,
    settings: DataFrame,
    codes: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Return one row per entity, with settings, one map per code and the submitted codes (`sent`).

    Exchange rates also get a `<code>_trend` column for extrapolation.
    """
    series = (
        pack_series(df, partitions=partitions)
        .groupBy("entity_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(series_code, amounts))) AS series"
            )
        )
    )
    map_exprs = {code: f"series[{literal(code)}]" for code in codes}
    fx_codes = [code for code in FX_CODES if code in codes]
    map_exprs |= {code: _filter_to_horizon_expr(map_exprs[code]) for code in fx_codes}
    trends = (
        f"{GrowthExtrapolation(code).trend(code)} AS {code}_trend" for code in fx_codes
    )
    columns = (f"{sql} AS `{code}`" for code, sql in map_exprs.items())
    return (
        _join_packed(settings, series)
        .selectExpr("entity_id", *SETTINGS, "map_keys(series) AS sent", *columns)
        .selectExpr("*", *trends)
    )


def yearly_value_expr(code: str) -> str:
    """Return SQL for a `pack_entities` series in `fiscal_year`, extrapolating exchange rates."""
    reported = f"`{code}`[fiscal_year]"
    return (
        GrowthExtrapolation(reported).value(f"{code}_trend")
        if code in FX_CODES
        else reported
    )


def explode_entities(
    entities: DataFrame, series: Mapping[str, str], variants: Variants = ()
) -> DataFrame:
    """Explode one row per entity into a panel, once per variant if there are any.

    `series` maps each panel column to SQL for its value in `fiscal_year`; see `yearly_value_expr`.
    """
    base_columns = ["entity_id", *SETTINGS]
    if variants:
        entities = expand_variants(entities, variants)
        base_columns = [*base_columns, "variant"]
    # Look up values inside `transform`. In a plain select, codegen would compile dozens of lookups
    # into one method that is too large for the JVM to optimize.
    fields = "".join(f", {sql} AS `{name}`" for name, sql in series.items())
    year_struct = f"struct(fiscal_year AS fiscal_year, {_IS_HISTORY}{fields})"
    inline_expr = f"inline(transform(sequence(first_year, last_year), fiscal_year -> {year_struct}))"
    return apply_variants(entities.selectExpr(*base_columns, inline_expr), variants)


def attach_years(
    entities: DataFrame, annual_df: DataFrame, name: str, partitions: int | None = None
) -> tuple[DataFrame, str]:
    """Join `annual_df` (one row per analysis and year) to `entities` as the map column `name`.

    Also returns SQL for the struct of its series in `fiscal_year`. Joining on entity alone reuses
    the partitioning of both sides; joining on entity and year would shuffle both. If `entities` has
    a fixed number of `partitions`, `annual_df` is repartitioned to match.
    """
    annual_df = by_entity(annual_df, partitions) if partitions else annual_df
    keys = (*get_analysis_keys(annual_df), "fiscal_year")
    fields = ", ".join(
        f"`{column}`" for column in annual_df.columns if column not in keys
    )
    map_key = "variant * 10000 + fiscal_year" if "variant" in keys else "fiscal_year"
    map_expr = f"map_from_entries(collect_list(struct({map_key}, struct({fields}))))"
    packed = annual_df.groupBy("entity_id").agg(F.expr(f"{map_expr} AS {name}"))
    return _join_packed(entities, packed), f"{name}[{map_key}]"


def merge_series(panel: DataFrame, annual_df: DataFrame) -> DataFrame:
    """Left-join additional series to a panel, keeping the panel's column on a name conflict."""
    keys = [*get_analysis_keys(annual_df), "fiscal_year"]
    existing = {column.lower() for column in panel.columns if column not in keys}
    conflicts = [column for column in annual_df.columns if column.lower() in existing]
    return panel.join(annual_df.drop(*conflicts), keys, "left")


def slice_years(panel: DataFrame, start: str | int, end: str | int) -> DataFrame:
    """Filter to years `start` through `end`, inclusive. Either may be SQL over the settings.

    Apply only to final results: lags and present values depend on years outside the range.
    """
    return panel.where(f"fiscal_year BETWEEN {start} AND {end}")


def round_amounts(df: DataFrame) -> DataFrame:
    """Round every double column to six decimals, the precision of published results."""
    return df.selectExpr(
        *(
            (
                f"{round_to_six_decimals(f'`{name}`')} AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def _filter_to_horizon_expr(amounts: str) -> str:
    return f"map_filter({amounts}, (year, amount) -> year BETWEEN first_year AND last_year)"


def _join_packed(entities: DataFrame, packed: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark assumes one entry per map and might broadcast on that estimate.
    return entities.join(packed.hint("merge"), "entity_id", "left")
