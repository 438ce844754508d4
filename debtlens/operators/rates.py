"""Interest rates for locally issued instruments, derived from each entity's quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtlens.functions.scalar import is_finite, array_mean
from debtlens.operators.joins import broadcast_if_small, paged_cross_join
from debtlens.operators.settings import PLAUSIBLE_YEAR, SETTINGS

# Locally issued foreign currency debt uses the mean rate over the first N projection years.
AVERAGING_YEARS = 11

QUOTE = "struct(fiscal_year, rate) AS quote"
SORTED_QUOTES = "sort_array(collect_list(quote)) AS quotes"


def rate_for_year_expr(year: str) -> str:
    """Return SQL for the forward-filled rate in `year`, ignoring quotes for historical years."""
    quotes_to_date = (
        f"filter(quotes, quote -> quote.fiscal_year BETWEEN projection_year AND {year})"
    )
    return f"try_element_at({quotes_to_date}, -1).rate"


MEAN_RATE = array_mean(f"""array_compact(transform(
        sequence(projection_year, least(projection_year + {AVERAGING_YEARS - 1}, last_year)),
        year -> {rate_for_year_expr("year")}))""")


def get_latest_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the latest finite quote for each entity, locally issued instrument and year."""
    return (
        quotes.where(f"{is_finite('rate')} AND {PLAUSIBLE_YEAR}")
        .join(
            broadcast_if_small(instruments.where("NOT is_external")),
            "instrument",
            "left_semi",
        )
        .groupBy("entity_id", "instrument", "fiscal_year")
        .agg(F.expr("max_by(rate, quote_id) AS rate"))
    )


def quoted_instruments(
    settings: DataFrame, instruments: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Cross join entities with instruments and attach `get_latest_quotes` output as `quotes`."""
    keys = ["entity_id", "instrument"]
    curves = quotes.selectExpr(*keys, QUOTE).groupBy(*keys).agg(F.expr(SORTED_QUOTES))
    entity_instruments = paged_cross_join(
        settings.select("entity_id", *SETTINGS), instruments, "entity_id"
    )
    return entity_instruments.join(curves.hint("merge"), keys, "left")


def build_rate_curve(instrument_quotes: DataFrame) -> DataFrame:
    """Return a rate per projection year and locally issued instrument in `quoted_instruments`."""
    return (
        instrument_quotes.where("NOT is_external")
        .selectExpr("*", "explode(sequence(projection_year, last_year)) AS fiscal_year")
        .selectExpr(
            "entity_id",
            "instrument",
            "fiscal_year",
            f"{rate_for_year_expr('fiscal_year')} AS rate",
            "array_contains(quotes.fiscal_year, fiscal_year) IS TRUE AS is_quoted",
        )
    )


def add_compound_index(curve: DataFrame) -> DataFrame:
    """Add `index_value`, the cumulative product of 1 + rate / 100, skipping null rates."""
    window = Window.partitionBy("entity_id", "instrument").orderBy("fiscal_year")
    return curve.withColumn(
        "index_value", F.product(F.expr("1 + rate / 100")).over(window)
    )
