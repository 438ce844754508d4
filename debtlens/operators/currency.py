"""Convert monetary series between USD and local currency."""

from pyspark.sql import DataFrame

from debtlens.operators.cells import CELL_KEY
from debtlens.operators.joins import broadcast_if_small
from debtlens.operators.panel import yearly_value_expr
from debtlens.operators.settings import IN_HORIZON

IS_MONETARY = (
    "is_stock IS NOT NULL AND lower(trim(units)) IN ('dollars', 'local currency')"
)


def convert_currency(
    packed_series: DataFrame, catalog: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Convert monetary series, using annual average rates for flows and year-end rates for stocks.

    `packed_series` comes from `pack_series`, and `exchange_rates` from `pack_entities`.
    """
    monetary_series = catalog.where(IS_MONETARY).selectExpr(
        "series_code", "is_stock", "lower(trim(units)) = 'dollars' AS in_dollars"
    )
    return (
        packed_series.join(broadcast_if_small(monetary_series), "series_code")
        .join(exchange_rates.hint("merge"), "entity_id")
        .selectExpr("*", "explode(amounts) AS (fiscal_year, amount)")
        .where(IN_HORIZON)
        .selectExpr(
            "*",
            f"IF(is_stock, {yearly_value_expr('ENDE')}, {yearly_value_expr('ENDA')}) AS fx_rate",
        )
        .selectExpr(
            *CELL_KEY,
            "fx_rate",
            "IF(in_dollars, amount, try_divide(amount, fx_rate)) AS amount_usd",
            "IF(in_dollars, amount * fx_rate, amount) AS amount_lcu",
        )
    )
