"""Builders for small test input tables. All figures and names are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debtlens import DebtModel, Inputs
from debtlens.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ids = count(1)


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after 2020-01-01."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def inputs(spark: SparkSession, **table_rows: Iterable[dict]) -> Inputs:
    """Build Inputs from the given rows. Omitted tables are empty, except for one default entity."""
    table_rows = {"entity_params": [entity()], **table_rows}
    return Inputs(
        spark,
        **{name: table(spark, name, table_rows.get(name, [])) for name in SCHEMAS}
    )


def model(spark: SparkSession, **table_rows: Iterable[dict]) -> DebtModel:
    return DebtModel(inputs(spark, **table_rows))


def entity(entity_id: int = 1, **columns) -> dict:
    """Build an entity row, by default with history for 2018-2019 and projections for 2020-2024."""
    years = {"first_year": 2018, "projection_year": 2020, "last_year": 2024}
    return {"entity_id": entity_id, "created_at": day(0), **years, **columns}


def cell(code: str | None, year: int | None, amount: float | None, **columns) -> dict:
    fields = {
        "series_code": code,
        "fiscal_year": year,
        "amount": amount,
        "reported_at": day(0),
    }
    return {"revision_id": next(_ids), "entity_id": 1, **fields, **columns}


def series(
    code: str, first_year: int, amounts: Sequence[float | None], **columns
) -> list[dict]:
    return [
        cell(code, year, amount, **columns)
        for year, amount in enumerate(amounts, first_year)
    ]


def tranche(
    code: str | None, year: int | None, amount: float | None, **columns
) -> dict:
    fields = {
        "instrument": code,
        "fiscal_year": year,
        "amount": amount,
        "booked_at": day(0),
    }
    return {"tranche_id": next(_ids), "entity_id": 1, **fields, **columns}


def payment(
    code: str | None, year: int | None, amount: float | None, **columns
) -> dict:
    fields = {"creditor": code, "fiscal_year": year, "amount": amount}
    return {"payment_id": next(_ids), "entity_id": 1, **fields, **columns}


def quote(code: str | None, year: int | None, rate: float | None, **columns) -> dict:
    fields = {"instrument": code, "fiscal_year": year, "rate": rate}
    return {"quote_id": next(_ids), "entity_id": 1, **fields, **columns}


def instrument(
    code: str, rate: float | None, grace: int | None, maturity: int, **columns
) -> dict:
    terms = {"rate": rate, "grace": grace, "maturity": maturity}
    return {
        "instrument": code,
        "currency": "FC",
        "is_external": True,
        **terms,
        **columns,
    }


def local_instrument(code: str, grace: int, maturity: int, **columns) -> dict:
    return (
        instrument(code, None, grace, maturity, currency="LC", is_external=False)
        | columns
    )


def declared(code: str, feed: str = "series_cells", **columns) -> dict:
    return {"series_code": code, "feed": feed, **columns}


def offer(**columns) -> dict:
    terms = {"draw_year": 2020, "amount": 100.0, "rate": 2.0, "grace": 1, "maturity": 3}
    return {"offer_id": next(_ids), "entity_id": 1, **terms, **columns}


def sheet(text: str | None, **columns) -> dict:
    fields = {"entity_id": 1, "received_at": day(0), "csv_text": text}
    return {"sheet_id": next(_ids), **fields, **columns}


def values_by_year(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by fiscal year."""
    return [
        row[column] for row in sorted(df.collect(), key=lambda row: row.fiscal_year)
    ]


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples in ascending order, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
