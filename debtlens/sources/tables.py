"""Input tables. Each is read with an explicit schema rather than schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "entity_params": """
        entity_id BIGINT, economy_id BIGINT, scenario STRING, parent_id BIGINT, first_year INT,
        projection_year INT, last_year INT, residency_based BOOLEAN, discount_rate DOUBLE,
        created_at TIMESTAMP""",
    "series_cells": """
        revision_id BIGINT, entity_id BIGINT, series_code STRING, fiscal_year INT, amount DOUBLE,
        reported_at TIMESTAMP, remark STRING""",
    "disbursements": """
        tranche_id BIGINT, entity_id BIGINT, instrument STRING, fiscal_year INT, amount DOUBLE,
        booked_at TIMESTAMP""",
    "old_service": """
        payment_id BIGINT, entity_id BIGINT, creditor STRING, fiscal_year INT, amount DOUBLE""",
    "rate_quotes": """
        quote_id BIGINT, entity_id BIGINT, instrument STRING, fiscal_year INT, rate DOUBLE""",
    "input_sheets": "sheet_id BIGINT, entity_id BIGINT, received_at TIMESTAMP, csv_text STRING",
    "loan_offers": """
        offer_id BIGINT, entity_id BIGINT, lender STRING, creditor_group STRING, draw_year INT,
        amount DOUBLE, rate DOUBLE, fee_pct DOUBLE, grace INT, maturity INT, profile_name STRING,
        is_signed BOOLEAN, memo STRING""",
    "distress_labels": "entity_id BIGINT, fiscal_year INT, in_distress BOOLEAN",
    "instruments": """
        instrument STRING, currency STRING, is_external BOOLEAN, rate DOUBLE, grace INT,
        maturity INT, profile_name STRING, sub_group STRING, creditor_group STRING""",
    "repayment_profiles": "profile_name STRING, pct_by_age ARRAY<DOUBLE>",
    "series_catalog": """
        series_code STRING, feed STRING, topic STRING, creditor_class STRING, caption STRING,
        units STRING, unit_scale STRING, is_stock BOOLEAN,
        lineage ARRAY<STRUCT<sheet_name: STRING, row_no: INT>>""",
    "economies": """
        economy_id BIGINT, economy_name STRING, region_name STRING, pv_gdp_limit DOUBLE,
        service_exports_limit DOUBLE""",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Inputs:
    """Exposes the tables in `SCHEMAS` as attributes: `Inputs(spark, folder).series_cells`.

    Tables are loaded lazily, so `folder` only needs those that a job reads. DataFrames passed as
    keyword arguments override the tables in `folder`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown_tables := sorted(set(tables) - set(SCHEMAS)):
            raise ValueError(f"Unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._tables = tables

    @classmethod
    def empty(cls, spark: SparkSession) -> Inputs:
        """Create inputs with all tables empty, for a dry run of a plan."""
        tables = {
            name: spark.read.schema(schema).parquet()
            for name, schema in SCHEMAS.items()
        }
        return cls(spark, **tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            if self.folder is None:
                raise ValueError(
                    f"Table {name} is needed, but neither it nor a folder was given"
                )
            reader = self.spark.read.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(table_path(self.folder, name))
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables replaced."""
        return Inputs(self.spark, self.folder, **{**self._tables, **tables})
