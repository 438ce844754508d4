"""Run the end-to-end analysis from a folder of plain CSV files.

series/        one file per submitted sheet; see `debtlens.sources.csv_files` for naming
rates.csv      rates by instrument and year, in percent; shared by all entities
profiles.csv   repayment profiles by zero-based loan age, in percent of principal
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from debtlens.operators.joins import paged_cross_join
from debtlens.operators.settings import IN_PROJECTION, get_valid_settings
from debtlens.operators.sheets import SHEET_METADATA_COLUMNS
from debtlens.plans.analysis import AnalysisRun
from debtlens.plans.definitions import Definitions
from debtlens.session import run_concurrently
from debtlens.sources import csv_files, files, wide_csv
from debtlens.sources.tables import Inputs, table_path

_FILES = ("series", "rates.csv", "profiles.csv")
_TABLES = ("entity_params", "instruments", "series_catalog")
_HAS_SHEET_METADATA = " AND ".join(
    f"{column} IS NOT NULL" for column in SHEET_METADATA_COLUMNS
)


def run_csv_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_id: str | None = None,
    definitions: Definitions = Definitions(),
    tables_folder: str | None = None,
) -> DataFrame:
    """Analyse each entity's latest accepted series file, then publish and return the full panel.

    The settings, instruments and catalog tables are read from `tables_folder`, which defaults to
    `input_folder`. The panel includes `bill_rate`, the interest rate on residual bills. In addition
    to the standard reports, `quarantine/file_contents` lists unreadable files, dropped lines and
    non-numeric cells.
    """
    tables = Inputs(spark, tables_folder or input_folder)
    sheets_path, rates_path, profiles_path = (
        f"{input_folder}/{name}" for name in _FILES
    )
    source_paths = [
        sheets_path,
        rates_path,
        profiles_path,
        *(table_path(tables.folder, name) for name in _TABLES),
    ]
    formulas = {"bill_rate": "100 * _bill_rate", **definitions.formulas}
    run = AnalysisRun(
        spark,
        output_folder,
        run_id or files.fingerprint_paths(spark, source_paths),
        replace(definitions, formulas=formulas),
    )

    def read_csv_lines(path: str, header_pattern: str) -> DataFrame:
        return wide_csv.parse_lines(
            csv_files.read_texts(spark, [path]), "file", header_pattern
        )

    raw_sheets, rate_lines, profile_lines = run_concurrently(
        spark,
        lambda: run.stage(
            "stages/series_files", lambda: csv_files.read_sheets(spark, sheets_path)
        ),
        lambda: run.stage(
            "stages/rates",
            lambda: read_csv_lines(rates_path, wide_csv.YEAR_HEADER_PATTERN),
        ),
        lambda: run.stage(
            "stages/profiles",
            lambda: read_csv_lines(profiles_path, csv_files.AGE_HEADER_PATTERN),
        ),
    )
    inputs = tables.replace(
        input_sheets=raw_sheets.where(_HAS_SHEET_METADATA).drop("file"),
        rate_quotes=_replicate_rates_per_entity(
            csv_files.extract_rates(rate_lines), tables.entity_params
        ),
        repayment_profiles=csv_files.extract_repayment_profiles(profile_lines),
    )
    parse_errors = _find_parse_errors(raw_sheets, rate_lines, profile_lines)
    report_name = "quarantine/file_contents"
    return run_concurrently(
        spark,
        lambda: run.of_sheets(inputs),
        lambda: run.stage(report_name, lambda: parse_errors),
    )[0]


def _replicate_rates_per_entity(rates: DataFrame, params: DataFrame) -> DataFrame:
    entities = get_valid_settings(params).select(
        "entity_id", "projection_year", "last_year"
    )
    quotes = paged_cross_join(entities, rates, "entity_id").where(IN_PROJECTION)
    return quotes.selectExpr(
        "0L AS quote_id", "entity_id", "instrument", "fiscal_year", "rate"
    )


def _find_parse_errors(raw_sheets: DataFrame, *parsed_files: DataFrame) -> DataFrame:
    errors = raw_sheets.where(f"NOT ({_HAS_SHEET_METADATA})").selectExpr(
        "file", "'bad_name' AS reason"
    )
    series_lines = wide_csv.parse_lines(
        raw_sheets.where(_HAS_SHEET_METADATA).select("file", "csv_text"), "file"
    )
    for lines in (series_lines, *parsed_files):
        errors = wide_csv.extract_rejects(lines, ["file"]).unionByName(
            errors, allowMissingColumns=True
        )
    return errors
