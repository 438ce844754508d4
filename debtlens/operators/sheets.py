"""Parsing and validation of input sheets, each a separately submitted series-by-year file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import first_failed_check
from debtlens.operators.joins import balanced_join, broadcast_if_small, paged_cross_join
from debtlens.sources.wide_csv import (
    all_blank_or_plain_decimal,
    is_number,
    extract_numeric_cells,
    parse_lines,
)

SHEET_METADATA_COLUMNS = ("sheet_id", "entity_id", "received_at")


def deduplicate_sheets(sheets: DataFrame) -> DataFrame:
    """Deduplicate redelivered sheets by `sheet_id`."""
    return sheets.dropDuplicates(["sheet_id"])


def parse_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Deduplicate sheets and parse their CSV lines."""
    return parse_lines(deduplicate_sheets(sheets), "sheet_id")


def extract_sheet_cells(lines: DataFrame) -> DataFrame:
    """Unpivot numeric cells to one row per sheet, series and year."""
    return extract_numeric_cells(lines, SHEET_METADATA_COLUMNS).toDF(
        *SHEET_METADATA_COLUMNS, "series_code", "fiscal_year", "amount"
    )


def compute_sheet_verdicts(
    lines: DataFrame, settings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per sheet with a `verdict` of 'ok' or the first failed check.

    Every series code in the catalog must have a line, though its values may be blank. Non-numeric
    cells are counted but do not cause a sheet to be rejected.
    """
    catalog_codes = catalog.selectExpr(
        "series_code AS code", "series_code AS declared_code"
    )
    bad_cell_count = (
        f"size(filter(array_remove(cells, ''), cell -> NOT {is_number('cell')}))"
    )
    needs_cell_check = f"reason IS NULL AND NOT {all_blank_or_plain_decimal('cells')}"
    sheets = (
        lines.join(broadcast_if_small(catalog_codes), "code", "left")
        .groupBy(*SHEET_METADATA_COLUMNS)
        .agg(
            F.expr("bool_or(headings IS NOT NULL) AS readable"),
            F.expr("collect_list(IF(reason IS NULL, declared_code, NULL)) AS present"),
            F.expr(f"sum(IF({needs_cell_check}, {bad_cell_count}, 0)) AS bad_cells"),
        )
    )
    sheets = (
        paged_cross_join(sheets, catalog.select("series_code"), "sheet_id", "left")
        .selectExpr(
            "*",
            "IF(array_contains(present, series_code), NULL, series_code) AS missing",
        )
        .groupBy(*SHEET_METADATA_COLUMNS, "readable", "bad_cells")
        .agg(
            F.expr("count(missing) AS missing_count"),
            F.expr("min(missing) AS first_missing"),
        )
    )
    checks = {
        "bad_header": "readable",
        "unknown_entity": "registered",
        "missing_inputs": "missing_count = 0",
    }
    entities = settings.selectExpr("entity_id", "true AS registered")
    return balanced_join(
        sheets, entities, ["entity_id"], "sheet_id", "left"
    ).selectExpr(
        *SHEET_METADATA_COLUMNS,
        f"nvl({first_failed_check(checks)}, 'ok') AS verdict",
        "IF(readable, missing_count, NULL) AS missing_count",
        "IF(readable, first_missing, NULL) AS first_missing",
        "IF(readable, bad_cells, NULL) AS bad_cells",
    )


def get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest sheet for each entity, breaking ties by highest `sheet_id`."""
    return (
        sheets.groupBy("entity_id")
        .agg(F.expr("max(struct(received_at, sheet_id)) AS newest"))
        .select("newest.sheet_id", "entity_id", "newest.received_at")
    )


def get_latest_accepted_sheets(verdicts: DataFrame) -> DataFrame:
    """Return the latest accepted sheet per entity, so an invalid resubmission never replaces it."""
    return get_latest_sheets(verdicts.where("verdict = 'ok'"))
