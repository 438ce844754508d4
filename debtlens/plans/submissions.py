"""Jobs that load, validate, merge and analyse submitted input sheets."""

import uuid

from pyspark.sql import DataFrame

from debtlens.operators import sheets
from debtlens.operators.cells import (
    CELL_KEY,
    IS_ANNUAL_SERIES,
    get_latest_cells,
    filter_by_catalog,
)
from debtlens.operators.joins import KeySet, broadcast_if_small
from debtlens.operators.settings import get_valid_settings
from debtlens.plans.incremental import filter_entities
from debtlens.session import materialize, run_concurrently, use_scan_defaults
from debtlens.sources import csv_files, wide_csv
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import Inputs


def load_sheets(submissions: DataFrame, output_dir: str) -> DataFrame:
    """Write each sheet to a file and publish the numeric cells to `<output_dir>/sheet_cells`.

    Files are written to a new directory under `<output_dir>/landed`. Unparseable content is
    quarantined in `<output_dir>/quarantine/sheet_contents`.
    """
    spark = submissions.sparkSession
    landing_dir = f"{output_dir}/landed/{uuid.uuid4().hex}"
    csv_files.write_sheets(sheets.deduplicate_sheets(submissions), landing_dir)
    lines = csv_files.read_sheets(
        spark, landing_dir, lambda df: wide_csv.parse_lines(df, "file").drop("file")
    )
    cells = sheets.extract_sheet_cells(lines)
    cells = cells.select(
        "sheet_id", "series_code", "fiscal_year", "entity_id", "amount"
    )
    rejects = wide_csv.extract_rejects(
        lines, sheets.SHEET_METADATA_COLUMNS
    ).withColumnRenamed("heading", "fiscal_year")
    return run_concurrently(
        spark,
        lambda: ResultTable(spark, f"{output_dir}/sheet_cells").publish(cells),
        lambda: ResultTable(spark, f"{output_dir}/quarantine/sheet_contents").publish(
            rejects
        ),
    )[0]


def materialize_sheet_verdicts(inputs: Inputs) -> DataFrame:
    """Validate each distinct sheet and materialize the verdicts to avoid reparsing downstream."""
    lines = sheets.parse_sheet_lines(inputs.input_sheets)
    settings = get_valid_settings(inputs.entity_params)
    verdicts = sheets.compute_sheet_verdicts(lines, settings, inputs.series_catalog)
    return materialize(verdicts, "verdicts", inputs.spark)


def rejected_sheets(inputs: Inputs, verdicts: DataFrame) -> DataFrame:
    """Return the deduplicated rejected sheets with their verdict and CSV text."""
    rejected = broadcast_if_small(verdicts.where("verdict != 'ok'"))
    raw_sheets = inputs.input_sheets.select("sheet_id", "csv_text")
    return sheets.deduplicate_sheets(raw_sheets.join(rejected, "sheet_id"))


def validate_sheets(inputs: Inputs, output_dir: str) -> DataFrame:
    """Validate all sheets, quarantine rejected ones and flag each entity's latest accepted sheet."""
    verdicts = materialize_sheet_verdicts(inputs)
    quarantine_table = ResultTable(
        inputs.spark, f"{output_dir}/quarantine/rejected_sheets"
    )
    quarantine_table.publish(rejected_sheets(inputs, verdicts))
    current_sheets = sheets.get_latest_accepted_sheets(verdicts).selectExpr(
        "sheet_id", "true AS in_force"
    )
    return verdicts.join(current_sheets, "sheet_id", "left").selectExpr(
        "* EXCEPT (received_at, in_force)", "in_force IS TRUE AS is_current"
    )


def extract_selected_cells(inputs: Inputs, selected_sheets: DataFrame) -> DataFrame:
    """Extract the numeric cells of the sheets whose IDs are in `selected_sheets`."""
    raw_sheets = inputs.input_sheets.join(
        selected_sheets.select("sheet_id"), "sheet_id", "left_semi"
    )
    return sheets.extract_sheet_cells(sheets.parse_sheet_lines(raw_sheets))


def build_inputs_from_sheets(
    inputs: Inputs, current_sheets: DataFrame, cells: DataFrame
) -> Inputs:
    """Build inputs in which one sheet per entity replaces the revision log and both ledgers.

    `cells` is the output of `extract_selected_cells` for `current_sheets`. It is read three times,
    so materialize it first.
    """

    def extract_feed(name: str, id_col: str, code_col: str) -> DataFrame:
        df = filter_by_catalog(cells, inputs.series_catalog, f"feed = '{name}'")
        return df.withColumnsRenamed({"sheet_id": id_col, "series_code": code_col})

    revisions = extract_feed("series_cells", "revision_id", "series_code")
    tranches = extract_feed("disbursements", "tranche_id", "instrument")
    return filter_entities(
        inputs, KeySet(current_sheets), logs=["rate_quotes"]
    ).replace(
        series_cells=revisions.withColumnRenamed("received_at", "reported_at"),
        disbursements=tranches.withColumnRenamed("received_at", "booked_at"),
        old_service=extract_feed("old_service", "payment_id", "creditor").drop(
            "received_at"
        ),
    )


def store_current_cells(inputs: Inputs, output_dir: str) -> ResultTable:
    """Initialize the table of current values, `<output_dir>/cells`, from the revision log."""
    table = ResultTable(inputs.spark, f"{output_dir}/cells", key=CELL_KEY)
    cells = get_latest_cells(inputs.series_cells).withColumnRenamed(
        "reported_at", "as_of"
    )
    with use_scan_defaults(inputs.spark):
        table.publish(
            cells.selectExpr(*CELL_KEY, "amount", "as_of", "'kept' AS outcome")
        )
    return table


def merge_sheets(table: ResultTable, inputs: Inputs) -> DataFrame:
    """Upsert the annual series of the latest accepted sheets into a table of current values.

    A stored value is overwritten only by a sheet received after its `as_of` timestamp, and blank
    cells never delete values. `outcome` records the last merge action applied to a row, or 'kept'
    if no merge has changed it.
    """
    current_sheets = materialize(
        sheets.get_latest_accepted_sheets(materialize_sheet_verdicts(inputs)),
        "sheets-in-force",
    )
    existing_cells = table.read(only=KeySet(current_sheets)).select(*CELL_KEY, "as_of")
    changes = (
        filter_by_catalog(
            extract_selected_cells(inputs, current_sheets),
            inputs.series_catalog,
            IS_ANNUAL_SERIES,
        )
        .join(existing_cells.hint("merge"), list(CELL_KEY), "left")
        .where("as_of IS NULL OR received_at > as_of")
        .selectExpr(
            *CELL_KEY,
            "amount",
            "received_at AS as_of",
            "IF(as_of IS NULL, 'inserted', 'updated') AS outcome",
        )
    )
    table.upsert(changes)
    return table.read()
