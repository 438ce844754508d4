"""The end-to-end analysis as a single resumable job."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.functions.scalar import is_in
from debtlens.indicators import INDICATORS, get_output_names
from debtlens.operators import ledgers
from debtlens.operators.book import NEW_DEBT_SERIES
from debtlens.operators.cells import IS_ANNUAL_SERIES, get_latest_cells, missing_inputs
from debtlens.operators.joins import by_entity, broadcast_if_small
from debtlens.operators.panel import NO_YEAR, round_amounts
from debtlens.operators.settings import PLAUSIBLE_YEAR
from debtlens.plans import quarantine
from debtlens.plans.definitions import Definitions
from debtlens.plans.model import INPUT_SERIES, DebtModel
from debtlens.plans.submissions import (
    extract_selected_cells,
    build_inputs_from_sheets,
    validate_sheets,
)
from debtlens.session import run_concurrently, use_scan_defaults
from debtlens.sources import files
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import Inputs, table_path

_LEDGER_TABLES = ("series_cells", "disbursements", "old_service")
_PARAMETER_TABLES = (
    "entity_params",
    "rate_quotes",
    "instruments",
    "repayment_profiles",
    "series_catalog",
)

PANEL_SERIES = (*INPUT_SERIES, *NEW_DEBT_SERIES, *get_output_names(INDICATORS))


def run_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_id: str | None = None,
    definitions: Definitions = Definitions(),
) -> DataFrame:
    """Analyse the tables in `input_folder`, then publish and return the complete panel.

    Custom `definitions` are included in the panel and validated before anything is written.
    A call with the same `run_id` and definitions resumes after the last completed stage. `run_id`
    defaults to a fingerprint of the input files, so changed inputs also start a new run.
    """
    inputs = Inputs(spark, input_folder)
    run_id = run_id or _compute_fingerprint(inputs, _LEDGER_TABLES)
    with use_scan_defaults(spark):
        return AnalysisRun(spark, output_folder, run_id, definitions).of(inputs)


def run_sheet_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_id: str | None = None,
    definitions: Definitions = Definitions(),
) -> DataFrame:
    """Like `run_analysis`, but use each entity's latest accepted sheet and add its `sheet_id`."""
    inputs = Inputs(spark, input_folder)
    run_id = run_id or _compute_fingerprint(inputs, ["input_sheets"])
    return AnalysisRun(spark, output_folder, run_id, definitions).of_sheets(inputs)


class AnalysisRun:
    """A run that writes to `output`, labelling completed tables by run ID and definitions hash."""

    def __init__(
        self, spark: SparkSession, output: str, run_id: str, definitions: Definitions
    ):
        DebtModel(Inputs.empty(spark), definitions).check()
        self.spark = spark
        self.output = output
        self.definitions = definitions
        self.label = f"{run_id}.{definitions.digest()}"

    def of(self, inputs: Inputs) -> DataFrame:
        """Publish `panel`, its intermediate `stages` and the `quarantine` reports.

        Each log is read by a single stage, whose output feeds both the panel and the reports.
        """
        model = _IntakeModel(inputs, self.definitions)
        model.quotes, payments = run_concurrently(
            self.spark,
            lambda: self.stage("stages/quotes", lambda: model.quotes),
            lambda: self.stage("stages/payments", model.digested_payments),
        )
        model.payments = _get_accepted_rows(payments).join(model.creditors, "creditor")
        entities, (tranches, loans) = run_concurrently(
            self.spark,
            lambda: self.stage(
                "stages/entities", lambda: model.entities(model.input_series)
            ),
            lambda: self._borrowing(model),
        )
        final_stages = {
            "panel": lambda: self._panel(_StagedModel(model, entities, loans)),
            "quarantine/missing_inputs": lambda: missing_inputs(
                entities, inputs.series_catalog
            ),
            "quarantine/unusable_settings": lambda: quarantine.unusable_settings(model),
            "quarantine/rejected_tranches": lambda: _get_rejected_rows(tranches),
            "quarantine/rejected_payments": lambda: _get_rejected_rows(payments),
        }
        tasks = (
            partial(self.stage, name, build) for name, build in final_stages.items()
        )
        return run_concurrently(self.spark, *tasks)[0]

    def of_sheets(self, inputs: Inputs) -> DataFrame:
        """Like `of`, but replace the revision log and ledgers with the latest accepted sheets."""
        current_sheets = self.stage(
            "sheets_in_force",
            lambda: validate_sheets(inputs, self.output).where("is_current"),
        )
        cells = self.stage(
            "stages/sheet_cells", lambda: extract_selected_cells(inputs, current_sheets)
        )
        panel = self.of(build_inputs_from_sheets(inputs, current_sheets, cells))
        return panel.join(current_sheets.select("entity_id", "sheet_id"), "entity_id")

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return table `name`, building and publishing it unless this run already completed it."""
        return ResultTable(self.spark, f"{self.output}/{name}").publish_once(
            build, self.label
        )

    def _borrowing(self, model: "_IntakeModel") -> tuple[DataFrame, DataFrame]:
        invalid_terms = self.stage(
            "quarantine/unusable_terms", lambda: quarantine.unusable_terms(model)
        )
        tranches = self.stage(
            "stages/tranches", lambda: model.digested_tranches(invalid_terms)
        )
        return tranches, self.stage(
            "stages/loans", lambda: model.loans_from(_get_accepted_rows(tranches))
        )

    def _panel(self, model: DebtModel) -> DataFrame:
        custom_series = [
            *self.definitions.extra_series,
            *get_output_names(self.definitions.formulas),
        ]
        shadowed_names = {name.lower() for name in custom_series}
        return round_amounts(
            model.series(
                *(n for n in PANEL_SERIES if n not in shadowed_names), *custom_series
            )
        )


def _get_accepted_rows(df: DataFrame) -> DataFrame:
    return df.where("rejected IS NULL").drop("rejected")


def _get_rejected_rows(df: DataFrame) -> DataFrame:
    return df.where("rejected IS NOT NULL").select("rejected.*")


def _compute_fingerprint(inputs: Inputs, data_tables: Sequence[str]) -> str:
    paths = (
        table_path(inputs.folder, name) for name in (*data_tables, *_PARAMETER_TABLES)
    )
    return files.fingerprint_paths(inputs.spark, paths)


class _IntakeModel(DebtModel):
    """Model that aggregates the raw logs, retaining the data needed for quarantine reports."""

    @property
    def creditors(self) -> DataFrame:
        return broadcast_if_small(ledgers.creditors(self.inputs.series_catalog))

    def cells(self, codes: Iterable[str]) -> DataFrame:
        """Return the latest cells for `codes` and for all required series.

        Revisions with a null or out-of-range year are grouped under the `NO_YEAR` sentinel.
        """
        feeds = broadcast_if_small(
            self.inputs.series_catalog.select("series_code", "feed")
        )
        return get_latest_cells(
            self.inputs.series_cells.join(feeds, "series_code", "left")
            .where(f"{IS_ANNUAL_SERIES} OR {is_in('series_code', codes)}")
            .withColumn(
                "fiscal_year", F.expr(f"IF({PLAUSIBLE_YEAR}, fiscal_year, {NO_YEAR})")
            )
        )

    def digested_payments(self) -> DataFrame:
        payments = self.inputs.old_service
        catalog = self.inputs.series_catalog
        return ledgers.digest(
            ledgers.validate_payments(payments, self.settings, catalog), "creditor"
        )

    def digested_tranches(self, invalid_terms: DataFrame) -> DataFrame:
        tranches = self.inputs.disbursements
        instruments = self.inputs.instruments
        validated = ledgers.validate_tranches(
            tranches, self.settings, instruments, invalid_terms
        )
        return ledgers.digest(validated, "instrument")


class _StagedModel(DebtModel):
    """Model that reads the pre-aggregated revision log and ledgers from completed stages."""

    def __init__(self, model: DebtModel, entities: DataFrame, loans: DataFrame):
        super().__init__(model.inputs, model.definitions)
        # Use the same partition count throughout to avoid downstream shuffles.
        self.partitions = (
            model.partitions or model.inputs.spark.sparkContext.defaultParallelism
        )
        self._entities = by_entity(entities, self.partitions)
        self.loans = by_entity(loans, self.partitions)

    def entities(self, series: Sequence[str]) -> DataFrame:
        return self._entities

    def loans_where(self, condition: str) -> DataFrame:
        return self.loans.where(condition)
