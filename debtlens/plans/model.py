"""Build the debt analysis as lazily evaluated DataFrames over one set of inputs.

Raw rows are first partially aggregated on their most granular keys, so skewed entities and heavily
duplicated rows are distributed across the cluster. The remaining data per entity is bounded by its
horizon. All schedules are then computed in one stage, and all indicators in another, after the
yearly totals are shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from debtlens.codes import FX_CODES, RESIDUAL_BILL, SERIES_CODES
from debtlens.functions.scalar import literal, is_in
from debtlens.functions.series import fill_projection_with_zero
from debtlens.operators import fc_debt, lc_debt, ledgers, old_debt, rates, terms
from debtlens.operators.book import (
    BOOK_SERIES,
    build_debt_book,
    build_instrument_filter,
    aggregate_new_debt,
)
from debtlens.operators.cells import (
    CELL_KEY,
    IS_ANNUAL_SERIES,
    get_latest_cells,
    observations,
    filter_by_catalog,
)
from debtlens.operators.formulas import (
    FormulaError,
    Formulas,
    get_analysis_keys,
    derive_columns,
    get_referenced_names,
    get_upstream_formulas,
)
from debtlens.operators.old_debt import OLD_DEBT_SERIES
from debtlens.operators.panel import (
    attach_years,
    pack_entities,
    explode_entities,
    yearly_value_expr,
)
from debtlens.operators.settings import DEFAULTS, SETTINGS, get_valid_settings
from debtlens.operators.variants import (
    Variants,
    restrict_variants_to_columns,
    spread_variants,
)
from debtlens.plans.definitions import Definitions
from debtlens.session import apply_task_size_defaults, compute_task_count
from debtlens.sources.tables import Inputs

BILL_QUOTE = "bill_quote"
INPUT_SERIES = (*SERIES_CODES, *OLD_DEBT_SERIES, BILL_QUOTE)
VARIABLE_SETTINGS = ("discount_rate", "residency_based")

ENTITIES_PER_TASK = 600
# Entities with a longer horizon than the default are weighted proportionally when sizing tasks.
DEFAULT_HORIZON_YEARS = DEFAULTS["last_year"] - DEFAULTS["first_year"] + 1

_PANEL_BASE_COLUMNS = ("entity_id", "fiscal_year", "is_history", *SETTINGS)


class DebtModel:
    """Schedules, valuations and indicators for all entities in `inputs`.

    `definitions` holds custom additions and overrides. Plain formulas are treated as additions.
    """

    def __init__(
        self, inputs: Inputs, definitions: Definitions | Formulas = Definitions()
    ):
        if not isinstance(definitions, Definitions):
            definitions = Definitions(definitions)
        self.inputs = inputs
        self.definitions = definitions
        self.formulas = definitions.all_formulas(
            [*_PANEL_BASE_COLUMNS, *INPUT_SERIES, *BOOK_SERIES]
        )
        self.input_series = (*INPUT_SERIES, *definitions.extra_series)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "DebtModel":
        """Create a model from the Parquet tables in `folder`."""
        return cls(Inputs(spark, folder))

    def with_formulas(self, formulas: Formulas) -> "DebtModel":
        """Return a copy of the model with additional indicator formulas appended."""
        if duplicates := sorted(set(formulas) & set(self.definitions.formulas)):
            raise FormulaError(f"{duplicates[0]} is defined twice")
        formulas = {**self.definitions.formulas, **formulas}
        return DebtModel(self.inputs, replace(self.definitions, formulas=formulas))

    def check(self) -> None:
        """Validate that Spark can resolve all custom definitions, without reading any rows."""
        if names := dict.fromkeys(
            [*self.definitions.replacing, *self.definitions.formulas]
        ):
            self.series(*names)

    @cached_property
    def settings(self) -> DataFrame:
        """One row per entity with valid settings."""
        return get_valid_settings(self.inputs.entity_params)

    @cached_property
    def partitions(self) -> int | None:
        """The partition count for the entities, or None if the default parallelism is sufficient.

        Loans and series are shuffled in compact form and then exploded into decades of rows.
        Adaptive query execution sees only the shuffle size, and would assign a task more entities
        than fit in memory.
        """
        spark = self.inputs.spark
        years_expr = f"nvl(sum(greatest(last_year - first_year + 1, {DEFAULT_HORIZON_YEARS})), 0)"
        (entity_years,) = self.settings.selectExpr(years_expr).first()
        num_tasks = compute_task_count(
            spark, entity_years, ENTITIES_PER_TASK * DEFAULT_HORIZON_YEARS
        )
        return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None

    def cells(self, codes: Iterable[str]) -> DataFrame:
        """Return the latest cells of the given series. The filter is pushed down to the scan."""
        return get_latest_cells(
            self.inputs.series_cells.where(is_in("series_code", codes))
        )

    def cells_where(self, condition: str) -> DataFrame:
        """Return the latest cells of the series whose catalog entry matches `condition`."""
        revisions = filter_by_catalog(
            self.inputs.series_cells, self.inputs.series_catalog, condition
        )
        return get_latest_cells(revisions)

    @cached_property
    def observations(self) -> DataFrame:
        """The latest values of all declared series within each entity's horizon, with settings."""
        return observations(self.cells_where(IS_ANNUAL_SERIES), self.settings)

    @cached_property
    def payments(self) -> DataFrame:
        """Deduplicated payments due on existing loans."""
        return ledgers.deduplicate_payments(
            self.inputs.old_service, self.inputs.series_catalog
        )

    @cached_property
    def quotes(self) -> DataFrame:
        """The latest interest rate quote for each entity, local instrument and year."""
        return rates.get_latest_quotes(self.inputs.rate_quotes, self.inputs.instruments)

    @cached_property
    def quoted_instruments(self) -> DataFrame:
        """One row per entity and instrument, with the entity's settings and quotes."""
        return rates.quoted_instruments(
            self.settings, self.inputs.instruments, self.quotes
        )

    @cached_property
    def screened_terms(self) -> DataFrame:
        """Borrowing terms per entity and instrument, with `reason` set on invalid rows."""
        return terms.resolve_terms(
            self.quoted_instruments, self.inputs.repayment_profiles
        )

    @cached_property
    def terms(self) -> DataFrame:
        """The valid borrowing terms."""
        return self.screened_terms.where("reason IS NULL").drop("reason")

    @cached_property
    def loans(self) -> DataFrame:
        """One row per entity and instrument with borrowing.

        A task holds in memory all distinct tranches or quotes from its input or shuffle partition.
        With many entities, the session is therefore configured to use small partitions for both,
        unless those sizes are already set.
        """
        if self.partitions:
            apply_task_size_defaults(self.inputs.spark)
        tranches = ledgers.deduplicate_tranches(self.inputs.disbursements)
        return self.loans_from(ledgers.net_by_year(tranches, "instrument"))

    def loans_where(self, condition: str) -> DataFrame:
        """Return loans on instruments matching `condition`, filtering out other rows at the scan."""
        instruments = self.inputs.instruments.where(condition)
        filtered_model = DebtModel(self.inputs.replace(instruments=instruments))
        filtered_model.partitions = self.partitions
        return filtered_model.loans

    def loans_from(self, net_disbursements: DataFrame) -> DataFrame:
        """Like `loans`, but built from disbursements that are already netted by year."""
        lookup_tables = self.inputs.instruments, self.inputs.repayment_profiles
        return ledgers.loans(
            net_disbursements,
            self.quotes,
            self.settings,
            *lookup_tables,
            self.partitions,
        )

    @cached_property
    def exchange_rates(self) -> DataFrame:
        """One row per entity with both packed exchange rate series and their trends."""
        return self.entities(FX_CODES)

    @cached_property
    def book(self) -> DataFrame:
        """One row per loan and projected year, in dollars."""
        lc_schedule = lc_debt.lc_schedule(self.loans, self.exchange_rates)
        return build_debt_book(fc_debt.build_fc_schedule(self.loans), lc_schedule)

    def values(self, series: Sequence[str]) -> DataFrame:
        """Return the given `INPUT_SERIES`, or other series in the revision log, in long format."""
        service_series = [name for name in series if name in OLD_DEBT_SERIES]
        codes = [name for name in series if name not in (*service_series, BILL_QUOTE)]
        dfs = [self.cells(codes)] if codes or not series else []
        if service_series:
            dfs.append(old_debt.build_service_series(self.payments, service_series))
        if BILL_QUOTE in series:
            bill_quotes = self.quotes.where(f"instrument = {literal(RESIDUAL_BILL)}")
            dfs.append(
                bill_quotes.selectExpr(
                    "*", f"'{BILL_QUOTE}' AS series_code", "rate AS amount"
                )
            )
        return reduce(
            DataFrame.union, (df.selectExpr(*CELL_KEY, "amount") for df in dfs)
        )

    def entities(self, series: Sequence[str]) -> DataFrame:
        """Pack the settings and the given input series into one row per entity."""
        return pack_entities(
            self.values(series), self.settings, series, self.partitions
        )

    def panel(
        self,
        series: Sequence[str],
        new_debt: Sequence[str] = (),
        variants: Variants = (),
    ) -> DataFrame:
        """Build a panel of the given input series and `BOOK_SERIES`, including the settings.

        Debt service on existing loans is 0 when none is due. New debt totals are null in historical
        years, and 0 in projected years with no new debt.
        """
        overridden = {name for variant in variants for name in variant}
        if unsupported := overridden - {*self.input_series, *VARIABLE_SETTINGS}:
            raise ValueError(
                f"A variant cannot change {', '.join(sorted(unsupported))}"
            )
        entities = self.entities(
            list(dict.fromkeys([*series, *(FX_CODES if new_debt else ())]))
        )
        value_exprs = {name: yearly_value_expr(name) for name in series}
        value_exprs |= {
            name: f"nvl({value_exprs[name]}, 0)"
            for name in series
            if name in OLD_DEBT_SERIES
        }
        if not new_debt:
            return explode_entities(entities, value_exprs, variants)
        book = _build_variant_book(
            self.loans_where(build_instrument_filter(new_debt)), entities, variants
        )
        totals, field_paths = aggregate_new_debt(book, new_debt, self.partitions)
        entities, value_exprs["_sums"] = attach_years(
            entities, totals, "borrowing", self.partitions
        )
        columns = (
            f"{fill_projection_with_zero(f'_sums.{path}')} AS {n}"
            for n, path in field_paths.items()
        )
        return explode_entities(entities, value_exprs, variants).selectExpr(
            "* EXCEPT (_sums)", *columns
        )

    def panel_for(
        self, expressions: Iterable[str], variants: Variants = ()
    ) -> DataFrame:
        """Build a panel with only the inputs and new debt totals that the expressions reference."""
        override_exprs = (sql for variant in variants for sql in variant.values())
        referenced = get_referenced_names([*expressions, *override_exprs])
        series = [name for name in self.input_series if name.lower() in referenced]
        return self.panel(
            series, [name for name in BOOK_SERIES if name in referenced], variants
        )

    def series(self, *names: str, variants: Variants = ()) -> DataFrame:
        """Return named indicators, inputs, new debt totals or settings per entity and horizon year.

        Only the tables and series they depend on are read. With `variants`, the analysis runs once
        per variant in a single pass over the inputs, with a zero-based index in the `variant`
        column. A variant maps input series, `discount_rate` or `residency_based` to the SQL
        expressions that override them. Loan schedules are also recomputed, so a setting override
        may reference only settings, and an exchange rate override only settings, both exchange
        rates and `fiscal_year`.
        """
        formulas = get_upstream_formulas(names, self.formulas)
        panel = self.panel_for([*names, *formulas.values()], variants)
        return derive_columns(
            panel, formulas, select=[*get_analysis_keys(panel), "fiscal_year", *names]
        )

    def projected(self, *names: str, variants: Variants = ()) -> DataFrame:
        """Like `series`, for the projected years only."""
        panel = self.series("is_history", *names, variants=variants)
        return panel.where("NOT is_history").drop("is_history")


def _build_variant_book(
    loans: DataFrame, exchange_rates: DataFrame, variants: Variants
) -> DataFrame:
    """Build the debt book for each variant.

    The result is only used for aggregation, so local currency debt stays at vintage granularity.
    """
    setting_overrides = restrict_variants_to_columns(variants, SETTINGS)
    variant_loans = spread_variants(loans, setting_overrides)
    if any("discount_rate" in variant for variant in variants):
        fc_schedule = fc_debt.build_fc_schedule(variant_loans)
    else:  # No other override affects a dollar schedule, so reuse one for all variants.
        fc_schedule = spread_variants(
            fc_debt.build_fc_schedule(loans), setting_overrides
        )
    return build_debt_book(
        fc_schedule,
        lc_debt.build_lc_vintage_schedules(variant_loans, exchange_rates, variants),
    )
