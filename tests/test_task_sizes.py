"""Tests that work per task stays bounded as tables grow, without changing query results."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from debtlens.plans import attribution, model, shocks
from debtlens.queries import catalog
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import SCHEMAS, table_path
from tests import builders as make
from tests.comparison import assert_same_rows, run_cross_check

QUERIES = catalog()
ENTITY_COUNT = 12
SCAN_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write entities that each inherit from the previous one and differ in every input block."""
    tables = {name: [] for name in SCHEMAS}
    tables["instruments"] = [
        make.instrument("NEW_IMF", 2.0, 1, 8, creditor_group="NEW_MULTI"),
        make.local_instrument("New_dom_7_lc", 1, 7, creditor_group="New_dom_nr_lc"),
        make.local_instrument("New_dom_tbill_lc", 0, 1),
    ]
    tables["series_catalog"] = [
        make.declared("bank", "old_service", creditor_class="commercial")
    ]
    tables["economies"] = [
        {"economy_id": 1, "pv_gdp_limit": 30.0, "service_exports_limit": 15.0}
    ]
    for n in range(1, ENTITY_COUNT + 1):
        tables["entity_params"].append(
            make.entity(
                n, parent_id=n - 1, economy_id=1, first_year=2015, last_year=2033
            )
        )
        for code in ("ENDA", "ENDE", "NGDPD", "NGDP_R", "BX", "GE", "GRG"):
            amounts = [100.0 + n * year + year % 3 for year in range(19)]
            tables["series_cells"] += make.series(code, 2015, amounts, entity_id=n)
        for code in ("NEW_IMF", "New_dom_7_lc", "New_dom_tbill_lc"):
            tables["disbursements"].append(
                make.tranche(code, 2021, 10.0 * n, entity_id=n)
            )
            tables["rate_quotes"].append(make.quote(code, 2020, float(n), entity_id=n))
        tables["old_service"].append(make.payment("bank", 2022, 3.0 * n, entity_id=n))
    tables["disbursements"].append(
        make.tranche("NEW_IMF", 2026, 5.0, booked_at=make.day(2000))
    )
    input_dir = str(tmp_path_factory.mktemp("copied-entities"))
    for name, rows in tables.items():
        pq.write_table(make.arrow_table(name, rows), table_path(input_dir, name))
    return input_dir


@pytest.fixture(autouse=True)
def no_scan_size_chosen(spark) -> Iterator[None]:
    spark.conf.unset(SCAN_SIZE_SETTING)
    yield
    spark.conf.unset(SCAN_SIZE_SETTING)


@pytest.fixture
def one_entity_per_task(monkeypatch) -> None:
    monkeypatch.setattr(model, "ENTITIES_PER_TASK", 1)


@pytest.mark.parametrize(
    "name",
    [
        "measures_to_wide",
        "union_schedules",
        "lc_schedule",
        "local_debt_dollar_cost",
        "sum_vintages",
    ],
)
def test_partition_count_scales_with_entity_count(spark, folder, monkeypatch, name):
    expected = QUERIES[name](spark, folder).toArrow()
    monkeypatch.setattr(model, "ENTITIES_PER_TASK", 1)
    result_df = QUERIES[name](spark, folder)
    assert_same_rows(result_df, expected)
    assert result_df.rdd.getNumPartitions() >= ENTITY_COUNT


@pytest.mark.parametrize(
    "name", ["new_mlt_total", "refinancing_risk", "instrument_measure"]
)
def test_local_and_foreign_currency_rows_are_copartitioned(
    spark, folder, one_entity_per_task, no_broadcasts, name
):
    assert_same_rows(QUERIES[name](spark, folder), run_cross_check(name, folder))


def test_attribution_reads_only_required_series_packed_as_arrays(
    spark, folder, one_entity_per_task, capsys
):
    result_df = QUERIES["change_attribution"](spark, folder)
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(series_code" in plan and "inline(years" in plan
    burdens = run_cross_check("debt_burden", folder).to_pylist()
    burdens_by_key = {(row["entity_id"], row["fiscal_year"]): row for row in burdens}
    rows = result_df.collect()
    assert len(rows) == (ENTITY_COUNT - 1) * 14 * 2
    for row in rows:
        expected = [
            burdens_by_key[n, row.fiscal_year][row.burden]
            for n in (row.parent_id, row.entity_id)
        ]
        assert [row.start_value, row.end_value] == pytest.approx(expected)
    assert any(row.end_value != row.start_value for row in rows)


def test_debt_book_write_uses_more_tasks_than_cores(spark, folder, one_entity_per_task):
    book_df = QUERIES["new_debt_book"](spark, folder)
    assert_same_rows(book_df, run_cross_check("new_debt_book", folder))
    assert len(book_df.inputFiles()) > spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("name", ["macro_shock_reanalysis", "debt_risk_rating"])
def test_shock_results_are_independent_of_partition_count(
    spark, folder, monkeypatch, capsys, name
):
    expected = QUERIES[name](spark, folder).toArrow()
    monkeypatch.setattr(model, "ENTITIES_PER_TASK", 1)
    result_df = QUERIES[name](spark, folder)
    result_df.explain()
    assert f"{ENTITY_COUNT}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(result_df, expected)


def test_incremental_refresh_uses_small_scan_partitions(
    spark, folder, one_entity_per_task, monkeypatch
):
    scan_sizes = []
    original_write = ResultTable._write

    def spy_write(table, *args):
        scan_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return original_write(table, *args)

    monkeypatch.setattr(ResultTable, "_write", spy_write)
    result_df = QUERIES["incremental_reanalysis"](spark, folder)
    assert_same_rows(result_df, run_cross_check("incremental_reanalysis", folder))
    assert scan_sizes == ["16m"] * 4


def test_attribution_shuffles_packed_inputs_and_only_required_result_columns(
    spark, folder, monkeypatch
):
    shuffle_schemas = []
    original_by_entity = attribution.by_entity

    def spy_by_entity(df, partitions):
        shuffle_schemas.append(dict(df.dtypes))
        return original_by_entity(df, partitions)

    monkeypatch.setattr(attribution, "by_entity", spy_by_entity)
    attribution.attribute_changes(
        model.DebtModel.from_folder(spark, folder), ["NGDPD", "BX"]
    )
    input_schema, result_schema = shuffle_schemas
    assert (input_schema["fiscal_year"], input_schema["amount"]) == (
        "array<int>",
        "array<double>",
    )
    assert list(result_schema) == [
        "entity_id",
        "fiscal_year",
        "parent_id",
        "step",
        "NGDPD",
        "BX",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "union_schedules",
        "lc_schedule",
        "local_debt_dollar_cost",
        "sum_vintages",
    ],
)
def test_partition_count_scales_with_horizon_length(spark, tmp_path, capsys, name):
    entities = [make.entity(n, first_year=1941, last_year=2200) for n in range(2400)]
    for table_name in SCHEMAS:
        table = make.arrow_table(
            table_name, entities if table_name == "entity_params" else []
        )
        pq.write_table(table, table_path(str(tmp_path), table_name))
    QUERIES[name](spark, str(tmp_path)).explain()
    assert ", 16), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_debt_book_and_reports_use_small_scan_partitions(spark, folder, monkeypatch):
    scan_sizes = []

    def stub_publish(table, df, label=""):
        scan_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return df

    monkeypatch.setattr(ResultTable, "publish", stub_publish)
    QUERIES["new_debt_book"](spark, folder)
    assert scan_sizes == ["16m"] * 3


@pytest.mark.parametrize("name", ["lc_schedule", "sum_vintages"])
def test_large_ledgers_default_to_small_scan_partitions(
    spark, folder, one_entity_per_task, name
):
    QUERIES[name](spark, folder)
    assert spark.conf.get(SCAN_SIZE_SETTING) == "16m"
    spark.conf.set(SCAN_SIZE_SETTING, "64m")
    QUERIES[name](spark, folder)
    assert spark.conf.get(SCAN_SIZE_SETTING) == "64m"


@pytest.mark.parametrize("chosen, expected", [(None, "8m"), ("48m", "48m")])
def test_large_ledger_aggregation_defaults_to_small_shuffle_partitions(
    spark, folder, one_entity_per_task, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if chosen:
        session.conf.set(conf_key, chosen)
    result_df = QUERIES["sum_vintages"](session, folder)
    assert session.conf.get(conf_key) == expected
    assert_same_rows(result_df, run_cross_check("sum_vintages", folder))


def test_shock_independent_series_are_computed_once(spark, folder, monkeypatch):
    precomputed_columns = set()
    original_spread_variants = shocks.spread_variants

    def spy_spread_variants(panel_df, variants):
        precomputed_columns.update(panel_df.columns)
        return original_spread_variants(panel_df, variants)

    monkeypatch.setattr(shocks, "spread_variants", spy_spread_variants)
    QUERIES["macro_shock_reanalysis"](spark, folder)
    assert "pv_ppg" in precomputed_columns and not precomputed_columns & {
        "residual_stock",
        "ppg_service_exports",
        "pv",
    }
