"""Tests for scalability on large clusters: scan pruning, shuffle reuse and data skew handling."""

import re
import statistics

import pytest
from pyspark.sql import functions as F
from pytest import approx

from debtlens import DebtModel, Inputs
from debtlens.indicators import HEADLINE_INDICATORS
from debtlens.operators import joins
from debtlens.operators.book import get_node_series_names, refinancing_risk
from debtlens.operators.history import cell_history
from debtlens.operators.lineage import analysis_lineage
from debtlens.operators.medians import summarize_with_median
from debtlens.plans.incremental import LOG_ID_COLUMNS, filter_entities
from debtlens.plans.quarantine import missing_inputs
from debtlens.queries import indicators, offers
from debtlens.session import session_settings
from tests import builders as make
from tests.builders import day, sorted_tuples
from tests.comparison import assert_same_rows, run_cross_check

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df, capsys) -> str:
    df.collect()
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "variants", [(), ({}, {"discount_rate": "3", "ENDA": "2 * ENDA"})]
)
def test_model_scans_each_large_table_once(spark, small_folder, capsys, variants):
    model = DebtModel.from_folder(spark, small_folder)
    plan = get_final_plan(model.series(*HEADLINE_INDICATORS, variants=variants), capsys)
    for table in ("series_cells", "disbursements", "old_service"):
        assert len(re.findall(rf"FileScan .*{table}\.parquet", plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert "Window" not in plan[plan.index("Exchange") : plan.index("FileScan")]


@pytest.mark.parametrize("result", ["new_mlt_total", "refinancing_risk"])
def test_supports_inputs_prepartitioned_by_entity(
    spark, small_folder, no_broadcasts, result
):
    inputs = Inputs(spark, small_folder)
    ids_df = inputs.entity_params.select("entity_id")
    logs = {
        name: getattr(inputs, name).join(ids_df, "entity_id", "semi")
        for name in LOG_ID_COLUMNS
    }
    model = DebtModel(inputs.replace(**logs))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        if result == "new_mlt_total":
            result_df = model.projected(*get_node_series_names("new_mlt"))
        else:
            result_df = refinancing_risk(model.book)
        assert_same_rows(result_df, run_cross_check(result, small_folder))


def test_indicator_reads_only_required_series(spark, small_folder, capsys):
    plan = get_final_plan(indicators.growth_and_inflation(spark, small_folder), capsys)
    assert "In(series_code, [NGDPD,NGDP_R])" in plan
    assert len(re.findall(r"Exchange .*series_code|Exchange .*REPARTITION", plan)) == 2
    assert not re.search("remark|disbursements|old_service|rate_quotes", plan)


def test_best_offers_applies_window_group_limit_before_shuffle(
    spark, small_folder, no_broadcasts, capsys
):
    plan = get_final_plan(offers.best_offers(spark, small_folder), capsys)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_balanced_join_distributes_skewed_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(4000).selectExpr("id", "IF(id < 3900, 1, id) AS key")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = joins.balanced_join(
            skewed_df, spark.range(3950).toDF("key"), ["key"], "id"
        )
        assert joined_df.count() == 3950
        assert largest_partition_share(joined_df) < 0.5


def test_only_small_tables_are_broadcastable(spark):
    assert joins.is_broadcastable(spark.range(1000)) and not joins.is_broadcastable(
        spark.range(10**9)
    )


def test_missing_inputs_handles_large_catalog(spark, no_broadcasts):
    catalog = [make.declared(f"code{n}") for n in range(10_001)]
    model = make.model(
        spark, series_catalog=catalog, series_cells=[make.cell("code7", 2020, 1.0)]
    )
    missing = sorted_tuples(missing_inputs(model), "series_code", "missing_count")
    assert missing == sorted((f"code{n}", 10_000) for n in range(10_001) if n != 7)


def test_filter_entities_keeps_only_selected_entities(
    spark, small_folder, no_broadcasts
):
    inputs = Inputs(spark, small_folder)
    filtered_inputs = filter_entities(
        inputs, joins.KeySet(spark.range(2, 5).toDF("entity_id"))
    )
    for name in LOG_ID_COLUMNS:
        expected = getattr(inputs, name).where("entity_id BETWEEN 2 AND 4")
        assert sorted_tuples(
            getattr(filtered_inputs, name), LOG_ID_COLUMNS[name]
        ) == sorted_tuples(expected, LOG_ID_COLUMNS[name])


def test_bloom_filter_has_low_false_positive_rate(spark):
    keys = joins.KeySet(spark.range(0, 100_000, 50), "id")
    assert 2000 <= spark.range(100_000).where(keys.might_hold).count() < 3000


def test_bloom_filter_over_capacity_is_not_selective(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 100)
    at_capacity, over_capacity = (
        joins.KeySet(spark.range(count), "id") for count in (1600, 1601)
    )
    assert at_capacity.is_selective and not over_capacity.is_selective
    assert spark.range(10_000, 20_000).where(at_capacity.might_hold).count() < 2500


def test_lineage_distributes_skewed_root_across_partitions(spark, no_broadcasts):
    entities = (make.entity(n, parent_id=0 if n % 2 else None) for n in range(4000))
    with session_settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        lineage_df = analysis_lineage(make.table(spark, "entity_params", entities))
        assert largest_partition_share(lineage_df.where("family_size > 0")) < 0.25


def test_cell_history_with_skew_handling_matches_reference(spark, odd_folder):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        history_df = cell_history(
            Inputs(spark, odd_folder).series_cells, hot_cell_rows=3
        )
        assert_same_rows(history_df, run_cross_check("cell_history", odd_folder))


def test_skewed_cell_versions_are_numbered_across_partitions(spark):
    revisions = [
        make.cell("GE", 2020, n if n % 7 else None, reported_at=day(n % 3))
        for n in range(3000)
    ]
    duplicates = revisions[:1] * 500
    other_cell = make.cell("BX", 2020, 1.0)
    cells_df = make.table(spark, "series_cells", [*revisions, *duplicates, other_cell])
    with session_settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        history_df = cell_history(cells_df, hot_cell_rows=100)
        assert_same_rows(history_df, cell_history(cells_df, hot_cell_rows=10**9))
        assert largest_partition_share(history_df.where("version_no > 0")) < 0.3


@pytest.mark.parametrize("accuracy", [20, 100_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "even": [float((n * 7919) % 5003) ** 3 for n in range(5000)],
        "odd": [-float(n) for n in range(2001)],
        "ties": [0.0] * 500 + [1.0] * 500,
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "name STRING, value DOUBLE")
    summary_df = summarize_with_median(
        df, ["name"], "value", {"top": "max(value)"}, accuracy
    )
    assert {row.name: (row.top, row.median) for row in summary_df.collect()} == {
        name: approx((max(values), statistics.median(values)), rel=1e-15)
        for name, values in groups.items()
    }


def test_lineage_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = {n: n - 1 for n in range(1, 301)} | {
        501: 502,
        502: 503,
        503: 501,
        504: 501,
        600: 600,
    }
    entities = (make.entity(n, parent_id=parent) for n, parent in parents.items())
    assert sorted_tuples(
        analysis_lineage(make.table(spark, "entity_params", entities))
    ) == [
        *((n, 1, n - 1, 300) for n in range(1, 301)),
        *((n, None, None, None) for n in range(501, 505)),
        (600, 600, 0, 1),
    ]
