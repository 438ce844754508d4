"""Tests for input tables, result tables and the shared work folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from debtlens import Inputs
from debtlens.operators import joins
from debtlens.operators.joins import KeySet
from debtlens.session import materialize, session_settings, new_work_folder
from debtlens.sources import results
from debtlens.sources.results import ResultTable
from tests.builders import sorted_tuples


def make_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS rows(id, text)"
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20])
def test_upsert_replaces_all_rows_for_key(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    table = ResultTable(spark, str(tmp_path), key=["id"])
    snapshot_df = table.publish(make_df(spark, (1, "a"), (1, "b"), (2, "c")))
    table.upsert(make_df(spark, (1, "d"), (3, "e")))
    table.upsert(make_df(spark, (3, "f"), (3, "g")))

    reopened = ResultTable(spark, str(tmp_path), key=["id"])
    assert sorted_tuples(reopened.read()) == [(1, "d"), (2, "c"), (3, "f"), (3, "g")]
    assert sorted_tuples(
        spark.read.parquet(reopened.compact()), "id", "text"
    ) == sorted_tuples(table.read())
    assert sorted_tuples(snapshot_df) == [(1, "a"), (1, "b"), (2, "c")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path), key=["id"])
    table.publish(make_df(spark, (1, "a")), "first")
    failing_expr = "IF(id < 3, 'b', raise_error('stop')) AS text"
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "int(id) AS id", failing_expr
    )
    with pytest.raises(PySparkException, match="stop"):
        table.upsert(failing_df, "second")

    assert table.is_at("first")
    assert sorted_tuples(table.read()) == [(1, "a")]
    table.upsert(make_df(spark, (2, "c")), "second")
    assert sorted_tuples(table.read()) == [(1, "a"), (2, "c")]


def make_large_df(spark):
    return spark.range(20_000).selectExpr("int(id) AS id", "sha1(string(id)) AS text")


def test_compaction_skips_unmodified_buckets_and_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(results, "MAX_PENDING_UPSERTS", 2)
    table = ResultTable(spark, str(tmp_path), key=["id"])
    table.publish(make_large_df(spark))
    base_layers = table.last_commit().stacks
    table.upsert(make_df(spark, (7, "a")), "batch_1")
    table.upsert(
        make_df(spark, (7, "b")).limit(0), "batch_2", replacing=make_df(spark, (7, "b"))
    )

    layers_by_bucket = ResultTable(spark, str(tmp_path)).last_commit().stacks
    assert {
        bucket: layers[:1] for bucket, layers in layers_by_bucket.items()
    } == base_layers
    assert sorted(map(len, layers_by_bucket.values())) == [1, 1, 1, 2] and table.is_at(
        "batch_2"
    )
    assert sorted_tuples(table.read()) == sorted_tuples(
        make_large_df(spark).where("id != 7")
    )


def test_compaction_merges_small_base_with_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "MAX_PENDING_UPSERTS", 2)
    table = ResultTable(spark, str(tmp_path), key=["id"])
    for n in range(3):
        table.upsert(make_df(spark, (1, str(n))), f"batch_{n}")
    assert [len(layers) for layers in table.last_commit().stacks.values()] == [1]
    assert sorted_tuples(table.read()) == [(1, "2")] and table.is_at("batch_2")


def test_single_key_lookup_prunes_buckets_and_filters_at_scan(
    spark, tmp_path, no_broadcasts, capsys
):
    table = ResultTable(spark, str(tmp_path), key=["id"])
    table.publish(make_large_df(spark))
    table.upsert(make_df(spark, *((n, "new") for n in range(20))))
    result_df = table.read(only=KeySet(make_df(spark, (7, "any")), "id"))
    assert sorted_tuples(result_df) == [(7, "new")]
    assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1
    result_df.explain()
    plan = capsys.readouterr().out
    for plan_fragment in plan.split("FileScan")[:-1]:
        assert "xxhash64(id" in plan_fragment.rpartition("Exchange")[2]
    assert "Broadcast" not in plan


@pytest.mark.parametrize(("amounts", "has_dictionary"), [(3, True), (100, False)])
def test_many_amount_columns_disable_dictionary_encoding(
    spark, tmp_path, amounts, has_dictionary
):
    columns = (f"double(id % 2 + {n}) AS amount_{n}" for n in range(amounts))
    wide_df = spark.range(100, numPartitions=1).selectExpr(*columns)
    assert sorted_tuples(
        ResultTable(spark, str(tmp_path)).publish(wide_df)
    ) == sorted_tuples(wide_df)
    (file,) = tmp_path.glob("*/part-*.parquet")
    assert (
        pq.read_metadata(file).row_group(0).column(0).has_dictionary_page
        == has_dictionary
    )


def test_unmodified_rows_are_read_without_shuffle(
    spark, tmp_path, no_broadcasts, capsys
):
    table = ResultTable(spark, str(tmp_path), key=["id"])
    table.publish(make_large_df(spark))
    updates_df = make_df(spark, (7, "new"), (-1, "added"))
    table.upsert(updates_df)
    assert sorted_tuples(table.read()) == sorted_tuples(
        make_large_df(spark).where("id != 7").union(updates_df)
    )
    table.read().explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert any("NOT (" in line and "xxhash64" in line for line in plan_lines)


def test_invalid_table_operations_raise_errors(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="no key"):
        table.upsert(make_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="A label may hold"):
        table.publish(make_df(spark, (1, "a")), "../elsewhere")


def test_input_errors_identify_unknown_or_missing_table(spark):
    with pytest.raises(ValueError, match="Unknown input tables: cells"):
        Inputs(spark, cells=spark.range(1))
    with pytest.raises(ValueError, match="Table economies is needed"):
        Inputs(spark).economies.count()


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Return a stub SparkSession, since tests cannot start a cluster."""
    dir_history = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: dir_history[-1],
        setCheckpointDir=dir_history.append,
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_work_folder_requires_shared_checkpoint_dir():
    assert new_work_folder(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(make_stub_session("yarn", None), "x")


def test_local_session_uses_temporary_work_folder():
    assert "debtlens-" in new_work_folder(make_stub_session("local[2]", None), "x")


def test_materialize_returns_file_backed_dataframe(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles() and sorted_tuples(materialized_df) == [
        (0,),
        (1,),
        (2,),
    ]


def test_session_settings_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
