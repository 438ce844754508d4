"""Tests for the corpus pipeline and predefined queries. The toxic examples are synthetic."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from debtlens.llm import queries
from debtlens.llm.corpus import materialise
from debtlens.llm.token_store import read_token_store
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    make_benchmark_df,
    corpus,
    replace_words,
    make_labels_df,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text(25, "item")


def write_tables(spark, directory, rows, toxicity_labels=()) -> str:
    corpus(spark, rows).write.parquet(f"{directory}/documents.parquet")
    make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    make_labels_df(spark, toxicity_labels).toDF("doc_id", "toxic").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rows = [(n, random_text(100, n), "abc"[n % 3]) for n in range(60)]
    rows += [(n, f"{random_text(50, n)} grumph snarkle", "a") for n in range(100, 115)]
    rows += [
        (200, random_text(100, 1), "a"),
        (201, replace_words(random_text(100, 2), [50]), "b"),
    ]
    rows += [(300, f"{random_text(80, 300)} {BENCHMARK_ITEM}", "c"), *edge_case_rows()]
    toxicity_labels = [(n, int(n >= 100)) for n in (*range(60), *range(100, 112))]
    input_dir = write_tables(spark, tmp_path, rows, toxicity_labels)

    stage_dfs = [queries.read_table(spark, input_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], input_dir), name))
    raw, non_toxic, deduplicated, decontaminated, mixed, encoded = (
        Counter(n for n, in sorted_tuples(df, "doc_id")) for df in stage_dfs
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert raw - non_toxic == Counter(range(100, 115))
    assert non_toxic - deduplicated == Counter([200, 201, 9002, 9003, None, 9009, 9009])
    assert deduplicated - decontaminated == Counter([300])
    assert set(mixed) == set(decontaminated) - {9001}
    assert {mixed[n] / decontaminated[n] for n in mixed} == {1, 2}
    assert encoded == mixed


def test_failed_publish_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        spark, tmp_path / "in", [(n, random_text(20, n)) for n in range(6)]
    )
    output_dir = str(tmp_path / "out")
    executed_stages = []

    def make_filter_stage(name: str, condition: str):
        def stage(spark, docs_df, input_dir):
            executed_stages.append(name)
            return docs_df.where(condition)

        return name, stage

    def publish(second_condition: str) -> str:
        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("second", second_condition),
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*stages, corpus_pipeline.STAGES[-1]]
        )
        return corpus_pipeline.publish(spark, input_dir, output_dir)

    with pytest.raises(Exception, match="stopped while writing"):
        publish("doc_id < 4 OR isnull(raise_error('stopped while writing'))")
    store_path = publish("doc_id < 4")
    assert publish("doc_id < 4") == store_path and executed_stages == [
        "first",
        "second",
        "second",
    ]
    assert sorted_tuples(read_token_store(spark, store_path), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]

    corpus(spark, [(2, "more")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    assert read_token_store(spark, publish("doc_id < 4")).count() == 4


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.count() == 0
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.99),
        (queries.toxicity_scores, "toxic", 3, 1, 0.98),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_sample_corpus(
    spark, data_dir, query, label, folds, held_out, least_accuracy
):
    input_dir = f"{data_dir}/sf0.1"
    true_labels = dict(
        sorted_tuples(queries.read_table(spark, input_dir, "labels"), "doc_id", label)
    )
    rows = query(spark, input_dir).collect()
    eval_rows = (row for row in rows if row.held_out and row.doc_id in true_labels)
    is_correct = [row.predicted == true_labels[row.doc_id] for row in eval_rows]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == held_out)
        for row in rows
    )
    assert sum(is_correct) / len(is_correct) >= least_accuracy
