"""Shared helpers for corpus operators: checkpointing, row keys, and training samples."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.operators.joins import KeySet, balanced_join, is_broadcastable
from debtlens.session import materialize, session_settings
from debtlens.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["id_key", "row_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialise(df: DataFrame, step_name: str) -> DataFrame:
    """Write `df` to shared storage and let Spark clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, step_name)


def write_once(
    spark: SparkSession, base_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Return the path of step `name` in `base_dir`, calling `write` unless it already completed.

    Each attempt writes to a new path, and the marker file `<name>.done` records the successful
    one. Partial output is therefore never read, and no cleanup is needed before a retry.
    """
    marker_path = f"{base_dir}/{name}.done"
    if not files.exists(spark, marker_path):
        attempt_dir = f"{name}-{uuid.uuid4().hex[:12]}"
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            write(f"{base_dir}/{attempt_dir}")
        files.write_text(spark, marker_path, attempt_dir)
    return f"{base_dir}/{files.read_text(spark, marker_path)}"


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def row_key_columns() -> list[Column]:
    """Return the non-null `ROW_KEY` columns, which match for rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("id_key"),
        F.xxhash64(doc_id, F.coalesce("text", F.lit(""))).alias("row_hash"),
    ]


def join_on_row_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised `lookup_df` on `ROW_KEY`.

    The document columns are returned in the struct `row` to avoid column name collisions.
    """
    keyed_df = docs.select(F.struct("*").alias("row"), *row_key_columns())
    return _bloom_filtered_join(keyed_df, lookup_df, ROW_KEY, how)


def with_text(docs: DataFrame, text: Column) -> Column:
    """Return the `row` struct of `docs` with `text` replaced, updating `n_chars` on a change."""
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        unchanged = text.eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return row.alias("row")


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Only rows with duplicate ids are aggregated."""
    id_key, _ = row_key_columns()
    duplicate_ids_df = docs.groupBy(id_key).count().where("count > 1").select("id_key")
    duplicate_ids_df = materialise(duplicate_ids_df, "repeated-ids")
    if duplicate_ids_df.isEmpty():
        return docs
    keyed_df = docs.select(F.struct("*").alias("row"), *row_key_columns())
    unique_df = _bloom_filtered_join(keyed_df, duplicate_ids_df, ["id_key"], "anti")
    deduplicated_df = (
        _bloom_filtered_join(keyed_df, duplicate_ids_df, ["id_key"], "semi")
        .groupBy(*ROW_KEY)
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` documents, sampled by id hash.

    `labels_df` has `doc_id` and `label`. Labels other than 0 and 1, or with no matching document,
    are ignored. If an id has multiple labels or texts, the maximum is used.
    """
    valid_df = labels_df.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    labelled_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled_df = materialise(
        labelled_df.join(docs.select("doc_id").distinct(), "doc_id", "semi"), "labels"
    )
    # Downsample first to keep the merge of per-partition top-k rows small.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    candidates_df = labelled_df.where(sample_key * labelled_df.count() < 2 * max_rows)
    sampled_labels_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_rows)
    sample_df = select_texts(docs).join(F.broadcast(sampled_labels_df), "doc_id")
    return materialise(
        sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text")), "sample"
    )


def _bloom_filtered_join(
    keyed_df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run an inner, semi, left or anti join, shuffling only the documents that may match.

    If `lookup_df` is too large to broadcast, a Bloom filter on its ids lets non-matching documents
    bypass the shuffle. All documents are shuffled only if it is also too large for the filter.
    """
    id_filter = KeySet(lookup_df, "id_key")
    if is_broadcastable(lookup_df) or not id_filter.is_selective:
        return balanced_join(keyed_df, lookup_df, on, "row_hash", how)
    joined_df = balanced_join(
        keyed_df.where(id_filter.might_hold), lookup_df, on, "row_hash", how
    )
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        keyed_df.where(~id_filter.might_hold), allowMissingColumns=True
    )
