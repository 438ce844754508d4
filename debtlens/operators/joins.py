"""Skew-resistant joins, for tables where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 10 * 2**20  # Matches Spark's default broadcast threshold.
MAX_FILTER_WORDS = 2**20
PAGE_ROWS = 1000
NUM_SALT_BUCKETS = 16
PARTS_PER_PARTITION, SAMPLED_PER_PART = 2, 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate. It is close for stored tables, even filtered or projected."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it is small enough; larger tables use a shuffle join."""
    return df.hint("broadcast") if is_broadcastable(df) else df


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join unaggregated, possibly skewed `rows` to a lookup table with one row per join key.

    A small `lookup` is broadcast. Otherwise `rows` is salted by the `spread_by` column and the
    source partition ID, which also distributes duplicate rows and, unlike a random salt, is stable
    across task retries. The salt also prevents downstream steps from reusing the join's
    partitioning, so adaptive query execution (AQE) can split any partitions that are still skewed.
    """
    if is_broadcastable(lookup):
        return rows.join(lookup.hint("broadcast"), list(on), how)
    salt = f"pmod(hash({spread_by}, spark_partition_id()), {NUM_SALT_BUCKETS})"
    salted = rows.selectExpr("*", f"{salt} AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join materialized, distinct `rows` to `other`, salting only the hot keys.

    A key that exceeds the target bucket size is split into buckets of that size, and its rows in
    `other` are replicated to each bucket. Key frequencies are estimated from a hash-based sample,
    which affects only partitioning, not the result. There are fewer hot keys than buckets, so they
    are safe to broadcast.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_modulus = (
        rows.count() // (partitions * PARTS_PER_PARTITION * SAMPLED_PER_PART) + 1
    )
    sample = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(sample_modulus)) == 0)
    hot_keys = sample.groupBy(key).agg(
        F.ceil(F.count("*") / SAMPLED_PER_PART).alias("_parts")
    )
    hot_keys = F.broadcast(hot_keys.where("_parts > 1"))
    num_buckets = F.coalesce(F.col("_parts").cast("int"), F.lit(1))
    left = rows.join(hot_keys, key, "left").withColumn(
        "_part", F.pmod(F.hash(*rows.columns), num_buckets)
    )
    right = other.join(hot_keys, key, "left")
    right = right.withColumn("_part", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return (
        left.drop("_parts")
        .join(right.drop("_parts"), [key, "_part"], how)
        .drop("_part")
    )


def union_entity_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two entity tables by name, filling missing columns with nulls.

    If both are partitioned by entity, Spark 4.1 assumes the union is too, but loses that
    partitioning when a branch reads a reused shuffle. Downstream steps then fail or see only some
    of an entity's rows. Adding 0 to the ID hides the partitioning, so Spark plans a new shuffle.
    """
    right = right.withColumn("entity_id", F.expr("entity_id + 0"))
    return left.unionByName(right, allowMissingColumns=True)


def by_entity(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition by entity. If `partitions` is omitted, AQE chooses the partition count."""
    if partitions is None:
        return rows.repartition("entity_id")
    return rows.repartition(partitions, "entity_id")


def paged_cross_join(
    rows: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Cross join `rows` with a fixed lookup table, such as the instruments.

    The lookup is split into pages of bounded size, and each row is joined to every page with
    `balanced_join`. With `how="left"`, an empty page yields the row once, padded with nulls.
    """
    num_pages = 1 if is_broadcastable(lookup) else lookup.count() // PAGE_ROWS + 1
    paged = lookup.selectExpr("*", f"pmod(hash(*), {num_pages}) AS _page")
    replicated = rows.selectExpr("*", f"explode(sequence(0, {num_pages - 1})) AS _page")
    return balanced_join(replicated, paged, ["_page"], spread_by, how).drop("_page")


class KeySet:
    """The keys in one column of a materialized table, used to filter much larger tables."""

    def __init__(self, df: DataFrame, column: str = "entity_id"):
        self.values = df.select(column)
        self.column = column

    def keep(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return the `rows` whose key is in the set.

        A small key set is broadcast. Otherwise a Bloom filter of bounded size drops nearly all
        non-matching rows at scan time, and a salted semi join removes the false positives.
        """
        columns = rows.columns
        if not is_broadcastable(self.values):
            rows = rows.where(self.might_hold)
        return balanced_join(
            rows, self.values, [self.column], spread_by, "semi"
        ).select(*columns)

    @property
    def is_selective(self) -> bool:
        """Whether the set is small enough for `might_hold` to reject most non-matching keys."""
        return self._count <= 16 * MAX_FILTER_WORDS

    @cached_property
    def _count(self) -> int:
        return self.values.count()

    @cached_property
    def might_hold(self) -> Column:
        """A Bloom filter predicate that is true for every key in the set.

        False positives are rare for up to a few million keys. Each key sets four bits in one 64-bit
        word, and one word is allocated for every four keys.
        """
        num_words = min(self._count // 4 + 1, MAX_FILTER_WORDS)
        key_hash = f"xxhash64(`{self.column}`)"
        word_index = F.expr(f"int(shiftrightunsigned({key_hash}, 24) % {num_words})")
        mask = F.expr(
            " | ".join(f"(1L << int({key_hash} >> {6 * n} & 63))" for n in range(4))
        )
        nonzero_words = self.values.groupBy(word_index).agg(F.bit_or(mask)).toArrow()
        words = np.zeros(num_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        bloom_filter = self.values.sparkSession.createDataFrame(
            pa.table({"words": [words]})
        )
        return F.get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask
