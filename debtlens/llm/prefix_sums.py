"""Distributed prefix sums over a whole table, without shuffling it into a single partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.arrays import lengths_to_offsets
from debtlens.llm.batches import Columns, batch_to_columns, map_partitions
from debtlens.llm.corpus import materialise


def with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `value_col` when sorted by `order_by`.

    `value_col` must hold non-null integers. Rows are range-partitioned, then sorted and summed
    within each partition. The result is materialised so task retries cannot change the partition
    boundaries, and one total per partition is collected to offset the subsequent partitions.
    """

    def add_local_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_total = 0
        for batch in batches:
            offsets = running_total + lengths_to_offsets(batch[value_col].to_numpy())
            running_total = offsets[-1]
            yield batch_to_columns(batch) | {"offset": offsets[:-1]}

    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_sums = map_partitions(
        ordered, add_local_offsets, f"{df.schema.toDDL()}, offset BIGINT"
    )
    local_sums = materialise(
        local_sums.withColumn("_range", F.spark_partition_id()), "prefix-sums"
    )
    totals = dict(local_sums.groupBy("_range").sum(value_col).collect())
    ordered_totals = [
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    ]
    partition_offsets = F.from_json(
        F.lit(str(lengths_to_offsets(np.array(ordered_totals)).tolist())),
        "ARRAY<BIGINT>",
    )
    return local_sums.withColumn(
        "offset", F.col("offset") + partition_offsets[F.col("_range")]
    ).drop("_range")
