"""Run NumPy code over a DataFrame in slices of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sized
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debtlens.llm.arrays import chunk_by_cost

SLICE_BYTES = 2**20
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 * SLICE_BYTES

Columns = Mapping[str, object]
Part = TypeVar("Part", bound=Sized)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func`, which returns columns by name, to slices of about `SLICE_BYTES` of text.

    Each slice has at least one whole row, so memory scales with the longest text, not table size.
    """
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_slices`, but for a function that keeps state across the slices of a partition."""
    _configure_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches)):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def apply_text_udf(docs: DataFrame, func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Compute a double column from slices of `docs.text`. No other column is sent to Python."""
    _configure_batch_size(docs.sparkSession)

    def run(column: pa.Array) -> pa.Array:
        slices = _slice_batches([pa.record_batch({"text": column})])
        return pa.array(
            np.concatenate([[], *(func(batch["text"]) for batch in slices)])
        )

    return F.arrow_udf(run, "double")(F.col("text").cast("string"))


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns by name. Any not in the output schema are dropped downstream."""
    return dict(zip(batch.schema.names, batch.columns))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column with one row per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a `pack_binary` column. The values are a zero-copy view."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def coalesce_parts(parts: Iterable[Part], min_rows: int) -> Iterator[list[Part]]:
    """Group consecutive non-empty parts into lists of at least `min_rows` rows, except the last."""
    buffer, row_count = [], 0
    for part in filter(len, parts):
        buffer.append(part)
        row_count += len(part)
        if row_count >= min_rows:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.full(batch.num_rows, 256)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in chunk_by_cost(row_bytes, SLICE_BYTES):
            yield batch[row_slice]


def _configure_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the caller has already configured one.

    A task holds several copies of its batch, both off-heap and in Python. The setting is not
    restored afterwards, because Spark only reads it at execution time.
    """
    spark.conf.set(
        TRANSFER_SETTING, spark.conf.get(TRANSFER_SETTING, str(TRANSFER_BYTES))
    )
    _ship_package(spark.sparkContext)


def _ship_package(sc: SparkContext) -> None:
    """Make this package importable by local-mode workers even if it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    is_local = re.fullmatch(r"local(\[.*])?", sc.master)
    if is_local and not any(
        Path(path).name == package_dir.name for path in sc.listFiles
    ):
        sc.addFile(str(package_dir), recursive=True)
