"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "score",
    "label",
    "node",
    "draw",
    "kept",
    "id_key",
    "row_hash",
    "_salt",
)

_SYLLABLES = "ka lo mi nu pe ra so ti vu wa ze bé do fa gü".split()


def random_words(count: int, seed: object) -> list[str]:
    """Generate `count` random words of two to four syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Return `text` with the words at `positions` replaced by placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows: nulls, blanks, duplicates, extreme IDs and long texts."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "b"),
        (9004, "one", ""),
        (9005, "İstanbul ΟΔΟΣ 漢字 😀\u00a0no\u2028break \x00 e\u0301", "é"),
        (9006, random_text(200_000, "long"), "a"),
        (9007, "w" * 50_000, "b"),
        (9008, "again " * 3000, "b"),
        *[(9009, random_text(70, "repeated"), "a")] * 3,
        (9010, random_text(70, "first version"), "a"),
        (9010, random_text(70, "second version"), None),
        (None, random_text(70, "unnamed"), "a"),
        (None, None, None),
        (-(2**63), random_text(60, "least"), "b"),
        (2**63 - 1, random_text(60, "greatest"), "b"),
    ]


def corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text[, source]) rows, adding `CONFLICTING_COLUMN_NAMES`."""
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([(*row, "web")[2] for row in rows], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns))


def make_labels_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return _make_two_column_df(spark, pairs, doc_id=pa.int64(), label=pa.int64())


def make_benchmark_df(spark: SparkSession, items: Iterable[tuple]) -> DataFrame:
    return _make_two_column_df(spark, items, item_id=pa.int64(), text=pa.string())


def _make_two_column_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as `tests.builders.sorted_tuples`, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
