"""Result tables with atomic commits and upserts whose cost scales with the size of the change.

Each write is plain Parquet output in its own directory. It becomes visible once a numbered commit
file in `log/` references it, so an interrupted write leaves the table unchanged. Files are never
overwritten or deleted. A table supports one writer at a time.

A keyed table is hash-bucketed by its first key column. Each bucket is a stack of layers, merged on
read: a base layer followed by delta layers that replace earlier rows with the same key. Key lookups
and compaction touch only the affected buckets.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debtlens.operators.joins import KeySet, is_broadcastable, broadcast_if_small
from debtlens.sources import files

log = logging.getLogger(__name__)

BUCKETS_SETTING = (
    "spark.debtlens.resultBuckets"  # New tables default to one bucket per core.
)
MAX_PENDING_UPSERTS = 16  # A bucket is compacted once it has this many delta layers.
MAX_DICTIONARY_AMOUNT_COLUMNS = 64

Stack = list[
    str
]  # A bucket's layer directories, relative to the table path, oldest first.


class Commit(NamedTuple):
    """A completed write and the resulting table state. The label identifies its run or batch."""

    number: int
    label: str
    folder: str
    schema: dict
    buckets: int
    stacks: dict[str, Stack]


class ResultTable:
    """A table at `path` that supports atomic overwrites and upserts.

    `key` lists the non-null columns that upserts match on. Multiple rows may share a key, such as
    an entity's yearly rows, in which case they are replaced together.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._known: Commit | None = None

    def last_commit(self) -> Commit | None:
        """Return the latest commit, if any. Uses exponential search to avoid listing the log."""
        cached_number = self._known.number if self._known else 0
        number, step = cached_number, 1
        while step:
            if files.exists(self.spark, self._log_file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > cached_number:
            self._known = Commit(
                **json.loads(files.read_text(self.spark, self._log_file(number)))
            )
        return self._known

    def last_written(self) -> str:
        """Return the latest write's directory: the full table after `publish` or `compact`."""
        return f"{self.path}/{self._current().folder}"

    def is_at(self, label: str) -> bool:
        """Return whether the latest commit has this label."""
        commit = self.last_commit()
        return commit is not None and commit.label == label

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtering the first key column by `only`.

        Later commits do not change the returned DataFrame.
        """
        commit = self._current()
        if only is None:
            return _drop_tombstones(self._merge(commit, commit.stacks.values()))
        self._require_key()
        bucket_rows = (
            only.values.selectExpr(self._bucket(commit.buckets)).distinct().collect()
        )
        stacks = (commit.stacks.get(str(bucket), []) for (bucket,) in bucket_rows)
        return _drop_tombstones(
            self._newest(only.keep(self._layers(commit, stacks), self.key[-1]))
        )

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table contents with `df` and read back the new snapshot."""
        self._commit(df, "snapshot", label)
        return self.read()

    def publish_once(self, build_df: Callable[[], DataFrame], label: str) -> DataFrame:
        """Like `publish`, but skip the build and write if the latest commit already has `label`."""
        if not self.is_at(label):
            return self.publish(build_df(), label)
        log.info("%s is already at %s", self.path, label)
        return self.read()

    def upsert(
        self, df: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, and delete any keys in `replacing` that are absent from `df`."""
        self._require_key()
        if self.last_commit() is None:
            self._commit(df, "snapshot", label)
            return
        if replacing is not None:
            tombstones_df = replacing.select(*self.key, F.lit(True).alias("_gone"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(df, "upsert", label)
        self._fold_high_stacks()

    def compact(self) -> str:
        """Rewrite the table as one snapshot and return its directory of plain Parquet files."""
        self._commit(self.read(), "snapshot", self._current().label)
        return self.last_written()

    def _fold_high_stacks(self) -> None:
        """Compact buckets with too many deltas. Rewrite the base only if they reach half its size."""
        commit, kept = self._current(), {}
        for bucket, stack in commit.stacks.items():
            if len(stack) > MAX_PENDING_UPSERTS:
                base_size, *delta_sizes = (
                    files.size(self.spark, f"{self.path}/{layer}") for layer in stack
                )
                kept[bucket] = 0 if 2 * sum(delta_sizes) >= base_size else 1
        if kept:
            merged_df = self._merge(
                commit, [commit.stacks[bucket][n:] for bucket, n in kept.items()]
            )
            self._commit(
                merged_df if any(kept.values()) else _drop_tombstones(merged_df),
                "fold",
                commit.label,
                kept,
            )

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        kept: Mapping[str, int] | None = None,
    ) -> None:
        """Commit `df` as a new layer, first truncating each bucket in `kept` to that many layers."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits and _.- but is {label!r}"
            )
        base_commit = self.last_commit()
        number = base_commit.number + 1 if base_commit else 1
        folder = f"{number:08d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        if kind == "snapshot":
            cores = self.spark.sparkContext.defaultParallelism
            buckets = (
                int(self.spark.conf.get(BUCKETS_SETTING, str(cores))) if self.key else 1
            )
            base_commit = Commit(
                number, label, folder, df.schema.jsonValue(), buckets, {}
            )
        stacks = {
            bucket: stack[: (kept or {}).get(bucket)]
            for bucket, stack in base_commit.stacks.items()
        }
        for bucket, layer in self._write(df, folder, base_commit.buckets).items():
            stacks.setdefault(bucket, []).append(layer)
        commit = base_commit._replace(
            number=number, label=label, folder=folder, stacks=stacks
        )
        files.write_text(
            self.spark, self._log_file(number), json.dumps(commit._asdict())
        )
        self._known = commit
        log.info("Committed %s %d of %s", kind, number, self.path)

    def _write(self, df: DataFrame, folder: str, buckets: int) -> dict[str, str]:
        path = f"{self.path}/{folder}"
        if buckets == 1:
            _build_writer(df).parquet(path)
            return {"0": folder}
        bucketed_df = df.selectExpr("*", self._bucket(buckets)).hint(
            "rebalance", "_bucket"
        )
        _build_writer(bucketed_df).partitionBy("_bucket").parquet(path)
        bucket_dirs = (
            name
            for name in files.list_names(self.spark, path)
            if name.startswith("_bucket=")
        )
        return {
            name.removeprefix("_bucket="): f"{folder}/{name}" for name in bucket_dirs
        }

    def _merge(self, commit: Commit, stacks: Iterable[Stack]) -> DataFrame:
        """Merge each bucket's base and delta layers. Single-layer buckets only need a scan."""
        stacks = list(stacks)
        single_layer_df = self._scan(
            commit, [stack[0] for stack in stacks if len(stack) == 1]
        )
        if not (stacks_to_merge := [stack for stack in stacks if len(stack) > 1]):
            return single_layer_df
        self._require_key()
        deltas_df = self._layers(commit, (stack[1:] for stack in stacks_to_merge))
        base_df = self._scan(commit, [stack[0] for stack in stacks_to_merge])
        unchanged_df = self._without(base_df, deltas_df.select(*self.key))
        return single_layer_df.unionByName(unchanged_df).unionByName(
            self._newest(deltas_df)
        )

    def _without(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join `df` with `keys`.

        If `keys` is too large to broadcast, shuffle only rows that may match its first column.
        """
        if is_broadcastable(keys):
            return df.join(broadcast_if_small(keys), self.key, "left_anti")
        might_match = KeySet(
            keys.select(self.key[0]).distinct(), self.key[0]
        ).might_hold
        unmatched_df = df.where(might_match).join(keys, self.key, "left_anti")
        return unmatched_df.unionByName(df.where(~might_match))

    def _layers(self, commit: Commit, stacks: Iterable[Stack]) -> DataFrame:
        levels = list(zip_longest(*stacks)) or [()]
        layer_dfs = (
            self._scan(commit, filter(None, level)).withColumn("_layer", F.lit(index))
            for index, level in enumerate(levels)
        )
        return reduce(DataFrame.union, layer_dfs)

    def _newest(self, layers_df: DataFrame) -> DataFrame:
        latest_layer = F.max("_layer").over(Window.partitionBy(*self.key))
        return (
            layers_df.withColumn("_top", latest_layer)
            .where("_layer = _top")
            .drop("_layer", "_top")
        )

    def _scan(self, commit: Commit, layers: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(commit.schema).add("_gone", "boolean")
        )
        return reader.parquet(*(f"{self.path}/{layer}" for layer in layers))

    def _bucket(self, buckets: int) -> str:
        return f"pmod(xxhash64(`{self.key[0]}`, 'bucket'), {buckets}) AS _bucket"

    def _log_file(self, number: int) -> str:
        return f"{self.path}/log/{number:08d}.json"

    def _current(self) -> Commit:
        if (commit := self.last_commit()) is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return commit

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"The table at {self.path} takes upserts, but was opened with no key"
            )


def _build_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer, using stronger compression and no dictionary encoding for wide numeric tables.

    Per-column Parquet dictionaries would exceed the CPU cache and take longer than the analysis.
    """
    if (
        sum(dtype == "double" for _, dtype in df.dtypes)
        <= MAX_DICTIONARY_AMOUNT_COLUMNS
    ):
        return df.write
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.compression.codec.zstd.level": "1",
    }
    return df.write.options(compression=codec, **options)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstones, the rows that mark a key as deleted."""
    return df.where("_gone IS NULL").drop("_gone")
