"""Write a corpus as binary token ids with Elias-Fano document boundaries, and read it back.

A store is a directory of shards that together hold all documents in ascending `doc_id` order:

- `<shard>.ids` contains only token ids, so a trainer can memory-map it. They are little-endian
  unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise.
- `<shard>.index` has a header and two Elias-Fano sequences: the document boundaries in that array,
  and the document ids relative to the first one.
- `manifest/` is a Parquet table of the shards and their start offsets. It is written last, and only
  the shards it lists belong to the store. Each task attempt writes under a unique name, so a
  lost executor at worst leaves orphan files.

Every row is a document. A null or empty text is encoded as just the end id. Rows with the same id
are ordered by a hash of their text, and null ids sort last. An empty corpus has no shards.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm.arrays import lengths_to_offsets, chunk_by_cost
from debtlens.llm.batches import Columns, map_partitions
from debtlens.llm.corpus import materialise, select_texts
from debtlens.llm.elias_fano import EliasFano
from debtlens.llm.encoder import Encoder, shared_encoder
from debtlens.llm.prefix_sums import with_offsets

_MAGIC = b"TOKEF001"
_HEADER = struct.Struct("<8sBq")  # Magic bytes, bytes per token id, first document id.
_SHARDS_SCHEMA = "shard INT, name STRING, n_documents BIGINT, n_tokens BIGINT"
_ID_BATCH_SIZE = 2**20


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write a store to the new directory `path`.

    `path` must be accessible to all executors through `pyarrow.fs`. `tokenizer_file` is a
    `tokenizers` JSON file and is only needed on the driver.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        task = TaskContext.get()
        name = f"shard-{task.partitionId():06d}-{uuid.uuid4().hex[:12]}"
        encoder = shared_encoder(tokenizer_broadcast.value)
        n_documents, n_tokens = _write_shard(
            f"{path}/{name}", chain([first_batch], batches), encoder, end_id
        )
        yield {
            "shard": [task.partitionId()],
            "name": [name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }

    # The last sort key limits skew by letting a heavily duplicated row span several shards.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    keyed_docs = select_texts(docs).withColumns(tiebreakers)
    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = materialise(
        map_partitions(sorted_docs, write_partition, _SHARDS_SCHEMA), "shards"
    )
    with_offsets(shards, ["shard"], "n_tokens").write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = ShardReader(f"{path}/{entry['name']}")
            bounds = shard.offsets(np.arange(len(shard) + 1))
            for chunk in chunk_by_cost(np.diff(bounds), _ID_BATCH_SIZE):
                chunk_bounds = bounds[chunk.start : chunk.stop + 1]
                token_ids = shard.tokens(chunk.start, chunk.stop)
                yield {
                    "doc_id": shard.doc_ids(chunk.start, chunk.stop),
                    "start": entry["offset"] + chunk_bounds[:-1],
                    "n_tokens": np.diff(chunk_bounds),
                    "ids": _split_by_document(
                        token_ids.astype("<i4"), chunk_bounds - chunk_bounds[0], packed
                    ),
                }

    manifest = spark.read.schema(f"{_SHARDS_SCHEMA}, offset BIGINT").parquet(
        f"{path}/manifest"
    )
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    return map_partitions(partitioned_manifest, read_partition, schema)


class ShardReader:
    """Random access to the documents of one shard, given its path without an extension."""

    def __init__(self, path: str):
        self._files, self._path = _resolve_filesystem(path)
        with self._files.open_input_file(f"{self._path}.index") as index:
            magic, bytes_per_id, self._first_id = _HEADER.unpack(
                index.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{path}.index is not the index of a token store")
            self._bounds = EliasFano.read(index)
            self._id_steps = EliasFano.read(index)
        self._type = np.dtype(f"<u{bytes_per_id}")

    def __len__(self) -> int:
        return self._bounds.count - 1

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the start offset for each document index; `len(self)` gives the end offset."""
        return self._bounds.select(doc_indices).view(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of documents in `[start, stop)`, reading only that byte range."""
        start_byte, end_byte = (
            self.offsets([start, stop]) * self._type.itemsize
        ).tolist()
        with self._files.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) != end_byte - start_byte:
            raise ValueError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, self._type)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the `doc_id` of each document in `[start, stop)`."""
        relative_ids = self._id_steps.select(
            np.arange(start, min(stop, self._id_steps.count))
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )


def _write_shard(
    path: str, batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> tuple[int, int]:
    """Stream token ids to their file, write the index, and return the document and token counts."""
    fs, path = _resolve_filesystem(path)
    fs.create_dir(path.rpartition("/")[0])
    bytes_per_id = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    token_counts, doc_ids = [], []
    with fs.open_output_stream(f"{path}.ids") as file:
        for batch in batches:
            token_ids, lengths = encoder.encode(batch["text"])
            file.write(
                np.insert(
                    token_ids.astype(f"<u{bytes_per_id}"), np.cumsum(lengths), end_id
                ).tobytes()
            )
            token_counts.append(lengths + 1)
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
    bounds = lengths_to_offsets(np.concatenate(token_counts))
    doc_ids = np.concatenate(doc_ids)
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    with fs.open_output_stream(f"{path}.index") as file:
        file.write(_HEADER.pack(_MAGIC, bytes_per_id, first_id))
        EliasFano.encode(bounds).write(file)
        EliasFano.encode(doc_ids - first_id).write(file)
    return len(bounds) - 1, int(bounds[-1])


def _split_by_document(
    token_ids: np.ndarray, bounds: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(bounds, token_ids)
    buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if ":/" not in path:
        return LocalFileSystem(), path
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
