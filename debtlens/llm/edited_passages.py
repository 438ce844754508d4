"""Find near-duplicate passages by aligning text with every earlier document that shares a seed.

Every word k-mer is a seed. An occurrence is "open" if it has a word not yet marked for removal, and
"closed" otherwise. Each open occurrence is aligned with earlier ones until a passage covers it or
no candidates remain. A seed that always follows the same word is skipped, since the preceding seed
produces the same pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.arrays import lengths_to_offsets
from debtlens.llm.batches import (
    Columns,
    batch_to_columns,
    coalesce_parts,
    map_partitions,
    map_slices,
    pack_binary,
    unpack_binary,
)
from debtlens.llm.corpus import ROW_KEY, join_on_row_key, materialise
from debtlens.llm.seed_contexts import ContextAligner
from debtlens.llm.shared_seeds import (
    SEEDS_SCHEMA,
    hash_texts,
    find_open_seeds,
    seeds_of,
)
from debtlens.llm.words import TokenizedTexts
from debtlens.operators.joins import KeySet, is_broadcastable, broadcast_if_small
from debtlens.session import compute_task_count

_ROW_SCHEMA = "doc_id BIGINT, row_hash BIGINT"
_CONTEXTS_SCHEMA = f"{SEEDS_SCHEMA}, blocks INT, open_blocks INT, context BINARY"
_SPANS_SCHEMA = (
    f"{_ROW_SCHEMA}, source_id BIGINT, start_word INT, end_word INT, identity DOUBLE"
)
_PASSAGES_SCHEMA = f"{_SPANS_SCHEMA}, id_key BIGINT, start_byte INT, end_byte INT"

# Process one seed partition (`share`) at a time, so only its shuffle files are on disk.
SHARE_BYTES, MAX_SHARES = 2**26, 8
_SEED_PARTITIONS_PER_PASS = (
    2  # Counting a partition shuffles about half as much as searching it.
)
# Occurrences of a skewed seed are split into blocks, with open and closed ones kept separate.
# Each open block is paired with every other block in some task.
BLOCK_CONTEXTS = 8192
_ALIGNMENT_BATCH_SIZE = 2048
# Bytes of source text per hash-scan task and per alignment task. Each seed partition launches new
# tasks, so these are sized to amortise the fixed overhead of a Python task.
_SCANNED_BYTES, _ALIGNED_BYTES = 2**26, 2**22


def find_edited_passages(
    docs: DataFrame, known_passages: DataFrame, aligner: ContextAligner
) -> DataFrame:
    """Return the passages in the distinct rows `docs` that extend beyond `known_passages`."""
    total_bytes = docs.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    num_partitions = min(total_bytes // SHARE_BYTES + 1, MAX_SHARES)
    spans = []
    hashed_docs = hash_texts(
        docs, known_passages, aligner.seed_words, aligner.reach, num_partitions
    )
    hashed_docs = hashed_docs.coalesce(
        compute_task_count(docs.sparkSession, total_bytes, _SCANNED_BYTES)
    )
    num_tasks = compute_task_count(
        docs.sparkSession, total_bytes // num_partitions, _ALIGNED_BYTES
    )
    for start in range(0, num_partitions, _SEED_PARTITIONS_PER_PASS):
        partition_ids = range(
            start, min(start + _SEED_PARTITIONS_PER_PASS, num_partitions)
        )
        seeds = find_open_seeds(
            hashed_docs,
            aligner.seed_words,
            partition_ids,
            total_bytes * len(partition_ids) // num_partitions,
        )
        for partition_id in partition_ids:
            partition_seeds = materialise(
                _with_block_counts(
                    seeds.where(f"pmod(seed, {num_partitions}) = {partition_id}")
                ),
                "wanted",
            )
            contexts = _contexts(hashed_docs, partition_seeds, aligner, partition_id)
            spans.append(
                materialise(_spans(contexts, aligner, num_tasks), "edited-spans")
            )
    span_expr = "struct(source_id, start_word, end_word, identity)"
    spans_by_text = _group_by_text(
        reduce(DataFrame.union, spans), span_expr
    ).withColumnRenamed("doc_id", "id_key")
    docs_with_spans = join_on_row_key(docs, spans_by_text, "inner").select(
        "row.*", *ROW_KEY, "items"
    )
    return map_slices(docs_with_spans, _with_byte_offsets, _PASSAGES_SCHEMA)


def _with_block_counts(seeds: DataFrame) -> DataFrame:
    """Compute the number of `blocks` per seed; the first `open_blocks` hold its open occurrences.

    A seed whose occurrences fit in one alignment group gets a single block.
    """
    is_skewed = f"count > {2 * BLOCK_CONTEXTS}"
    closed_blocks = f"IF({is_skewed}, ceil((count - open_count) / {BLOCK_CONTEXTS}), 0)"
    return seeds.selectExpr(
        "seed",
        "last_id",
        f"int(IF({is_skewed}, ceil(open_count / {BLOCK_CONTEXTS}), 1)) AS open_blocks",
        f"int(open_blocks + {closed_blocks}) AS blocks",
    )


def _group_by_text(df: DataFrame, item_expr: str) -> DataFrame:
    """Group `df` by text and collect `item_expr` into the array column `items`."""
    grouped = df.groupBy("doc_id", "row_hash").agg(
        F.expr(f"collect_list({item_expr}) AS items")
    )
    return materialise(grouped, "text-items")


def _contexts(
    hashed_docs: DataFrame, wanted: DataFrame, aligner: ContextAligner, share: int
) -> DataFrame:
    """Extract the context around each occurrence of a `wanted` seed, up to its last open one.

    If the seeds are small enough to broadcast, use a map-side lookup. Otherwise, find their
    positions with one join and attach those to the texts with a second.
    """
    if is_broadcastable(wanted):
        extract_contexts = partial(
            _extract_contexts_by_lookup, aligner, share, wanted.toArrow()
        )
        return map_partitions(hashed_docs, extract_contexts, _CONTEXTS_SCHEMA)
    seeds = map_slices(
        hashed_docs, partial(seeds_of, aligner.seed_words, share), SEEDS_SCHEMA
    )
    candidates = seeds.where(KeySet(wanted, "seed").might_hold)
    occurrences = candidates.join(wanted, "seed").where("doc_id <= last_id")
    occurrences_by_text = _group_by_text(
        occurrences, "struct(seed, at, is_open, blocks, open_blocks)"
    )
    docs_with_occurrences = hashed_docs.drop("marks").join(
        broadcast_if_small(occurrences_by_text), ["doc_id", "row_hash"]
    )
    return map_partitions(
        docs_with_occurrences,
        partial(_extract_contexts_by_position, aligner),
        _CONTEXTS_SCHEMA,
    )


def _explode_block_pairs(contexts: DataFrame) -> DataFrame:
    """Replicate each context for every block pair (`meeting`) that includes its block.

    Pairs of closed blocks are skipped because they cannot produce new passages.
    """
    block_expr = """IF(is_open OR blocks = 1, pmod(hash(row_hash, at), open_blocks),
        open_blocks + pmod(hash(row_hash, at), blocks - open_blocks))"""
    other_blocks_expr = (
        "array_remove(sequence(0, IF(is_open, blocks, open_blocks) - 1), block)"
    )
    block_pairs_expr = f"""IF(blocks = 1, array(0L), transform({other_blocks_expr},
        other -> bigint(least(block, other)) * blocks + greatest(block, other)))"""
    return contexts.withColumn("block", F.expr(block_expr)).selectExpr(
        "* EXCEPT (block, blocks, open_blocks)",
        f"explode({block_pairs_expr}) AS meeting",
    )


def _spans(contexts: DataFrame, aligner: ContextAligner, num_tasks: int) -> DataFrame:
    paired_contexts = (
        _explode_block_pairs(contexts)
        .repartition(num_tasks, "seed", "meeting")
        .sortWithinPartitions("seed", "meeting", "doc_id", "row_hash", "at")
    )
    return map_partitions(
        paired_contexts, partial(_align_groups, aligner), _SPANS_SCHEMA
    )


def _extract_contexts_by_lookup(
    aligner: ContextAligner,
    share: int,
    wanted: pa.Table,
    slices: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    seed_index = pd.Index(wanted["seed"].to_numpy())
    last_id = wanted["last_id"].to_numpy()
    block_counts = {name: wanted[name].to_numpy() for name in ("blocks", "open_blocks")}
    for batch in slices:
        seeds = seeds_of(aligner.seed_words, share, batch)
        entry_idx = seed_index.get_indexer(seeds["seed"])
        matched_idx = np.flatnonzero(entry_idx >= 0)
        matched_idx = matched_idx[
            seeds["doc_id"][matched_idx] <= last_id[entry_idx[matched_idx]]
        ]
        occurrences = {
            name: seeds[name][matched_idx] for name in ("seed", "at", "is_open")
        }
        occurrences |= {
            name: values[entry_idx[matched_idx]]
            for name, values in block_counts.items()
        }
        yield from _around(
            aligner, batch, seeds["text"][matched_idx], pa.record_batch(occurrences)
        )


def _extract_contexts_by_position(
    aligner: ContextAligner, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slices:
        occurrences = pa.RecordBatch.from_struct_array(batch["items"].flatten())
        yield from _around(
            aligner,
            batch,
            batch["items"].value_parent_indices().to_numpy(),
            occurrences,
        )


def _around(
    aligner: ContextAligner,
    batch: pa.RecordBatch,
    parent_rows: np.ndarray,
    places: pa.RecordBatch,
) -> Iterator[Columns]:
    context_words = aligner.reach
    hashes, offsets = unpack_binary(batch["words"], np.uint32)
    padding = np.zeros(context_words, np.uint32)
    padded = [
        segment
        for a, b in pairwise(offsets.tolist())
        for segment in (padding, hashes[a:b])
    ]
    windows = sliding_window_view(np.concatenate([*padded, padding]), context_words)
    for start in range(0, len(places), BLOCK_CONTEXTS):
        chunk = slice(start, start + BLOCK_CONTEXTS)
        text_idx = parent_rows[chunk]
        columns = batch_to_columns(places[chunk])
        positions = (
            offsets[text_idx]
            + context_words * (text_idx + 1)
            + columns["at"].to_numpy()
        )
        contexts = np.hstack(
            [
                windows[positions - context_words, ::-1],
                windows[positions + aligner.seed_words],
            ]
        )
        columns["context"] = pack_binary(
            contexts.ravel(), 2 * context_words * np.arange(len(positions) + 1)
        )
        yield batch_to_columns(
            batch.select(["doc_id", "row_hash"]).take(text_idx)
        ) | columns


def _group_numbers(batch: pa.RecordBatch) -> np.ndarray:
    seed = batch["seed"].to_numpy()
    block_pair = batch["meeting"].to_numpy()
    return lengths_to_offsets(
        (seed[1:] != seed[:-1]) | (block_pair[1:] != block_pair[:-1])
    )


def _rebatch_by_group(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in slices:
        group_ids = _group_numbers(batch)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start or (
            buffer and _group_numbers(pa.concat_batches([buffer[0][:1], batch[:1]]))[-1]
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _to_aligner_inputs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the group ids, document ids, target mask and contexts for a `ContextAligner`."""
    contexts = unpack_binary(batch["context"], np.uint32)[0].reshape(len(batch), 2, -1)
    is_open = batch["is_open"].to_numpy(zero_copy_only=False)
    return _group_numbers(batch), batch["doc_id"].to_numpy(), is_open, contexts


def _prefilter_groups(aligner: ContextAligner, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep only targets that may contain a passage open, and truncate each group after its last."""
    group_ids, *other_inputs = _to_aligner_inputs(batch)
    is_open = aligner.screen(group_ids, *other_inputs)
    last_open_idx = np.full(group_ids[-1] + 1, -1)
    np.maximum.at(last_open_idx, group_ids[is_open], np.flatnonzero(is_open))
    batch = pa.record_batch(batch_to_columns(batch) | {"is_open": is_open})
    return batch.filter(np.arange(len(group_ids)) <= last_open_idx[group_ids])


def _align_groups(
    aligner: ContextAligner, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    prefiltered = map(partial(_prefilter_groups, aligner), _rebatch_by_group(slices))
    for batch in map(
        pa.concat_batches, coalesce_parts(prefiltered, _ALIGNMENT_BATCH_SIZE)
    ):
        doc_ids = batch["doc_id"].to_numpy()
        positions = batch["at"].to_numpy()
        target, source, words_before, words_after, matches, edits = aligner.passages(
            *_to_aligner_inputs(batch)
        ).T
        yield batch_to_columns(batch.select(["doc_id", "row_hash"]).take(target)) | {
            "source_id": doc_ids[source],
            "start_word": positions[target] - words_before,
            "end_word": positions[target] + aligner.seed_words + words_after,
            "identity": matches / (matches + edits),
        }


def _with_byte_offsets(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    text_idx = batch["items"].value_parent_indices().to_numpy()
    spans = batch_to_columns(pa.RecordBatch.from_struct_array(batch["items"].flatten()))
    start, end = (
        words.bounds[text_idx] + spans[key].to_numpy()
        for key in ("start_word", "end_word")
    )
    spans["start_byte"] = words.starts[start] - words.text_starts[text_idx]
    spans["end_byte"] = words.ends[end - 1] - words.text_starts[text_idx]
    return batch_to_columns(batch.select(["doc_id", *ROW_KEY]).take(text_idx)) | spans
