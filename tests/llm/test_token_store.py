"""Test that token store round trips match the reference tokenizer exactly."""

import io
import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from debtlens.llm import encoder
from debtlens.llm.elias_fano import EliasFano
from debtlens.llm.queries import compute_stored_token_digests
from debtlens.llm.token_store import ShardReader, read_token_store, write_token_store
from debtlens.session import session_settings
from tests.builders import sorted_tuples
from tests.llm.corpora import corpus, sort_rows, edge_case_rows, random_text
from tests.llm.test_helpers import MANY_PARTITIONS

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def round_trip(values: np.ndarray) -> tuple[EliasFano, int]:
    buffer = io.BytesIO()
    EliasFano.encode(values).write(buffer)
    return EliasFano.read(io.BytesIO(buffer.getvalue())), buffer.tell()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=600))
def test_select_returns_every_value(values):
    encoded, _ = round_trip(np.array(sorted(values), np.uint64))
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.uint64)
    )
    encoded, size_bytes = round_trip(offsets)
    assert np.array_equal(encoded.select(np.arange(50_000)), offsets)
    assert 8 * size_bytes / len(offsets) < 2.2 + math.log2(offsets[-1] / len(offsets))
    with pytest.raises(IndexError):
        encoded.select([50_000])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_encoder_matches_reference_tokenizer_on_full_texts(monkeypatch, name):
    monkeypatch.setattr(encoder, "MAX_REMEMBERED_IDS", 5000)
    fragments = [
        *"aE'sΣİ1~.😀 \n\t\x0b\x1c\x85\u00a0\u0301\u2003\x00",
        " ",
        "<|endoftext|>",
        "'ll",
    ]
    rng = np.random.default_rng(0)
    text_encoder = encoder.Encoder(Path(tokenizer_file(name)).read_text())
    texts = [
        "".join(fragments[n] for n in rng.integers(0, len(fragments), 40))
        for _ in range(400)
    ]
    texts += [None, "", *(random_text(300, n % 5) for n in range(18))]
    actual = []
    for start in range(0, len(texts), 20):
        ids, lengths = text_encoder.encode(pa.array(texts[start : start + 20]))
        actual += [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
    assert text_encoder.goes_by_word == (name == BY_WORD) and actual == encode_texts(
        name, texts
    )


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [
        (n * 37 % 101, random_text(n, n), None) for n in range(101)
    ] + edge_case_rows()
    with session_settings(spark, MANY_PARTITIONS):
        write_token_store(
            corpus(spark, rows), f"file://{tmp_path}", tokenizer_file(BY_WORD), 1
        )
    actual = sorted_tuples(
        read_token_store(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, ids = zip(*actual)
    expected = encode_texts(BY_WORD, [row[1] for row in rows])

    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (r[0], [*e, 1]) for r, e in zip(rows, expected)
    )
    assert list(doc_ids) == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert lengths == tuple(map(len, ids)) and list(starts) == [
        0,
        *accumulate(lengths[:-1]),
    ]
    shard_paths = sorted(tmp_path.glob("*.ids"))
    flat_ids = np.concatenate([np.memmap(path, "<u2", "r") for path in shard_paths])
    assert len(shard_paths) > 8 and flat_ids.tolist() == [
        token for document in ids for token in document
    ]


def test_handles_32_bit_ids_orphan_files_and_truncated_shards(spark, tmp_path):
    docs = corpus(spark, [(5, "a cat"), (7, "dog")])
    write_token_store(docs, str(tmp_path), tokenizer_file(BY_BYTE), 70_000)
    (shard_path,) = tmp_path.glob("*.ids")
    (tmp_path / "shard-000000-lost.ids").write_bytes(b"left by a lost executor")
    reader = ShardReader(str(shard_path.with_suffix("")))
    assert reader.tokens(1, 2).tolist() == [*encode_texts(BY_BYTE, ["dog"])[0], 70_000]
    assert sorted_tuples(read_token_store(spark, str(tmp_path)), "doc_id", "start") == [
        (5, 0),
        (7, 3),
    ]
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="shorter than its index"):
        reader.tokens(1, 2)


def test_computes_digests_and_handles_empty_input(spark):
    ids = np.array([*encode_texts(BY_WORD, ["Hello, world"])[0], 1], "<u4")
    digests = compute_stored_token_digests(
        corpus(spark, [(2, "Hello, world"), (1, None)])
    )
    assert sorted_tuples(digests) == [
        (1, 0, 1, zlib.crc32(ids[-1:])),
        (2, 1, 4, zlib.crc32(ids)),
    ]
    assert compute_stored_token_digests(corpus(spark, [])).count() == 0
