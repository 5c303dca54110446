"""Tests for token files: lossless round trips, selective reads and corruption detection."""

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, read_sample_rows
from tests.support import assert_same_rows, collect_tuples
from wardlight.llm import tokenizing
from wardlight.llm.queries import TOKENIZER_NAME, run_token_output
from wardlight.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from wardlight.llm.token_store import read_tokens, write_tokens


def tokenizer_path(name=TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_encode(rows, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.fixture
def shard():
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, "<u2", frame_tokens=100)
    writer.append(pa.array([7, 8]), np.array([150, 1]), np.arange(151))
    writer.append(pa.array([9]), np.array([349]), np.arange(151, 500))
    writer.finish()
    return bytearray(buffer.getvalue())


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [200, 1 << 20])
def test_encoder_matches_tokenizer_regardless_of_cache_size(monkeypatch, name, memory):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", memory)
    encoder = tokenizing.Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for texts in [
        [""],
        [" ".join(random_words(1, 900))],
        [text or "" for text in EDGE_CASE_TEXTS],
        [" ".join(random_words(2, 900))],
    ] * 2:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_standard_zstd_reader_returns_raw_token_ids(shard):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(shard), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == list(range(500))
    assert shard.endswith(b"\x80\xb1\xea\x92\x8f")


def test_corruption_only_affects_reads_of_corrupt_frame(shard):
    shard[30] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(shard)))
    assert (reader.document(1).tolist(), reader.document(2).tolist()) == (
        [150],
        list(range(151, 500)),
    )
    with pytest.raises(CorruptShardError):
        reader.document(0)


def test_rejects_checksum_mismatch_and_truncated_file(shard):
    for length in (0, 5, len(shard) - 1):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(bytes(shard[:length])))
    shard[-22] ^= 1
    with pytest.raises(CorruptShardError, match="checksum"):
        ShardReader(pa.BufferReader(bytes(shard))).document(2)


def test_edge_cases_round_trip_across_shards_ignoring_failed_attempt_file(
    spark, tmp_path
):
    session = spark.newSession()
    store_dir = tmp_path / "token store"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    store_dir.mkdir()
    (store_dir / "tokens-0000000-00000-lost.zst").write_bytes(b"half written")
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, " ".join(random_words(1, 50_000))),
    ]
    sorted_docs = (
        documents(session, rows)
        .repartitionByRange(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_tokens(
        sorted_docs,
        str(store_dir),
        tokenizer_path(),
        70_000,
        frame_tokens=64,
        shard_tokens=10,
    )

    expected = list(reference_encode(rows, end_id=70_000))
    assert len(list(store_dir.glob("*.zst"))) > 4
    assert_same_rows(collect_tuples(read_tokens(session, str(store_dir))), expected)
    assert_same_rows(
        collect_tuples(read_tokens(session, str(store_dir), [3, 20, 15])),
        [r for r in expected if r[0] in (3, 20)],
    )
    with pytest.raises(FileExistsError):
        write_tokens(sorted_docs, str(store_dir), tokenizer_path(), 2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_sample_documents_match_reference_encoding(spark, sample_dir):
    expected = reference_encode(
        sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert_same_rows(
        run_token_output(spark, sample_dir).collect(),
        [(*row, zlib.crc32(ids)) for *row, ids in expected],
    )
