"""Storage for a tokenized corpus: seekable Zstandard shards, and a Parquet manifest that defines their order.

Tasks write shards directly to the destination, which may be on any file system that PyArrow supports. Each task
attempt uses unique file names, and Spark commits the manifest rows of only one attempt. Partial files left by a lost
executor are therefore never read, and a store is only considered to exist once it has a manifest.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wardlight.llm.batches import runs, slice_by_bytes
from wardlight.llm.corpus import sanitize_utf8
from wardlight.llm.runtime import ship_package, steps
from wardlight.llm.seekable import ShardReader, ShardWriter
from wardlight.llm.tokenizing import Encoder, get_shared_encoder
from wardlight.llm.worker_memory import release_memory
from wardlight.operators.ranking import rank_with_running_total
from wardlight.operators.skew import get_shuffle_partitions
from wardlight.sources.folders import exists, resolve_hadoop_path

_SHARD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        *(
            (name, pa.int64())
            for name in ("min_doc_id", "max_doc_id", "n_docs", "n_tokens")
        ),
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    frame_tokens: int = 1 << 15,
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize each row of ``docs`` (doc_id, text), append ``eos_id``, and write to a new store at ``store_dir``.

    Row order is preserved and the documents are not shuffled. Duplicate and null document ids are stored as is, and
    a null text is encoded as just ``eos_id``. Token ids use two bytes if the vocabulary fits, otherwise four. A frame
    holds up to ``frame_tokens`` tokens, and a task rolls over to a new shard once it reaches ``shard_tokens``.
    """
    spark = docs.sparkSession
    if exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"There is a token store at {store_dir} already.")
    ship_package(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    token_dtype = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    uri = _resolve_uri(spark, store_dir)
    job_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory(job_id)
        file_system, root = FileSystem.from_uri(uri)
        chunks = (
            chunk
            for batch in batches
            for chunk in _encode_batch(
                batch, get_shared_encoder(job_id, tokenizer_json), eos_id
            )
        )
        for shard_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{TaskContext.get().partitionId():07}-{shard_index:05}-{uuid.uuid4().hex}.zst"
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as file:
                writer = ShardWriter(file, token_dtype, frame_tokens)
                for chunk in chain([first_chunk], chunks):
                    writer.append(*chunk)
                    if writer.token_count >= shard_tokens:
                        break
                doc_ids = writer.finish()["doc_id"]
            manifest_row = (
                file_name,
                *pc.min_max(doc_ids).as_py().values(),
                len(doc_ids),
                writer.token_count,
            )
            yield pa.record_batch([[value] for value in manifest_row], _SHARD_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    with steps(spark) as materialize:
        shards = materialize(
            texts.mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA))
        )
        start = col("running_total") - col("n_tokens")
        manifest = rank_with_running_total(shards, ["file"], "n_tokens").select(
            *_SHARD_SCHEMA.names, start.alias("start")
        )
        manifest.hint("rebalance").write.parquet(f"{store_dir}/manifest")


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
        token_ids, offsets = encoder.encode(batch["text"][row_slice])
        # Copy the ids, because a slice would keep the batch's texts in memory until the shard is finished.
        doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
        yield doc_ids, np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], eos_id)


def read_tokens(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all stored documents, or only for ``doc_ids``.

    ``start`` is the document's token offset in the whole store, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers. Only the frames of the requested documents are read. Corrupt data fails the task with
    a ``CorruptShardError``.
    """
    ship_package(spark)
    uri = _resolve_uri(spark, store_dir)
    requested_ids = None if doc_ids is None else np.array(list(doc_ids), np.int64)

    def may_contain_requested_ids(min_id: int | None, max_id: int | None) -> bool:
        return (
            requested_ids is None
            or min_id is not None
            and ((requested_ids >= min_id) & (requested_ids <= max_id)).any()
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        file_system, root = FileSystem.from_uri(uri)
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            if may_contain_requested_ids(shard["min_doc_id"], shard["max_doc_id"]):
                with file_system.open_input_file(f"{root}/{shard['file']}") as file:
                    yield from _read_shard_batches(
                        ShardReader(file), shard["start"], requested_ids
                    )

    manifest = spark.read.parquet(f"{store_dir}/manifest")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _read_shard_batches(
    reader: ShardReader, shard_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(reader.starts)
    indices = (
        np.arange(len(lengths))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
    )
    for batch_indices in (
        indices[batch_slice]
        for batch_slice in runs(lengths[indices], _TOKENS_PER_BATCH)
    ):
        token_ids = [reader.document(i).astype("<u4").tobytes() for i in batch_indices]
        columns = [
            reader.doc_ids.take(batch_indices),
            shard_offset + reader.starts[batch_indices],
            lengths[batch_indices],
            token_ids,
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of ``directory``, using the scheme that PyArrow expects."""
    file_system, path = resolve_hadoop_path(spark, directory)
    scheme, rest = file_system.makeQualified(path).toUri().toASCIIString().split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
