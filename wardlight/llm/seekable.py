"""Read and write token id files in the Zstandard seekable format.

A file consists of independent frames of little-endian token ids, a skippable frame with the document directory, and
the seek table. For each frame, the table stores its compressed size, its uncompressed size and the low 32 bits of the
XXH64 of its uncompressed bytes. ``zstd -d`` outputs the raw token ids, while :class:`ShardReader` decompresses only
the frames that a document spans.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from wardlight.llm.batches import lengths_to_offsets

# Format constants: the magic numbers of the two skippable frames and the footer, and the footer's checksum flag.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptShardError(Exception):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class ShardWriter:
    """Streams documents to ``file``, keeping only their ids and lengths in memory."""

    def __init__(self, file: BinaryIO, token_dtype: str, frame_tokens: int):
        self._file = file
        self._id_type = token_dtype
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._entries: list[bytes] = []
        self._documents: list[pa.Table] = []
        self.token_count = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their ``lengths`` and concatenated ``token_ids``."""
        for start in range(0, len(token_ids), self._frame_tokens):
            uncompressed = (
                token_ids[start : start + self._frame_tokens]
                .astype(self._id_type)
                .tobytes()
            )
            self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents.append(
            pa.table(
                {"doc_id": doc_ids, "n_tokens": lengths},
                metadata={"ids": self._id_type},
            )
        )
        self.token_count += len(token_ids)

    def finish(self) -> pa.Table:
        """Write the document directory and the seek table, and return the directory."""
        documents = pa.concat_tables(self._documents)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        directory = self._compressor.compress(sink.getvalue())
        self._add_frame(_HEADER.pack(_DIRECTORY_MAGIC, len(directory)) + directory, b"")
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._file.write(_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table)
        return documents

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._entries.append(
            _ENTRY.pack(len(frame), len(uncompressed), _checksum(uncompressed))
        )


class ShardReader:
    """Random-access reader for a token file. Document ``i`` has id ``doc_ids[i]`` and token offset ``starts[i]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = max(file.size() - _FOOTER.size, 0)
        frame_count, _, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, table_end).ljust(_FOOTER.size)
        )
        table_size = frame_count * _ENTRY.size
        if magic != _FOOTER_MAGIC or not 0 < table_size <= table_end:
            raise CorruptShardError("The file does not end in a seek table.")
        entries = np.frombuffer(
            file.read_at(table_size, table_end - table_size), "<u4"
        ).reshape(-1, 3)
        self._stored_at = lengths_to_offsets(entries[:, 0])
        self._plain_at = lengths_to_offsets(entries[:, 1])
        self._checksums = entries[:, 2]
        self._latest = (-1, b"")

        documents = pa.ipc.open_stream(
            self._inflate(frame_count - 1, _HEADER.size)
        ).read_all()
        self._id_type = np.dtype(documents.schema.metadata[b"ids"].decode())
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.starts = lengths_to_offsets(documents["n_tokens"].to_numpy())

    def document(self, doc_idx: int) -> np.ndarray:
        """Return one document's token ids, verifying the checksums of its frames."""
        start, stop = self.starts[doc_idx : doc_idx + 2] * self._id_type.itemsize
        first_frame, last_frame = (
            self._plain_at.searchsorted([start, stop - 1], "right") - 1
        )
        data = b"".join(
            [self._frame(frame_idx) for frame_idx in range(first_frame, last_frame + 1)]
        )
        return np.frombuffer(
            data[
                start - self._plain_at[first_frame] : stop - self._plain_at[first_frame]
            ],
            self._id_type,
        )

    def _frame(self, frame_idx: int) -> bytes:
        if self._latest[0] != frame_idx:
            uncompressed = self._inflate(frame_idx)
            if _checksum(uncompressed) != self._checksums[frame_idx]:
                raise CorruptShardError(f"Frame {frame_idx} differs from its checksum.")
            self._latest = (frame_idx, uncompressed)
        return self._latest[1]

    def _inflate(self, frame_idx: int, skip_bytes: int = 0) -> bytes:
        start, stop = self._stored_at[frame_idx : frame_idx + 2].tolist()
        try:
            return self._decompressor.decompress(
                self._file.read_at(stop - start - skip_bytes, start + skip_bytes)
            )
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {frame_idx} cannot be read: {error}"
            ) from error
