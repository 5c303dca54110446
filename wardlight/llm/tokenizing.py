"""Batch tokenization inside Spark tasks, using the ``tokenizers`` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlight.llm.batches import Words, lengths_to_offsets
from wardlight.llm.worker_memory import get_or_create_cached

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 36 << 20
_WORDS_PER_CALL = 500
# Latin letters with an optional trailing full stop or comma: one pre-token for the letters, one for the punctuation.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_WHITESPACE_PROBE_TEXT = (
    " To get her\tto gether,\n\nit 's 1 2  of the e \u0301 ΟΔΟΣ \r\x0b\x0c. . "
)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    A tokenizer that discards whitespace encodes words independently. In that case, each distinct word is encoded
    only once, and a size-bounded cache keeps the results for later batches. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        per_word_ids = (
            self._encode_words(pa.array(_WHITESPACE_PROBE_TEXT.split()))
            .flatten()
            .to_pylist()
        )
        self._drops_spaces = (
            per_word_ids
            == self._tokenizer.encode(
                _WHITESPACE_PROBE_TEXT, add_special_tokens=False
            ).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset. The last offset is the total token count."""
        if self._drops_spaces:
            words = Words(texts)
            dict_encoded = words.strings().dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            text_bounds = words.offsets
        else:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            ids = pa.array(
                [np.array(encoding.ids, np.uint32) for encoding in encodings],
                _TOKEN_IDS_TYPE,
            )
            text_bounds = slice(None)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_bounds].astype(
            np.int64
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct ``words`` in the cache, encoding any misses.

        The hash table is built on the batch rather than on the cache, which is many times larger.
        """
        batch_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        hits = np.flatnonzero(cache_indices[:-1] >= 0)
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        new_words = words.take(misses)
        ids = [self._word_ids.take(cache_indices[hits]), self._encode_words(new_words)]
        if self._words.nbytes + self._word_ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, ids[1]])
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._ends_piece.any()
        )
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for subset, encode in (
            (words.filter(~is_plain), self._encode_apart),
            (words.filter(is_plain), self._encode_together),
        ):
            chunks += [
                encode(subset[start : start + _WORDS_PER_CALL])
                for start in range(0, len(subset), _WORDS_PER_CALL)
            ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        )

    def _encode_apart(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = lengths_to_offsets(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.array(encoding.ids, np.uint32)
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as a single text, which is twice as fast, then split the ids at end-of-word suffixes."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        pretoken_offsets = np.concatenate(
            [[0], np.flatnonzero(self._ends_piece[ids]) + 1]
        )
        word_offsets = lengths_to_offsets(
            2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        if word_offsets[-1] != len(pretoken_offsets) - 1:
            return self._encode_apart(words)
        return pa.ListArray.from_arrays(
            pretoken_offsets[word_offsets].astype(np.int32), ids
        )


def get_shared_encoder(job: str, tokenizer_json: str) -> Encoder:
    """Return the encoder that this Python worker reuses across all its tasks in ``job``.

    Tokenizer parallelism is disabled by default because Spark allocates one core per task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_create_cached(job, lambda: Encoder(tokenizer_json))
