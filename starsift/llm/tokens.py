"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library."""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from starsift.llm.tasks import make_arrow_udf, slice_by_size

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Batch size limits. The tokenizers library needs about 100x its input size in memory.
BYTES_PER_RUN = 8 << 20
BYTES_PER_TOKENIZER_CALL = 32 << 10
MAX_CACHE_BYTES = 64 << 20
# Uncached words are joined and encoded together, each followed by this single-token separator.
SEPARATOR = "~"
BYTES_PER_JOINED_TEXT = 4 << 10
# Sample texts used to detect tokenizers that use context across whitespace.
PROBE_TEXTS = ("the cat sat", " Of  THE\tsea,\r\nit's 12 34 ", "a ́b\x0b\x0cΣ Σ. \n\n")


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings: a tokenizer file readable by every executor and an end-of-text id.

    Set ``by_word`` only if the tokenizer drops whitespace and never uses context across it. Each
    Python worker then caches token ids per word, which produces the same output much faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the input slice, flat token ids and per-text offsets of each size-limited batch.

        A null text is treated as empty, so it encodes to just the end-of-text id.
        """
        texts = texts.cast(pa.string()).fill_null("")
        encoder = _get_encoder(self.tokenizer_file, self.by_word)
        for batch in slice_by_size(pc.binary_length(texts).to_numpy(), BYTES_PER_RUN):
            ids, offsets = encoder.encode(texts[batch])
            ids = np.insert(ids, offsets[1:], self.end_id)
            yield batch, ids, offsets + np.arange(len(offsets))

    def count(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the token count of each text in a column, including the end-of-text token."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            lengths = [np.diff(offsets) for _, _, offsets in self.encode(texts)]
            return pa.chunked_array(lengths, pa.int64()).combine_chunks()

        return make_arrow_udf(spark, count_tokens, "long")(text)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return the CRC-32 of the ids between consecutive offsets, encoded as little-endian uint32."""
    little_endian_ids = ids.astype("<i4", copy=False)
    return [
        zlib.crc32(little_endian_ids[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


class _TextEncoder:
    def __init__(self, tokenizer_file: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self.lists(texts)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def lists(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for batch in slice_by_size(
            pc.binary_length(texts).to_numpy(), BYTES_PER_TOKENIZER_CALL
        ):
            strings = texts[batch].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


class _WordEncoder:
    """Caches token ids per word. When the cache is full, only the latest batch's words are kept."""

    def __init__(self, text_encoder: _TextEncoder):
        self._plain = text_encoder
        self._divider = text_encoder.ids(SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        id_lists = self._ids_of(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.take(word_lists.offsets).to_numpy(),
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *self._encode_new(new_words)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._words, self._ids = unique_words, ids
        return ids

    def _encode_new(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode uncached words, joining them where possible to amortize per-text overhead."""
        for batch in slice_by_size(
            pc.binary_length(words).to_numpy(), BYTES_PER_JOINED_TEXT
        ):
            strings = words[batch].to_numpy(zero_copy_only=False).tolist()
            ids = self._plain.ids(f" {SEPARATOR} ".join([*strings, ""]))
            is_separator = ids == self._divider[0]
            ends = np.flatnonzero(is_separator)
            if len(self._divider) == 1 and len(ends) == len(strings):
                yield to_id_lists(
                    ids[~is_separator], np.append(0, ends - np.arange(len(ends)))
                )
            else:
                yield self._plain.lists(words[batch])


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str, by_word: bool) -> _TextEncoder | _WordEncoder:
    text_encoder = _TextEncoder(tokenizer_file)
    if not by_word:
        return text_encoder
    word_encoder = _WordEncoder(text_encoder)
    probes = pa.array(PROBE_TEXTS)
    if not np.array_equal(
        word_encoder.encode(probes)[0], text_encoder.encode(probes)[0]
    ):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot go word by word"
        )
    return word_encoder
