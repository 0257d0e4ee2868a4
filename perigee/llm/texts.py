"""Executor-side text processing: size-bounded chunking, word tokenization and winnowing."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from perigee.llm.documents import normalized_text
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES = 1 << 20

# Lookup tables for `bytes.translate` that map word bytes to 1 and all other bytes to 0.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def map_text_batches(
    func: Callable[..., Sequence], result_type: str, *extra_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF to lists of UTF-8 texts and the matching `extra_columns` values.

    Each call receives about `CHUNK_BYTES` of whole texts, so its memory use scales with the longest
    text rather than the batch size.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(*[column[chunk].to_pylist() for column in columns]), arrow_type
            )
            for chunk in chunk_slices(
                pc.binary_length(columns[0]).to_numpy(), CHUNK_BYTES
            )
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Marked nondeterministic only so that the optimizer does not duplicate the UDF into filters.
    udf = arrow_udf(compute_batch, spark_type).asNondeterministic()
    return udf(normalized_text().cast("binary"), *extra_columns)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that each total under `limit`, excluding the last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `starts` and `ends` are byte offsets into `data`, where each text is surrounded by newlines.
    Text `i` begins at `text_starts[i]` and covers the word indices `first[i]:first[i + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes):
        self.data = b"\n".join([b"", *texts, b""])
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """The list of distinct words, and each word's index into that list."""
        words_and_gaps = split_buffer(self.data, np.append(self._edges, len(self.data)))
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return self.mapped(xxhash.xxh3_64_intdigest, np.uint64)

    def mapped(self, func: Callable[[bytes], object], dtype: type) -> np.ndarray:
        """Map `func` over all words, evaluating it once per distinct word."""
        vocab, indices = self.vocabulary
        return np.fromiter(map(func, vocab), dtype, len(vocab))[indices]

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index `start` to `stop` (exclusive)."""
        vocab, indices = self.vocabulary
        return [vocab[idx] for idx in indices[start:stop].tolist()]

    def winnow(
        self, window_size: int, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the minimum-hash n-gram in each sliding window of `window_size` words in a text.

        Returns each window's start index, the selected n-gram's start index, and its hash. Identical
        windows select the same n-gram regardless of position (Schleimer, Wilkerson and Aiken, 2003).
        """
        n_ngrams = max(len(self.starts) - ngram_size + 1, 0)
        n_windows = max(len(self.starts) - window_size + 1, 0)
        ngram_hashes = np.full(n_ngrams, window_size, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes += self.hashes[offset : offset + n_ngrams]
            ngram_hashes *= _GOLDEN_RATIO

        min_hashes = ngram_hashes[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.int32)
        for offset in range(1, window_size - ngram_size + 1):
            candidates = ngram_hashes[offset : offset + n_windows]
            np.putmask(min_offsets, candidates <= min_hashes, offset)
            np.minimum(min_hashes, candidates, out=min_hashes)
        starts = np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[window_size - 1 :]
        )
        return starts, starts + min_offsets[starts], min_hashes[starts].view(np.int64)


def split_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
