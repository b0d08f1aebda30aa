"""Vectorized tokenization and word shingling of text batches, using Arrow and NumPy within a task."""

from __future__ import annotations

import string
from collections.abc import Callable, Collection
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = 1024**2
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded texts, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    The encoding lets per-word operations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Return the texts with each word replaced by its ``vocabulary`` entry, dropping empty words."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary,
            self.codes[is_nonempty],
            _filtered_offsets(is_nonempty, self.offsets),
        )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def batch_slices(texts: pa.Array, piece_bytes: int = _BATCH_BYTES) -> list[slice]:
    """Return slices that group whole texts into batches of about ``piece_bytes``, to bound task memory."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), piece_bytes)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    piece_bytes: int = _BATCH_BYTES,
) -> Column:
    """Apply ``function`` to ``sanitized_text`` in an Arrow UDF, batched by ``batch_slices``."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(texts[batch]) for batch in batch_slices(texts, piece_bytes)]
        )
        # Python workers are reused across tasks, so Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    apply.__name__ = function.__name__
    # Marking the UDF nondeterministic stops the optimizer from inlining it into later filters and running it twice.
    text_udf = arrow_udf(apply, result_type).asNondeterministic()
    return text_udf(sanitized_text())


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices, each totaling at most ``target_size`` plus the size of its last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
        )
    ]


def split_words(texts: pa.Array) -> Words:
    """Tokenize each text on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.respelled(words.vocabulary)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def shingle_sets(words: Words, widths: Collection[int]) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, for every n in ``widths``.

    A text shorter than n words yields a single shingle of all its words. A text with no words yields none.
    """
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    words_left = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(word_hashes)
    )
    is_first_word = words_left == np.repeat(words.lengths, words.lengths)

    ngram_hashes = word_hashes
    hashes_by_width = []
    masks_by_width = []
    for width in range(1, max(widths) + 1):
        if width > 1:
            ngram_hashes = np.where(
                words_left >= width,
                ngram_hashes * _ODD_MULTIPLIER + np.roll(word_hashes, 1 - width),
                ngram_hashes,
            )
        if width in widths:
            hashes_by_width.append(ngram_hashes)
            masks_by_width.append((words_left >= width) | is_first_word)
    is_shingle = np.column_stack(masks_by_width).ravel()
    hashes = np.column_stack(hashes_by_width).ravel()[is_shingle].view(np.int64)
    offsets = _filtered_offsets(is_shingle, words.offsets * len(hashes_by_width))

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return filter_lists(to_list_array(offsets, hashes), is_first_occurrence[:-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter list elements by a boolean ``mask`` aligned with ``lists.values``."""
    return to_list_array(
        _filtered_offsets(mask, lists.offsets.to_numpy()), lists.values.filter(mask)
    )


def _filtered_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.flatnonzero(mask), offsets)
