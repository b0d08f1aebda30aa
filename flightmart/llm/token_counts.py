"""Exact token counts, including for documents too long to encode in one call.

Splitting a text changes the tokens near the boundary. Long texts are therefore split into
overlapping chunks that can be encoded in parallel. Adjacent chunks are *spliced* where their
tokenizations realign: at a word with the same start offset, end offset and token IDs in both
chunks, away from either boundary. Tokenizers find words from left to right and never merge across
them, so the left chunk is correct up to that word and the right chunk from that word on.

If an overlap has no such word, for example because it lies inside one very long word, the document
is retried with wider overlaps, in the worst case as a single chunk.
"""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightmart.llm.steps import store, temporary_store
from flightmart.llm.words import map_texts, batch_slices, split_words
from flightmart.operators.joins import union_all
from flightmart.session import get_shuffle_partitions

_WIDENING_FACTOR = 8
_ENCODE_BATCH_BYTES = 2**17
# Tokens within this many characters of a chunk boundary are treated as unreliable.
_MIN_MARGIN = 16


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    ignores_white_space: bool = False,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks``.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``; it only
    needs to be readable from the driver. Counts match encoding each text in full, without special
    tokens, truncation or padding. Null and empty texts have zero bytes and zero tokens.

    Set ``ignores_white_space`` if the tokenizer treats whitespace only as a separator and drops it.
    Single-chunk texts then reuse the token count of each distinct word, which is several times faster.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    encoder_cls = (
        _SentencePieceEncoder
        if tokenizer_file.endswith(".model")
        else _HuggingFaceEncoder
    )
    encoder = encoder_cls(docs.sparkSession.sparkContext, tokenizer_file)
    if ignores_white_space and not _ignores_white_space(encoder):
        raise ValueError(f"{tokenizer_file} does not ignore white space")

    def count_unchunked(texts: pa.Array) -> pa.Array:
        if not ignores_white_space:
            return pa.array(_count_tokens_per_text(encoder, texts))
        words = split_words(texts)
        cumulative = np.concatenate(
            [
                [0],
                np.cumsum(
                    _count_tokens_per_text(encoder, words.vocabulary)[words.codes]
                ),
            ]
        )
        return pa.array(np.diff(cumulative[words.offsets]))

    texts = docs.select(
        "doc_id",
        "text",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )
    is_long = col("n_bytes") > chunk_chars
    n_tokens = map_texts(count_unchunked, "bigint", piece_bytes=32 * 1024**2).alias(
        "n_tokens"
    )
    results = [
        texts.filter(~is_long).select(
            "doc_id", "n_bytes", n_tokens, lit(1).cast("bigint").alias("n_chunks")
        )
    ]
    with temporary_store(docs.sparkSession) as store_temp:
        pending = store_temp(
            texts.filter(is_long).withColumn("row", monotonically_increasing_id())
        )
        while not pending.isEmpty():
            merged = store(
                _merge_chunk_counts(
                    _encode_chunks(pending, encoder, chunk_chars, overlap_chars)
                )
            )
            results.append(merged.filter("aligned").drop("row", "aligned"))
            pending = store_temp(
                pending.join(merged.filter("NOT aligned"), "row", "left_semi")
            )
            overlap_chars *= _WIDENING_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)
    return union_all(results)


class _HuggingFaceEncoder:
    def __init__(self, sc: SparkContext, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._shared = sc.broadcast(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.margin = max(
            [_MIN_MARGIN, *(len(token.content) for token in added_tokens)]
        )

    def count(self, texts: list[str]) -> list[int]:
        # Spark allocates one core per task, but the library uses all cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(
                len,
                self._shared.value.encode_batch_fast(texts, add_special_tokens=False),
            )
        )

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        """Return token IDs, their character offsets, and the indices of tokens that start a word (excluding 0)."""
        encoding = self._shared.value.encode(text, add_special_tokens=False)
        return (
            encoding.ids,
            encoding.offsets,
            np.flatnonzero(np.diff(encoding.word_ids)) + 1,
        )


class _SentencePieceEncoder:
    """SentencePiece encoder that infers word boundaries from the vocabulary.

    Two characters that are never adjacent in any piece form a boundary, as no token can span them.
    """

    def __init__(self, sc: SparkContext, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        self._shared = sc.broadcast(processor)
        pieces = processor.id_to_piece(list(range(len(processor))))
        self._neighbours = {pair for piece in pieces for pair in pairwise(piece)}
        self.margin = max(_MIN_MARGIN, *map(len, pieces))

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._shared.value.encode(texts, num_threads=1)))

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        encoding = self._shared.value.encode(text, out_type="offset_mapping")
        starts_word = [
            (left[-1], right[0]) not in self._neighbours
            for left, right in pairwise(encoding["pieces"])
        ]
        return encoding["ids"], encoding["offsets"], np.flatnonzero(starts_word) + 1


_Encoder = _HuggingFaceEncoder | _SentencePieceEncoder


def _ignores_white_space(encoder: _Encoder) -> bool:
    probe = " A\tword,  it's\r\n\n12 \v\f. "
    return encoder.count([probe]) == [sum(encoder.count(probe.split()))]


def _count_tokens_per_text(encoder: _Encoder, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for batch_slice in batch_slices(texts, _ENCODE_BATCH_BYTES):
        counts[batch_slice] = encoder.count(np.asarray(texts[batch_slice]).tolist())
    return counts


def _encode_chunks(
    texts: DataFrame, encoder: _Encoder, stride: int, overlap: int
) -> DataFrame:
    """Split texts into overlapping chunks and encode each one.

    Each row has the chunk's token count (``tokens``) and the words in its ``head`` and ``tail``
    overlaps, along with the number of tokens preceding each word.
    """

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + stride + overlap]
                for start in range(0, max(len(text) - overlap, 1), stride)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def encode_chunk(chunk: str) -> tuple:
        ids, offsets, word_starts = encoder.encode(chunk)
        margin = encoder.margin
        char_starts = np.array(
            [offsets[token_idx][0] for token_idx in word_starts], np.int64
        )

        def get_overlap_words(origin: int) -> list[tuple[str, int]]:
            bounds = word_starts[
                (char_starts >= origin + margin)
                & (char_starts <= origin + overlap - margin)
            ].tolist()
            return [
                (
                    f"{offsets[start][0] - origin} {offsets[end][0] - origin} {ids[start:end]}",
                    start,
                )
                for start, end in pairwise(bounds)
            ]

        return len(ids), get_overlap_words(0), get_overlap_words(stride)

    def encode(chunks: pa.Array) -> pa.Array:
        words_type = pa.list_(pa.struct({"word": pa.string(), "before": pa.int64()}))
        result_type = pa.struct(
            {"tokens": pa.int64(), "head": words_type, "tail": words_type}
        )
        return pa.array(map(encode_chunk, chunks.to_pylist()), result_type)

    words_ddl = "array<struct<word: string, before: bigint>>"
    doc_cols = ("row", "doc_id", "n_bytes")
    return (
        texts.select(
            *doc_cols, map_texts(split_into_chunks, "array<string>").alias("chunks")
        )
        .select(*doc_cols, posexplode("chunks").alias("chunk", "text"))
        # Encoding is CPU-heavy relative to its input size, so AQE must not coalesce these partitions.
        .repartition(get_shuffle_partitions(texts.sparkSession), "row", "chunk")
        .select(
            *doc_cols,
            "chunk",
            map_texts(
                encode, f"tokens bigint, head {words_ddl}, tail {words_ddl}"
            ).alias("encoded"),
        )
        .select(*doc_cols, "chunk", "encoded.*")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, subtracting the overlapping tokens at each splice point.

    ``aligned`` is true if every pair of adjacent chunks has a splice point.
    """

    def tokens_before_splice(words_col: str) -> Column:
        return get(
            f"{words_col}.before",
            expr(f"int(array_position({words_col}.word, splice)) - 1"),
        )

    window = Window.partitionBy("row").orderBy("chunk")
    overlap_tokens = (
        col("left_tokens")
        - tokens_before_splice("left_tail")
        + tokens_before_splice("head")
    )
    return (
        chunks.withColumns(
            {
                "left_tokens": lag("tokens").over(window),
                "left_tail": lag("tail").over(window),
            }
        )
        .withColumn("splice", get(array_intersect("left_tail.word", "head.word"), 0))
        .groupBy("row", "doc_id", "n_bytes")
        .agg(
            F.sum(col("tokens") - coalesce(overlap_tokens, lit(0))).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            (F.count("splice") == F.count("*") - 1).alias("aligned"),
        )
    )
