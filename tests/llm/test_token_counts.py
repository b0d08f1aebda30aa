from __future__ import annotations

import os
import random
from collections.abc import Callable

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightmart.llm import queries
from flightmart.llm.corpus import read_table
from flightmart.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal
from tests.llm import samples

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name: str) -> Callable[[str], int]:
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def reference_token_counts(rows: list[tuple], name: str) -> list[tuple]:
    token_counter = make_reference_counter(name)
    return [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text, *_ in rows
    ]


def make_split_sensitive_texts() -> list[tuple]:
    """Return synthetic (doc_id, text) rows whose tokenization is sensitive to chunk boundaries."""
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n\t",
        "it's",
        "'ll",
        "'",
        "Word",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
    ]
    fragments += [
        "12345",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "\U0001f600",
        "漢字",
    ]
    fragments += ["\u1112\u1161\u11ab", "\xa0", "\x85", "ß"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 900))) for _ in range(150)
    ]
    for pattern in ("a", "ab", " ", "7", "!", "\u0301", "'s", "<|endoftext|>"):
        texts += [
            f"{samples.generate_text(rng, 50)} {pattern * 700} {samples.generate_text(rng, 400)}",
            pattern * 1500,
        ]
    return list(
        enumerate(texts + ["a b " * 80 + "c" * extra for extra in range(-1, 3)])
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rows = make_split_sensitive_texts()
    counts = count_tokens(
        samples.documents(spark, rows),
        get_tokenizer_path(name),
        chunk_chars=224,
        overlap_chars=96,
    ).collect()
    assert_rows_equal([row[:3] for row in counts], reference_token_counts(rows, name))
    assert sum(row.n_chunks > 5 for row in counts) > 50


def test_overlaps_widen_only_where_they_fail_to_align(spark):
    text = samples.generate_text(random.Random(0), 2000)
    rows = [
        (1, text[:10_000]),
        (2, text[:5000] + "x" * 300 + text[:4700]),
        (3, "x" * 10_000),
    ]
    counts = count_tokens(
        samples.documents(spark, rows),
        get_tokenizer_path(TOKENIZERS[0]),
        chunk_chars=200,
        overlap_chars=100,
    )
    assert_rows_equal(
        counts,
        [
            (*row, n_chunks)
            for row, n_chunks in zip(
                reference_token_counts(rows, TOKENIZERS[0]), (50, 6, 1)
            )
        ],
    )


def test_reusing_word_encodings_preserves_token_counts(spark):
    rows = make_split_sensitive_texts()
    counts = count_tokens(
        samples.documents(spark, rows),
        get_tokenizer_path(queries.TOKENIZER),
        ignores_white_space=True,
    )
    assert_rows_equal(
        counts.drop("n_chunks"), reference_token_counts(rows, queries.TOKENIZER)
    )


@pytest.mark.parametrize("name", TOKENIZERS[1:])
def test_reusing_word_encodings_rejects_whitespace_sensitive_tokenizers(spark, name):
    with pytest.raises(ValueError, match="does not ignore white space"):
        count_tokens(
            samples.documents(spark, []),
            get_tokenizer_path(name),
            ignores_white_space=True,
        )


@pytest.mark.parametrize(
    "rows", [samples.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_counts_tokens_for_every_row(spark, rows):
    counts = count_tokens(
        samples.make_edge_case_documents(spark, rows * 2),
        get_tokenizer_path(queries.TOKENIZER),
    )
    assert_rows_equal(
        counts.drop("n_chunks"), reference_token_counts(rows, queries.TOKENIZER) * 2
    )


def test_sample_document_token_counts_match_reference_tokenizer(spark, medium_data):
    expected = reference_token_counts(
        read_table(spark, medium_data, "documents").collect(), queries.TOKENIZER
    )
    counts = queries.document_token_counts(spark, medium_data)
    assert_rows_equal(
        counts.drop("n_chunks"), [(*row, row[2] > 2048) for row in expected]
    )
