"""Test documents and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmart.llm.corpus import SCHEMAS
from flightmart.sources.table import create_local_df

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMN_NAMES = (
    "row size count digest score margin features label prediction rawPrediction probability shingle shingles prefix "
    "bucket copies identity weight target key load host rule verdict shard_id at_least pii_spans n_bytes text_hash "
    "_doc_id0 _digest0 _HASH0 _salt0 _hot0 _score0 _vector0 _changed0 _copies0 _shard0 _tails0 a.b a-b"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random alphabetic words."""
    digits_to_letters = str.maketrans(string.digits, "bacedifogu")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with words substituted, inserted or deleted at random positions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build document rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    duplicate_text = generate_text(rng, 60)
    texts = [
        *[
            (1, None),
            (2, ""),
            (3, " \t\r\n\v\f"),
            (4, "One"),
            (5, "one"),
            (6, "one "),
            (7, "ÖNE"),
            (8, "öne"),
        ],
        *[
            (9, long_text),
            (10, apply_random_edits(rng, long_text, 20)),
            (-11, "x" * 70_000),
            (2**62, "a\u00a0b \U0001f600 \0"),
        ],
        *[(13, duplicate_text)] * 3,
        *[
            (13, generate_text(rng, 40)),
            (14, duplicate_text + " more"),
            (None, duplicate_text),
            (None, generate_text(rng, 30)),
            (None, None),
        ],
    ]
    sources = {1: None, 9: None, 4: "", 13: "b", None: "b"}
    return [
        (
            doc_id,
            text,
            doc_id and "en",
            sources.get(doc_id, "a"),
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]


def make_edge_case_documents(
    spark: SparkSession, rows: list[tuple] | None = None
) -> DataFrame:
    """Build a documents DataFrame from ``rows``, which defaults to ``make_edge_case_rows()``.

    Each of the ``COLLIDING_COLUMN_NAMES`` is added as a column whose value is its own name.
    """
    docs_df = create_local_df(
        spark, make_edge_case_rows() if rows is None else rows, SCHEMAS["documents"]
    )
    return docs_df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def assert_other_columns_preserved(
    result_df: DataFrame, docs_df: DataFrame, added_cols: Iterable[str] = ()
) -> None:
    """Assert that the result has the input columns plus ``added_cols``, and other colliding columns are unchanged."""
    assert sorted(result_df.columns) == sorted({*docs_df.columns, *added_cols})
    preserved_cols = [name for name in COLLIDING_COLUMN_NAMES if name not in added_cols]
    assert {
        tuple(row)
        for row in result_df.select(*(f"`{name}`" for name in preserved_cols)).collect()
    } <= {tuple(preserved_cols)}
