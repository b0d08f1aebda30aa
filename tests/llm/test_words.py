from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, lit, unhex

from flightmart.llm.words import map_texts, slice_by_size, shingle_sets, split_words
from tests.llm.samples import build_shingles, words_of

TEXTS = st.lists(st.text("ab \t\n\v\u00a0\x1cé", max_size=30), max_size=8)
DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(0, 3))
def test_split_words_matches_reference_regex(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    decoded_words = np.split(
        np.array(words.vocabulary.to_pylist(), object)[words.codes], words.offsets[1:]
    )[:-1]
    assert [list(text_words) for text_words in decoded_words] == [
        words_of(text) for text in texts[offset:]
    ]


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.sets(st.integers(1, 5), min_size=1))
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, widths):
    hashed = shingle_sets(split_words(pa.array(texts, pa.string())), widths).to_pylist()
    unhashed = [
        set().union(*(build_shingles(words_of(text), width) for width in widths))
        for text in texts
    ]
    assert [len(hashes) for hashes in hashed] == [
        len(shingles) for shingles in unhashed
    ]
    assert all(hashes == sorted(hashes) for hashes in hashed)
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(hashed[a]) & set(hashed[b])) == len(unhashed[a] & unhashed[b])


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 30), max_size=20))
def test_slices_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in slice_by_size(np.array(sizes, np.int64), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) <= 10 for batch in batches)


def test_map_texts_evaluates_udf_once_and_replaces_nulls_and_invalid_utf8(spark):
    # The first text is deliberately invalid UTF-8.
    texts_df = spark.range(1).select(
        explode(array(unhex(lit("61FF")).cast("string"), lit(None))).alias("text")
    )
    result_df = texts_df.select(
        map_texts(lambda batch: batch, "string", piece_bytes=1).alias("seen")
    ).filter("seen != 'x'")
    assert [row.seen for row in result_df.collect()] == ["a\ufffd", ""]
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
