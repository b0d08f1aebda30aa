from __future__ import annotations

import math
import random
import string
from fractions import Fraction

import pytest

from flightmart.llm import decontamination, steps
from flightmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    compute_signature_params,
)
from tests.compare import assert_rows_equal
from tests.llm import samples


def reference_contamination(
    docs: list[tuple], items: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [
            token
            for word in samples.words_of(text)
            if (token := word.lower().strip(string.punctuation))
        ]

    matches = []
    tokenized_items = [(item_id, tokenize(text)) for item_id, text in items]
    shingled_items = [
        (item_id, min(len(words), 5), samples.build_shingles(words))
        for item_id, words in tokenized_items
        if words
    ]
    for doc_id, text, *_ in docs:
        doc_shingles = {
            width: samples.build_shingles(tokenize(text), width)
            for width in {item[1] for item in shingled_items}
        }
        for item_id, width, shingles in shingled_items:
            if (overlap := len(shingles & doc_shingles[width])) >= Fraction(
                str(threshold)
            ) * len(shingles):
                matches.append(
                    (doc_id, item_id, len(shingles), overlap, overlap / len(shingles))
                )
    return matches


def make_benchmark(spark, items):
    return samples.documents(spark, items).toDF("item_id", "text")


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build documents and benchmark items of varied sizes, embedding items intact, edited, truncated or split in two."""
    rng = random.Random(0)
    items = [
        samples.generate_text(rng, length)
        for length in (2, 4, 5, 6, 9, 14, 14, 21, 36, 37, 70, 300, 1500)
    ]
    docs = [samples.generate_text(rng, 300) for _ in range(20)] + [" ".join(items)]
    for item in items:
        words = item.split()
        variants = [
            item.upper(),
            " | ".join(words),
            *(
                samples.apply_random_edits(rng, item, num_edits)
                for num_edits in (1, 2, 8, 60)
            ),
        ]
        variants += [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (0.5, 0.79, 0.81, 0.86, 0.9)
        ]
        variants += [
            " ".join(
                [
                    *words[: len(words) // 2],
                    samples.generate_text(rng, 2000),
                    *words[len(words) // 2 :],
                ]
            )
        ]
        docs += [
            f'{samples.generate_text(rng, rng.choice([0, 30, 3000]))} "{variant}."'
            for variant in variants
        ]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_find_contamination_matches_brute_force(spark, threshold):
    docs, items = make_contaminated_corpus()
    matches_df = find_contamination(
        samples.documents(spark, docs), make_benchmark(spark, items), threshold
    )
    assert_rows_equal(
        matches_df.drop("estimate"), reference_contamination(docs, items, threshold)
    )
    assert all(
        abs(row.estimate - row.containment) < 0.2
        for row in matches_df.collect()
        if row.item_shingles > 200
    )


def test_results_unchanged_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, configure, monkeypatch
):
    configure({steps.BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "_MOST_CELL_BITS", 2)
    docs, items = make_contaminated_corpus()
    matches_df = find_contamination(
        samples.documents(spark, docs), make_benchmark(spark, items)
    )
    assert_rows_equal(matches_df.drop("estimate"), reference_contamination(docs, items))


def test_handles_edge_case_documents_and_items(spark):
    rows = samples.make_edge_case_rows()
    docs_df = samples.make_edge_case_documents(spark)
    items = [
        (1, rows[8][1][-90:]),
        *[(None, rows[12][1])] * 2,
        (2, "Öne!"),
        (3, None),
        (4, ""),
        (5, "?"),
    ]
    expected = reference_contamination(rows, items)
    assert {row[0] for row in expected} == {7, 8, 9, 10, 13, 14, None}
    assert_rows_equal(
        find_contamination(docs_df, make_benchmark(spark, items)).drop("estimate"),
        expected,
    )

    clean_df = drop_contaminated(docs_df, make_benchmark(spark, items))
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row[:2] for row in rows if not reference_contamination([row], items)],
    )
    samples.assert_other_columns_preserved(clean_df, docs_df)


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(
            samples.make_edge_case_documents(spark, []),
            make_benchmark(spark, [(1, "one")]),
        ).collect()
        == []
    )
    assert drop_contaminated(
        samples.make_edge_case_documents(spark), make_benchmark(spark, [])
    ).count() == len(samples.make_edge_case_rows())


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.95"])
@pytest.mark.parametrize("size", [2, 16, 256, 512, 4096])
def test_signature_false_negative_rate_is_negligible_at_threshold(size, threshold):
    length, max_missing = compute_signature_params(size, Fraction(threshold))
    length, num_absent = min(length, size), size - math.ceil(Fraction(threshold) * size)
    false_negatives = sum(
        math.comb(num_absent, k) * math.comb(size - num_absent, length - k)
        for k in range(max_missing + 1, length + 1)
    )
    assert max_missing < length <= 225
    assert Fraction(false_negatives, math.comb(size, length)) < 1e-12
