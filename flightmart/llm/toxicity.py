"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

The features are the density of abusive words, their proximity to second-person pronouns, and the
rates of uppercase, punctuation and obfuscated spelling. Abusive words come from short English lists
and from a lexicon learned from the labels, which extends the model to any language the labels cover.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    lit,
    nullifzero,
    pmod,
    tanh,
)

from flightmart.llm.steps import unique_column_name, temporary_store
from flightmart.llm.training import labelled_sample
from flightmart.llm.words import (
    to_list_array,
    normalize_words,
    map_texts,
    batch_slices,
    sanitized_text,
    split_words,
)

THRESHOLD = 0.3

# Common abusive English words, by category.
WORD_LISTS = {
    "insult": (
        "clown coward creep cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk liar loser "
        "losers moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless"
    ).split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucker fucking piss prick shit".split(),
    "threat": "choke destroy hang hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein tu toi vous votre tú usted ustedes".split()
# Digits and symbols substituted for letters (leetspeak).
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A learned term's strength ranges from 0 (equally common in toxic and clean texts) to 1 (exclusive to toxic texts).
_TIERS = {"weak": 0.2, "medium": 0.4, "strong": 0.65}
_STEM_LENGTHS = range(4, 9)
_UNCALIBRATED_SHARE = 0.001
_NEARBY_WORDS, _PASSAGE_WORDS = 3, 100
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#%]+\pL|" + "|".join(
    letter * 3 for letter in string.ascii_lowercase
)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, with their document frequency in ``toxic`` and in all training ``documents``."""

    terms: pa.Array
    toxic: np.ndarray
    documents: np.ndarray
    base_rate: float

    def strengths(self, words: pa.Array) -> np.ndarray:
        """Return, for each of the deobfuscated ``words``, the maximum strength of the word and its stems."""
        term_strengths = np.append(
            _term_strength(self.toxic, self.documents, self.base_rate), 0
        )
        term_indices = (
            pc.index_in(_extract_terms(words), self.terms).fill_null(-1).to_numpy()
        )
        return (
            term_strengths[term_indices].reshape(len(_STEM_LENGTHS) + 1, -1).max(axis=0)
        )

    def without_one(self, label: int) -> Lexicon:
        """Return a leave-one-out lexicon, so a training document's ``label`` does not leak into its term counts."""
        other_docs = self.documents - 1
        return Lexicon(
            self.terms,
            np.minimum(self.toxic - label, other_docs),
            other_docs,
            self.base_rate,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. If ``trees`` is None, it predicts the lexicon's base rate for every text."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that ``text`` is toxic. Null and empty texts are scored as having no words."""
        if self.trees is None:
            return docs.withColumn(output_col, lit(self.lexicon.base_rate))
        vector, margin, score = (
            unique_column_name(docs, name)
            for name in ("vector", "margin", "calibrated")
        )
        scored = _with_margin(
            docs.withColumn(vector, _feature_vector(self.lexicon)),
            self.trees,
            vector,
            margin,
        )
        params = {
            self.calibration.featuresCol: margin,
            self.calibration.predictionCol: score,
        }
        # Isotonic calibration has flat regions. Blend in a little of the uncalibrated probability to break ties.
        blended = col(score) + _UNCALIBRATED_SHARE * (
            (1 + tanh(margin)) / 2 - col(score)
        )
        return (
            self.calibration.transform(scored, params)
            .withColumn(output_col, blended)
            .drop(vector, margin, score)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all input columns."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_terms: int = 50_000,
    trees: int = 20,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` as 0 or 1), using a ``labelled_sample`` of at most ``max_rows``.

    The lexicon keeps the ``max_terms`` strongest terms. The trees are fitted on 80% of the sample
    and calibrated on the rest; if either split is missing a class, both steps use the full sample.
    If the sample itself is missing a class, the model predicts its toxic rate, or 0 if it is empty.
    """
    with temporary_store(docs.sparkSession) as store_temp:
        sample = store_temp(
            labelled_sample(
                docs, labels, (col("toxic").cast("int") > 0).cast("int"), max_rows
            )
        )
        is_holdout = pmod(F.hash("doc_id"), lit(5)) == 0
        base_rate, n_split_label_pairs = sample.agg(
            avg("label"), count_distinct(is_holdout, "label")
        ).first()
        if base_rate in (None, 0, 1):
            return ToxicityModel(
                Lexicon(
                    pa.array([], pa.string()),
                    np.zeros(0),
                    np.zeros(0),
                    base_rate or 0.0,
                )
            )

        lexicon = _learn_lexicon(sample, base_rate, max_terms)
        clean, toxic = (
            sample.filter(col("label") == label).withColumn(
                "features", _feature_vector(lexicon.without_one(label))
            )
            for label in (0, 1)
        )
        # One sorted partition makes training reproducible on any cluster; it has at most ``max_rows`` short vectors.
        dataset = store_temp(
            clean.union(toxic)
            .drop("text")
            .repartition(1)
            .sortWithinPartitions("doc_id")
        ).coalesce(1)
        train_set, calibration_set = dataset.filter(~is_holdout), dataset.filter(
            is_holdout
        )
        if n_split_label_pairs < 4:
            train_set = calibration_set = dataset
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            minInstancesPerNode=5,
            stepSize=0.2,
            maxBins=256,
            seed=0,
        )
        gbt_model = gbt.fit(train_set)
        margins = _with_margin(calibration_set, gbt_model, "features", "margin")
        return ToxicityModel(
            lexicon, gbt_model, IsotonicRegression(featuresCol="margin").fit(margins)
        )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, with one value per text. Rates and densities are per word."""
    words = split_words(texts)
    row_ids = words.rows
    lengths = np.maximum(words.lengths, 1)
    normalized = normalize_words(words.vocabulary)
    deobfuscated = _deobfuscate(normalized)

    def find_positions(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[words.codes])

    def count(positions: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[positions], minlength=len(texts))

    def count_nearby(
        positions: np.ndarray, targets: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        start = np.maximum(positions - before, words.offsets[row_ids[positions]])
        end = np.minimum(positions + after + 1, words.offsets[row_ids[positions] + 1])
        return np.searchsorted(targets, end) - np.searchsorted(targets, start)

    strengths = lexicon.strengths(deobfuscated)
    list_masks = {
        name: np.asarray(pc.is_in(deobfuscated, pa.array(terms)))
        for name, terms in WORD_LISTS.items()
    }
    tier_masks = {
        tier: strengths >= min_strength for tier, min_strength in _TIERS.items()
    }
    is_abusive = np.logical_or.reduce([*list_masks.values(), tier_masks["medium"]])
    is_obfuscated = np.asarray(
        pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    )
    abusive = find_positions(is_abusive)
    second_person = find_positions(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    max_passage_abuse = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_passage_abuse,
        row_ids[abusive],
        count_nearby(abusive, abusive, 0, _PASSAGE_WORDS),
    )

    counts = {
        name: count(find_positions(mask))
        for name, mask in (list_masks | tier_masks).items()
    } | {
        "abuse": count(abusive),
        "second_person": count(second_person),
        "directed_abuse": count(
            abusive[
                count_nearby(abusive, second_person, _NEARBY_WORDS, _NEARBY_WORDS) > 0
            ]
        ),
        "capitals": count(
            find_positions(
                pc.and_(
                    pc.utf8_is_upper(words.vocabulary),
                    pc.greater(pc.utf8_length(normalized), 1),
                )
            )
        ),
        "exclamation": count(find_positions(pc.match_substring(words.vocabulary, "!"))),
        "punctuation": count(
            find_positions(pc.invert(pc.utf8_is_alnum(words.vocabulary)))
        ),
        "disguise": count(find_positions(is_obfuscated)),
        "disguised_abuse": count(find_positions(is_obfuscated & is_abusive)),
    }
    return {
        f"{name}_rate": n_matches / lengths for name, n_matches in counts.items()
    } | {
        "abusive_words": counts["abuse"],
        "strong_words": counts["strong"],
        "worst_passage": max_passage_abuse,
        "words": words.lengths,
    }


def _feature_vector(lexicon: Lexicon) -> Column:
    def toxicity_features(texts: pa.Array) -> pa.Array:
        matrix = np.column_stack(list(extract_text_features(texts, lexicon).values()))
        return to_list_array(
            np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
        )

    return array_to_vector(map_texts(toxicity_features, "array<double>"))


def _with_margin(
    df: DataFrame, trees: GBTClassificationModel, vector_col: str, margin_col: str
) -> DataFrame:
    disabled_cols = {trees.probabilityCol: "", trees.predictionCol: ""}
    scored = trees.transform(
        df,
        {
            trees.featuresCol: vector_col,
            trees.rawPredictionCol: margin_col,
            **disabled_cols,
        },
    )
    return scored.withColumn(margin_col, vector_to_array(col(margin_col))[1])


def _deobfuscate(words: pa.Array) -> pa.Array:
    for symbol, letter in LOOKALIKES.items():
        words = pc.replace_substring(words, symbol, letter)
    return words


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return ``words`` followed by their stems of each length. Words no longer than the stem length are unchanged."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater(lengths, stem_len),
            pc.utf8_replace_slice(words, stem_len, 2**31 - 1, "…"),
            words,
        )
        for stem_len in _STEM_LENGTHS
    )
    return pa.concat_arrays([words, *stems])


def _term_strength(n_toxic, n_docs, base_rate: float):
    """Return how far the Wilson lower bound of a term's toxic rate exceeds the base rate. Accepts arrays or Columns."""
    spread = (n_toxic * (n_docs - n_toxic) / n_docs + 1) ** 0.5
    return ((n_toxic + 2 - 2 * spread) / (n_docs + 4) - base_rate) / (1 - base_rate)


def _learn_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in batch_slices(batch["text"])
        ):
            words = split_words(sub_batch["text"])
            words = words.respelled(_deobfuscate(normalize_words(words.vocabulary)))
            terms = _extract_terms(words.vocabulary).dictionary_encode()
            codes = terms.indices.to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)[
                :, words.codes
            ]
            row_ids, term_ids = divmod(
                np.unique(words.rows << 32 | codes, return_counts=True)[0], 1 << 32
            )
            n_toxic = np.bincount(
                term_ids[sub_batch["label"].to_numpy()[row_ids] == 1],
                minlength=len(terms.dictionary),
            )
            n_docs = np.bincount(term_ids, minlength=len(terms.dictionary))
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": n_toxic, "documents": n_docs}
            )
        pa.default_memory_pool().release_unused()

    top_terms = (
        sample.select("label", sanitized_text())
        .mapInArrow(count_terms, "term string, toxic bigint, documents bigint")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            nullifzero(F.sum("documents")).alias("documents"),
        )
        .withColumn(
            "strength", _term_strength(col("toxic"), col("documents"), base_rate)
        )
        .filter((col("toxic") > 1) & (col("strength") > 0))
        .orderBy(desc("strength"), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts = (top_terms[name].to_numpy() for name in ("toxic", "documents"))
    return Lexicon(top_terms["term"].combine_chunks(), *counts, base_rate)
