"""Logistic regression document classifiers using text shape features and predictive word stems.

Shape features are language-independent: character class ratios, word and line lengths, and
repetition rates. Stems are selected per criterion as those most typical of failing documents.
A stem shared by several distinct words in a text yields an extra feature: a benign text may
contain one word from a family, and a small labelled set cannot cover every word form.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bool_and,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    xxhash64,
)

from riskloom.functions.draws import DEFAULT_SEED, uniform
from riskloom.llm.arrays import SpanHasher, TokenizedTexts, change_mask, pack_texts
from riskloom.llm.corpus import text_or_empty
from riskloom.llm.workers import Columns, map_text_to_columns, to_list_array
from riskloom.scratch import materialize

# Maximum number of labelled training documents, sampled by a hash of the document ID.
MAX_EXAMPLES = 20_000
MAX_STEMS = 128

# Each word yields three stems: two short prefixes and one that usually covers the whole word.
_STEM_BYTES = (4, 6, 32)
_STEM_COUNT_THRESHOLDS = (2, 3, 4)
_MAX_CANDIDATE_STEMS = 1024
_MIN_STEM_DOCUMENTS = 3
_STEMS_PER_EXAMPLE = 12
_RATIO_THRESHOLDS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_RIDGE, _MAX_NEWTON_STEPS = 0.1, 50

_BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b" \t\r",
    b"\n",
)
# All remaining bytes map to one additional group.
_BYTE_TO_GROUP = np.array(
    [
        [*(byte in group for group in _BYTE_GROUPS), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
_REPEAT_LENGTHS = (1, 2, 5)
_NUM_SHAPE_FEATURES = len(_BYTE_GROUPS) + 1 + len(_REPEAT_LENGTHS) + 2


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model that scores texts against one pass/fail criterion."""

    stems: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    def evidence(self, shape_features: np.ndarray, stems: pa.ListArray) -> np.ndarray:
        """Return the log-likelihood ratio: the log odds of passing minus the prior log odds."""
        return _inputs(shape_features, stems, self.stems) @ self.weights


def fit_classifiers(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, Classifier]:
    """Fit one classifier per criterion. ``labels`` has ``doc_id`` and a boolean column for each.

    Identical texts are deduplicated into one example, which passes only if all its labels are
    true. Null labels and labels without a matching document are ignored. Unless both classes are
    present, the classifier scores every text as zero.
    """
    criteria = labels.drop("doc_id").columns
    label_cols = [f"passes_{index}" for index in range(len(criteria))]
    label_aggs = [bool_and(label_col).alias(label_col) for label_col in label_cols]
    draw = uniform(["doc_id"], DEFAULT_SEED, "examples")
    sample = (
        labels.select("doc_id", *criteria)
        .toDF("doc_id", *label_cols)
        .filter(draw * labels.count() < 2 * max_examples)
        .groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(draw, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    labelled = texts.join(broadcast(sample), "doc_id").withColumn(
        "doc_id", xxhash64("text")
    )
    featurized = map_text_to_columns(
        labelled, _featurize_batch, "shape array<double>, stems array<int>"
    )
    examples = materialize(
        featurized.groupBy("doc_id").agg(
            *label_aggs,
            any_value("shape").alias("shape"),
            any_value("stems").alias("stems"),
        )
    )
    return {
        criterion: _fit_classifier(
            examples.select("doc_id", "shape", "stems", col(label_col).alias("passes"))
        )
        for criterion, label_col in zip(criteria, label_cols, strict=True)
    }


def with_evidence(texts: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Replace the non-null ``text`` column with an ``evidence`` array of per-classifier scores."""
    return map_text_to_columns(
        texts, partial(_score_batch, classifiers), "evidence array<double>"
    )


def _fit_classifier(examples: DataFrame) -> Classifier:
    examples = examples.dropna(subset="passes")
    pass_count, fail_count = examples.agg(
        count_if("passes"), count_if(~col("passes"))
    ).first()
    base_log_odds = float(np.log((pass_count + 1) / (fail_count + 1)))
    candidates = _select_candidate_stems(examples)
    matched_stems = array_intersect("stems", lit(candidates))
    table = examples.withColumn("stems", matched_stems).toArrow().sort_by("doc_id")
    shape_features = (
        table["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_SHAPE_FEATURES)
    )
    doc_stems = table["stems"].combine_chunks()
    passes = table["passes"].to_numpy()
    vocabulary = candidates[
        _select_stems_by_coverage(_stem_presence_matrix(doc_stems, candidates)[~passes])
    ]
    features = _inputs(shape_features, doc_stems, vocabulary)
    weights = np.zeros(features.shape[1])
    if pass_count and fail_count:
        weights = _fit_ridge_logistic(features, passes, base_log_odds)
    return Classifier(vocabulary, weights, base_log_odds)


def _select_candidate_stems(examples: DataFrame) -> np.ndarray:
    """Select the stems most frequent in failing documents, with a failure rate of at least 2/3."""
    counts = (
        examples.select("passes", explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(count_if("passes").alias("good"), count_if(~col("passes")).alias("bad"))
        .filter(f"bad >= greatest({_MIN_STEM_DOCUMENTS}, 2 * good)")
    )
    top_rows = counts.orderBy(desc("bad"), "stem").take(_MAX_CANDIDATE_STEMS)
    return np.array(sorted(row.stem for row in top_rows), np.int32)


def _select_stems_by_coverage(presence: np.ndarray) -> list[int]:
    """Greedily select the stems that cover the most failing examples with few selected stems.

    A few near duplicates can share hundreds of rare stems, which would otherwise displace the
    predictive ones.
    """
    selected = []
    while len(selected) < MAX_STEMS:
        gains = presence[presence[:, selected].sum(axis=1) < _STEMS_PER_EXAMPLE].sum(
            axis=0
        )
        gains[selected] = 0
        if gains.max(initial=0) < _MIN_STEM_DOCUMENTS:
            break
        selected.append(gains.argmax())
    return sorted(selected)


def _fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, offset: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = (features @ weights + offset) * np.where(labels, 1, -1)
        return np.logaddexp(0, -margins).sum() + _RIDGE / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh((features @ weights + offset) / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _RIDGE * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _inputs(
    shape_features: np.ndarray, stems: pa.ListArray, vocabulary: np.ndarray
) -> np.ndarray:
    """Build the feature matrix: intercept, thresholded ratios, stem flags and stem count flags."""
    presence = _stem_presence_matrix(stems, vocabulary)
    ratio_flags = [shape_features > threshold for threshold in _RATIO_THRESHOLDS]
    count_flags = presence.sum(axis=1, keepdims=True) > np.arange(4)
    return np.hstack(
        [np.ones((len(shape_features), 1)), *ratio_flags, presence, count_flags]
    )


def _stem_presence_matrix(stems: pa.ListArray, vocabulary: np.ndarray) -> np.ndarray:
    """Build a boolean document-term matrix for the stems in ``vocabulary``."""
    values = stems.flatten().to_numpy()
    row_ids = stems.value_parent_indices().to_numpy()
    col_ids = pc.index_in(values, pa.array(vocabulary))
    presence = np.zeros((len(stems), len(vocabulary)), bool)
    presence[
        row_ids[col_ids.is_valid().to_numpy(zero_copy_only=False)], col_ids.drop_null()
    ] = True
    return presence


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's shape features (ratios in [0, 1]) and distinct stem hashes."""
    content, offsets = pack_texts(texts)
    num_texts = len(texts)
    groups = _BYTE_TO_GROUP[content]
    group_counts = [
        np.bincount(groups[a:b], minlength=len(_BYTE_GROUPS) + 1)
        for a, b in pairwise(offsets)
    ]

    words = TokenizedTexts(texts)
    ngram_hasher = SpanHasher(words.hashes)
    repeat_counts = []
    for length in _REPEAT_LENGTHS:
        row_ids = words.owners[length - 1 :]
        same_row = row_ids == words.owners[: len(row_ids)]
        unique_ngram_rows = (
            _sorted_unique(
                _pack_row_hashes(
                    row_ids[same_row], ngram_hasher.sliding(length)[same_row]
                )
            )
            >> 32
        )
        ngram_counts = np.maximum(words.counts - length + 1, 0)
        repeat_counts.append(
            ngram_counts - np.bincount(unique_ngram_rows, minlength=num_texts)
        )
    adjacent_repeats = np.bincount(
        words.owners[~change_mask(words.owners, words.hashes)], minlength=num_texts
    )
    shape_features = np.column_stack(
        [
            group_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.column_stack([*repeat_counts, adjacent_repeats, np.ones(num_texts)])
            / (words.counts + 1)[:, None],
        ]
    )
    return shape_features, _extract_stems(words)


def _extract_stems(words: TokenizedTexts) -> pa.ListArray:
    """Return each text's stem hashes, plus a variant per distinct-word threshold a stem reaches."""
    *prefix_keys, word_keys = _pack_row_hashes(
        words.owners, words.stem_hashes(*_STEM_BYTES)
    )
    unique_words, first_indices = np.unique(word_keys, return_index=True)
    key_arrays = [unique_words]
    for keys in prefix_keys:
        stems, counts = np.unique(keys[first_indices], return_counts=True)
        key_arrays += [
            stems,
            *(
                stems[counts >= threshold] ^ threshold
                for threshold in _STEM_COUNT_THRESHOLDS
            ),
        ]
    unique_keys = _sorted_unique(np.concatenate(key_arrays))
    return to_list_array(
        unique_keys.astype(np.int32), unique_keys >> 32, len(words.counts)
    )


def _pack_row_hashes(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack a row index into the upper half of an int64 and 31 hash bits into the lower half."""
    return row_ids << 32 | (hashes >> 33).view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[change_mask(sorted_values)]


def _featurize_batch(texts: pa.Array) -> Columns:
    shape_features, stems = _extract_features(texts)
    return {"shape": shape_features.tolist(), "stems": stems}


def _score_batch(classifiers: Sequence[Classifier], texts: pa.Array) -> Columns:
    shape_features, stems = _extract_features(texts)
    scores = [classifier.evidence(shape_features, stems) for classifier in classifiers]
    return {"evidence": np.column_stack(scores).tolist()}
