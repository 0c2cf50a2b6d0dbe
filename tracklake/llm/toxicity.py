"""Toxicity scoring for deobfuscated text.

The score is a logistic regression on *markers*: hashed word and byte 4-gram features that are far
more frequent in toxic examples than in clean ones. Weights are non-negative, so a short insult is
not outweighed by a long harmless text around it.
"""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    to_list_array,
    to_struct_array,
    change_mask,
    segment_ids,
)
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.deobfuscation import (
    RESTORE_CHUNK_BYTES,
    CharacterModel,
    fit_character_model,
)
from tracklake.llm.texts import Words, make_text_udf, translate, sliding_byte_windows
from tracklake.llm.training import descend, sample_labelled_docs, prior_logit, sigmoid
from tracklake.scratch import checkpoint

_FEATURE_BITS = 22
_NON_LETTERS = bytes(byte for byte in range(128) if chr(byte) not in ascii_lowercase)
_BLANK_NON_LETTERS = bytes.maketrans(_NON_LETTERS, bytes(len(_NON_LETTERS)))
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_VALUE_COUNTS_SCHEMA = "array<struct<value: int, count: int>>"
_MAX_REPEATS = 4
# Features below this log-likelihood ratio are noise, and a long clean text would match many.
_MIN_EVIDENCE = 6
_SPARSITY, _SHRINKAGE, _DROPOUT = 0.2, 0.02, 0.7
_STEPS, _RATE = 300, 0.3

_SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def _hash_features(restored: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and byte 4-gram, including word boundaries."""
    words = Words.of(restored, _NON_LETTERS)
    letters = translate(np.roll(words.data, 1), _BLANK_NON_LETTERS)
    ngram_starts = np.flatnonzero((letters[1:-1] != 0) & (letters[2:] != 0))
    ngram_hashes = (
        sliding_byte_windows(letters, 4)[ngram_starts] * _GOLDEN_RATIO_32
        >> 32 - _FEATURE_BITS
    )
    word_hashes = (words.hashes() >> 64 - _FEATURE_BITS).astype(np.uint32)
    text_indices = segment_ids(
        np.diff(np.searchsorted(ngram_starts, words.offsets))
    ), segment_ids(words.counts)
    return np.concatenate(text_indices), np.concatenate([ngram_hashes, word_hashes])


def _count_values(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Count the occurrences of each distinct value per text."""
    pairs = np.sort(text_idx << 32 | values)
    run_starts = np.flatnonzero(change_mask(pairs))
    pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
    value_counts = to_struct_array(
        value=pairs.astype(np.int32), count=counts.astype(np.int32)
    )
    return to_list_array(value_counts, pairs.searchsorted(np.arange(n_texts + 1) << 32))


def _estimate_clean_rates(
    marker_counts: pa.ListArray, sizes: np.ndarray, n_markers: int
) -> np.ndarray:
    """Estimate each marker's occurrence rate per byte of clean text."""
    marker_idx, counts = map(np.asarray, marker_counts.flatten().flatten())
    return np.bincount(marker_idx, counts, n_markers) / max(sizes.sum(), 1)


def _build_sparse_inputs(
    marker_counts: pa.ListArray, sizes: np.ndarray, clean_rates: np.ndarray
) -> _SparseMatrix:
    """Convert marker counts to a sparse COO matrix of (text index, marker index, value).

    Each value is scaled by the probability that a clean text of the same size lacks the marker.
    """
    text_idx = segment_ids(marker_counts.value_lengths())
    marker_idx, counts = map(np.asarray, marker_counts.flatten().flatten())
    absence_prob = np.exp(-clean_rates[marker_idx] * sizes[text_idx])
    return (
        text_idx,
        marker_idx,
        absence_prob * np.sqrt(np.minimum(counts, _MAX_REPEATS)),
    )


def _count_features(restored: pa.Array) -> pa.ListArray:
    return _count_values(*_hash_features(restored), len(restored))


def _count_markers(restored: pa.Array, markers: np.ndarray) -> pa.ListArray:
    """Count marker occurrences per text, keyed by index into the sorted ``markers``."""
    is_marker = np.zeros(1 << _FEATURE_BITS, bool)
    is_marker[markers] = True
    text_idx, features = _hash_features(restored)
    matches = np.flatnonzero(is_marker[features])
    return _count_values(
        text_idx[matches], markers.searchsorted(features[matches]), len(restored)
    )


def _select_markers(examples: DataFrame, n_markers: int) -> np.ndarray:
    """Select the features most associated with toxic examples, using a likelihood-ratio test."""
    prior = examples.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    n_toxic = F.col("toxic")
    n_clean = F.col("held") - F.col("toxic")
    toxic_rate = (n_toxic + prior) / (F.col("held") + 1)
    llr = n_toxic * F.log(toxic_rate / prior) + n_clean * F.log(
        (1 - toxic_rate) / (1 - prior)
    )
    features = make_text_udf(_count_features, _VALUE_COUNTS_SCHEMA)("text")
    top_features = (
        examples.select("label", features.alias("features"))
        .select("label", F.explode("features.value").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("held"))
        .filter((llr > _MIN_EVIDENCE) & (toxic_rate > (1 + prior) / 2))
        .orderBy(llr.desc(), "feature")
        .limit(n_markers)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _fit_weights(
    inputs: _SparseMatrix, labels: np.ndarray, n_markers: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression and return its weights and intercept.

    Dropout masks most of each example's markers at every step, so the model learns to need few.
    """
    text_idx, marker_idx, values = inputs
    weights = np.zeros(n_markers)
    intercept = np.array([prior_logit(labels)])
    rng = np.random.default_rng(0)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        masked_values = values * (rng.random(len(values)) >= _DROPOUT)
        weighted_sums = np.bincount(
            text_idx, weights[marker_idx] * masked_values, len(labels)
        )
        errors = sigmoid(intercept + weighted_sums) - labels
        weight_grads = np.bincount(
            marker_idx, errors[text_idx] * masked_values, n_markers
        )
        smoothing = sigmoid(intercept) - 0.5
        return weight_grads + _SPARSITY + _SHRINKAGE * weights, errors.sum() + smoothing

    descend(
        [weights, intercept],
        compute_gradients,
        _STEPS,
        _RATE,
        lambda: weights.clip(0, out=weights),
    )
    return weights, intercept.item()


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating text, and the weighted markers for scoring it."""

    characters: CharacterModel
    markers: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray
    intercept: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        restored = self.characters.restore(texts)
        marker_counts = _count_markers(restored, self.markers)
        sizes = pc.binary_length(restored).to_numpy()
        text_idx, marker_idx, values = _build_sparse_inputs(
            marker_counts, sizes, self.clean_rates
        )
        weighted_sums = np.bincount(
            text_idx, self.weights[marker_idx] * values, len(texts)
        )
        return pa.array(sigmoid(self.intercept + weighted_sums))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` as a whole is toxic.

        The score depends only on the text, so duplicate rows get the same score. Null or empty
        text is scored like any other text without markers. No shuffle is required.
        """
        score_udf = make_text_udf(self._scores, "double", RESTORE_CHUNK_BYTES)
        return restore_columns(
            docs, stash_columns(docs, score=score_udf("text")), "score"
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_markers: int = 4096,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    The character model is fitted on all documents. The classifier is trained on a seeded sample of
    at most ``max_examples`` labelled documents, where label 1 is toxic. If there are no labelled
    documents, every score is 0.5.
    """
    character_model = fit_character_model(docs)
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples = checkpoint(sample.withColumn("text", character_model.restored("text")))
    markers = _select_markers(examples, n_markers)
    count_markers_udf = make_text_udf(
        lambda texts: _count_markers(texts, markers), _VALUE_COUNTS_SCHEMA
    )
    with_features = examples.withColumns(
        {"held": count_markers_udf("text"), "size": F.octet_length("text")}
    )
    table = with_features.drop("text").toArrow().sort_by("draw")
    marker_counts = table["held"].combine_chunks()
    sizes = table["size"].to_numpy()
    targets = table["label"].to_numpy()
    clean_rates = _estimate_clean_rates(
        marker_counts.filter(targets == 0), sizes[targets == 0], len(markers)
    )
    params = _fit_weights(
        _build_sparse_inputs(marker_counts, sizes, clean_rates), targets, len(markers)
    )
    return ToxicityModel(character_model, markers, clean_rates, *params)
