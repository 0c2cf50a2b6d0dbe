"""A quality classifier that treats a document as a bag of passages.

Labels are document-level only. Gated attention learns which passages determine the label, as in
Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning".
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    change_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.texts import (
    Words,
    build_byte_class_table,
    from_bytes,
    make_text_udf,
    to_bytes,
    translate,
)
from tracklake.llm.training import descend, sample_labelled_docs, prior_logit, sigmoid
from tracklake.scratch import checkpoint

PASSAGE_WORDS = 48

_BYTE_CLASSES = build_byte_class_table(
    b"aeiou",
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_N_CLASSES = max(_BYTE_CLASSES) + 1
_N_LENGTHS = 16
_N_BUCKETS = 64
_N_FEATURES = _N_CLASSES**2 + _N_LENGTHS + _N_BUCKETS + 5
_HIDDEN, _GATES = 32, 16
_STEPS = 800
_BATCH = 64
_RATE = 0.01
_DECAY = 1e-3


def _is_repeat_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same group."""
    index_bits = len(hashes).bit_length()
    keys = mix64(hashes + group_ids.view(np.uint64)) >> index_bits << index_bits
    keys = np.sort(keys | np.arange(len(hashes), dtype=np.uint64))
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[
        keys.compress(~change_mask(keys >> index_bits)) & (1 << index_bits) - 1
    ] = True
    return is_repeat


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint8 feature matrix with one row per passage, and the passage count per text.

    Texts are split evenly into passages of at most ``PASSAGE_WORDS`` words; a blank text is one
    passage. Features are square roots of the relative frequencies of character class bigrams, word
    lengths, hashed words and three kinds of repetition. Two more encode passage length and count.
    """
    words = Words.of(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = segment_ids(bag_sizes)
    passage_idx = concat_ranges(0, bag_sizes)
    word_starts = (
        words.firsts[text_idx]
        + passage_idx * words.counts[text_idx] // bag_sizes[text_idx]
    )
    byte_starts = np.where(
        passage_idx == 0,
        words.offsets[text_idx],
        np.append(words.starts, 0)[word_starts],
    )
    n_words = np.diff(word_starts, append=len(words))
    n_bytes = np.diff(byte_starts, append=len(words.data))

    def frequencies(bin_ids: np.ndarray, n_bins: int, sizes: np.ndarray) -> np.ndarray:
        flat_idx = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + bin_ids
        counts = np.bincount(flat_idx, minlength=len(sizes) * n_bins).reshape(
            -1, n_bins
        )
        return counts / np.maximum(sizes, 1)[:, None]

    classes = translate(words.data, _BYTE_CLASSES)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.firsts[:-1][words.counts > 0]] = 0
    repeat_masks = (
        hashes == prev_hashes,
        _is_repeat_in_group(hashes, segment_ids(n_words)),
        _is_repeat_in_group(
            hashes + prev_hashes * GOLDEN_GAMMA, segment_ids(words.counts)
        ),
    )
    features = np.column_stack(
        [
            frequencies(
                np.roll(classes, 1) * _N_CLASSES + classes, _N_CLASSES**2, n_bytes
            ),
            frequencies(
                np.minimum(words.ends - words.starts, _N_LENGTHS) - 1,
                _N_LENGTHS,
                n_words,
            ),
            frequencies((hashes & _N_BUCKETS - 1).view(np.int64), _N_BUCKETS, n_words),
            *(frequencies(mask, 2, n_words)[:, 1] for mask in repeat_masks),
            1 - n_words / PASSAGE_WORDS,
            1 / bag_sizes[text_idx],
        ]
    )
    return np.rint(255 * np.sqrt(features)).astype(np.uint8), bag_sizes


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """A passage encoder, gated attention pooling over each bag, and a logistic output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    to_signal: np.ndarray
    to_gate: np.ndarray
    to_attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, logit: float, rng: np.random.Generator):
        """Initialise a network that predicts the same ``logit`` for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_weights(_HIDDEN, _GATES),
            init_weights(_HIDDEN, _GATES),
            init_weights(_GATES),
        )
        output = np.zeros(_HIDDEN), np.array([logit])
        return cls(
            init_weights(n_features, _HIDDEN), np.zeros(_HIDDEN), *attention, *output
        )

    def forward(self, inputs: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Score bags formed by grouping consecutive rows of ``inputs`` by ``bag_sizes``."""
        bag_starts = lengths_to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(inputs @ self.encoder + self.encoder_bias)
        signal = np.tanh(hidden @ self.to_signal)
        gate = sigmoid(hidden @ self.to_gate)
        logits = (signal * gate) @ self.to_attention
        attention = np.exp(
            logits - np.maximum.reduceat(logits, bag_starts).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, bag_starts).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return _ForwardPass(inputs, hidden, signal, gate, attention, pooled, scores)

    def gradients(
        self, fwd: _ForwardPass, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        errors = (fwd.scores - labels) / len(labels)
        grad_passage = errors.repeat(bag_sizes) * fwd.attention
        grad_attn_logits = grad_passage * (
            fwd.hidden @ self.output - (fwd.pooled @ self.output).repeat(bag_sizes)
        )
        gated_grad = np.outer(grad_attn_logits, self.to_attention) * fwd.gate
        grad_signal = gated_grad * (1 - fwd.signal**2)
        grad_gate = gated_grad * fwd.signal * (1 - fwd.gate)
        grad_hidden = grad_signal @ self.to_signal.T + grad_gate @ self.to_gate.T
        grad_hidden = (grad_hidden + np.outer(grad_passage, self.output)) * (
            1 - fwd.hidden**2
        )
        return [
            fwd.inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            fwd.hidden.T @ grad_signal,
            fwd.hidden.T @ grad_gate,
            grad_attn_logits @ (fwd.signal * fwd.gate),
            errors @ fwd.pooled,
            errors.sum(keepdims=True),
        ]


def _pack_passages(texts: pa.Array) -> pa.Array:
    features, bag_sizes = encode_passages(texts)
    return from_bytes(features.ravel(), lengths_to_offsets(bag_sizes) * _N_FEATURES)


def _select_training_bags(sample: DataFrame, max_passages: int) -> pa.Table:
    """Collect whole encoded documents in ``draw`` order, up to ``max_passages`` passages."""
    max_bytes = max_passages * _N_FEATURES
    encode_udf = make_text_udf(_pack_passages, "binary")
    encoded = sample.select("draw", "label", encode_udf("text").alias("passages"))
    encoded = checkpoint(encoded.withColumn("size", F.length("passages")))
    encoded = encoded.filter(F.col("size") <= max_bytes // 10)
    sizes = encoded.select("draw", "size").toArrow().sort_by("draw")
    cutoff = pc.max(
        sizes["draw"].filter(np.cumsum(sizes["size"].to_numpy()) <= max_bytes)
    ).as_py()
    return encoded.filter(F.col("draw") <= F.lit(cutoff)).toArrow().sort_by("draw")


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the mean feature vector used to centre its inputs."""

    network: AttentionNetwork
    centre: np.ndarray

    def run(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Centre and scale the features from ``encode_passages`` and run a forward pass."""
        return self.network.forward((features - self.centre) / 64, bag_sizes)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = encode_passages(texts)
        fwd = self.run(features, bag_sizes)
        attention = to_list_array(
            fwd.attention.astype(np.float32), lengths_to_offsets(bag_sizes)
        )
        # Round because floating-point error in matrix products varies with a row's batch position.
        return to_struct_array(score=fwd.scores.round(9), attention=attention)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is high quality, and ``attention``.

        ``attention`` lists the passage weights in order and sums to 1. Both depend only on the
        text, so duplicate rows get the same score. Null text is scored as empty. No shuffle is
        required.
        """
        score_udf = make_text_udf(
            self._judge, "struct<score: double, attention: array<float>>"
        )
        return restore_columns(
            docs, stash_columns(docs, judged=score_udf("text")), "judged.*"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_passages: int = 250_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Label 1 means high quality. Training uses a seeded sample of at most ``max_examples`` whole
    documents and ``max_passages`` passages (46 MB by default), excluding any document larger than
    a tenth of the passage limit. With no labelled documents, every score is 0.5.
    """
    train_table = _select_training_bags(
        sample_labelled_docs(docs, labels, max_examples), max_passages
    )
    data, byte_offsets = to_bytes(train_table["passages"].combine_chunks())
    features = data.reshape(-1, _N_FEATURES)
    bag_offsets = byte_offsets // _N_FEATURES
    targets = train_table["label"].to_numpy()
    bag_sizes = np.diff(bag_offsets)
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(_N_FEATURES, prior_logit(targets), rng)
    model = QualityModel(network, features.sum(axis=0) / max(len(features), 1))

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(targets), size=_BATCH)
        fwd = model.run(
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])],
            bag_sizes[batch],
        )
        grads = network.gradients(fwd, bag_sizes[batch], targets[batch])
        return [grad + _DECAY * weights for grad, weights in zip(grads, network)]

    if len(targets):
        descend(network, compute_batch_gradients, _STEPS, _RATE)
    return model
