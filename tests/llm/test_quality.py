"""Tests for the quality classifier. All low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
    words,
)
from tracklake.llm.quality import AttentionNetwork, encode_passages, fit_quality_model


def example(doc_id: int) -> str:
    """Generate a five-passage document. Every third document has one low-quality passage."""
    passages = [generate_text(48, f"{doc_id} {i}") for i in range(5)]
    if doc_id % 3 == 0:
        passages[doc_id % 5] = " ".join(f"{word}$$$" for word in words(48, doc_id))
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*((n, example(n)) for n in range(150)), (1, example(1)), (150, None)]
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(151)] + [
        (2, None),
        (None, 0),
        (4, 7),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs), labels(spark, label_rows), max_passages=600
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(6, 0.3, rng)
    network.output[:] = rng.normal(size=network.output.shape)
    inputs = rng.normal(size=(9, 6))
    bag_sizes = np.array([4, 1, 4])
    targets = np.array([1, 0, 0])

    def compute_loss() -> float:
        scores = network.forward(inputs, bag_sizes).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    gradients = network.gradients(
        network.forward(inputs, bag_sizes), bag_sizes, targets
    )
    for weights, gradient in zip(network, gradients, strict=True):
        step = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_encoding_covers_full_text_and_is_independent_of_batch():
    texts = ["same same", "", generate_text(20_000, 1), "same", " \n", "same Same"]
    batched, bag_sizes = encode_passages(pa.array(texts))
    assert bag_sizes.tolist() == [1, 1, 417, 1, 1, 1]
    unbatched = [encode_passages(pa.array([text]))[0] for text in texts]
    assert np.array_equal(batched, np.concatenate(unbatched))


def test_attention_identifies_low_quality_passage_in_unseen_documents(spark, model):
    scored = records(
        model.score(documents(spark, ((n, example(n)) for n in range(200, 260))))
    )
    for row in scored:
        assert (row["score"] > 0.5) == (row["doc_id"] % 3 > 0)
        assert row["doc_id"] % 3 > 0 or np.argmax(row["attention"]) == row["doc_id"] % 5


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (1, 1, None)]
    scored = collect_and_check_passthrough(
        model.score(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(scored) == len(rows)
    assert all(0 <= row["score"] <= 1 and row["attention"] == [1] for row in scored)
    assert (
        len({(row["text"] or "", row["score"]) for row in scored})
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert (
        records(model.score(documents(spark, [(1, "Some text.")])))[0]["score"] == 0.5
    )
