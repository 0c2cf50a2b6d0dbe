"""Toxicity model tests. All insults and their obfuscated forms are synthetic test data."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tracklake.llm import deobfuscation
from tracklake.llm.toxicity import fit_toxicity_model

INSULTS = ["idiot", "stupid", "loser", "worthless"]


def example(seed: int) -> str:
    keywords = (
        random.Random(seed).sample(INSULTS, 2)
        if seed % 4 == 0
        else ["a", "good", "book"]
    )
    return f"{generate_text(30, seed)} {' '.join(keywords)} {generate_text(10, -seed)} Well done!"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((n, example(n)) for n in range(300)), (300, None), (None, "idiot")]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs_df), labels(spark, label_rows)
    )


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t", "idiot"),
        ("$TUP!D", "stupid"),
        ("l0s3r!", "loser!"),
        ("a i d i o t.", "a idiot."),
        ("s.t.u.p.i.d w-o-r-t-h-l-e-s-s", "stupid worthless"),
        ("stuuuuupiiid looooser", "stupid loser"),
        ("l 0 5 3 r", "loser"),
        ("st*pid w000rthle$$", "stupid worthless"),
        ("A good  book\n100 + 4", "a good  book\n100 + 4"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, plain):
    assert model.characters.restore(pa.array(["x", disguised, "y"]))[1].as_py() == plain


@given(st.text("ilos10$*.", min_size=1, max_size=5))
@settings(deadline=None, max_examples=60)
def test_viterbi_finds_minimum_cost_lattice_path(model, suffix):
    data = np.frombuffer(f"d{suffix}\n".encode(), np.uint8)
    entries, _ = deobfuscation._build_lattice(data, np.array([0, len(data)]))
    min_costs = {}
    for path in product(*(deobfuscation._CHANNEL[entry] for entry in entries)):
        decoded = bytes(b for b, _ in path if b < 256)
        cost = sum(c for _, c in path)
        context = 0
        for symbol in decoded.translate(deobfuscation._SYMBOLS):
            context = context % 32**3 * 32 + symbol
            cost += model.characters.costs[context]
        min_costs[decoded] = min(cost, min_costs.get(decoded, math.inf))
    (restored,) = model.characters.restore(pa.array([f"d{suffix}"])).to_pylist()
    assert min_costs[f"{restored}\n".encode()] == min(min_costs.values())


def test_character_probabilities_sum_to_one_in_every_context(model):
    totals = np.exp(model.characters.costs.reshape(-1, 32) / -100).sum(axis=1)
    assert np.allclose(totals, 1, atol=0.01)


def test_detects_unseen_and_obfuscated_insults_at_any_position(spark, model):
    toxic = [
        example(400),
        generate_text(20_000, 1) + " 5tup1d l o s e r",
        "1d10t w0rthl3ssss",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        example(401),
        generate_text(20_000, 2),
        "a " * 5000,
        "1$" * 5000,
    ]
    rows = [(1, text) for text in toxic] + [(None, text) for text in clean * 2]
    scored = collect_and_check_passthrough(
        model.score(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(scored) == len(rows)
    assert all(
        row["score"] > 0.9 if row["doc_id"] else 0 <= row["score"] < 0.1
        for row in scored
    )


def test_model_fit_on_empty_data_scores_one_half(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert records(model.score(documents(spark, [(1, "id10t")])))[0]["score"] == 0.5
