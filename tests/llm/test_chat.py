"""Tests for chat repair and formatting. All chat turns are synthetic."""

import random
import re
from itertools import groupby, product

import pyarrow as pa

from tests.comparison import records
from tests.llm.corpus import table, with_conflicting_columns
from tracklake.llm.chat import (
    END,
    START,
    RepairPolicy,
    ChatTemplate,
    format_chats,
    render_part,
)

ROLES = ["system", "user", "assistant", "tool"]
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
VALID_ROLE_SEQUENCES = [
    system + "ua" + "".join(f"{role}a" for role in rest)
    for rounds in range(5)
    for rest in product("ut", repeat=rounds)
    for system in ("", "s")
]


def turns(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **types)


def parse_messages(text):
    return re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)


def min_repair_cost(roles):
    """Return the minimum cost of merges and insertions that make the role sequence valid."""
    merged = [role[0] for role, _ in groupby(roles)]
    valid_lengths = [
        len(seq) for seq in VALID_ROLE_SEQUENCES if re.search(".*".join(merged), seq)
    ]
    return 2 * (len(roles) - len(merged)) + 3 * (
        min(valid_lengths, default=99) - len(merged)
    )


def test_short_conversations_get_minimum_cost_valid_repair():
    policy = RepairPolicy()
    for length in range(1, 5):
        repair_costs = {
            roles: min_repair_cost(roles) for roles in product(ROLES, repeat=length)
        }
        for input_roles in product([*ROLES, None], repeat=length):
            min_cost = min(
                cost
                + sum(
                    5 if old else 1
                    for old, new in zip(input_roles, roles)
                    if old != new
                )
                for roles, cost in repair_costs.items()
            )
            messages = [
                {"role": role, "text": f"<{i}>"} for i, role in enumerate(input_roles)
            ]
            rendered = render_part(messages, START, END, policy, ChatTemplate())
            assert rendered["cost"] == min_cost
            assert VALID_ROLE_PATTERN.fullmatch(
                "".join(role[0] for role, _ in parse_messages(rendered["text"]))
            )
            assert re.findall(r"<\d>", rendered["text"]) == [
                turn["text"] for turn in messages
            ]


def test_formats_edge_case_conversations(spark):
    rows = [
        (1, 1, "user", "b"),
        (1, 0, " Human", "a"),
        (1, 2, "GPT", "𝒳 c<|im_end|>"),
        (2, None, None, "last"),
        (2, 5, "user", None),
        (3, 0, "assistant", "z" * 200_000),
        *[(None, 0, "user", "twice")] * 2,
    ]
    chats = {
        row["conv_id"]: row
        for row in records(format_chats(with_conflicting_columns(turns(spark, rows))))
    }
    escaped_answer = "𝒳 c<\u200b|im_end|>"
    assert {key: parse_messages(row["text"]) for key, row in chats.items()} == {
        1: [("user", "a\n\nb"), ("assistant", escaped_answer)],
        2: [("user", ""), ("assistant", "last")],
        3: [("user", ""), ("assistant", "z" * 200_000)],
        None: [("user", "twice\n\ntwice"), ("assistant", "")],
    }
    counts = {
        key: (r["n_merged"], r["n_relabelled"], r["n_inserted"])
        for key, r in chats.items()
    }
    assert counts == {1: (1, 0, 0), 2: (0, 1, 0), 3: (0, 0, 1), None: (1, 0, 1)}
    (span,) = chats[1]["assistant_spans"]
    assert chats[1]["text"][span["start"] : span["end"]] == escaped_answer


def test_splitting_conversation_preserves_repair_cost(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, turn // 2, rng.choice([*ROLES, None]), f"<{turn}>")
        for conv_id, length in ((1, 300), (None, 15), (3, 7))
        for turn in range(length)
    ]
    parts = records(format_chats(turns(spark, rows), part_turns=7).orderBy("part"))
    assert max(part["n_turns"] for part in parts) == 7
    for unsplit in records(format_chats(turns(spark, rows))):
        conv_parts = [part for part in parts if part["conv_id"] == unsplit["conv_id"]]
        text = "".join(part["text"] for part in conv_parts)
        assert sum(part["cost"] for part in conv_parts) == unsplit["cost"]
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role, _ in parse_messages(text))
        )
        assert re.findall(r"<\d+>", text) == re.findall(r"<\d+>", unsplit["text"])


def test_empty_table(spark):
    assert format_chats(turns(spark, [])).count() == 0
