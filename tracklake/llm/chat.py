"""Render conversations for training after a minimum-cost repair of their role sequence.

A state machine defines the allowed role transitions. Dynamic programming decides whether to keep
each turn, relabel it, merge it into the previous message, or insert empty messages before it.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracklake.operators.joins import lookup
from tracklake.operators.ranking import number_within
from tracklake.scratch import checkpoint

START, END = "start", "end"
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}
# Alternative role names used by public chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}

_COUNT_FIELDS = (
    "n_turns",
    "n_messages",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "cost",
)
_RENDERED_SCHEMA = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(_COUNT_FIELDS, pa.int64()),
    }
)

TransitionCosts = Mapping[tuple[str, str], float]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML.

    Any ``markers`` in a turn's text are escaped with a zero-width space, so that the text cannot
    inject a message.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        """Return ``text`` with template markers escaped."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
        return text


def find_min_cost_paths(
    steps: Iterable[TransitionCosts], start_state: str
) -> dict[str, tuple[float, list[str]]]:
    """Return the minimum cost and its path for each state reachable after all steps."""
    costs, backpointers = {start_state: 0}, []
    for step in steps:
        best = {}
        for (source, target), step_cost in step.items():
            if (
                costs.get(source, math.inf) + step_cost
                < best.get(target, (math.inf,))[0]
            ):
                best[target] = costs[source] + step_cost, source
        costs = {state: cost for state, (cost, _) in best.items()}
        backpointers.append(best)

    def backtrack(state: str) -> list[str]:
        path = [state]
        for best in reversed(backpointers):
            path.append(best[path[-1]][1])
        return path[::-1]

    return {state: (cost, backtrack(state)) for state, cost in costs.items()}


@dataclass(frozen=True)
class RepairPolicy:
    """Allowed role transitions and the cost of each repair operation.

    A state is the role of the last message. Assigning a role to a turn whose role is missing or
    unknown costs ``guess``; overriding a known role costs ``relabel``.
    """

    legal: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: ALLOWED_TRANSITIONS
    )
    merge: int = 2
    insert: int = 3
    relabel: int = 5
    guess: int = 1

    @cached_property
    def fillers(self) -> dict[tuple[str, str], tuple[str, ...]]:
        """The shortest sequence of empty messages to insert for each reachable (state, role)."""
        fillers = {}
        for state in self.legal:
            paths = [(role,) for role in self.legal[state]]
            for *inserted, role in paths:
                if (state, role) not in fillers:
                    fillers[state, role] = tuple(inserted)
                    paths += [
                        (*inserted, role, target) for target in self.legal.get(role, ())
                    ]
        return fillers

    @cached_property
    def _bridges(self) -> TransitionCosts:
        return {
            edge: self.insert * len(inserted) for edge, inserted in self.fillers.items()
        }

    @cached_property
    def _steps(self) -> dict[str | None, TransitionCosts]:
        """Transition costs, keyed by a turn's input role."""
        roles = [state for state in self.legal if state != START]
        edge_costs = {
            edge: cost for edge, cost in self._bridges.items() if edge[1] != END
        }
        edge_costs |= {
            (role, role): self.merge for role in roles if self.merges(role, role)
        }
        return {
            input_role: {
                edge: cost
                + (edge[1] != input_role) * (self.relabel if input_role else self.guess)
                for edge, cost in edge_costs.items()
            }
            for input_role in [None, *roles]
        }

    @property
    def ending(self) -> TransitionCosts:
        """The cost of ending the conversation in each state."""
        return {edge: cost for edge, cost in self._bridges.items() if edge[1] == END}

    def merges(self, state: str, role: str) -> bool:
        """Return whether a turn with ``role`` is merged into the previous message."""
        return state == role and self.merge <= self._bridges.get(
            (state, role), math.inf
        )

    def steps(self, input_roles: Iterable[str | None]) -> list[TransitionCosts]:
        """Return the transition costs for each turn."""
        return [
            self._steps.get(input_role, self._steps[None]) for input_role in input_roles
        ]

    def crossing(self, input_roles: Sequence[str | None]) -> list[tuple[str, str, int]]:
        """Return the minimum cost of a sequence of turns for each pair of start and end states."""
        return [
            (source, target, cost)
            for source in self.legal
            for target, (cost, _) in find_min_cost_paths(
                self.steps(input_roles), source
            ).items()
        ]

    def borders(
        self, part_costs: Iterable[Iterable[tuple[str, str, int]]]
    ) -> list[str]:
        """Return the optimal start state of each conversation part, followed by ``END``."""
        steps = [
            {(source, target): cost for source, target, cost in part}
            for part in part_costs
        ]
        return [*find_min_cost_paths([*steps, self.ending], START)[END][1][:-2], END]


class _Transcript:
    """Builder for the rendered text of one conversation part, which may start mid-message."""

    def __init__(self, template: ChatTemplate, role: str):
        self._template = template
        self._role = role
        self._length = 0
        self.pieces, self.roles, self.spans = [], [], []

    def write(self, text: str, spoken: bool = False) -> None:
        if spoken and text and self._role == "assistant":
            self.spans.append({"start": self._length, "end": self._length + len(text)})
        self.pieces.append(text)
        self._length += len(text)

    def turn_to(self, role: str) -> None:
        if self._role != START:
            self.write(self._template.closing)
        if role != END:
            self.write(self._template.opening.format(role=role))
            self.roles.append(role)
        self._role = role


def render_part(
    turns: Sequence[Mapping],
    start_state: str,
    end_state: str,
    repair: RepairPolicy,
    template: ChatTemplate,
) -> dict:
    """Repair and render consecutive turns, going from ``start_state`` to ``end_state``."""
    steps = repair.steps(turn["role"] for turn in turns) + [repair.ending] * (
        end_state == END
    )
    cost, states = find_min_cost_paths(steps, start_state)[end_state]
    transcript = _Transcript(template, start_state)
    counts = Counter(cost=cost, n_turns=len(turns))
    for turn, state, role in zip([*turns, None], states, states[1:]):
        if repair.merges(state, role):
            counts["n_merged"] += 1
            transcript.write(template.joint if turn["text"] else "")
        else:
            counts["n_inserted"] += len(repair.fillers[state, role])
            for next_role in (*repair.fillers[state, role], role):
                transcript.turn_to(next_role)
        if turn:
            counts["n_relabelled"] += turn["role"] != role
            transcript.write(template.escaped(turn["text"]), spoken=True)
    counts["n_messages"] = len(transcript.roles)
    text = "".join(transcript.pieces)
    rendered = {
        "text": text,
        "roles": transcript.roles,
        "assistant_spans": transcript.spans,
    }
    return rendered | {name: counts[name] for name in _COUNT_FIELDS}


_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _split_long_conversations(
    turns: DataFrame, repair: RepairPolicy, part_turns: int
) -> DataFrame:
    """Split conversations into parts, with boundary states from the globally optimal repair."""
    numbered = number_within(turns, ["chat"], _TURN_SORT_COLUMNS, "place")
    part = F.floor((F.col("place") - 1) / part_turns).cast("int").alias("part")
    parts = checkpoint(numbered.groupBy("chat", part).agg(_collect_sorted_turns()))
    costs_schema = "array<struct<before: string, after: string, cost: bigint>>"
    costs_udf = F.udf(repair.crossing, costs_schema, useArrow=True)
    boundary_states_udf = F.udf(repair.borders, "array<string>", useArrow=True)
    boundary_states = (
        parts.select(
            "chat",
            F.struct("part", costs_udf("turns.role").alias("costs")).alias("run"),
        )
        .groupBy("chat")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
        .select("chat", boundary_states_udf("runs.costs").alias("states"))
        .select("chat", "states", F.posexplode("states").alias("part", "entry"))
        .select(
            "chat", "part", "entry", F.get("states", F.col("part") + 1).alias("goal")
        )
    )
    return parts.join(boundary_states, ["chat", "part"])


def format_chats(
    turns: DataFrame,
    repair: RepairPolicy | None = None,
    template: ChatTemplate | None = None,
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The result has ``conv_id``, ``part``, the rendered ``text``, the ``roles`` of its messages, the
    ``assistant_spans`` to train on (as character offsets), the counts ``n_turns``, ``n_messages``,
    ``n_merged``, ``n_relabelled`` and ``n_inserted``, and the ``cost``. Each conversation produces
    one row, part 0, unless it has more than ``part_turns`` turns. Longer conversations are split
    across tasks and rows; concatenating their texts in order still gives a globally optimal repair.

    Turns are sorted by turn number, nulls last, with ties broken by role and text. Roles are
    trimmed and lower-cased. Null text is treated as empty, duplicate rows count as separate turns,
    and all rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    repair, template = repair or RepairPolicy(), template or ChatTemplate()
    normalized = turns.select(
        F.struct("conv_id").alias("chat"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.lower(F.trim("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).replace(ROLE_ALIASES, subset="role")
    turn_counts = normalized.groupBy("chat").count()
    long_chats = checkpoint(
        turn_counts.where(F.col("count") > part_turns).drop("count")
    )
    parts = (
        lookup(normalized, long_chats, ["chat"], "left_anti")
        .repartition("chat")
        .groupBy("chat")
        .agg(_collect_sorted_turns())
        .withColumns({"part": F.lit(0), "entry": F.lit(START), "goal": F.lit(END)})
    )
    if not long_chats.isEmpty():
        parts = parts.unionByName(
            _split_long_conversations(
                lookup(normalized, long_chats, ["chat"]), repair, part_turns
            )
        )

    @F.arrow_udf(from_arrow_type(_RENDERED_SCHEMA))
    def render(
        turn_lists: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        rows = zip(turn_lists, start_states.to_pylist(), end_states.to_pylist())
        results = [
            render_part(part.as_py(), *states, repair, template)
            for part, *states in rows
        ]
        return pa.array(results, _RENDERED_SCHEMA)

    rendered = parts.withColumn("rendered", render("turns", "entry", "goal"))
    return rendered.select("chat.conv_id", "part", "rendered.*")
