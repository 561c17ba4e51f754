"""Test chat role repair against a brute-force search over edit sequences. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from meterdeck.llm.chat import ChatTemplate, format_chats
from meterdeck.llm.turn_repair import END, START, Automaton, TurnRules, min_cost_path
from tests.llm.corpora import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile(r"s?ua(ua|t+a)*")
ROLE_SEQUENCES = [
    "".join(roles) for size in range(2, 8) for roles in product("suat", repeat=size)
]
VALID_ROLE_SEQUENCES = list(filter(VALID_ROLE_PATTERN.fullmatch, ROLE_SEQUENCES))
SHORT_TEMPLATE = ChatTemplate(opening="<{role}>", closing="</>", joint="+")


def brute_force(role_codes):
    """Return the minimum edit cost over all order-preserving alignments to all valid role sequences."""

    def alignment_cost(remaining, target, is_turn_open):
        if not remaining:
            return 2 * (len(target) - is_turn_open)
        if not target:
            return float("inf")
        relabel_cost = 1 if remaining[0] == "?" else 3 * (remaining[0] != target[0])
        assign_cost = (
            relabel_cost + is_turn_open + alignment_cost(remaining[1:], target, True)
        )
        return min(
            assign_cost,
            2 * (not is_turn_open) + alignment_cost(remaining, target[1:], False),
        )

    return min(
        alignment_cost(role_codes, target, False) for target in VALID_ROLE_SEQUENCES
    )


def min_repair_cost(roles):
    return min_cost_path(Automaton(TurnRules()).steps(roles, True), START, END)[0]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_repair_cost_is_minimal(size):
    for role_codes in product(ROLES, repeat=size):
        assert min_repair_cost([ROLES[code] for code in role_codes]) == brute_force(
            role_codes
        )


def test_handles_each_edit_type_and_edge_case_rows(spark):
    rows = [
        *[(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, " Assistant", "b")],
        *[(2, 0, "system", "a"), (2, 1, "human", None)],
        *[(3, None, None, "é😀"), (3, 5, "user", "a")],
        *[(4, 0, "user", "a"), (4, 1, "system", "b" * 500_000)],
        (None, 0, "assistant", ""),
    ]
    actual = format_chats(
        make_df(spark, rows, TURN_SCHEMA).withColumn("part", F.lit("x")),
        template=SHORT_TEMPLATE,
    ).collect()
    assert {
        row.conv_id: (
            row.text,
            row.cost,
            row.n_merged,
            row.n_relabelled,
            row.n_inserted,
        )
        for row in actual
    } == {
        1: ("<user>a+a</><assistant>b</>", 1, 1, 0, 0),
        2: ("<system>a</><user></><assistant></>", 2, 0, 0, 1),
        3: ("<user>a</><assistant>é😀</>", 1, 0, 1, 0),
        4: (f"<user>a</><assistant>{'b' * 500_000}</>", 3, 0, 1, 0),
        None: ("<user></><assistant></>", 2, 0, 0, 1),
    }
    span_prefixes = {
        row.conv_id: [row.text[start:stop][:2] for start, stop in row.trained_spans]
        for row in actual
    }
    assert span_prefixes == {1: ["b"], 2: [], 3: ["é😀"], 4: ["bb"], None: []}


def test_splitting_conversations_preserves_optimal_repair(spark, monkeypatch):
    monkeypatch.setattr("meterdeck.operators.running.MAX_ROWS_PER_WINDOW", 100)
    rng = random.Random(0)
    chats = [rng.choices(list(ROLES.values()), k=size) for size in [*range(1, 20), 120]]
    rows = [
        (conv_id, turn, role, f"[{turn}]")
        for conv_id, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    turns_df = make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    parts = defaultdict(list)
    for row in sorted(
        format_chats(turns_df, template=SHORT_TEMPLATE, part_turns=5).collect()
    ):
        parts[row.conv_id].append(row)

    for conv_id, roles in enumerate(chats):
        text = "".join(part.text for part in parts[conv_id])
        assert sum(part.cost for part in parts[conv_id]) == min_repair_cost(roles)
        assert re.fullmatch(r"(<\w+>[^<]*</>)+", text) and VALID_ROLE_PATTERN.fullmatch(
            "".join(re.findall(r"<(\w)", text))
        )
        assert re.findall(r"<(\w+)>", text) == [
            role for part in parts[conv_id] for role in part.roles
        ]
        assert re.findall(r"\d+", text) == [str(turn) for turn in range(len(roles))]


def test_handles_empty_input_and_rejects_unsatisfiable_rules(spark):
    assert format_chats(make_df(spark, [], TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="no conversation"):
        Automaton(TurnRules(final=["judge"]))
