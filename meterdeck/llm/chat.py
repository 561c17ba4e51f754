"""Chat formatting: repair role sequences at minimum cost and render the result as training text.

Long conversations are split into parts so that no task holds an entire one. Each part is reduced to a small matrix
of costs between the states of the turn automaton, and these matrices determine the states at the part boundaries.
The parts are then repaired independently, at the same total cost as repairing the unsplit conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import tasks
from meterdeck.llm.chunks import SPANS_TYPE
from meterdeck.llm.turn_repair import (
    END,
    START,
    Automaton,
    TurnRules,
    compose_costs,
    min_cost_path,
)
from meterdeck.operators.joins import join_null_safe
from meterdeck.operators.running import RunningAggregate

_PART_KEYS = ["conv_id", "part"]
_COSTS_SCHEMA = "conv_id long, part long, costs array<array<double>>"
_RENDERED_SCHEMA = (
    "conv_id long, part long, n_turns int, cost double, n_merged int, n_relabelled int, n_inserted int, "
    f"roles array<string>, text string, trained_spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, the separator for merged turns, and the role whose text the model is trained on."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair each conversation's role order by merging turns, relabelling them or inserting empty ones, then render it.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. The result has one row per
    `part_turns` input turns, so usually one per conversation. Concatenating `text` in `part` order gives the full
    conversation. Each row also has the input turn count `n_turns`, the repair `cost` and edit counts, the `roles` of
    the turns that start in the part, and `trained_spans`, the character ranges of the trained role's text.

    No text is dropped or altered. Turns are ordered by `turn`, nulls last, with ties broken by role and text.
    Duplicate rows count as separate turns. Null text is treated as empty, a null or unknown role is replaced by the
    lowest-cost one, and all rows with a null `conv_id` form a single conversation.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    automaton = Automaton(rules)
    column_types = {"conv_id": "long", "role": "string", "text": "string"}
    df = turns.select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in column_types.items()],
        "turn",
    )
    df = df.withColumns(
        {
            "role": F.make_valid_utf8("role"),
            "text": F.make_valid_utf8("text"),
            "one": F.lit(1),
        }
    )
    order_by = [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]
    numbered_df = RunningAggregate(
        ["conv_id"], order_by, F.sum, {"place": "one"}, {"n_places": "one"}
    ).over(df)
    parts_df = numbered_df.groupBy(
        "conv_id", F.floor((F.col("place") - 1) / part_turns).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
        F.bool_or(F.col("place") == F.col("n_places")).alias("is_last"),
    )
    parts_df = parts_df.select(*_PART_KEYS, "is_last", "turns.role", "turns.text")
    max_turns = df.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    max_part_index = (max_turns - 1) // part_turns
    if max_part_index:
        parts_df = tasks.checkpoint_and_clean_shuffle(parts_df)

    def compute_costs(part):
        yield {
            **part,
            "costs": compose_costs(
                automaton.steps(part["role"], part["is_last"])
            ).tolist(),
        }

    is_single_part = F.col("is_last") & (F.col("part") == 0)
    with_states_df = parts_df.where(is_single_part).withColumns(
        {"first": F.lit(START), "last": F.lit(END)}
    )
    if max_part_index:
        split_df = parts_df.where(~is_single_part)
        states_df = _find_boundary_states(
            tasks.map_rows(split_df.drop("text"), compute_costs, _COSTS_SCHEMA),
            max_part_index,
            part_turns,
        )
        with_states_df = with_states_df.unionByName(
            join_null_safe(split_df, states_df, _PART_KEYS, "inner")
        )
    return tasks.map_rows(
        with_states_df,
        partial(_render_part, automaton=automaton, template=template),
        _RENDERED_SCHEMA,
    )


def _find_boundary_states(
    parts_df: DataFrame, max_part_index: int, fan_in: int
) -> DataFrame:
    """Find each part's `first` and `last` state on the minimum-cost path.

    States are solved recursively for groups of `fan_in` parts, then for the parts within each group.
    """
    if max_part_index == 0:
        return parts_df.select(
            *_PART_KEYS, F.lit(START).alias("first"), F.lit(END).alias("last")
        )
    cost_matrices = F.sort_array(F.collect_list(F.struct("part", "costs")))[
        "costs"
    ].alias("steps")
    groups_df = parts_df.groupBy(
        "conv_id", F.floor(F.col("part") / fan_in).alias("group")
    ).agg(cost_matrices)
    groups_df = tasks.checkpoint_and_clean_shuffle(
        groups_df.withColumnRenamed("group", "part")
    )

    def combine_costs(group):
        yield {**group, "costs": compose_costs(np.array(group["steps"])).tolist()}

    def assign_part_states(group):
        _, states = min_cost_path(
            np.array(group["steps"]), group["first"], group["last"]
        )
        for index, (first, last) in enumerate(zip(states, states[1:])):
            yield {
                "conv_id": group["conv_id"],
                "part": group["part"] * fan_in + index,
                "first": first,
                "last": last,
            }

    group_states_df = _find_boundary_states(
        tasks.map_rows(groups_df, combine_costs, _COSTS_SCHEMA),
        max_part_index // fan_in,
        fan_in,
    )
    with_states_df = join_null_safe(groups_df, group_states_df, _PART_KEYS, "inner")
    return tasks.map_rows(
        with_states_df,
        assign_part_states,
        "conv_id long, part long, first int, last int",
    )


def _render_part(
    part: dict, automaton: Automaton, template: ChatTemplate
) -> Iterator[dict]:
    cost, states = min_cost_path(
        automaton.steps(part["role"], part["is_last"]), part["first"], part["last"]
    )
    transitions = [automaton.moves[pair] for pair in zip(states, states[1:])]
    fragments = []
    n_chars = 0
    rendered_roles = []
    spans = []
    for prev_state, state, transition, text in zip(
        states, states[1:], transitions, [*part["text"], None]
    ):
        role, text = automaton.role_of[state], text or ""
        if transition.merged:
            prefix = template.joint
        else:
            prefix = template.closing if prev_state != START else ""
            prefix += "".join(
                template.opening.format(role=inserted_role) + template.closing
                for inserted_role in transition.inserted
            )
            rendered_roles += transition.inserted
            if state != END:
                prefix += template.opening.format(role=role)
                rendered_roles.append(role)
        fragments += [prefix, text]
        n_chars += len(prefix) + len(text)
        if text and role == template.trained_role:
            spans.append({"start": n_chars - len(text), "stop": n_chars})

    input_roles = map(automaton.known_role, part["role"])
    repaired_roles = (automaton.role_of[state] for state in states[1:])
    yield {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(part["role"]),
        "cost": cost,
        "n_merged": sum(transition.merged for transition in transitions),
        "n_relabelled": sum(
            old != new for old, new in zip(input_roles, repaired_roles)
        ),
        "n_inserted": sum(len(transition.inserted) for transition in transitions),
        "roles": rendered_roles,
        "text": "".join(fragments),
        "trained_spans": spans,
    }
