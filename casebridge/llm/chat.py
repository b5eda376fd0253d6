"""Chat formatting using only built-in Spark functions.

A template defines a finite-state machine over roles. Each turn triggers a transition, which
validates the turn order, and emits its role's segments, each with a loss mask flag. Control tokens
in message text are escaped, so a message cannot inject a turn.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from casebridge.operators.relational import join_lookup

BLOCK_TURNS = 1024
REJECTED_STATE = -1


@dataclass(frozen=True)
class Role:
    """A role's delimiters, and whether its text and closing delimiter contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format and the valid role sequences.

    ``transitions`` maps each state and role to the next state; its first key is the initial state.
    A role missing from ``roles`` is formatted as ``other``, with its name and ``name_end`` before
    its text. Every delimiter must start with one of the control tokens in ``controls``.
    """

    begin: str
    roles: Mapping[str, Role]
    other: Role
    name_end: str
    controls: Sequence[str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]

    def __post_init__(self) -> None:
        roles = [*self.roles.values(), self.other]
        for delimiter in (
            self.name_end,
            *chain(*((role.opening, role.closing) for role in roles)),
        ):
            if not delimiter.startswith(tuple(self.controls)):
                raise ValueError(
                    f"The mark {delimiter!r} doesn't begin with a control string"
                )
        for first, second in product(self.controls, repeat=2):
            suffixes = [first[start:] for start in range(1, len(first))]
            overlaps = any(
                suffix.startswith(second) or second.startswith(suffix)
                for suffix in suffixes
            )
            if overlaps or not suffixes or "\\" in first:
                raise ValueError(f"{first!r} can't be escaped without ambiguity")


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss=True),
    },
    other=Role("[ROLE]", "[/ROLE]"),
    name_end="[TEXT]",
    controls="<s> </s> [SYSTEM] [/SYSTEM] [INST] [/INST] [ANSWER] [ROLE] [/ROLE] [TEXT]".split(),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=["answered"],
)


def _control_token_pattern(template: ChatTemplate, infix: str) -> str:
    """Build a regex matching ``infix`` after the first character of a control token, escaped or not."""
    return "|".join(
        rf"(?<={re.escape(token[0])}){infix}(?=\\*+{re.escape(token[1:])})"
        for token in template.controls
    )


def _replace_in_control_tokens(
    text: Column, template: ChatTemplate, infix: str, replacement: str
) -> Column:
    first_chars = sorted({token[0] for token in template.controls})
    may_contain_token = greatest(
        lit(False), *[text.contains(char) for char in first_chars]
    )
    replaced = regexp_replace(
        text, _control_token_pattern(template, infix), replacement
    )
    return when(may_contain_token, replaced).otherwise(text)


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    r"""Escape each control token with a backslash: ``</s>`` becomes ``<\/s>``.

    Tokens that are already escaped get an additional backslash, which keeps escaping reversible.
    All other text is unchanged.
    """
    return _replace_in_control_tokens(text, template, "", r"\\")


def unescape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Reverse ``escape``."""
    return _replace_in_control_tokens(text, template, r"\\", "")


def _segment(text: str | Column, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return each row's ``conv_id, turn, role`` and formatted ``segments``, without a shuffle.

    Null text is treated as empty, and a null role as an unknown role with an empty name.
    """
    role, body = col("role"), col("body")
    escaped = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        escape(coalesce("text", lit("")), template).alias("body"),
    )

    def build_segments(spec: Role, opening: str | Column) -> Column:
        closing = _segment(spec.closing, spec.closing_loss)
        return array(_segment(opening), _segment(body, spec.loss), closing)

    known_role_cases = [
        when(role == name, build_segments(spec, spec.opening))
        for name, spec in template.roles.items()
    ]
    fallback_opening = concat(
        lit(template.other.opening), escape(role, template), lit(template.name_end)
    )
    segments = coalesce(
        *known_role_cases, build_segments(template.other, fallback_opening)
    )
    return escaped.select("conv_id", "turn", "role", segments.alias("segments"))


def check_turn_order(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Validate the turn order of each ``conv_id``, returning ``valid`` and ``accepted_turns``.

    ``accepted_turns`` counts the turns before the first invalid transition. A conversation that ends
    in a non-final state is invalid even if all its turns are accepted. Each block of turn numbers is
    evaluated from every state and the results are composed in order, which distributes long
    conversations across tasks.
    """
    state_ids = {state: index for index, state in enumerate(template.transitions)}
    roles = sorted(set(chain(*template.transitions.values())))
    next_states = [
        [
            state_ids.get(transitions.get(role), REJECTED_STATE)
            for transitions in template.transitions.values()
        ]
        for role in roles
    ]
    transition_table = map_from_arrays(lit(roles), lit(next_states))

    def make_accumulator(state: int | Column, accepted: int | Column) -> Column:
        return struct(
            lit(state).alias("state"), lit(accepted).cast("long").alias("accepted")
        )

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = coalesce(
            get(try_element_at(transition_table, turn.role), acc.state),
            lit(REJECTED_STATE),
        )
        return make_accumulator(
            state, acc.accepted + (state != REJECTED_STATE).cast("long")
        )

    def apply_block(acc: Column, block: Column) -> Column:
        outcome = get(block.outcomes, acc.state)
        updated = make_accumulator(outcome.state, acc.accepted + outcome.accepted)
        return when(acc.state == REJECTED_STATE, acc).otherwise(updated)

    steps = collect_list(struct("turn", coalesce("role", lit("")).alias("role")))
    blocks = turns.groupBy(
        "conv_id", floor(col("turn") / block_turns).alias("block")
    ).agg(sort_array(steps).alias("steps"))
    outcomes = [
        aggregate("steps", make_accumulator(state, 0), apply_turn)
        for state in state_ids.values()
    ]
    block = struct(isnull("block"), "block", array(*outcomes).alias("outcomes"))
    final_acc = aggregate(
        sort_array(collect_list(block)), make_accumulator(0, 0), apply_block
    )
    is_final = col("end.state").isin(
        [state_ids[state] for state in template.final_states]
    )
    return (
        blocks.groupBy("conv_id")
        .agg(final_acc.alias("end"))
        .select(
            "conv_id",
            is_final.alias("valid"),
            col("end.accepted").alias("accepted_turns"),
        )
    )


def _collect_example_segments(template: ChatTemplate) -> Column:
    """Aggregate formatted turns into the ``segments`` of one example."""
    turn = struct(isnull("turn"), "turn", "role", "segments")
    turn_segments = flatten(sort_array(collect_list(turn))["segments"])
    return concat(array(_segment(template.begin)), turn_segments).alias("segments")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Build one training example per ``conv_id`` with ``segments, text, valid, accepted_turns``.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, and rows with a null ``conv_id`` form one conversation. Invalid conversations are
    still formatted in full. Extra columns are ignored. Each example must fit in a single row, like a
    document; for longer conversations, use ``format_conversation_parts``.
    """
    # Unlike a null-safe comparison, a struct key lets the join reuse the groupBy's partitioning.
    join_key = struct("conv_id").alias("example")
    examples = (
        format_turns(turns, template)
        .groupBy(join_key)
        .agg(_collect_example_segments(template))
    )
    validated = examples.join(
        check_turn_order(turns, template).select(join_key, "*"), "example"
    )
    text = array_join("segments.text", "").alias("text")
    return validated.select("conv_id", "segments", text, "valid", "accepted_turns")


def format_conversation_parts(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Like ``format_conversations``, with one example per ``part`` of ``block_turns`` turn numbers.

    This avoids collecting all the text of a long conversation in one task. Each turn belongs to
    exactly one part (null if its turn number is null), and each part starts with the template's
    ``begin`` token. ``valid`` and ``accepted_turns`` apply to the whole conversation, so a part may
    start with an assistant turn.
    """
    join_key = struct("conv_id").alias("conversation")
    part = floor(col("turn") / block_turns).alias("part")
    parts = (
        format_turns(turns, template)
        .groupBy(join_key, part)
        .agg(_collect_example_segments(template))
    )
    validation_results = check_turn_order(turns, template, block_turns).select(
        join_key, "*"
    )
    text = array_join("segments.text", "").alias("text")
    validated = join_lookup(parts, validation_results, ["conversation"])
    return validated.select(
        "conv_id", "part", "segments", text, "valid", "accepted_turns"
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs, one per turn."""
    openings = [spec.opening for spec in (*template.roles.values(), template.other)]

    def strip_delimiters(raw_turn: Column, spec: Role) -> Column:
        length = F.length(raw_turn) - len(spec.opening) - len(spec.closing)
        return substring(raw_turn, len(spec.opening) + 1, length)

    def split_role_and_text(raw_turn: Column) -> Column:
        known_role_cases = [
            when(
                raw_turn.startswith(spec.opening),
                array(lit(name), strip_delimiters(raw_turn, spec)),
            )
            for name, spec in template.roles.items()
        ]
        fallback = split(
            strip_delimiters(raw_turn, template.other), re.escape(template.name_end), 2
        )
        return coalesce(*known_role_cases, fallback)

    def unescape_turn(pair: Column) -> Column:
        role = unescape(pair[0], template)
        body = unescape(pair[1], template)
        return struct(role.alias("role"), body.alias("text"))

    content = substr(text, lit(len(template.begin) + 1))
    raw_turns = split(content, f"(?={'|'.join(map(re.escape, openings))})")
    return transform(transform(raw_turns, split_role_and_text), unescape_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Concatenate, in order, the unescaped text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment.text, template)), ""
    )
