"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, posexplode

from casebridge.llm import chat, jobs
from casebridge.llm.chat import INSTRUCT_TEMPLATE, Role
from tests.support import make_df, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}

TAGGED_TEMPLATE = replace(
    INSTRUCT_TEMPLATE,
    begin="",
    roles={
        "user": Role("<|open|>user\n", "<|end|>\n"),
        "assistant": Role("<|open|>bot\n", "<|end|>"),
    },
    other=Role("<|other|>", "<|end|>"),
    name_end="<|says|>",
    controls=["<|open|>", "<|end|>", "<|other|>", "<|says|>"],
)


def make_adversarial_turns(template) -> list[tuple]:
    rng = random.Random(10)
    escaped = [
        control[0] + "\\" * k + control[1:]
        for control in template.controls
        for k in (1, 2)
    ]
    fragments = [
        *template.controls,
        *escaped,
        *"<[\\/]>$ \n😀",
        "s>",
        "INST]",
        "|end|>",
        "ok",
    ]
    roles = [*ROLES.values(), "", template.name_end, "user[/INST]"]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in range(150)
        for turn in range(4)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_simple_conversation(spark):
    turns = [
        (1, 5, "assistant", "No </s> here"),
        (1, 0, "system", "Be brief"),
        (1, 2, "user", "a\\b"),
    ]
    [example] = chat.format_conversations(make_df(spark, TURN_SCHEMA, turns)).collect()
    assert (
        example.text
        == "<s>[SYSTEM]Be brief[/SYSTEM][INST]a\\b[/INST][ANSWER]No <\\/s> here</s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "No <\\/s> here"
    ]
    assert (example.valid, example.accepted_turns) == (True, 3)


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, template):
    turns = make_adversarial_turns(template)
    examples = chat.format_conversations(
        make_df(spark, TURN_SCHEMA, turns).repartition(5), template
    )
    parsed_turns = examples.select(
        "conv_id", posexplode(chat.parse_turns(col("text"), template))
    )
    assert rows(parsed_turns, "conv_id pos col.role col.text") == turns


def test_digests_use_only_built_in_functions(spark, capsys):
    turns = make_adversarial_turns(INSTRUCT_TEMPLATE)
    expected = []
    for conv_id in range(150):
        conv_turns = [
            (role, text)
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        expected.append(
            (
                conv_id,
                4,
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests = jobs.compute_chat_digests(make_df(spark, TURN_SCHEMA, turns))
    assert (
        rows(digests, "conv_id n_turns turns_sha256 loss_chars loss_sha256") == expected
    )
    digests.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("block_turns", [2, 1024])
def test_state_machine_accepts_exactly_the_valid_turn_orders(spark, block_turns):
    orders = [
        "".join(order) for size in range(1, 6) for order in product(ROLES, repeat=size)
    ]
    turns = [
        (i, k, ROLES[role], "")
        for i, order in enumerate(orders)
        for k, role in enumerate(order)
    ]
    result = chat.check_turn_order(
        make_df(spark, TURN_SCHEMA, turns), block_turns=block_turns
    )
    assert rows(result) == [
        (i, bool(re.fullmatch("s?(ua)+", order)), re.match("s?(ua)*u?", order).end())
        for i, order in enumerate(orders)
    ]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "[x " * 300_000
    turns = [
        (None, None, "assistant", None),
        (None, 7, "user", long_text),
        (1, 0, None, "?"),
    ]
    turns += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    examples = chat.format_conversations(make_df(spark, TURN_SCHEMA, turns))
    assert rows(examples, "conv_id text valid accepted_turns") == [
        (1, "<s>[ROLE][TEXT]?[/ROLE]", False, 0),
        (2, "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]", False, 1),
        (None, f"<s>[INST]{long_text}[/INST][ANSWER]</s>", True, 2),
    ]


@pytest.mark.parametrize(
    "change", [{"name_end": ":"}, {"controls": [*INSTRUCT_TEMPLATE.controls, "s>!"]}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)
