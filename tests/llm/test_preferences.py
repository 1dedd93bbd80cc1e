"""Preference pair formatting tests. All chat turns are synthetic."""

import random
from itertools import takewhile

from pyspark.sql import functions as F

from formline.llm.preferences import SIDES, ChatTemplate, format_preferences
from formline.sources.tables import create_local_dataframe
from tests.support import get_executed_plan

SIMPLE_TEMPLATE = ChatTemplate(
    opening="[", after_role="]", closing=".", separator=" ", trained_role="a"
)


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_trained_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_formats_preference_pair_as_chatml(spark):
    prompt_turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen_df = make_turns_df(
        spark,
        [
            *prompt_turns,
            (1, 3, "assistant", "😀4"),
            (1, 4, "user", "Thanks"),
            (1, 5, "assistant", "Bye"),
        ],
    )
    pairs_df = format_preferences(
        chosen_df,
        make_turns_df(
            spark, [*prompt_turns, (1, 3, "assistant", "5"), (1, 4, "user", "Thanks")]
        ),
    )
    (pair,) = pairs_df.collect()

    assert pair.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in prompt_turns
    )
    assert (
        pair.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert [get_trained_spans(pair, side) for side in SIDES] == [
        ["😀4<|im_end|>", "Bye<|im_end|>"],
        ["5<|im_end|>"],
    ]
    assert (pair.part, pair.prompt_turns, pair.usable) == (0, 3, True)
    assert not any(
        keyword in get_executed_plan(pairs_df) for keyword in ("Python", "Arrow")
    )


def test_multipart_pairs_match_python_reference(spark, short_segments):
    rng = random.Random(8)

    def generate_turns(limit):
        return [
            (rng.choice("ua"), rng.choice(["x", "é😀", ""]))
            for _ in range(rng.randrange(limit))
        ]

    def render_conversation(conversation):
        return "".join(f"[{role}]{text}. " for role, text in conversation)

    prefixes = [[("u", "go"), *generate_turns(300 if i < 3 else 9)] for i in range(150)]
    pairs = [
        {side: prefix + generate_turns(7) for side in SIDES} for prefix in prefixes
    ]
    turn_dfs = [
        make_turns_df(
            spark,
            [
                (pair_id, step * i, *turn)
                for pair_id, pair in enumerate(pairs)
                for i, turn in enumerate(pair[side])
            ],
        )
        for side, step in zip(SIDES, (1, 10), strict=True)
    ]
    rows = (
        format_preferences(*turn_dfs, SIMPLE_TEMPLATE, turns_per_part=4)
        .orderBy("conv_id", "part")
        .collect()
    )

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_length = len(
            list(
                takewhile(
                    lambda turns: turns[0] == turns[1],
                    zip(*pair.values(), strict=False),
                )
            )
        )
        responses = {
            side: [
                f"{text}." for role, text in pair[side][prefix_length:] if role == "a"
            ]
            for side in SIDES
        }
        assert {(part.prompt_turns, part.usable) for part in parts} == {
            (prefix_length, all(responses.values()))
        }
        assert "".join(part.prompt for part in parts) == render_conversation(
            pair["chosen"][:prefix_length]
        )
        for side in SIDES:
            assert "".join(part[side] for part in parts) == render_conversation(
                pair[side][prefix_length:]
            )
            assert [
                response for part in parts for response in get_trained_spans(part, side)
            ] == responses[side]


def test_handles_edge_case_turns_and_empty_input(spark):
    long_text = "y" * 2_000_000
    shared_turns = [
        (1, None, "a", "last"),
        (1, 5, None, None),
        (None, 0, "u", "b"),
        (None, 0, "a", "b"),
        (4, 0, "u", long_text),
    ]
    chosen_df = make_turns_df(
        spark,
        [
            *shared_turns,
            (2, 0, "a", "only"),
            (3, 0, "a", "again"),
            (3, 0, "a", "again"),
        ],
    )
    rejected_df = make_turns_df(spark, [*shared_turns[::-1], (3, 0, "a", "again")])
    conflicting_df = chosen_df.withColumns(
        {
            name: F.lit(0)
            for name in ("side", "pair", "part", "place", "chosen", "prompt")
        }
    )
    actual_df = format_preferences(
        conflicting_df, rejected_df, SIMPLE_TEMPLATE
    ).orderBy("conv_id")

    assert actual_df.select(
        "conv_id", "prompt", "chosen", "rejected", "usable"
    ).collect() == [
        (None, "[a]b. [u]b. ", "", "", False),
        (1, "[unknown]. [a]last. ", "", "", False),
        (2, "", "[a]only. ", "", False),
        (3, "[a]again. ", "[a]again. ", "", False),
        (4, f"[u]{long_text}. ", "", "", False),
    ]
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
