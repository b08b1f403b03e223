"""Test transcript parsing against exhaustive search and labelled turns. All chats are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from paysieve.llm.transcripts import (
    ChatTemplate,
    parse_transcripts,
    train_transcript_model,
    viterbi,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples, values

PART_SCHEMA = {"conv_id": "bigint", "part": "bigint", "text": "string"}
LABELLED_SCHEMA = (
    "text string, labels array<struct<role: string, opens: boolean>>, is_first boolean"
)
ROLE_PREFIX_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "[setup] ", "user": "[me] ", "assistant": "[bot] "},
    {"system": "## Rules\n", "user": "## Question\n", "assistant": "## Answer\n"},
]
COMPACT_TEMPLATE = ChatTemplate("<%s>", "|")


def generate_chat(seed: int) -> tuple[str, list[tuple], str]:
    """Return a random transcript, its per-line labels and its `COMPACT_TEMPLATE` rendering."""
    rng = random.Random(seed)
    style = rng.choice(ROLE_PREFIX_STYLES)
    lines, labels, rendered = [], [], ""
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(
        1, 4
    ):
        text = generate_text(rng.randint(1, 20), rng.random())
        text += rng.choice([" "] * 4 + ["\n"] * 3 + ["\n\n", "\nNote: "])
        text += generate_text(rng.randint(1, 20), rng.random())
        turn_lines = (style[role] + text).split("\n")
        lines += turn_lines
        labels += [(role, i == 0) for i in range(len(turn_lines))]
        rendered += f"<{role}>{text}|"
    return "\n".join(lines), labels, rendered


def create_transcripts_df(spark, rows):
    return create_df(spark, [dict(zip(PART_SCHEMA, row)) for row in rows], PART_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(*generate_chat(seed)[:2], True) for seed in range(200)]
    rows += [
        (None, [], True),
        ("x", None, True),
        ("x\ny", [None, ("narrator", True)], None),
    ]
    return train_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("exit", [None, 2])
def test_viterbi_matches_exhaustive_search(exit):
    step_scores = np.random.default_rng(0).normal(size=(6, 4, 3))
    paths = [path for path in product(range(3), repeat=6) if exit in (None, path[-1])]
    best_path = max(
        paths,
        key=lambda path: sum(
            s[transition] for s, transition in zip(step_scores, pairwise((3, *path)))
        ),
    )
    assert viterbi(step_scores, 3, exit) == list(best_path)


def test_parses_unseen_chats(spark, model):
    chats = [generate_chat(seed) for seed in range(200, 300)]
    transcripts_df = create_transcripts_df(
        spark, [(n, 0, chat[0]) for n, chat in enumerate(chats)]
    )
    parsed = collect_tuples(
        parse_transcripts(transcripts_df, model, COMPACT_TEMPLATE),
        "conv_id",
        "rendered",
    )
    assert [rendered for _, rendered in parsed] == [chat[2] for chat in chats]


def test_infers_unknown_speaker_roles_from_position(spark, model):
    utterance = generate_text(15)
    text = "\r\n".join(
        f"{name}: {utterance}" for name in ("User", "Zed", "Note", "Kim", "Assistant")
    )
    assert values(
        parse_transcripts(create_transcripts_df(spark, [(1, 0, text)]), model),
        "rendered",
    ) == [
        f"<|im_start|>user\n{utterance}<|im_end|>\n"
        f"<|im_start|>assistant\n{utterance}\nNote: {utterance}<|im_end|>\n"
        f"<|im_start|>user\n{utterance}<|im_end|>\n"
        f"<|im_start|>assistant\n{utterance}<|im_end|>\n"
    ]


@pytest.mark.parametrize("part_lines", [100, 2])
def test_multipart_transcript_parses_same_as_unsplit(spark, model, part_lines):
    # Only the first and last markers identify a role, so roles must propagate across parts.
    utterance = generate_text(15)
    lines = [
        "User: start",
        *[f"Zed: {utterance}", utterance, f"Kim: {utterance}"] * 2_000,
    ]
    lines.append("Assistant: end")
    chunks = [
        "\n".join(lines[i : i + part_lines]) for i in range(0, len(lines), part_lines)
    ]
    parts = enumerate([None, *chunks[1:5], "", *chunks[5:], None], -9)
    rows = [
        (1, 0, "\n".join(lines)),
        (2, None, chunks[0]),
        *((2, n, text) for n, text in parts),
    ]
    parsed = parse_transcripts(
        create_transcripts_df(spark, rows).repartition(5), model, COMPACT_TEMPLATE
    )
    rendered_unsplit, *rendered_parts = (
        row[-1] for row in collect_tuples(parsed, "conv_id", "part", "rendered")
    )
    assert (
        rendered_unsplit.count(
            f"<assistant>{utterance}\n{utterance}|<user>{utterance}|"
        )
        == 2_000
    )
    assert "".join(rendered_parts) == rendered_unsplit


def test_handles_null_blank_and_duplicate_rows(spark, model):
    rows = [
        (None, None, "User: a"),
        (None, 0, "Assistant: b"),
        (1, 0, None),
        (2, 0, " \n"),
    ]
    rows += [(3, 0, "User: x"), (3, 0, "User: y"), (3, 0, "User: y")]
    parsed = parse_transcripts(
        with_conflicting_columns(create_transcripts_df(spark, rows)),
        model,
        COMPACT_TEMPLATE,
    )
    assert collect_tuples(parsed, "conv_id", "part", "rendered") == [
        (None, None, "<user>a"),
        (None, 0, "|<assistant>b|"),
        (1, 0, ""),
        (2, 0, ""),
        (3, 0, "<user>y|"),
    ]


def test_empty_tables(spark, model):
    assert parse_transcripts(create_transcripts_df(spark, []), model).collect() == []
    empty_model = train_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    parsed = parse_transcripts(
        create_transcripts_df(spark, [(1, 0, "Kim: a")]), empty_model, COMPACT_TEMPLATE
    )
    assert values(parsed, "rendered") == ["<system>a|"]
