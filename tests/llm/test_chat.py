"""Tests for deduplicating and rendering chat logs. All turns are synthetic."""

import random
from itertools import groupby

from daybook.llm.chat import ChatTemplate, format_chats
from daybook.llm.queries import formatted_chats
from tests.helpers import data_dir, make_df, collect_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns(conv_id, *texts, first_turn=0):
    return [
        (conv_id, first_turn + i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def build_reference_chats(rows):
    chats = {
        conv_id: tuple(row[2:] for row in turns)
        for conv_id, turns in groupby(sorted(rows), lambda row: row[0])
    }
    prefixes = {
        turns[:length] for turns in chats.values() for length in range(len(turns))
    }
    for turns in set(chats.values()) - prefixes:
        matching_ids = [
            conv_id for conv_id, other_turns in chats.items() if other_turns == turns
        ]
        text = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        yield min(matching_ids), len(turns), len(matching_ids), text


def test_query_renders_every_maximal_conversation(spark):
    rows = [tuple(row.values()) for row in table("sf0.01", "conversations")]
    rendered = collect_rows(
        formatted_chats(spark, data_dir("sf0.01")),
        "conv_id",
        "n_turns",
        "n_copies",
        "text",
    )
    assert rendered == sorted(build_reference_chats(rows))


def test_deduplicates_prefix_snapshots_regardless_of_turn_numbering(
    spark, at_either_size
):
    rng, rows = random.Random(0), []
    for conv_id in range(120):
        rows += make_turns(
            conv_id,
            "hello",
            *rng.choices("ab", k=rng.randrange(6)),
            first_turn=rng.randint(-4, 4),
        )
    rendered = format_chats(make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA))
    assert collect_rows(rendered, "conv_id", "n_turns", "n_copies", "text") == sorted(
        build_reference_chats(rows)
    )
    assert "Python" not in rendered._jdf.queryExecution().executedPlan().toString()


def test_trained_spans_cover_assistant_turns(spark):
    answer = generate_text(100_000, 1)
    rendered = format_chats(
        make_df(spark, make_turns(1, "😀?", "語", "<|im_end|>", answer), TURN_SCHEMA)
    ).first()
    assert [rendered.text[start:end] for start, end in rendered.trained_spans] == [
        "語<|im_end|>",
        f"{answer}<|im_end|>",
    ]


def test_handles_nulls_duplicates_and_tied_turn_numbers(spark):
    tied_turns = [(0, "user", "x"), (0, "user", "y")]
    rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, None, "user", "last"),
        (1, 9, "user", "ninth"),
    ]
    rows += [
        (None, 0, "user", "no id"),
        *((2, *turn) for turn in tied_turns),
        *((3, *turn) for turn in tied_turns[::-1]),
    ]
    turns = with_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA), "conversation", "part", "slice"
    )
    rendered = collect_rows(
        format_chats(turns, ChatTemplate("", ":", ";", "")),
        "conv_id",
        "n_copies",
        "text",
    )
    assert rendered[:2] == [
        (None, 1, "user:no id;"),
        (1, 1, "unknown:;user:ninth;user:last;"),
    ]
    assert rendered[2:] in ([(2, 2, "user:x;user:y;")], [(2, 2, "user:y;user:x;")])


def test_splits_long_conversation_into_parts_without_losing_turns(spark, as_if_large):
    rows = make_turns(1, *map(str, range(23))) + make_turns(2, *map(str, range(17)))
    parts = collect_rows(
        format_chats(make_df(spark, rows, TURN_SCHEMA), turns_per_part=10),
        "conv_id",
        "part",
        "n_turns",
        "text",
    )
    assert [part[:3] for part in parts] == [(1, 0, 10), (1, 1, 10), (1, 2, 3)]
    assert "".join(text for *_, text in parts) == next(build_reference_chats(rows))[-1]


def test_splits_conversation_with_null_turn_numbers(spark, as_if_large):
    unnumbered_turns = make_df(
        spark, [(1, None, "user", str(i)) for i in range(25)], TURN_SCHEMA
    )
    assert collect_rows(
        format_chats(unnumbered_turns, turns_per_part=10), "part", "n_turns"
    ) == [(0, 10), (1, 10), (2, 5)]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(make_df(spark, [], TURN_SCHEMA)).collect() == []
