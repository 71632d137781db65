"""Snapshot collapse against comparing whole conversations. All turns here are made up for the tests."""

import random
from collections import defaultdict

import pyarrow.parquet as pq

from slotmill.llm import chats, plans
from slotmill.llm.chats import ChatTemplate, format_chats
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def find_maximal_conversations(records) -> dict[int, tuple[int, str]]:
    turns_by_id = defaultdict(tuple)
    for conv_id, _, role, text in sorted(records):
        turns_by_id[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    prefixes = {
        turns[:length] for turns in turns_by_id.values() for length in range(len(turns))
    }
    ids_by_turns = defaultdict(list)
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[turns].append(conv_id)
    return {
        min(ids): (len(ids), "".join(turns))
        for turns, ids in ids_by_turns.items()
        if turns not in prefixes
    }


def reassemble_conversations(df) -> dict[int, tuple[int, str]]:
    conversations = {}
    for conv_id, _, n_copies, text in sorted(
        rows(df.select("conv_id", "part", "n_copies", "text"))
    ):
        conversations[conv_id] = n_copies, conversations.get(conv_id, (0, ""))[1] + text
    return conversations


def test_chat_transcripts_plan_renders_maximal_conversations(spark, data_root):
    records = [
        tuple(row.values())
        for row in pq.read_table(data_root / "sf0.1/conversations.parquet").to_pylist()
    ]
    result_df = plans.chat_transcripts(spark, str(data_root / "sf0.1")).select(
        "conv_id", "n_copies", "text"
    )
    assert_rows_equal(
        result_df,
        [
            (conv_id, *row)
            for conv_id, row in find_maximal_conversations(records).items()
        ],
    )


def test_handles_snapshots_branches_and_duplicates_across_parts(spark, monkeypatch):
    monkeypatch.setattr(chats, "_STRETCH_TURNS", 2)
    rng = random.Random(0)
    records = [
        (conv_id, turn, ("user", "assistant")[turn % 2], rng.choice("aaab"))
        for conv_id in range(200)
        for turn in range(rng.randint(1, 8))
    ]
    expected = find_maximal_conversations(records)
    assert (
        len(expected) < 100 and max(n_copies for n_copies, _ in expected.values()) > 1
    )
    assert (
        reassemble_conversations(
            format_chats(
                create_local_dataframe(spark, records, TURNS_SCHEMA), part_turns=3
            )
        )
        == expected
    )


def test_deduplicates_snapshots_regardless_of_turn_numbering(spark):
    def make_turns(conv_id, first_turn, texts):
        return [
            (conv_id, turn, "user", str(text))
            for turn, text in enumerate(texts, first_turn)
        ]

    records = (
        make_turns(1, 0, "ab")
        + make_turns(2, 1023, "abc")
        + make_turns(3, 0, range(1100))
        + make_turns(4, 1, range(1101))
    )
    assert_rows_equal(
        format_chats(create_local_dataframe(spark, records, TURNS_SCHEMA)).select(
            "conv_id", "n_turns"
        ),
        [(2, 3), (4, 1101)],
    )


def test_computes_spans_and_flags_template_markers_for_edge_case_rows(spark):
    long_text = "😀" * 300_000
    records = [
        (1, 0, "user", "é"),
        (1, 1, "bot", long_text),
        (1, 1, "bot", long_text),
        (1, None, "bot", None),
    ]
    records += [(2, 5, "user", "é"), (None, 0, "user", "lost"), (3, 0, None, "a]b")]
    records += [
        (4, 0, "user", "x"),
        (4, 0, "user", "y"),
        (5, 0, "user", "y"),
        (5, 0, "user", "x"),
    ]
    df = with_conflicting_columns(create_local_dataframe(spark, records, TURNS_SCHEMA))
    template = ChatTemplate("[", ":", "]", " ", "bot")
    first, second, tied = sorted(rows(format_chats(df, template)))
    assert first == (
        1,
        1,
        3,
        f"[user:é] [bot:{long_text}] [bot:] ",
        ((14, 300_015), (300_021, 300_022)),
        False,
    )
    assert second == (3, 1, 1, "[unknown:a]b] ", (), True)
    assert tied[:3] == (4, 2, 2)
    assert_rows_equal(format_chats(df.limit(0)), [])
