"""Repairing conversations, against a search over all edits. All turns are made up for the tests."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from seqlytics.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
    compute_transcript_digests,
)
from seqlytics.llm.tables import SCHEMAS
from seqlytics.llm.turn_alignment import (
    align,
    find_best_alignment,
    chain,
    find_segment_repairs,
)
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.repair_by_search import find_min_cost_repair, summarize_conversation
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_rows, rows


def parse_turns(symbols: str) -> list[tuple[str, str]]:
    return [
        (
            symbol.lower(),
            "" if symbol == "-" else f"{position}{'' if symbol.isupper() else '.'}",
        )
        for position, symbol in enumerate(symbols)
    ]


def described(segments_df):
    digests_df = compute_transcript_digests(
        get_repaired_turns(segments_df)
    ).withColumnRenamed("conv_id", "owner")
    joined_df = (
        build_repair_report(segments_df)
        .join(digests_df, F.expr("conv_id <=> owner"), "left")
        .drop("owner")
    )
    return joined_df.withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )


def test_cost_and_audit_match_exhaustive_search_for_all_short_conversations():
    for length in range(5):
        for symbols in map("".join, product("suaoSUA-", repeat=length)):
            assert (
                find_best_alignment(symbols)[:2]
                == find_min_cost_repair(parse_turns(symbols))[:2]
            ), symbols


def test_banded_alignment_finds_optimum_within_cost_limit():
    rng = random.Random(1)
    for _ in range(300):
        symbols = "".join(rng.choices("uaUAo-", k=rng.randrange(12)))
        roles = "ua" * rng.randrange(7)
        optimal = align(symbols, roles, 1000)
        assert (
            align(symbols, roles, optimal.cost) == optimal
            and align(symbols, roles, optimal.cost - 1) is None
        )


def test_chained_segment_repairs_match_full_conversation_repair():
    rng = random.Random(2)
    for _ in range(300):
        symbols = "".join(
            rng.choices("uasoUA-", [6, 6, 1, 1, 2, 2, 3], k=rng.randrange(3, 25))
        )
        boundaries = [0, *sorted(rng.sample(range(1, len(symbols)), 2)), len(symbols)]
        segments = [symbols[start:end] for start, end in pairwise(boundaries)]
        (path,) = chain(
            find_segment_repairs(segment, i == 0, i == 2)
            for i, segment in enumerate(segments)
        )
        audit = "".join(
            find_best_alignment(segment, *states).audit
            for segment, states in zip(segments, pairwise(path.via))
        )
        assert (
            (path.cost, audit)
            == find_best_alignment(symbols)[:2]
            == find_min_cost_repair(parse_turns(symbols))[:2]
        ), symbols


def test_repairs_example_conversation(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi there!\n"),
        (1, 5, "user", " \t"),
        (1, 6, "user", "How are"),
        (1, 7, "assistant", "Fine."),
        (1, 8, "user", "Bye."),
    ]
    segments_df = repair_conversations(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"])
    )
    assert rows(build_repair_report(segments_df)) == [
        (1, 2, 1, 1, 1, 4, 11, "KKDRDKKKI")
    ]
    assert get_repaired_turns(segments_df).orderBy("piece", "place").drop(
        "conv_id", "piece", "place"
    ).collect() == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hello?", "K", 1),
        ("assistant", "Hi there!\n", "R", 2),
        ("user", "How are", "K", 6),
        ("assistant", "Fine.", "K", 7),
        ("user", "Bye.", "K", 8),
        ("assistant", "", "I", None),
    ]


@pytest.mark.parametrize("piece_turns, fan_in", [(32, 256), (3, 6)])
def test_repairs_malformed_and_long_conversations_regardless_of_segment_size(
    spark, many_partitions, piece_turns, fan_in
):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", "User", "auditor", "", None]
    texts = [
        None,
        "",
        " \n",
        "\xa0",
        "Ja.",
        "Ja. ",
        "Nein",
        "好。",
        generate_text(0, 100_000) + "!",
    ]

    def make_turn(conv_id: int | None, turn_index: int) -> tuple:
        text = (
            rng.choices(texts, [9] * 8 + [1])[0]
            if rng.random() < 0.3
            else f"Turn {turn_index}."
        )
        role = rng.choice(roles) if rng.random() < 0.3 else roles[turn_index % 2]
        return (
            conv_id,
            rng.choices([turn_index, turn_index + 1, None], [20, 2, 1])[0],
            role,
            text,
        )

    turn_counts = {conv_id: rng.randrange(1, 9) for conv_id in range(100)} | {
        50: 300,
        None: 5,
    }
    turns = [
        make_turn(conv_id, turn_index)
        for conv_id, count in turn_counts.items()
        for turn_index in range(count)
    ]
    turns += [
        *[(200, 3, "user", "Again.")] * 70,
        (201, None, None, None),
        (202, -(2**40), "system", "Alone."),
    ]
    by_conversation = defaultdict(list)
    for conv_id, turn_index, role, text in turns:
        by_conversation[conv_id].append((turn_index, role or "", text or ""))

    df = add_conflicting_columns(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"]),
        "piece",
        "marks",
        "salt",
    ).repartition(4)
    segments_df = repair_conversations(df, piece_turns, fan_in)
    assert segments_df.agg(F.max(F.size("marks"))).first()[0] == piece_turns
    assert_rows(
        described(segments_df),
        [
            (conv_id, *summarize_conversation(group))
            for conv_id, group in by_conversation.items()
        ],
    )


def test_handles_empty_input(spark):
    assert (
        described(
            repair_conversations(
                create_small_dataframe(spark, [], SCHEMAS["conversations"])
            )
        ).count()
        == 0
    )
