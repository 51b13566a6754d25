"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from basketwatch.llm import edit_search, queries
from basketwatch.llm.conversations import repair_conversations
from basketwatch.llm.edit_search import (
    EditCosts,
    audit,
    find_min_cost_paths,
    build_layers,
)
from basketwatch.llm.transcripts import repair_report, repaired_turns
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora

# With these costs, inserting a turn is often cheaper than deleting one.
LOW_INSERT_COSTS = EditCosts(rerole=2, delete=4, insert=1, truncated=2)

FAULT_BY_CONDITION = {
    edit_search.SOUND: None,
    edit_search.TRUNCATED: "truncated",
    edit_search.WORTHLESS: "blank",
}


def make_conversations_df(spark, rows):
    return corpora.make_table_df(spark, rows, "conversations")


def generate_malformed_conversation(conv_id, num_turns):
    rng = random.Random(f"{conv_id} {num_turns}")
    for turn in range(num_turns):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 6
            + ["user", "system", "agent", "tool", "", None]
        )
        text = rng.choice(
            [f"Turn {turn}."] * 6
            + [f"Cut {turn}", "Again?\n", "é!\xa0", " \t\x0b", "", None]
        )
        yield conv_id, rng.choice([2 * turn] * 8 + [0, None]), role, text


def test_sample_repairs_match_brute_force(spark, sample):
    turns = corpora.read(sample, "conversations", "conv_id", "turn", "role", "text")
    assert_rows_equal(
        queries.conversation_repairs(spark, sample),
        brute_force.conversation_repairs(turns),
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Good morning! "),
        (5, "user", "And then"),
        (6, "assistant", None),
    ]
    conflicting_columns = {
        name: F.lit("own")
        for name in ("key", "rank", "part", "count", "fault", "cost", "ways", "turns")
    }
    [row] = repair_conversations(
        make_conversations_df(spark, [(7, *turn) for turn in turns]).withColumns(
            conflicting_columns
        )
    ).collect()
    assert row.messages == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Good morning! "),
    ]
    assert (row.audit, row.cost) == ("KKDRDD", 7)
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        2,
        1,
        1,
        1,
        3,
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), LOW_INSERT_COSTS, EditCosts(1, 1, 1, 0)]
)
def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break(costs):
    for rows in (
        rows
        for length in range(4)
        for rows in product(product("sua?", FAULT_BY_CONDITION), repeat=length)
    ):
        encoded_turns = (
            edit_search.OPENING + "".join(map("".join, rows)) + edit_search.CLOSING
        )
        [path] = find_min_cost_paths(build_layers(encoded_turns, costs))
        expected = brute_force.find_min_cost_repair(
            rows, [FAULT_BY_CONDITION[condition] for _, condition in rows], costs
        )
        assert (path.cost, audit(path)) == expected[:2]


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [(EditCosts(), 32), (EditCosts(), 3), (LOW_INSERT_COSTS, 2)],
)
def test_repairs_are_independent_of_chunk_size(spark, costs, part_turns):
    lengths = {None: 40, -1: 70, **{conv_id: 1 + conv_id % 12 for conv_id in range(60)}}
    turns = [
        turn
        for conv_id, length in lengths.items()
        for turn in generate_malformed_conversation(conv_id, length)
    ]
    turns += [(100, None, "user", " ")] * 35 + [
        (101, 0, "user", "x" * 500_000 + "."),
        (101, 1, "user", "Long!"),
    ]
    report_df = repair_report(
        repair_conversations(make_conversations_df(spark, turns), costs, part_turns)
    )
    assert_rows_equal(report_df, brute_force.conversation_repairs(turns, costs))


@pytest.mark.parametrize(
    ("costs", "part_turns"), [(EditCosts(), 500), (LOW_INSERT_COSTS, 8)]
)
def test_repaired_turns_are_numbered_consecutively_and_match_transcript_digest(
    spark, costs, part_turns
):
    lengths = {None: 40, -1: 60, **{conv_id: 1 + conv_id % 12 for conv_id in range(24)}}
    turns = [
        turn
        for conv_id, length in lengths.items()
        for turn in generate_malformed_conversation(conv_id, length)
    ]
    turns += [(100, None, "user", " ")] * 20
    repaired_df = repaired_turns(
        repair_conversations(make_conversations_df(spark, turns), costs, part_turns)
    )
    lines = defaultdict(list)
    for conv_id, turn, role, text in sorted(
        repaired_df.collect(), key=lambda row: row.turn
    ):
        assert turn == len(lines[conv_id])
        lines[conv_id].append(f"{role}:{text}")
    digests = {
        conv_id: digest
        for conv_id, *_, digest in brute_force.conversation_repairs(turns, costs)
    }
    assert 100 not in lines and lines.keys() <= digests.keys()
    assert {
        conv_id: brute_force.sha256("\n".join(lines[conv_id])) for conv_id in digests
    } == digests


def test_long_conversation_is_repaired_in_bounded_chunks(spark):
    role = F.when((F.col("id") % 2 == 0) | (F.col("id") % 100 == 1), "user").otherwise(
        "assistant"
    )
    text = F.format_string("Turn %d.", "id")
    turns_df = (
        spark.range(20_000)
        .select(F.lit(1), "id", role, text)
        .toDF("conv_id", "turn", "role", "text")
    )
    chunks_df = repair_conversations(turns_df)
    assert chunks_df.select(F.count("*"), F.max(F.size("messages"))).first() == (
        625,
        32,
    )
    assert repair_report(chunks_df).select("cost", "audit").first() == (
        200,
        ("KR" + "K" * 98) * 200,
    )


def test_transposition_table_keeps_search_tractable_with_many_ties():
    encoded_turns = edit_search.OPENING + "?." * 201 + edit_search.CLOSING
    [path] = find_min_cost_paths(
        build_layers(encoded_turns, EditCosts(rerole=2, delete=3))
    )
    assert (path.cost, audit(path)) == (403, "D" + "R" * 200)


@pytest.mark.parametrize(
    "options",
    [
        {"costs": EditCosts(insert=0)},
        {"costs": EditCosts(truncated=-1)},
        {"part_turns": 1},
    ],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError, match="must"):
        repair_conversations(make_conversations_df(spark, []), **options)
