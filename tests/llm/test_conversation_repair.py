"""Test conversation repair against a reference implementation. All turns are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm.conversation_repair import (
    EditCosts,
    audit_report,
    repair_conversations,
)
from postflow.llm.repair_grammar import Grammar, compute_ranks
from postflow.session import settings
from tests.llm.plain_repair import expected_audit_report
from tests.support import assert_rows_equal

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = "place first start symbols initial fault said steps cost audit edit position origin".split()
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "?", "", None]
TEXTS = ["Yes.", "No!", "Why? \n", "And then", "Sí. ", "😀", " \t\x0b", "", None]


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def random_turns(rng, conv_id, num_turns):
    def random_text():
        return (
            rng.choice(TEXTS)
            if rng.random() < 0.4
            else f"Line {rng.random()}{rng.choice('...-')}"
        )

    return [
        (
            conv_id,
            rng.choice([None, *range(-1, num_turns)]),
            rng.choice(ROLES),
            random_text(),
        )
        for _ in range(num_turns)
    ]


@pytest.mark.parametrize(
    "section_turns, costs",
    [
        (1 << 16, EditCosts()),
        (3, EditCosts()),
        (7, EditCosts(rerole=1, delete=1, insert=1, truncated=0)),
    ],
    ids=["whole", "in sections", "many ties"],
)
def test_repair_matches_reference_for_any_section_size(spark, section_turns, costs):
    rng = random.Random(section_turns)
    rows = [
        row
        for conv_id in [None, *range(400)]
        for row in random_turns(rng, conv_id, rng.randint(1, 9))
    ]
    rows += random_turns(rng, -1, 120) + rows[:30] + [(7, 3, "user", "x" * 2_000_000)]
    turns_df = make_turns_df(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = audit_report(
            repair_conversations(turns_df, costs, section_turns), turns_df
        )
        assert_rows_equal(report_df, list(expected_audit_report(rows, costs=costs)))


def test_repaired_turns_include_edit_codes(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello."),
        (1, 5, "user", "Goodbye."),
    ]
    repair = repair_conversations(make_turns_df(spark, rows))
    assert [
        tuple(row)
        for row in repair.turns.orderBy("position").drop("position").collect()
    ] == [
        (1, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hello?", "K"),
        (1, None, "assistant", "", "I"),
        (1, 2, "user", "Hello.", "K"),
        (1, 5, "assistant", "Goodbye.", "R"),
    ]
    # KKDRKI has the same cost, but ties are broken by ASCII order.
    assert_rows_equal(repair.report, [(1, 2, 0, 1, 0, 3, 10, "KKDIKR")])


@pytest.mark.parametrize(
    "costs, audits",
    [
        (EditCosts(delete=9), ["IR", "IRD"]),
        (EditCosts(rerole=9, delete=9), ["KII", "KDII"]),
    ],
)
def test_completes_system_only_conversation_when_cheaper_than_deleting(
    spark, costs, audits
):
    rows = [(1, 0, "system", "Be brief."), (2, 0, "system", "Hm."), (2, 1, "user", "")]
    turns_df = make_turns_df(spark, rows)
    expected = list(expected_audit_report(rows, costs=costs))
    assert [row[-2] for row in expected] == audits
    assert_rows_equal(
        audit_report(repair_conversations(turns_df, costs), turns_df), expected
    )


def test_handles_empty_conversations(spark):
    empty_df = make_turns_df(spark, [])
    repair = repair_conversations(empty_df)
    assert repair.turns.collect() == audit_report(repair, empty_df).collect() == []
    assert_rows_equal(
        audit_report(repair, make_turns_df(spark, [(4, 0, "user", "Hi.")] * 2)),
        list(expected_audit_report([], [4])),
    )


def test_repairs_very_long_conversation_in_bounded_sections(spark):
    turn_number = F.col("id")
    turns_df = (
        spark.range(300_000)
        .filter(turn_number % 1000 != 501)
        .select(
            F.lit(1).alias("conv_id"),
            turn_number.alias("turn"),
            F.when(turn_number % 2 == 0, "user").otherwise("assistant").alias("role"),
            F.concat(turn_number.cast("string"), F.lit(".")).alias("text"),
        )
    )
    (report,) = repair_conversations(turns_df).report.collect()
    assert report == (1, 300, 0, 0, 0, 300, 900, ("K" * 501 + "I" + "K" * 498) * 300)


def test_grammar_shares_rules_and_round_trips_sequences():
    cost = np.zeros((3, 1, 1), np.int64)
    grammar = Grammar(cost, compute_ranks(cost))
    sequences = [[2] + [0, 1] * count for count in range(1, 200)]
    roots = grammar.reduce(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert len(grammar.cost) < sum(map(len, sequences)) / 100
    states = np.zeros(len(roots), np.int64)
    assert (
        grammar.unfold(roots, states, states)[0].tolist()
        == np.concatenate(sequences).tolist()
    )
