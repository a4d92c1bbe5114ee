"""Repair conversations with the minimum-cost edits that make their roles alternate.

A valid conversation is either empty or an optional system turn followed by one or more user/assistant
exchanges. Roles are matched on their first letter. The edits are Keep, Rerole, Delete and Insert, and a
conversation's *audit* is the string of their initials. Cost ties go to the first audit in ASCII order.

Each turn is encoded as one symbol for its role and fault, and ``repair_grammar`` solves many
conversations per batch. Turns are range-partitioned, sorted and split into bounded sections, so a
conversation can span any number of tasks. Combining the sections needs only one small matrix for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    list_array,
    map_slices,
    iter_slices,
)
from postflow.llm.joins import join_skewed_aggregate
from postflow.llm.repair_grammar import INFINITE_COST, Grammar, compute_ranks
from postflow.plans.materialize import materialize

MAX_SECTION_TURNS = 1 << 16

# A turn's symbol is 4 * role index + fault index. "?" represents any other role.
ROLES = "sua?"
FAULTS = (None, "truncated", "blank", "duplicate")
VALID_ROLE_PAIRS = ("su", "ua", "au")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = ".!?"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost something, and no cost may be negative")


@dataclass(frozen=True)
class RepairResult:
    """Output of ``repair_conversations``.

    ``turns`` holds the repaired turns: ``conv_id``, a ``position`` increasing within each conversation, the
    original ``turn`` (null if inserted), ``role``, ``text`` and the ``edit`` that produced the row.

    ``report`` has one row per conversation: ``gaps`` in its turn numbers, counts of ``blank``,
    ``duplicate`` and ``truncated`` turns and ``illegal`` role transitions, the ``cost`` and the ``audit``.
    The audit takes one byte per turn and is only aggregated if the column is selected.
    """

    turns: DataFrame
    report: DataFrame


def _next_expected_state(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


class _EditTable:
    """Minimum-cost edits for each symbol and state transition, and for ending in each state."""

    def __init__(self, costs: EditCosts):
        shape = (len(ROLES) * len(FAULTS), len(STATES), len(STATES))
        self.cost = np.full(shape, INFINITE_COST)
        self.audit = np.full(shape, "", "U3")
        for (symbol, (role, fault)), entry in product(
            enumerate(product(ROLES, FAULTS)), STATES
        ):
            penalty = costs.truncated if fault == "truncated" else 0
            # Try at most two insertions: a third would reach the same state as the first.
            for num_inserts, state in enumerate(
                [
                    entry,
                    _next_expected_state(entry),
                    _next_expected_state(_next_expected_state(entry)),
                ]
            ):
                options = [("D", costs.delete, state)]
                if fault not in ("blank", "duplicate"):
                    options.append(
                        ("R", costs.rerole + penalty, _next_expected_state(state))
                    )
                    if (state, role) in NEXT_STATE:
                        options.append(("K", penalty, NEXT_STATE[state, role]))
                for edit, cost, next_state in options:
                    cell = symbol, entry, next_state
                    candidate = (
                        cost + num_inserts * costs.insert,
                        "I" * num_inserts + edit,
                    )
                    self.cost[cell], self.audit[cell] = min(
                        candidate, (self.cost[cell], self.audit[cell])
                    )
        self.closing = np.array(
            [
                (
                    0
                    if state in ACCEPTING_STATES
                    else 1 if _next_expected_state(state) in ACCEPTING_STATES else 2
                )
                for state in STATES
            ]
        )
        self.closing_cost = self.closing * costs.insert

    def parse(self, sequences: pa.Array) -> tuple[Grammar, np.ndarray]:
        """Return a grammar built from the distinct sequences, and each input sequence's root symbol."""
        grammar = Grammar(self.cost, compute_ranks(self.audit))
        encoded = sequences.dictionary_encode()
        return (
            grammar,
            grammar.reduce(*flatten_bytes(encoded.dictionary))[
                encoded.indices.to_numpy()
            ],
        )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Sort and materialize the turns with an increasing ``place`` ID that is contiguous per partition."""
    string_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    id_cols = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    # Sorting on the source partition ID lets a range boundary fall between identical rows.
    normalized = turns.select(
        *id_cols, *string_cols, F.spark_partition_id().alias("origin")
    )
    ordered_turns = normalized.orderBy(*normalized.columns).drop("origin")
    return materialize(
        ordered_turns.withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns",
    )


def _build_sections(ordered_turns: DataFrame, section_turns: int) -> DataFrame:
    """Split conversations into bounded sections with their ``first`` turn ID, ``symbols`` and fault counts."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    has_terminator = F.greatest(
        *[trimmed.endswith(terminator) for terminator in SENTENCE_TERMINATORS]
    )
    initial = F.substring("role", 1, 1)
    dedup_key = F.concat_ws(
        ":",
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
        F.hex("role"),
        "text",
    )
    features = ordered_turns.select(
        "conv_id",
        "place",
        F.when(initial.isin(*ROLES), initial).otherwise("?").alias("initial"),
        F.when(trimmed == "", "blank")
        .when(~has_terminator, "truncated")
        .alias("fault"),
        F.unhex(F.sha2(dedup_key, 256)).alias("said"),
    )
    occurrences = features.groupBy("said").agg(
        F.min("place").alias("first_said"), F.count("*").alias("uses")
    )
    features = join_skewed_aggregate(
        features, occurrences.filter("uses > 1").drop("uses"), "said", "left"
    )
    is_duplicate = (F.col("place") > F.col("first_said")) & ~F.col("fault").eqNullSafe(
        "blank"
    )
    features = features.withColumn(
        "fault", F.when(is_duplicate, "duplicate").otherwise(F.col("fault"))
    )

    fault_index = F.coalesce(
        F.array_position(F.lit(list(FAULTS[1:])), F.col("fault")), F.lit(0)
    )
    symbol = F.char(
        (F.instr(F.lit(ROLES), F.col("initial")) - 1) * len(FAULTS) + fault_index
    )
    section_start = (F.col("place") - F.col("place") % section_turns).alias("start")
    sections = features.groupBy("conv_id", section_start).agg(
        F.min("place").alias("first"),
        F.sort_array(
            F.collect_list(F.struct("place", "initial", symbol.alias("symbol")))
        ).alias("turns"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS[1:]],
    )
    sequence_cols = {
        f"{name}s": F.array_join(f"turns.{name}", "") for name in ("initial", "symbol")
    }
    return materialize(
        sections.withColumns(sequence_cols).drop("start", "turns"), "turn-sections"
    )


def _find_boundary_states(sections: DataFrame, edit_table: _EditTable) -> DataFrame:
    """Find the optimal entry and exit states for each section of a multi-section conversation."""

    def compute_transition_matrices(sequences: pa.Array) -> list:
        grammar, roots = edit_table.parse(sequences)
        offsets = np.arange(len(roots) + 1) * len(STATES) ** 2
        return [
            list_array(table[roots].ravel(), offsets)
            for table in (grammar.cost, grammar.rank)
        ]

    def solve_conversation(conversation: pa.Table) -> pa.Table:
        conversation, num_sections = conversation.sort_by("first"), len(conversation)
        tables = (
            conversation[name].combine_chunks().flatten().to_numpy()
            for name in ("cost", "rank")
        )
        grammar = Grammar(
            *[table.reshape(num_sections, len(STATES), len(STATES)) for table in tables]
        )
        root = grammar.reduce(np.arange(num_sections), np.array([0, num_sections]))
        best_exit = grammar.best_exits(root, START, edit_table.closing_cost)
        _, entries, exits = grammar.unfold(root, np.array([START]), best_exit)
        is_last = np.arange(num_sections) == num_sections - 1
        return pa.table(
            {
                "first": conversation["first"],
                "entry": entries,
                "exit": exits,
                "is_last": is_last,
            }
        )

    multi_section_ids = (
        sections.groupBy(F.col("conv_id").alias("cut")).count().filter("count > 1")
    )
    multi_section_df = sections.join(
        multi_section_ids, F.col("conv_id").eqNullSafe(F.col("cut")), "left_semi"
    ).repartition("first")
    multi_section_df = map_slices(
        multi_section_df,
        ["conv_id", "first"],
        "cost array<long>, rank array<tinyint>",
        compute_transition_matrices,
        "symbols",
    )
    return multi_section_df.groupBy("conv_id").applyInArrow(
        solve_conversation, "first long, entry long, exit long, is_last boolean"
    )


def _solve_sections(sections: DataFrame, edit_table: _EditTable) -> DataFrame:
    """Add each section's ``cost``, its per-turn audit ``steps`` and the ``states`` preceding them."""
    passthrough_schema = sections.drop("symbols").schema
    step_lookup = pa.array(
        [
            step + "I" * num_inserts
            for step in edit_table.audit.ravel()
            for num_inserts in range(3)
        ]
    )

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, "symbols"):
            grammar, roots = edit_table.parse(batch["symbols"])
            entries = batch["entry"].fill_null(START).to_numpy()
            exits = batch["exit"].fill_null(-1).to_numpy()
            exits = np.where(
                exits < 0,
                grammar.best_exits(roots, START, edit_table.closing_cost),
                exits,
            )
            is_last = batch["is_last"].fill_null(True).to_numpy(zero_copy_only=False)
            cost = (
                grammar.cost[roots, entries, exits]
                + edit_table.closing_cost[exits] * is_last
            )

            path = grammar.unfold(roots, entries, exits)
            offsets = flatten_bytes(batch["symbols"])[1]
            step_indices = np.ravel_multi_index(path, edit_table.audit.shape) * 3
            step_indices[offsets[1:] - 1] += edit_table.closing[exits] * is_last
            result_cols = [
                pa.array(cost),
                list_array(step_lookup.take(step_indices), offsets),
                list_array(path[1], offsets),
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *result_cols],
                names=output_names,
            )

    output_names = [*passthrough_schema.names, "cost", "steps", "states"]
    with_states = sections.join(
        _find_boundary_states(sections, edit_table), "first", "left"
    )
    solved_sections = with_states.mapInArrow(
        solve_partition,
        f"{passthrough_schema.toDDL()}, cost long, steps array<string>, states array<long>",
    )
    return materialize(solved_sections, "solved-sections")


def _apply_edits(ordered_turns: DataFrame, solved_sections: DataFrame) -> DataFrame:
    edit_plan = solved_sections.select(
        "first", F.posexplode(F.arrays_zip("steps", "states")).alias("at", "plan")
    )
    changes = edit_plan.filter(F.col("plan.steps") != "K").select(
        (F.col("first") + F.col("at")).alias("place"),
        F.col("plan.steps").alias("step"),
        (F.col("plan.states") == AFTER_USER).cast("int").alias("answer_due"),
    )
    exploded_edits = F.posexplode(F.split(F.coalesce("step", F.lit("K")), "")).alias(
        "at", "edit"
    )
    turn_edits = join_skewed_aggregate(ordered_turns, changes, "place", "left").select(
        "*", exploded_edits
    )
    # Each edit in a step flips the expected role, unless it deletes a turn or keeps a system turn.
    prior_edits = F.substr("step", F.lit(1), "at")
    has_non_flipping_edit = prior_edits.contains("D") | (
        prior_edits.contains("K") & F.col("role").startswith("s")
    )
    num_role_flips = F.col("at") - has_non_flipping_edit.cast("int")
    expected_role = F.when(
        (F.col("answer_due") + num_role_flips) % 2 == 1, "assistant"
    ).otherwise("user")
    is_original = F.col("edit") != "I"
    return turn_edits.filter(F.col("edit") != "D").select(
        "conv_id",
        (F.shiftleft("place", 3) + F.col("at")).alias("position"),
        F.when(is_original, F.col("turn")).alias("turn"),
        F.when(F.col("edit") == "K", F.col("role"))
        .otherwise(expected_role)
        .alias("role"),
        F.when(is_original, F.col("text")).otherwise("").alias("text"),
        "edit",
    )


def _build_report(ordered_turns: DataFrame, solved_sections: DataFrame) -> DataFrame:
    def concat_in_order(text: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.struct("first", text.alias("text"))))
        return F.array_join(parts["text"], "")

    def count_valid_pairs(initials: Column, separator: str) -> Column:
        pattern = "|".join(separator.join(pair) for pair in VALID_ROLE_PAIRS)
        return F.regexp_count(initials, F.lit(f"(?={pattern})"))

    initials = F.col("initials")
    boundary_roles = F.concat(
        F.left(initials, F.lit(1)), F.right(initials, F.lit(1)), F.lit("/")
    )
    num_invalid_pairs = (
        F.sum(F.length(initials) - count_valid_pairs(initials, ""))
        - 1
        - count_valid_pairs(concat_in_order(boundary_roles), "/")
    )
    counts = solved_sections.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        num_invalid_pairs.alias("illegal"),
        F.sum("cost").alias("cost"),
        concat_in_order(F.array_join("steps", "")).alias("audit"),
    )
    num_missing = F.try_subtract(F.max("turn"), F.min("turn")) - (
        F.count_distinct("turn") - 1
    )
    gaps = ordered_turns.groupBy(F.col("conv_id").alias("numbered")).agg(
        F.when(F.max("turn").isNull(), 0).otherwise(num_missing).alias("gaps")
    )
    joined = counts.join(gaps, F.col("conv_id").eqNullSafe(F.col("numbered")))
    return joined.select("conv_id", "gaps", *counts.columns[1:])


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    section_turns: int = MAX_SECTION_TURNS,
) -> RepairResult:
    """Validate and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A turn has at most one fault, checked in this order: *blank* if it is only whitespace, *duplicate* if
    an earlier turn has the same role and text, *truncated* if its trimmed text lacks a sentence terminator.
    Blank and duplicate turns are always deleted. Inserted turns have empty text.

    Turns are ordered by number (nulls first), then by role and text. Null roles and texts are treated as
    empty, and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates.
    ``gaps`` is null on 64-bit overflow. Other columns are ignored, and empty input returns no rows.
    ``section_turns`` limits the work per task and does not affect the result.
    """
    ordered_turns = _order_turns(turns)
    solved_sections = _solve_sections(
        _build_sections(ordered_turns, section_turns), _EditTable(costs)
    )
    return RepairResult(
        _apply_edits(ordered_turns, solved_sections),
        _build_report(ordered_turns, solved_sections),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the ``sha256`` of its repaired turns as newline-joined ``role:text``.

    Partial digests cannot be merged, so each conversation is streamed through one task in batches.
    """

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(conv_rows)[1])
            for _, line in conv_rows:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 10_000):
            conv_ids, digests = zip(*rows)
            yield pa.record_batch(
                {"conv_id": pa.array(conv_ids, pa.int64()), "sha256": digests}
            )

    limit_arrow_batch_size(turns.sparkSession)
    lines = turns.select(
        "conv_id",
        "position",
        F.concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    sorted_lines = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .drop("position")
    )
    return sorted_lines.mapInArrow(hash_partition, "conv_id long, sha256 string")


def audit_report(repair: RepairResult, conv_ids: DataFrame) -> DataFrame:
    """Return the report and ``repaired_sha256`` for each distinct ``conv_id`` in ``conv_ids``.

    Conversations with no input turns get zero counts, an empty audit and the digest of the empty string.
    """
    report = conv_ids.select("conv_id").distinct()
    for right_df in (repair.report, transcript_digests(repair.turns)):
        join_condition = F.col("conv_id").eqNullSafe(F.col("found"))
        report = report.join(
            right_df.withColumnRenamed("conv_id", "found"), join_condition, "left"
        ).drop("found")
    string_defaults = {"audit": "", "sha256": hashlib.sha256().hexdigest()}
    filled = report.fillna(0, repair.report.columns[1:]).fillna(string_defaults)
    return filled.withColumnRenamed("sha256", "repaired_sha256")
