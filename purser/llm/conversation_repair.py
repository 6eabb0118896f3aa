"""Minimum-cost conversation repair, so that user and assistant turns alternate after an optional system prompt.

`purser.llm.derivations` finds the minimum-cost edits. A short conversation needs one shuffle and is solved in one
piece. A long one is split into segments whose summaries are combined by tree reduction; each segment is then solved
independently from its entry and exit states. No task holds more than one segment's turns in memory.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, product
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    sha2,
    spark_partition_id,
    struct,
)

from purser.llm.batches import map_rows
from purser.llm.corpus import unicode_text
from purser.llm.derivations import (
    ASSISTANT,
    CLOSED,
    OPENING,
    SYSTEM,
    USER,
    Transition,
    Step,
    min_cost_path,
    build_step,
    summary,
)
from purser.operators.joins import lookup_join
from purser.operators.ordering import with_row_numbers
from purser.operators.skew import salted_join, get_shuffle_partitions
from purser.workspace import materialize, stage

# Single-letter edit codes, their costs, and the additional penalty for retaining a truncated turn.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

FAULTS = ("blank", "duplicate", "truncated")
WHITESPACE_CHARS = " \t\n\v\f\r"
SENTENCE_TERMINATORS = ".!?"

# The state for each role initial, the expected next speaker in each state, and the valid pairs of consecutive initials.
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT_SPEAKER = {OPENING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Number of turns to insert if a conversation ends in each state.
MISSING_TURNS_AT_END = {OPENING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# Maximum number of turns, or segment summaries, solved together.
SEGMENT_STEPS = 1024

# Conversations with the same speakers and faults have the same repair, so each task caches repairs up to these limits.
REPAIR_CACHE_SIZE = 2**14
MAX_CACHED_TURNS = 32

# (speaker, fault): the only properties of a turn that affect the repair.
TurnKind = tuple[int | None, str | None]

_EDIT_LOG_SCHEMA = "conv_id long, step long, edit string, cost long, turn long, fault string, was string, role string, text string"
_SUMMARY_SCHEMA = "conv_id long, segment long, moves array<struct<entry:int,exit:int,cost:long,audit:string>>"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return the minimum-cost edit log for `turns` (conv_id, turn, role, text), one row per edit, sequenced by `step`.

    Each row has the `edit` and its `cost`, the `turn` with its first `fault` and original role (`was`), and the role
    and text after the edit. Filtering out deletions gives the repaired conversation. Blank turns and duplicates of an
    earlier role and text are always deleted. Roles are matched by first letter, and inserted turns have empty text.
    Cost ties are broken by the lexicographic order of the edit codes.

    Turns are sorted by number with nulls first, then by role and text, so duplicate rows are adjacent. A null role or
    text is treated as empty, and rows with a null id form one conversation. Texts and conversations may be any length.
    Extra columns are ignored, and empty input returns no rows.
    """
    return reduce(
        DataFrame.union,
        (
            map_rows(rows, _generate_edits, _EDIT_LOG_SCHEMA)
            for rows in _partition_conversations(turns)
        ),
    )


def audit_conversations(
    turns: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate `repair_conversations` by conv_id, adding a zero-filled row for each id in `expected` with no turns.

    Returns the `gaps` in the turn numbers, a count per fault, the number of `illegal` consecutive role pairs, the total
    `cost`, the concatenated edit codes as `audit`, and `repaired_sha256`, the hash of the repaired turns as role:text
    lines. The hash must be computed sequentially, so a long conversation's edits are streamed through a single task.
    """
    short_df, *long_dfs = _partition_conversations(turns)
    schema = ", ".join(
        [
            *(f"{name} long" for name in ("conv_id", *_COUNT_COLUMNS)),
            "audit string, repaired_sha256 string",
        ]
    )
    audits = map_rows(
        short_df, lambda rows: _aggregate_edit_log(_generate_edits(rows)), schema
    )
    for segments in long_dfs:
        log = (
            map_rows(segments, _generate_edits, _EDIT_LOG_SCHEMA)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "step")
        )
        audits = audits.union(map_rows(log, _aggregate_edit_log, schema))
    if expected is None:
        return audits
    expected_ids = expected.select(
        col("conv_id").cast("long").alias("expected_id")
    ).distinct()
    joined = audits.join(expected_ids, expr("conv_id <=> expected_id"), "full")
    defaults = {
        **dict.fromkeys(_COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def _partition_conversations(turns: DataFrame) -> list[DataFrame]:
    """Return sorted DataFrames of short conversations partitioned by id and, if any exist, long ones by segment."""
    key_columns = (col(name).cast("long") for name in ("conv_id", "turn"))
    rows = turns.select(
        *key_columns, *(unicode_text(name).alias(name) for name in ("role", "text"))
    )
    long_ids = materialize(
        rows.groupBy("conv_id").count().filter(col("count") > SEGMENT_STEPS)
    )
    with_counts = lookup_join(rows, long_ids, ["conv_id"])
    segment_defaults = {
        "segment": lit(0),
        "entry": lit(OPENING),
        "exit": lit(CLOSED),
        "is_repeat": lit(False),
    }
    dfs = [
        _repartition_and_sort(
            with_counts.filter("count IS NULL"), ["conv_id"], ["turn", "role", "text"]
        ).withColumns(segment_defaults)
    ]
    if not long_ids.isEmpty():
        dfs.append(
            _repartition_and_sort(
                _segment_long_conversations(with_counts.filter("count IS NOT NULL")),
                ["conv_id", "segment"],
                ["row_no"],
            )
        )
    columns = "conv_id", "segment", "entry", "exit", "turn", "role", "text", "is_repeat"
    return [df.select(*columns) for df in dfs]


def _repartition_and_sort(
    rows: DataFrame, keys: list[str], sort_columns: list[str]
) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys, *sort_columns)


def _segment_long_conversations(rows: DataFrame) -> DataFrame:
    """Split long conversations into segments, adding the segment's boundary states and a duplicate flag to each row."""
    # Break ties by input partition id so that the sort can spread even identical rows across partitions.
    tagged = rows.select(
        "conv_id", "turn", "role", "text", spark_partition_id().alias("reader")
    )
    dedup_key = struct("conv_id", "role", sha2("text", 256).alias("digest"))
    sort_columns = ["conv_id", isnotnull("turn"), "turn", "role", "text", "reader"]
    numbered = with_row_numbers(tagged, sort_columns).withColumn("content", dedup_key)
    first_occurrences = numbered.groupBy("content").agg(F.min("row_no").alias("first"))
    derived_columns = (
        f"(row_no - 1) div {SEGMENT_STEPS} AS segment",
        "row_no > first AS is_repeat",
    )
    annotated = salted_join(numbered, first_occurrences, ["content"], ["row_no"])
    annotated = stage(
        annotated.selectExpr(
            "conv_id", "row_no", "turn", "role", "text", *derived_columns
        )
    )
    partitioned = _repartition_and_sort(annotated, ["conv_id", "segment"], ["row_no"])
    turns = partitioned.select(
        "conv_id", "segment", "turn", "role", "text", "is_repeat"
    )
    return lookup_join(
        annotated,
        _resolve_boundary_states(
            stage(map_rows(turns, _summarize_turns, _SUMMARY_SCHEMA))
        ),
        ["conv_id", "segment"],
    )


def _resolve_boundary_states(summaries: DataFrame) -> DataFrame:
    """Return each summarised segment's `entry` and `exit` state on its conversation's minimum-cost derivation."""
    members = summaries.selectExpr(
        "conv_id",
        f"segment div {SEGMENT_STEPS} AS segment",
        "segment AS member",
        "moves",
    )
    keys = ["conv_id", "segment"]
    if members.filter("segment > 0").isEmpty():
        with_states = members.withColumns({"entry": lit(OPENING), "exit": lit(CLOSED)})
    else:
        parent_summaries = stage(
            map_rows(
                _repartition_and_sort(members, keys, ["member"]),
                _summarize_segments,
                _SUMMARY_SCHEMA,
            )
        )
        with_states = lookup_join(
            members, _resolve_boundary_states(parent_summaries), keys
        )
    partitioned = _repartition_and_sort(with_states, keys, ["member"]).select(
        *keys, "entry", "exit", "member", "moves"
    )
    return stage(
        map_rows(
            partitioned,
            _resolve_member_states,
            "conv_id long, segment long, entry int, exit int",
        )
    )


def _build_turn_step(speaker: int | None, fault: str | None) -> Step:
    """Build the transitions from every state for each allowed edit of a turn, including an insertion before it."""
    transitions = []
    penalty = TRUNCATION_COST * (fault == "truncated")
    for state, next_speaker in NEXT_SPEAKER.items():
        transitions += [
            Transition(state, state, EDIT_COSTS[DELETE], DELETE),
            Transition(state, next_speaker, EDIT_COSTS[INSERT], INSERT, False),
        ]
        if fault in (None, "truncated"):
            edit = KEEP if speaker == next_speaker else REROLE
            transitions.append(
                Transition(state, next_speaker, EDIT_COSTS[edit] + penalty, edit)
            )
            if (state, speaker) == (OPENING, SYSTEM):
                transitions.append(
                    Transition(state, SYSTEM, EDIT_COSTS[KEEP] + penalty, KEEP)
                )
    return build_step(transitions)


_TURN_STEPS = {
    kind: _build_turn_step(*kind)
    for kind in product([None, *SPEAKERS.values()], [None, *FAULTS])
}
_FINAL_STEP = build_step(
    Transition(state, CLOSED, n * EDIT_COSTS[INSERT], n * INSERT)
    for state, n in MISSING_TURNS_AT_END.items()
)


def _diagnose_turns(rows: Iterable[tuple]) -> tuple[list[tuple], tuple[TurnKind, ...]]:
    """Return (turn, fault, role, text) and the `TurnKind` for each row ending in (turn, role, text, is_repeat)."""
    turns, kinds, seen = [], [], set()
    for *_, turn, role, text, is_repeat in rows:
        last_char = text.rstrip(WHITESPACE_CHARS)[-1:]
        fault_flags = (
            not last_char,
            is_repeat or (role, text) in seen,
            last_char not in SENTENCE_TERMINATORS,
        )
        fault = FAULTS[fault_flags.index(True)] if any(fault_flags) else None
        seen.add((role, text))
        turns.append((turn, fault, role, text))
        kinds.append((SPEAKERS.get(role[:1]), fault))
    return turns, tuple(kinds)


def _get_turn_steps(kinds: Iterable[TurnKind]) -> list[Step]:
    return [_TURN_STEPS[kind] for kind in kinds]


def _solve_repair(
    kinds: tuple[TurnKind, ...], entry: int, exit: int
) -> list[tuple[int, Transition]]:
    return list(
        min_cost_path(
            (
                [*_get_turn_steps(kinds), _FINAL_STEP]
                if exit == CLOSED
                else _get_turn_steps(kinds)
            ),
            entry,
            exit,
        )
    )


def _generate_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    cached_solve = lru_cache(REPAIR_CACHE_SIZE)(_solve_repair)
    for (conv_id, segment, entry, exit), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        turns, kinds = _diagnose_turns(group)
        solve = cached_solve if len(kinds) <= MAX_CACHED_TURNS else _solve_repair
        # A minimum-cost repair inserts at most two turns per position, so segments' step ranges cannot overlap.
        step = segment * 3 * (SEGMENT_STEPS + 1)
        state = entry
        for position, transition in solve(kinds, entry, exit):
            for edit in transition.audit:
                if edit == INSERT:
                    state = NEXT_SPEAKER[state]
                    yield conv_id, step, edit, EDIT_COSTS[
                        edit
                    ], None, None, None, ROLE_NAMES[state], ""
                else:
                    (turn, fault, original_role, text), state = (
                        turns[position],
                        transition.exit,
                    )
                    role = ROLE_NAMES[state] if edit == REROLE else original_role
                    yield conv_id, step, edit, transition.cost, turn, fault, original_role, role, text
                step += 1


def _deserialize_step(transitions: list[dict]) -> Step:
    return build_step(Transition(**fields) for fields in transitions)


def _summarize_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for segment_key, group in groupby(rows, itemgetter(0, 1)):
        yield *segment_key, [
            transition[:4]
            for transition in summary(
                _get_turn_steps(_diagnose_turns(group)[1]), _FINAL_STEP
            )
        ]


def _summarize_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    for segment_key, group in groupby(rows, itemgetter(0, 1)):
        yield *segment_key, [
            transition[:4]
            for transition in summary(
                [_deserialize_step(transitions) for *_, transitions in group]
            )
        ]


def _resolve_member_states(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, _, entry, exit), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        member_ids, steps = zip(
            *(
                (member_id, _deserialize_step(transitions))
                for *_, member_id, transitions in group
            )
        )
        for position, transition in min_cost_path(steps, entry, exit):
            yield conv_id, member_ids[position], transition.entry, transition.exit


def _aggregate_edit_log(log: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, edits in groupby(log, itemgetter(0)):
        counts, audit, digest = Counter(), io.StringIO(), hashlib.sha256()
        prev_turn, prev_role, separator = None, None, ""
        for _, _, edit, cost, turn, fault, original_role, role, text in edits:
            audit.write(edit)
            counts["cost"] += cost
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            if edit != INSERT:
                counts[fault] += 1
                counts["gaps"] += (
                    0 if prev_turn is None else max(turn - prev_turn - 1, 0)
                )
                counts["illegal"] += (
                    prev_role is not None
                    and prev_role[:1] + original_role[:1] not in VALID_ROLE_TRANSITIONS
                )
                prev_turn, prev_role = turn, original_role
        yield conv_id, *(
            counts[name] for name in _COUNT_COLUMNS
        ), audit.getvalue(), digest.hexdigest()
