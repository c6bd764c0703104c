"""Compute one period, of any length, of an earliest-deadline-first schedule by processing spans of slots in parallel.

The first pass schedules each span using only the blocks released in it. This bounds which blocks the span can run,
and those counts determine each span's actual initial state (Dekel and Sahni, 1983). A second pass assigns the slots.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.documents import get_shuffle_partitions
from snapdelta.scratch import checkpoint

LANE = "lane"
MIN_SPAN = 1_000


class Lane(NamedTuple):
    """Sources of equal `weight`. Their blocks share release times and deadlines, so `members` run round-robin."""

    weight: int
    members: int = 1


def schedule_period(lanes: Sequence[Lane]) -> int:
    """Return the number of slots after which the schedule repeats."""
    return sum(weight * members for weight, members in lanes)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of two non-negative numbers."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def scheduling_window(
    block: Column, weight: Column, period: int
) -> tuple[Column, Column]:
    """Return a block's release time and deadline."""
    start = block.cast("bigint") * period
    return floor_div(start, weight), floor_div(start + period + weight - 1, weight)


def _simulate_spans(
    spark: SparkSession,
    lanes: Sequence[Lane],
    starts: range,
    initial_counts: list[list[int]],
) -> DataFrame:
    """Simulate each span from its initial per-lane turn counts.

    Returns each span's `start` and a `run` struct with the final turn counts (`taken`) and the assigned `slots`.
    """
    period = schedule_period(lanes)
    weights, members = (F.lit(list(values)) for values in zip(*lanes))

    def build_candidate(turn: Column, lane: Column, now: Column) -> Column:
        release, deadline = scheduling_window(
            floor_div(turn, members[lane]),
            F.when(weights[lane] > 0, weights[lane]),
            period,
        )
        return F.when(
            release <= now,
            F.struct(deadline.alias("deadline"), lane.alias(LANE), turn.alias("turn")),
        )

    def assign_slot(state: Column, now: Column) -> Column:
        def update_state(selected: Column) -> Column:
            counts = F.transform(
                state["taken"],
                lambda turn, lane: F.when(lane == selected[LANE], turn + 1).otherwise(
                    turn
                ),
            )
            return F.struct(
                counts.alias("taken"),
                F.concat(state["slots"], F.array(selected)).alias("slots"),
            )

        candidates = F.transform(
            state["taken"], lambda turn, lane: build_candidate(turn, lane, now)
        )
        return F.transform(F.array(F.array_min(candidates)), update_state)[0]

    spans_df = spark.createDataFrame(
        pa.table({"start": list(starts), "taken": initial_counts})
    )
    times = F.sequence(
        "start", F.least(F.col("start") + starts.step, F.lit(period)) - 1
    )
    empty_slots = (
        F.array()
        .cast(f"array<struct<deadline: bigint, {LANE}: int, turn: bigint>>")
        .alias("slots")
    )
    return spans_df.repartition(
        min(len(starts), get_shuffle_partitions(spans_df))
    ).select(
        "start",
        F.aggregate(times, F.struct("taken", empty_slots), assign_slot).alias("run"),
    )


def _estimate_lane_counts(
    span_end: int,
    lanes: Sequence[Lane],
    initial_counts: list[int],
    max_counts: list[int],
) -> list[int]:
    """Return per-lane turn counts at `span_end`: all turns already due, then eligible ones by earliest deadline."""
    period = schedule_period(lanes)
    counts = [
        max(turns, span_end * weight // period * members)
        for turns, (weight, members) in zip(initial_counts, lanes)
    ]
    pending = [
        (-(-(counts[lane] // members + 1) * period // weight), lane)
        for lane, (weight, members) in enumerate(lanes)
        if max_counts[lane] > counts[lane]
    ]
    free_slots = span_end - sum(counts)
    for _, lane in sorted(pending):
        allocated = min(free_slots, max_counts[lane] - counts[lane])
        counts[lane] += allocated
        free_slots -= allocated
    return counts


def schedule_one_period(spark: SparkSession, lanes: Sequence[Lane]) -> DataFrame:
    """Return the `phase` (slot in the period) of each `lane` and `turn`. Deadline ties go to the lowest lane index."""
    period = schedule_period(lanes)
    starts = range(0, period, max(MIN_SPAN, math.isqrt(period)))
    initial_counts = [[0] * len(lanes)]
    if non_final_starts := starts[:-1]:
        released_counts = [
            [-(-start * weight // period) * members for weight, members in lanes]
            for start in non_final_starts
        ]
        max_counts = dict(
            _simulate_spans(spark, lanes, non_final_starts, released_counts)
            .select("start", "run.taken")
            .collect()
        )
        for start in non_final_starts:
            initial_counts.append(
                _estimate_lane_counts(
                    start + starts.step, lanes, initial_counts[-1], max_counts[start]
                )
            )
    slots_df = _simulate_spans(spark, lanes, starts, initial_counts).select(
        "start", F.posexplode("run.slots").alias("offset", "winner")
    )
    return checkpoint(
        slots_df.select(
            f"winner.{LANE}",
            "winner.turn",
            (F.col("start") + F.col("offset")).alias("phase"),
        )
    )
