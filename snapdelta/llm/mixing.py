"""Mix sources to target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled and split into blocks. Block j of a source with share w is released at slot
floor(j / w) and due before slot ceil((j + 1) / w), and each slot takes the released block with the earliest deadline.
After any number of slots, every source is therefore less than one block away from its target share.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is computed slot by slot,
and each block's slot is derived from it arithmetically. With quotas, a source's weight is its number of blocks, and the
mixture is exactly one period.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.documents import (
    DOC_ID,
    SOURCE,
    with_join_hint,
    get_shuffle_partitions,
    unique_column_name,
)
from snapdelta.llm.timetable import (
    LANE,
    Lane,
    floor_div,
    schedule_one_period,
    schedule_period,
    scheduling_window,
)
from snapdelta.operators.ordering import GROUP_SIZE_COL, POSITION_COL, number_rows
from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import checkpoint, materialize_and_count

BLOCK_SIZE = 4
# Maximum sum of a weights mapping. This limit does not apply to quotas.
MAX_PERIOD = 10_000

# Integer weights by source. The key None covers all unlisted sources, including null, as a single group.
Weights = Mapping[str | None, int]


def compute_source_quotas(docs: DataFrame, max_ratio: float = 1.0) -> DataFrame:
    """Return a `quota` per `source`, including null: its document count, capped at `max_ratio` times the mean count.

    The cap is rounded up to an integer.
    """
    source_counts = checkpoint(
        docs.select(SOURCE, DOC_ID).distinct().groupBy(SOURCE).count()
    )
    num_docs, num_sources = source_counts.agg(F.sum("count"), F.count("*")).first()
    cap = math.ceil(max_ratio * num_docs / num_sources) if num_sources else 0
    return source_counts.select(SOURCE, F.least("count", F.lit(cap)).alias("quota"))


def _schedule_by_quotas(
    ids: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the documents with `weight`, `position`, `block`, `slot` and `selected` columns, and the period."""
    weight, block = F.col("weight"), F.col("block")
    weighted = quotas.filter("quota > 0").withColumn(
        "weight", floor_div(F.col("quota") + block_size - 1, block_size)
    )
    sources, num_sources = materialize_and_count(
        number_rows(weighted, ["weight"], [F.col(SOURCE)]).select(
            SOURCE,
            "quota",
            "weight",
            F.col(POSITION_COL).alias("member"),
            F.col(GROUP_SIZE_COL).alias("members"),
        )
    )
    # Safe to collect: n blocks allow fewer than sqrt(2n) distinct weights, regardless of the number of sources.
    lanes = sorted(
        (
            Lane(*row)
            for row in sources.select("weight", "members").distinct().collect()
        ),
        reverse=True,
    )
    period, lanes = schedule_period(lanes), lanes or [Lane(1)]

    ranked = number_rows(
        ids,
        [SOURCE],
        [F.xxhash64(F.lit(seed), DOC_ID), F.col(DOC_ID)],
        num_groups=quotas.count(),
    )
    blocks = lookup_join(
        ranked, sources, [SOURCE], [DOC_ID], num_facts=num_sources
    ).withColumn("block", floor_div(F.col(POSITION_COL), block_size))
    blocks_with_turn = blocks.withColumn(
        "turn", block % weight * F.col("members") + F.col("member")
    )
    lane_weight = F.lit([lane.weight for lane in lanes])[F.col(LANE)].cast("bigint")
    period_schedule = schedule_one_period(ids.sparkSession, lanes).select(
        lane_weight.alias("weight"), "turn", "phase"
    )
    scheduled = lookup_join(
        blocks_with_turn,
        period_schedule,
        ["weight", "turn"],
        [DOC_ID],
        num_facts=period,
    )
    slot = floor_div(block, weight) * period + F.col("phase")
    return (
        scheduled.withColumns(
            {"slot": slot, "selected": F.col(POSITION_COL) < F.col("quota")}
        ),
        period,
    )


def _schedule_by_weights(
    ids: DataFrame, weights: Weights, block_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the documents with `weight`, `position`, `block`, `slot` and `selected` columns, and the period."""
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise ValueError("weights must be whole numbers that are not negative")
    if (period := sum(weights.values())) > MAX_PERIOD:
        raise ValueError(f"weights may add up to {MAX_PERIOD} at most")
    source_names = sorted(source for source in weights if source is not None)
    lane_weights = [*(weights[name] for name in source_names), weights.get(None, 0)]
    spark = ids.sparkSession

    lane_cols = F.posexplode(F.lit(source_names).cast("array<string>")).alias(
        LANE, SOURCE
    )
    lane_lookup = spark.range(1, numPartitions=1).select(lane_cols)
    ids_with_lane = ids.join(F.broadcast(lane_lookup), SOURCE, "left").fillna(
        len(source_names), LANE
    )
    sort_cols = [F.xxhash64(F.lit(seed), DOC_ID), F.col(DOC_ID), F.col(SOURCE)]
    ranked = number_rows(ids_with_lane, [LANE], sort_cols, num_groups=len(lane_weights))

    weight = F.nullif(F.lit(lane_weights)[F.col(LANE)], F.lit(0))
    period_schedule = F.broadcast(
        schedule_one_period(spark, [*map(Lane, lane_weights if period else [1])])
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        joined = blocks.withColumn("turn", F.col("block") % weight).join(
            period_schedule, [LANE, "turn"], "left"
        )
        return joined.withColumn(
            "slot", floor_div(F.col("block"), weight) * period + F.col("phase")
        )

    first_missing_blocks = ranked.groupBy(LANE).agg(
        floor_div(F.count("*") + block_size - 1, block_size).alias("block")
    )
    all_lanes = (
        spark.range(len(lane_weights), numPartitions=1)
        .toDF(LANE)
        .join(first_missing_blocks, LANE, "left")
    )
    (end_slot,) = assign_slots(all_lanes.fillna(0)).agg(F.min("slot")).first()

    scheduled = assign_slots(
        ranked.withColumn("block", floor_div(F.col(POSITION_COL), block_size))
    )
    return (
        scheduled.withColumns(
            {"weight": weight, "selected": F.col("slot") < F.lit(end_slot)}
        ),
        period,
    )


def schedule_mixture(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return one row per distinct `doc_id` and `source`, with the document's position in the mixture.

    `rank` is its position in its source's shuffled order and `block` is `rank // block_size`. Each block has a `slot`
    in the interval [`release`, `deadline`). `selected` flags the documents in the mixture, whose slots are contiguous
    from 0. With quotas from `compute_source_quotas(docs)`, these are the documents ranked below their source's quota.
    With a weights mapping, the mixture ends at the first slot whose source is exhausted, so nothing is repeated.
    A source with no weight has `target_share` 0, null `release`, `deadline` and `slot`, and no selected documents.
    """
    schedule_fn = (
        _schedule_by_quotas if isinstance(weights, DataFrame) else _schedule_by_weights
    )
    scheduled, period = schedule_fn(
        docs.select(DOC_ID, SOURCE).distinct(), weights, block_size, seed
    )
    release, deadline = scheduling_window(F.col("block"), F.col("weight"), period)
    return scheduled.select(
        DOC_ID,
        SOURCE,
        F.coalesce(F.col("weight") / max(period, 1), F.lit(0.0)).alias("target_share"),
        F.col(POSITION_COL).alias("rank"),
        "block",
        release.alias("release"),
        deadline.alias("deadline"),
        "slot",
        F.coalesce("selected", F.lit(False)).alias("selected"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` selected by `schedule_mixture`, unchanged, sorted by slot within and across partitions.

    Rows with the same id and source count as one document and stay adjacent.
    """
    key_col = unique_column_name(docs, "mixture_key")
    sort_col = unique_column_name(docs, "mixture_place")
    schedule = schedule_mixture(docs, weights, block_size, seed).filter("selected")
    positions, num_positions = materialize_and_count(
        schedule.select(
            F.struct(DOC_ID, SOURCE).alias(key_col),
            F.struct("slot", "rank").alias(sort_col),
        )
    )
    slot = F.col(sort_col)["slot"]
    num_partitions = get_shuffle_partitions(docs)
    (last_slot,) = positions.agg(F.coalesce(F.max(slot), F.lit(0))).first()
    scheduled = docs.join(
        with_join_hint(positions, num_positions),
        F.struct(DOC_ID, SOURCE) == F.col(key_col),
    ).drop(key_col)
    partitioned = scheduled.repartitionById(
        num_partitions, floor_div(slot * num_partitions, last_slot + 1).cast("int")
    )
    return partitioned.sortWithinPartitions(sort_col).drop(sort_col)
