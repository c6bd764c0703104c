"""Batch evaluation of range requests over a bounding box and date range.

A request has `request_id`, `source` and inclusive bounds `min_<key>` and `max_<key>` for latitude,
longitude and date. A null bound means unbounded. A NaN bound, or a minimum above its maximum, matches nothing.
Neither operator joins requests directly to rows or chunks, which would scale with the product of their sizes.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, SOURCE
from snapdelta.functions.geogrid import grid_column, grid_row
from snapdelta.layout import Layout
from snapdelta.operators.ordering import with_prefix_aggregates
from snapdelta.operators.skew import Measure, can_broadcast, lookup_join
from snapdelta.scratch import checkpoint, materialize_and_count
from snapdelta.session import collect_metadata

REQUEST_ID = "request_id"
AXES = ("latitude", "longitude", "date")
BOUNDS = tuple(f"{end}_{axis}" for axis in AXES for end in ("min", "max"))

# Grid depths at which rows are aggregated: the whole map, then cells of about 6, 0.7 and 0.04 degrees.
_GRID_DEPTHS = (0, 5, 8, 12)
_LEVELS = len(_GRID_DEPTHS) + 1
_ABOVE_THE_ROOT = ""

# Bin size for joining ranges to a node's daily stats, so that a short range reads only a few periods.
_PERIOD_DAYS = 32

# A node with at most this many positions is a leaf. A partially overlapping range filters its positions in place.
_LEAF_POSITIONS = 256
# Target number of ranges per replica of a node's daily stats in the salted join.
_VISITS_PER_COPY = 2_000
_STOP = (SOURCE, "_node", "_inside")


def axis_value(axis: str, value: Column) -> Column:
    """Cast a latitude, longitude or date (as days since the epoch) to double, so that bounds can be infinite."""
    return (F.unix_date(value) if axis == "date" else value).cast("double")


def filter_satisfiable_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that can match a row, with bounds converted by `axis_value` and null bounds made infinite."""
    bounds, conditions = {}, []
    for axis in AXES:
        min_col, max_col = f"min_{axis}", f"max_{axis}"
        bounds[min_col] = F.coalesce(
            axis_value(axis, F.col(min_col)), F.lit(float("-inf"))
        )
        bounds[max_col] = F.coalesce(
            axis_value(axis, F.col(max_col)), F.lit(float("inf"))
        )
        # Spark sorts NaN above everything, so a NaN minimum already fails the comparison.
        conditions.append((F.col(min_col) <= F.col(max_col)) & ~F.isnan(max_col))
    return requests.withColumns(bounds).filter(reduce(and_, conditions))


def _build_sweep_events(
    requests: DataFrame, labels: DataFrame, layout: Layout
) -> DataFrame:
    """Emit a sweep-line event for both endpoints of every chunk and request, as a `_point` in layout key order.

    `_sign` is +1 for chunk starts and request upper bounds, and -1 for chunk ends and request lower bounds. Bounds
    are inclusive, so at equal points `_tie_order` counts a chunk as started but not as ended.
    """

    def build_event(sign: int, values: Sequence[Column], tie_order: int) -> Column:
        point = F.struct(*[value.alias(key) for key, value in zip(layout.keys, values)])
        return F.struct(
            F.lit(sign).alias("_sign"),
            point.alias("_point"),
            F.lit(tie_order).alias("_tie_order"),
        )

    def get_label_values(name: str) -> list[Column]:
        return [axis_value(key, F.col(name)[key]) for key in layout.keys]

    def get_bounds(prefix: str) -> list[Column]:
        return [F.col(f"{prefix}_{key}") for key in layout.keys]

    chunk_events = F.array(
        build_event(+1, get_label_values(layout.lowest_label), 0),
        build_event(-1, get_label_values(layout.highest_label), 1),
    )
    request_events = F.array(
        build_event(+1, get_bounds("max"), 1), build_event(-1, get_bounds("min"), 0)
    )
    return labels.select(SOURCE, NUM_ROWS, F.inline(chunk_events)).unionByName(
        filter_satisfiable_requests(requests).select(
            SOURCE, REQUEST_ID, F.inline(request_events)
        ),
        allowMissingColumns=True,
    )


def count_required_chunks(
    requests: DataFrame, labels: DataFrame, layout: Layout
) -> DataFrame:
    """Return the `n_chunks` and `num_rows` that each request must scan, based only on chunk labels.

    A request needs the chunks that start at or below its upper bound, minus those that end below its lower
    bound. Labels and bounds are sorted into one sequence, where both counts are running totals.
    """
    running_totals = with_prefix_aggregates(
        _build_sweep_events(requests, labels, layout),
        [SOURCE, "_sign"],
        [F.asc("_point"), F.asc("_tie_order")],
        _chunks=Measure(F.sum, F.col(NUM_ROWS).isNotNull().cast("bigint")),
        _rows=Measure(F.sum, F.col(NUM_ROWS)),
    )
    return (
        running_totals.filter(F.col(REQUEST_ID).isNotNull())
        .unionByName(requests.select(REQUEST_ID), allowMissingColumns=True)
        .groupBy(REQUEST_ID)
        .agg(
            F.sum(F.col("_sign") * F.col("_chunks")).alias("n_chunks"),
            F.sum(F.col("_sign") * F.col("_rows")).alias(NUM_ROWS),
        )
        .fillna(0, ["n_chunks", NUM_ROWS])
    )


def aggregate_range_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute `num_rows`, `n_positions`, `first_date` and `last_date` over the rows matching each request.

    Positions are indexed in a tree of grid cells. Each distinct range sums the daily aggregates of the largest nodes
    it fully contains, and filters the few positions in the leaves it partially overlaps. Cost therefore scales with
    the range's perimeter rather than the number of positions inside it, and range-position pairs are never shuffled.
    """
    position_periods = checkpoint(_aggregate_position_periods(rows))
    valid_requests = filter_satisfiable_requests(requests)
    range_key = [SOURCE, *BOUNDS]
    covering_nodes = checkpoint(
        _find_covering_nodes(
            valid_requests.select(*range_key).distinct(),
            checkpoint(_compute_node_bounds(position_periods)),
        )
    )
    # Many ranges hit the root or another hot node, so salt them and replicate the node's daily stats to avoid skew.
    num_replicas = F.ceil(F.count("*") / _VISITS_PER_COPY).alias("_copies")
    replica_counts, num_nodes = materialize_and_count(
        covering_nodes.groupBy(*_STOP).agg(num_replicas)
    )

    periods = F.sequence(
        _period(F.greatest("min_date", "_extent.min_date")),
        _period(F.least("max_date", "_extent.max_date")),
    )
    salted_ranges = lookup_join(
        covering_nodes, replica_counts, _STOP, BOUNDS, "inner", num_nodes
    ).select(
        *_STOP,
        *BOUNDS,
        F.pmod(F.xxhash64(*BOUNDS), "_copies").alias("_copy"),
        F.explode(periods).alias("_period"),
    )
    replicated_stats = _aggregate_covering_node_days(
        position_periods, replica_counts, num_nodes
    ).withColumn("_copy", F.explode(F.expr("sequence(0, _copies - 1)")))
    is_in_bbox = reduce(
        and_,
        [
            F.col(axis).between(F.col(f"min_{axis}"), F.col(f"max_{axis}"))
            for axis in AXES[:2]
        ],
    )
    # Count each position once, on its first day in the range: the one whose previous day is null or before `min_date`.
    is_first_day = F.coalesce(F.col("_previous_day") < F.col("min_date"), F.lit(True))
    range_stats, num_ranges = materialize_and_count(
        salted_ranges.join(replicated_stats.hint("merge"), [*_STOP, "_period", "_copy"])
        .filter(F.col("_inside") | is_in_bbox)
        .select(*range_key, F.inline("_days"))
        .filter(F.col("date").between(F.col("min_date"), F.col("max_date")))
        .groupBy(*range_key)
        .agg(
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            F.sum(F.when(is_first_day, F.col("_positions"))).alias("n_positions"),
            F.date_from_unix_date(F.min("date")).alias("first_date"),
            F.date_from_unix_date(F.max("date")).alias("last_date"),
        )
    )
    request_stats = lookup_join(
        valid_requests.select(REQUEST_ID, *range_key),
        range_stats,
        range_key,
        [REQUEST_ID],
        "inner",
        num_ranges,
    )
    return (
        requests.select(REQUEST_ID)
        .join(request_stats.drop(*range_key), REQUEST_ID, "left")
        .fillna(0, [NUM_ROWS, "n_positions"])
    )


def _period(day: Column) -> Column:
    return F.floor(day / _PERIOD_DAYS)


def _daily_stats_struct(num_positions: Column) -> Column:
    return F.struct(
        "date",
        "_previous_day",
        NUM_ROWS,
        num_positions.cast("bigint").alias("_positions"),
    )


def _aggregate_position_periods(rows: DataFrame) -> DataFrame:
    """Collect daily row counts into `_days` per position and period. Window size is bounded by the number of dates."""
    position_cols = [SOURCE, "latitude", "longitude"]
    daily_counts = rows.groupBy(*position_cols, F.unix_date("date").alias("date")).agg(
        F.count("*").alias(NUM_ROWS)
    )
    # Spark would reshuffle for each grouping on double columns. Repartitioning by their hash lets both share a shuffle.
    return (
        daily_counts.withColumn("_place", F.hash(*position_cols))
        .repartition("_place")
        .withColumn(
            "_previous_day",
            F.lag("date").over(
                Window.partitionBy("_place", *position_cols).orderBy("date")
            ),
        )
        .groupBy("_place", *position_cols, _period(F.col("date")).alias("_period"))
        .agg(F.collect_list(_daily_stats_struct(F.lit(1))).alias("_days"))
        .drop("_place")
    )


def _node(level: int, north: Column, east: Column) -> Column:
    return F.concat_ws("/", F.lit(level), north, east)


def _with_tree_path(rows: DataFrame) -> DataFrame:
    """Add `_path`, the node ids from the root down to each row's position."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    max_depth = _GRID_DEPTHS[-1]
    cell_ids = [
        _node(
            level,
            F.shiftright("_north", max_depth - depth),
            F.shiftright("_east", max_depth - depth),
        )
        for level, depth in enumerate(_GRID_DEPTHS)
    ]
    indexed = rows.withColumns(
        {
            "_north": grid_row(latitude, max_depth),
            "_east": grid_column(longitude, max_depth),
        }
    )
    return indexed.withColumn(
        "_path", F.array(*cell_ids, _node(len(cell_ids), latitude, longitude))
    )


def _compute_node_bounds(position_periods: DataFrame) -> DataFrame:
    """Return each node (`_child`) with its `_parent`, `_level`, `_is_leaf` flag and minimum bounding box (`_box`)."""
    positions = position_periods.groupBy(SOURCE, "latitude", "longitude").agg(
        F.min(F.array_min("_days.date")).alias("_first_day"),
        F.max(F.array_max("_days.date")).alias("_last_day"),
    )
    bound_exprs = [
        *[
            agg_fn(axis)
            for axis in ("latitude", "longitude")
            for agg_fn in (F.min, F.max)
        ],
        F.min("_first_day"),
        F.max("_last_day"),
    ]
    parent = F.coalesce(F.get("_path", F.col("_level") - 1), F.lit(_ABOVE_THE_ROOT))
    return (
        _with_tree_path(positions)
        .select("*", F.posexplode("_path").alias("_level", "_child"))
        .groupBy(SOURCE, "_level", parent.alias("_parent"), "_child")
        .agg(
            F.struct(
                *[value.alias(name) for value, name in zip(bound_exprs, BOUNDS)]
            ).alias("_box"),
            (F.count("*") <= _LEAF_POSITIONS).alias("_is_leaf"),
        )
    )


def _aggregate_covering_node_days(
    position_periods: DataFrame, nodes: DataFrame, num_nodes: int
) -> DataFrame:
    """Return the `_days` of each covering node: summed if it is fully `_inside` a range, otherwise per position."""
    node_positions = _with_tree_path(position_periods).select(
        *position_periods.columns, F.explode("_path").alias("_node")
    )

    def join_nodes(condition: str) -> DataFrame:
        return lookup_join(
            node_positions,
            nodes.filter(condition),
            [SOURCE, "_node"],
            AXES[:2],
            "inner",
            num_nodes,
        )

    group_cols = [*_STOP, "_copies", "_period"]
    daily_totals = (
        join_nodes("_inside")
        .select(*group_cols, F.inline("_days"))
        .groupBy(*group_cols, "date", "_previous_day")
        .agg(F.sum(NUM_ROWS).alias(NUM_ROWS), F.sum("_positions").alias("_positions"))
        .select(
            *group_cols,
            F.array(_daily_stats_struct(F.col("_positions"))).alias("_days"),
        )
    )
    return join_nodes("NOT _inside").unionByName(daily_totals, allowMissingColumns=True)


def _find_covering_nodes(ranges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Traverse the tree for each range, expanding only the non-leaf nodes that it partially overlaps.

    All ranges join to the same few upper nodes, so those levels are broadcast. Lower levels distribute naturally.
    """
    level_sizes = dict(
        collect_metadata(nodes.groupBy("_level").count(), _LEVELS, "levels")
    )
    overlaps = " AND ".join(
        f"_box.min_{axis} <= max_{axis} AND _box.max_{axis} >= min_{axis}"
        for axis in AXES
    )
    is_inside = " AND ".join(
        f"_box.min_{axis} >= min_{axis} AND _box.max_{axis} <= max_{axis}"
        for axis in AXES[:2]
    )
    join_condition = F.expr(
        f"{SOURCE} = _source AND _node = _parent AND NOT _stopped AND {overlaps}"
    )
    next_state_exprs = [
        "coalesce(_child, _node) AS _node",
        "coalesce(_box, _extent) AS _extent",
        f"if(_stopped, _inside, coalesce({is_inside}, false)) AS _inside",
        f"_stopped OR _is_leaf OR ({is_inside}) AS _stopped",
    ]
    initial_state = {
        "_node": _ABOVE_THE_ROOT,
        "_extent": None,
        "_inside": False,
        "_stopped": False,
    }
    frontier = ranges.withColumns(
        {name: F.lit(value) for name, value in initial_state.items()}
    )
    for level in range(_LEVELS):
        children = nodes.filter(f"_level = {level}").withColumnRenamed(
            SOURCE, "_source"
        )
        if can_broadcast(level_sizes.get(level)):
            children = F.broadcast(children)
        expanded = frontier.join(children, join_condition, "left").filter(
            "_stopped OR _child IS NOT NULL"
        )
        frontier = expanded.selectExpr(*ranges.columns, *next_state_exprs)
    return frontier
