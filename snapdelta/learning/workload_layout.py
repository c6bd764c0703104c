"""Learn a partitioning by latitude, longitude and date that minimises the rows scanned by a request workload.

Spark aggregates rows and requests into counts on a shared fixed-size grid. Each source's grid is then split
greedily, always choosing the split that most reduces the expected scan cost (based on Yang et al., "Qd-tree:
learning data layouts for big data analytics", SIGMOD 2020). The partitioner only reads the grid, so its cost
does not grow with the data.
"""

import math
from itertools import product

from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, SOURCE
from snapdelta.learning import grid_cuts
from snapdelta.operators.ranges import AXES, axis_value, filter_satisfiable_requests
from snapdelta.scratch import checkpoint

# Quantile bins per axis. A hot value that spans whole bins, such as a busy site's coordinate, gets its own bin.
GRID_BINS = {"latitude": 48, "longitude": 48, "date": 24}

_BIN_COLUMNS = [f"_{axis}_bin" for axis in AXES]

# Pickle the partitioner by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(grid_cuts)


def learn_boxes(rows: DataFrame, requests: DataFrame, max_chunks: int) -> DataFrame:
    """Partition each source's rows into at most `max_chunks` non-overlapping bounding boxes.

    Returns one row per box with `source`, `chunk_no`, `num_rows`, and the `min_<key>` and `max_<key>` of its rows.
    """
    bin_edges = _compute_bin_edges(rows)
    bound_specs = [
        (f"{bound}_{axis}", axis, agg)
        for axis in AXES
        for bound, agg in (("min", F.min), ("max", F.max))
    ]
    points = rows.select(
        SOURCE,
        *AXES,
        *[axis_value(axis, F.col(axis)).alias(f"_{axis}") for axis in AXES],
    )
    cell_stats = checkpoint(
        _assign_bins(points, bin_edges)
        .groupBy(SOURCE, *_BIN_COLUMNS)
        .agg(
            F.count("*").alias(NUM_ROWS),
            *[agg(axis).alias(name) for name, axis, agg in bound_specs],
        )
    )

    corner_counts = (
        _assign_bins(_request_corners(requests), bin_edges)
        .groupBy(SOURCE, "layer", *_BIN_COLUMNS)
        .count()
    )
    counts = corner_counts.union(
        cell_stats.select(SOURCE, F.lit(grid_cuts.ROW_LAYER), *_BIN_COLUMNS, NUM_ROWS)
    )
    partitioner = grid_cuts.GridPartitioner(
        [len(axis_edges) + 1 for axis_edges in bin_edges], max_chunks
    )
    schema = ", ".join(
        [f"{SOURCE} string", *[f"{name} int" for name in (*_BIN_COLUMNS, "chunk_no")]]
    )
    return (
        counts.groupBy(SOURCE)
        .applyInPandas(lambda grid: partitioner.chunk_of_each_cell(grid), schema)
        .join(cell_stats, [SOURCE, *_BIN_COLUMNS])
        .groupBy(SOURCE, "chunk_no")
        .agg(
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            *[agg(name).alias(name) for name, _, agg in bound_specs],
        )
    )


def _request_corners(requests: DataFrame) -> DataFrame:
    """Explode each request's bounding box into its eight corners, tagged with the grid `layer` that counts them."""

    def build_corner(layer: int, bounds: tuple[str, ...]) -> Column:
        coordinates = [
            F.col(f"{bound}_{axis}").alias(f"_{axis}")
            for bound, axis in zip(bounds, AXES)
        ]
        return F.struct(F.lit(layer).alias("layer"), *coordinates)

    corners = [
        build_corner(layer, bounds)
        for layer, bounds in enumerate(product(("min", "max"), repeat=len(AXES)))
    ]
    return filter_satisfiable_requests(requests).select(
        SOURCE, F.inline(F.array(*corners))
    )


def _compute_bin_edges(rows: DataFrame) -> list[list[float]]:
    quantiles = [
        F.percentile_approx(
            axis_value(axis, F.col(axis)),
            [i / num_bins for i in range(1, num_bins)],
            1000,
        )
        for axis, num_bins in GRID_BINS.items()
    ]
    bin_edges = []
    for values in rows.agg(*quantiles).first():
        values = values or [0.0]
        hot_value_edges = {
            math.nextafter(value, math.inf)
            for value in values
            if values.count(value) > 1
        }
        bin_edges.append(sorted({*values, *hot_value_edges}))
    return bin_edges


def _assign_bins(points: DataFrame, bin_edges: list[list[float]]) -> DataFrame:
    splits = [[-math.inf, *axis_edges, math.inf] for axis_edges in bin_edges]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=[f"_{axis}" for axis in AXES],
        outputCols=_BIN_COLUMNS,
    )
    return bucketizer.transform(points).withColumns(
        {name: F.col(name).cast("int") for name in _BIN_COLUMNS}
    )
