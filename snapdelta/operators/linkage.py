"""Transitive linkage using connected components: adjacent grid cells, and stations that share an attribute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.operators.components import (
    COMPONENT_COL,
    COMPONENT_SIZE_COL,
    with_components,
)
from snapdelta.operators.skew import Measure, with_group_aggregates
from snapdelta.scratch import checkpoint

# Edges are undirected, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_connected_regions(cells_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Group grid cells (`lat_bucket`, `lng_bucket`) that share a side or corner into connected regions.

    Adds the region's size (`region_cells`) and its minimum cell (`region_lat`, `region_lng`).
    """
    key_cols = [*scope_cols, "_band", "lng_bucket"]
    cells_df = checkpoint(
        cells_df.withColumn("_band", F.rint(F.col("lat_bucket") * 10).cast("int"))
    )
    neighbours = [
        F.struct(
            *scope_cols,
            (F.col("_band") + lat_offset).alias("_band"),
            (F.col("lng_bucket") + lng_offset).alias("lng_bucket"),
        )
        for lat_offset, lng_offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges_df = cells_df.select(
        F.struct(*key_cols).alias("node"),
        F.explode(F.array(*neighbours)).alias("other"),
    )
    edges_df = candidate_edges_df.join(
        cells_df.select(F.struct(*key_cols).alias("other")), "other", "left_semi"
    )
    return (
        with_components(cells_df, key_cols, edges_df)
        .withColumnRenamed(COMPONENT_SIZE_COL, "region_cells")
        .withColumns(
            {
                "region_lat": F.col(COMPONENT_COL)["_band"] / 10,
                "region_lng": F.col(COMPONENT_COL)["lng_bucket"],
            }
        )
        .drop("_band", COMPONENT_COL)
    )


def link_by_attributes(
    rows: DataFrame, entity_col: str, attributes: Sequence[Column]
) -> DataFrame:
    """Transitively link entities that ever shared a non-null value of an attribute.

    Returns one row per entity with its `lineage` (the minimum entity ID in its component) and `lineage_size`.
    Each entity gets an edge to the minimum entity ID sharing a value, which avoids generating all pairs.
    """
    attributes_df = checkpoint(
        rows.select(
            entity_col,
            *[attr.alias(f"_trait_{i}") for i, attr in enumerate(attributes)],
        ).distinct()
    )
    value_array = F.array(
        *[F.col(f"_trait_{i}").cast("string") for i in range(len(attributes))]
    )
    unpivoted_df = attributes_df.select(
        entity_col, F.posexplode(value_array).alias("_trait", "_value")
    ).filter(F.col("_value").isNotNull())
    edges_df = with_group_aggregates(
        unpivoted_df,
        ["_trait", "_value"],
        spread_by=[entity_col],
        other=Measure(F.min, F.struct(entity_col)),
    ).select(F.struct(entity_col).alias("node"), "other")
    return with_components(
        attributes_df.select(entity_col).distinct(), [entity_col], edges_df
    ).select(
        entity_col,
        F.col(COMPONENT_COL)[entity_col].alias("lineage"),
        F.col(COMPONENT_SIZE_COL).alias("lineage_size"),
    )
