"""A quadtree-style geographic grid whose cells are halved along both axes at each depth."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _grid_index(coordinate: Column, limit: float, depth: int) -> Column:
    cell_size = 2 * limit / 2**depth
    approx_index = F.floor((coordinate + limit) / cell_size)
    # Cell boundaries are exact doubles, but the addition above can round a value just below a boundary up to it.
    exact_index = approx_index - (coordinate < approx_index * cell_size - limit).cast(
        "int"
    )
    return F.greatest(F.least(exact_index, F.lit(2**depth - 1)), F.lit(0))


def grid_row(latitude: Column, depth: int) -> Column:
    """Map a latitude to one of 2**depth rows, indexed from the south. Southern boundaries are inclusive."""
    return _grid_index(latitude, 90.0, depth)


def grid_column(longitude: Column, depth: int) -> Column:
    """Map a longitude to one of 2**depth columns, indexed from the west. Western boundaries are inclusive."""
    return _grid_index(longitude, 180.0, depth)
