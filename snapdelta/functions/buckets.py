"""Key functions that map a layout key to a coarser value used for bucketing."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from snapdelta.functions.registry import Registry

KeyFunction = Callable[[Column], Column]

KEY_FUNCTIONS: Registry[KeyFunction] = Registry("key function")

# Manifest column name for each key function's output. Unlisted functions use `<key>_bucket`.
BUCKET_NAMES = {
    "lat": "lat_bucket",
    "lng": "lng_bucket",
    "year_str": "year_str",
    "month_str": "month_str",
    "yyyy_mm": "month",
}

# Monotonically non-decreasing key functions, for which key bounds translate to bucket bounds.
ORDER_PRESERVING_KEYS = ("lat", "lng", "identity", "year_str", "yyyy_mm")


@KEY_FUNCTIONS.register("lat")
def latitude_band(latitude: Column) -> Column:
    """Round to the nearest 0.1 degree. Decimal ties such as 0.15 round half to even, and -0.0 becomes 0.0.

    Equivalent to `bround(latitude, 1)`, but compares against the double nearest to the midpoint
    to avoid building a decimal for every row.
    """
    midpoint = F.floor(latitude * 10) + 0.5
    return F.rint(midpoint + F.signum(latitude - midpoint / 10) / 2) / 10 + 0.0


@KEY_FUNCTIONS.register("lng")
def meridian(longitude: Column) -> Column:
    """Round to the nearest whole degree, using half-even rounding."""
    return F.rint(longitude).try_cast("int")


@KEY_FUNCTIONS.register("identity")
def identity(key: Column) -> Column:
    """Return the key unchanged."""
    return key


@KEY_FUNCTIONS.register("year_str")
def year_text(date: Column) -> Column:
    """Format a date as its year, e.g. '2019'."""
    return F.date_format(date, "yyyy")


@KEY_FUNCTIONS.register("month_str")
def month_text(date: Column) -> Column:
    """Format a date as its two-digit month, e.g. '03'."""
    return F.date_format(date, "MM")


@KEY_FUNCTIONS.register("yyyy_mm")
def year_month(date: Column) -> Column:
    """Format a date as its year and month, e.g. '2019_03'."""
    return F.date_format(date, "yyyy_MM")


def python_key_function(
    func: Callable[[Any], Any], return_type: DataType
) -> KeyFunction:
    """Wrap a scalar Python function as a key function that returns `return_type`.

    Keys are processed in Arrow batches, and `func` is called once per distinct key in each batch.
    Null and NaN keys return null without calling it. A result of -0.0 is normalized to 0.0.
    """
    arrow_type = to_arrow_type(return_type)

    def compute_bucket(key):
        bucket = func(key) if key == key else None
        return bucket + 0.0 if isinstance(bucket, float) else bucket

    def compute_buckets(keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        buckets = pa.array(
            [compute_bucket(key) for key in encoded.dictionary.to_pylist()], arrow_type
        )
        return buckets.take(encoded.indices)

    return F.arrow_udf(compute_buckets, return_type)
