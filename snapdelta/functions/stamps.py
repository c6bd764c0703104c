"""Version stamps: UTC timestamps formatted as yyyyMMdd-HHmmss, so lexicographic order is chronological.

All conversions are independent of the session time zone.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_PATTERN = "[0-9]{8}-[0-9]{6}"
STAMP_FORMAT = "%Y%m%d-%H%M%S"


def check_stamp(stamp: str) -> str:
    """Return `stamp`, or raise ValueError if it does not match the version stamp format."""
    if not re.fullmatch(STAMP_PATTERN, stamp):
        raise ValueError(
            f"{stamp!r} is not a version stamp of the form yyyyMMdd-HHmmss"
        )
    return stamp


def stamp_at(utc_time: datetime) -> str:
    """Format a UTC datetime as a version stamp."""
    return utc_time.strftime(STAMP_FORMAT)


def next_stamp(stamp: str) -> str:
    """Return the version stamp one second after `stamp`."""
    return stamp_at(datetime.strptime(stamp, STAMP_FORMAT) + timedelta(seconds=1))


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts `timestamp_expr` to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01')"


def format_stamp(time: Column) -> Column:
    """Format a TIMESTAMP_NTZ column as a version stamp."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "-")


def parse_stamp(stamp: Column) -> Column:
    """Parse a version stamp as TIMESTAMP_NTZ, returning null if it is not a valid time."""
    timestamp_str = F.regexp_replace(
        stamp, r"^(....)(..)(..)-(..)(..)(..)$", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(~stamp.startswith("0000"), timestamp_str.try_cast("timestamp_ntz"))


def stamp_to_number(stamp: Column) -> Column:
    """Encode a stamp as an order-preserving bigint. Spark hash-aggregates numbers but sort-aggregates strings."""
    return F.replace(stamp, F.lit("-"), F.lit("")).cast("bigint")


def number_to_stamp(number: Column) -> Column:
    """Convert the result of `stamp_to_number` back to a version stamp."""
    return F.overlay(F.lpad(number.cast("string"), 14, "0"), F.lit("-"), 9, 0)
