"""Transforms that map source columns to the output columns declared in a spec.

A transform receives the source columns as positional arguments and the output `names` as a keyword argument.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdelta.functions.registry import Registry

Transform = Callable[..., Sequence[Column]]

TRANSFORMS: Registry[Transform] = Registry("transform")


@TRANSFORMS.register("expand_flags")
def expand_flags(code: Column, names: Sequence[str]) -> list[Column]:
    """Return one boolean column per name, true if `code` has a '1' at that position. A null code yields nulls.

    The code is left-padded first to restore leading zeros lost when it was parsed as a number.
    """
    digits = F.lpad(code.cast("string"), len(names), "0")
    return [
        F.substring(digits, position, 1) == "1" for position in range(1, len(names) + 1)
    ]


@TRANSFORMS.register("time_and_day")
def time_and_day(time: Column, names: Sequence[str]) -> list[Column]:
    """Return the original timestamp and its date."""
    return [time, time.cast("date")]


@TRANSFORMS.register("id_and_hour")
def id_and_hour(*columns: Column, names: Sequence[str]) -> list[Column]:
    """Build a '-'-separated composite ID and a TIMESTAMP_NTZ from code columns followed by a date and an hour.

    The ID is null if any code is null. The timestamp is null if the date or hour is null, or the hour is outside 0-23.
    """
    first_code, *other_codes, date, hour = columns
    id_col = F.concat(
        first_code.cast("string"),
        *[F.concat(F.lit("-"), code.cast("string")) for code in other_codes]
    )
    return [
        id_col,
        F.when(
            hour.between(0, 23),
            date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour),
        ),
    ]
