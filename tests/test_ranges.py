"""Tests that compare range request results with a brute-force scan."""

from datetime import date, timedelta
from itertools import batched
from random import Random

import pytest

from snapdelta import Layout
from snapdelta.operators import ranges, skew
from snapdelta.operators.chunks import label_chunks
from snapdelta.operators.ranges import (
    AXES,
    aggregate_range_requests,
    count_required_chunks,
)
from tests.support import NAN, REQUEST_SCHEMA, bag, make_df

pytestmark = pytest.mark.usefixtures("many_tasks")

ROW_SCHEMA = "source string, latitude double, longitude double, date date"

VALUES = (
    [-90.0, -1.0, -0.0, 0.0, 10.0, 10.000001, 10.000002, 10.3, 11.25, 40.0, 90.0],
    [-180.0, -22.5, 0.0, 20.0, 20.000001, 20.5, 23.0, 180.0],
    [
        date(1969, 11, 1) + timedelta(days)
        for days in (0, 1, 2, 30, 60, 61, 62, 93, 400)
    ],
)
UNBOUNDED_RANGES = [(-999.0, 999.0), (-999.0, 999.0), (date.min, date.max)]

_random = Random(0)
ROWS = [(_random.choice("ab"), *map(_random.choice, VALUES)) for _ in range(700)]
REQUESTS = [
    (
        request_id,
        _random.choice("aaabbc"),
        *[
            _random.choice([None, bound, bound, bound])
            for values in VALUES
            for bound in sorted(_random.choices(values, k=2))
        ],
    )
    for request_id in range(300)
] + [
    (300, "a", NAN, *[None] * 5),
    (301, "a", None, NAN, *[None] * 4),
    (302, "a", None, None, 5.0, -5.0, None, None),
]


def spans(request):
    return [
        (axis_min if low is None else low, axis_max if high is None else high)
        for (low, high), (axis_min, axis_max) in zip(
            batched(request[2:], 2), UNBOUNDED_RANGES
        )
    ]


def test_answers_match_a_scan_of_all_rows(spark):
    expected = []
    for request in REQUESTS:
        matching_rows = [
            row
            for row in ROWS
            if row[0] == request[1]
            and all(
                low <= value <= high
                for value, (low, high) in zip(row[1:], spans(request))
            )
        ]
        dates = [row[3] for row in matching_rows]
        positions = {row[1:3] for row in matching_rows}
        expected.append(
            (
                request[0],
                len(matching_rows),
                len(positions),
                min(dates, default=None),
                max(dates, default=None),
            )
        )
    result_df = aggregate_range_requests(
        make_df(spark, REQUESTS, REQUEST_SCHEMA), make_df(spark, ROWS, ROW_SCHEMA)
    )
    assert bag(result_df) == bag(expected)


@pytest.mark.parametrize(
    ("order", "descending"), [((0, 1, 2), True), ((2, 0, 1), False)]
)
def test_required_chunks_match_full_label_scan(spark, order, descending):
    expected = []
    for request in REQUESTS:
        keys = [
            tuple(row[1 + axis] for axis in order)
            for row in ROWS
            if row[0] == request[1]
        ]
        keys.sort(reverse=descending)
        low, high = zip(*[spans(request)[axis] for axis in order])
        is_valid = all(start <= end for start, end in spans(request))
        required_chunk_sizes = [
            len(chunk)
            for chunk in batched(keys, 9)
            if is_valid and max(chunk) >= low and min(chunk) <= high
        ]
        expected.append(
            (request[0], len(required_chunk_sizes), sum(required_chunk_sizes))
        )

    layout = Layout(
        "ranges",
        tuple(AXES[axis] for axis in order),
        descending=descending,
        max_chunk_length=9,
    )
    labels_df = label_chunks(make_df(spark, ROWS, ROW_SCHEMA), layout, ["source"])
    assert bag(
        count_required_chunks(
            make_df(spark, REQUESTS, REQUEST_SCHEMA), labels_df, layout
        )
    ) == bag(expected)


@pytest.mark.parametrize(
    ("leaf_positions", "broadcast_rows"), [(1, skew.BROADCAST_ROWS), (10, 0)]
)
def test_results_are_independent_of_leaf_size_and_replication(
    spark, monkeypatch, leaf_positions, broadcast_rows
):
    monkeypatch.setattr(ranges, "_LEAF_POSITIONS", leaf_positions)
    monkeypatch.setattr(ranges, "_VISITS_PER_COPY", 7)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    test_answers_match_a_scan_of_all_rows(spark)


def test_boundary_positions_do_not_cause_join_explosion(spark, monkeypatch):
    positions = [
        (10.0 + lat_index / 20, 20.0 + lon_index / 10)
        for lat_index in range(10)
        for lon_index in range(10)
    ]
    df = make_df(
        spark,
        [("a", *position, date(2019, 1, 1)) for position in positions],
        ROW_SCHEMA,
    )
    requests = [
        (request_id, "a", 9.0 - request_id / 100, 10.42, *[None] * 4)
        for request_id in range(50)
    ]
    original_checkpoint = type(df).checkpoint
    row_counts = []

    def checkpoint_spy(input_df):
        checkpointed_df = original_checkpoint(input_df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(df), "checkpoint", checkpoint_spy)
    result_df = aggregate_range_requests(make_df(spark, requests, REQUEST_SCHEMA), df)
    assert bag(result_df.select("num_rows", "n_positions")) == bag([(90, 90)] * 50)
    assert max(row_counts) <= 3 * len(positions)
