"""Edge-case tests for bucket packing and fingerprinting."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from snapdelta import Bucket, Layout
from snapdelta.operators.fingerprints import compare_buckets
from snapdelta.operators.packing import pack_buckets
from tests.support import NAN, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

KEY_LAYOUT = Layout("by_key", ("key",), (Bucket("bucket", "key"),))


def test_packing_invariants_hold_across_size_distributions(spark):
    sizes_by_source = {
        "tiny": [1] * 500,
        "just over half": [51] * 40,
        "tiny between full": [1, 100] * 30,
        "giants": [1, 5000, 1, 101, 101, 1],
        "mixed": Random(0).choices([1, 2, 25, 26, 74, 75, 76, 99, 100, 101], k=200),
        None: [7],
    }
    rows = [
        (name, -index, size)
        for name, sizes in sizes_by_source.items()
        for index, size in enumerate(sizes)
    ]
    sizes_df = make_df(spark, rows, "source string, bucket int, num_rows bigint")
    packed = collect_tuples(
        pack_buckets(sizes_df, KEY_LAYOUT, ["source"], 100).orderBy(
            "bucket", ascending=False
        )
    )

    for name, sizes in sizes_by_source.items():
        file_numbers = [file_no for source, _, _, file_no in packed if source == name]
        assert file_numbers[0] == 0 and all(
            curr - prev in (0, 1) for prev, curr in pairwise(file_numbers)
        )
        sizes_by_file = defaultdict(list)
        for file_no, size in zip(file_numbers, sizes, strict=True):
            sizes_by_file[file_no].append(size)
        assert all(
            len(bucket_sizes) == 1 or sum(bucket_sizes) <= 100
            for bucket_sizes in sizes_by_file.values()
        )
        assert len(sizes_by_file) <= 1 + 8 * sum(sizes) / 300


def test_fingerprints_detect_duplicates_nulls_and_field_boundaries_but_ignore_row_order(
    spark,
):
    row_a, row_b = ("a", "b", NAN), (None, "", 0.0)
    versions_by_key = {
        "reordered": ([row_a, row_b, row_a], [row_a, row_a, row_b]),
        "signed zero": ([row_b], [(None, "", -0.0)]),
        "two more copies": ([row_a], [row_a] * 3),
        "traded copies": ([row_a, row_a], [row_b, row_b]),
        "moved null": ([row_b], [("", None, 0.0)]),
        "moved boundary": ([row_a], [("ab", "", NAN)]),
        "new": ([], [row_a]),
        "removed": ([row_a], []),
    }

    def version_df(index):
        rows = [
            (key, *row)
            for key, versions in versions_by_key.items()
            for row in versions[index]
        ]
        return make_df(spark, rows, "key string, x string, y string, z double")

    statuses = dict(
        collect_tuples(
            compare_buckets(version_df(0), version_df(1), KEY_LAYOUT, []).select(
                "bucket", "status"
            )
        )
    )
    status_overrides = {
        "reordered": "unchanged",
        "signed zero": "unchanged",
        "new": "new",
        "removed": "removed",
    }
    assert statuses == dict.fromkeys(versions_by_key, "changed") | status_overrides
