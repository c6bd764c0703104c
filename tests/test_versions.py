"""Test the diff, history and patch operators against pure-Python reference implementations."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from snapdelta import SchemaMismatchError
from snapdelta.functions.stamps import stamp_at
from snapdelta.operators import diff, history, keyed, patches
from snapdelta.sources.batch_table import BatchTable
from tests.support import NAN, bag, make_df, random_readings, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "id int, value double, note string"
ALL_POSSIBLE_ROWS = [
    (key, value, note)
    for key in range(4)
    for value in (None, NAN, 1.0)
    for note in (None, "")
]


def stamps(count):
    return [stamp_at(datetime(2020, 1, 1) + timedelta(day)) for day in range(count)]


def test_diffs_match_set_and_multiset_differences(spark):
    old_rows = random_readings(600, seed=1)
    new_rows = random_readings(750, seed=1)[:500]
    old_df = make_df(spark, old_rows)
    new_df = make_df(spark, new_rows)
    new_df = new_df.select(*reversed(new_df.columns))
    old_counts = bag(old_rows)
    new_counts = bag(new_rows)

    assert bag(diff.diff(old_df, new_df)) == bag(
        (*row, int(row in new_counts)) for row in old_counts.keys() ^ new_counts.keys()
    )
    assert bag(diff.diff_copies(old_df, new_df)) == bag(
        (*row, old_counts[row], new_counts[row], int(new_counts[row] > old_counts[row]))
        for row in old_counts | new_counts
        if old_counts[row] != new_counts[row]
    )
    assert diff.diff(old_df, old_df.union(old_df)).isEmpty()


def test_diff_rejects_type_drift_instead_of_widening(spark):
    with pytest.raises(SchemaMismatchError, match="n is double but should be int"):
        diff.diff(make_df(spark, [(1,)], "n int"), make_df(spark, [(1.0,)], "n double"))


@pytest.mark.parametrize("count", [1, 63, 64, 130])
def test_change_feed_and_validity_history_support_any_version_count(spark, count):
    rng, versions = Random(count), stamps(count)
    snapshots = {
        version: set(rng.sample(ALL_POSSIBLE_ROWS, 0 if i == 5 else 14))
        for i, version in enumerate(versions)
    }
    versioned_rows = [
        (version, *row) for version in versions for row in snapshots[version]
    ]
    snapshots_df = make_df(spark, versioned_rows * 2, f"version_ts string, {SCHEMA}")

    expected_changes = [
        (version, *row, int(row in snapshots[version]))
        for prev_version, version in pairwise([None, *versions])
        for row in snapshots.get(prev_version, set()) ^ snapshots[version]
    ]
    assert bag(
        history.build_change_feed(snapshots_df, versions, from_empty=True)
    ) == bag(expected_changes)

    next_version = dict(pairwise([*versions, None]))
    runs = [
        (row, list(run))
        for row in ALL_POSSIBLE_ROWS
        for is_present, run in groupby(
            versions, lambda version: row in snapshots[version]
        )
        if is_present
    ]
    assert bag(history.build_validity_history(snapshots_df, versions)) == bag(
        (*row, run[0], next_version[run[-1]]) for row, run in runs
    )


def test_rows_as_of_treats_version_timestamp_as_inclusive(spark):
    snapshots_df = make_df(
        spark, zip(stamps(2), "ab"), "version_ts string, note string"
    )
    as_of_times = [
        datetime(2019, 12, 31),
        datetime(2020, 1, 1, 23, 59, 59),
        datetime(2020, 1, 2),
    ]
    assert bag(
        history.rows_as_of(snapshots_df, stamps(2), as_of_times).select("as_of", "note")
    ) == bag(zip(as_of_times[1:], "ab"))
    assert history.rows_as_of(snapshots_df, stamps(2), as_of_times[:1]).isEmpty()


def test_patch_operators_match_sequential_application(spark):
    rng = Random(0)
    base_rows = set(rng.sample(ALL_POSSIBLE_ROWS, 12))

    def sample_skewed_row():
        return rng.choice([ALL_POSSIBLE_ROWS[0], rng.choice(ALL_POSSIBLE_ROWS)])

    patch_rows = [
        (rng.choice(stamps(3)), rng.randrange(2), patch_id, *sample_skewed_row())
        for patch_id in range(80)
    ]
    state, last_patch, invalid_patches = set(base_rows), {}, []
    for version, action, patch_id, *values in sorted(patch_rows):
        row = tuple(values)
        if action == (row in state):
            reason = "adds_present_row" if action else "deletes_absent_row"
            invalid_patches.append(
                (
                    patch_id,
                    version,
                    reason,
                    last_patch[row][1] if row in last_patch else None,
                )
            )
        state = state | {row} if action else state - {row}
        last_patch[row] = (version, patch_id)

    base_df = make_df(spark, [*base_rows, *base_rows], SCHEMA)
    patches_df = make_df(
        spark,
        patch_rows + patch_rows[::3],
        f"version_ts string, action_code int, patch_id bigint, {SCHEMA}",
    )
    assert bag(patches.apply_chain(base_df, patches_df)) == bag(
        (*row, last_patch[row][0] if row in last_patch else None) for row in state
    )
    assert bag(patches.squash_chain(base_df, patches_df)) == bag(
        (*row, int(row in state), last_patch[row][0]) for row in base_rows ^ state
    )
    assert bag(patches.find_invalid_patches(base_df, patches_df)) == bag(
        invalid_patches
    )


def test_values_swapped_within_key_yield_update_with_no_changed_columns(spark):
    old_df = make_df(
        spark,
        [(1, 1.0, "a"), (1, 2.0, "b"), (2, NAN, None), (3, NAN, "a"), (4, 1.0, "")],
        SCHEMA,
    )
    new_df = make_df(
        spark,
        [
            (1, 1.0, "b"),
            (1, 2.0, "a"),
            (2, NAN, ""),
            (3, NAN, "a"),
            (3, NAN, "a"),
            (5, 1.0, ""),
        ],
        SCHEMA,
    )
    updates = [(1, "updated", "", 2, 2), (2, "updated", "note", 1, 1)]
    deletes_and_inserts = [(4, "deleted", None, 1, 0), (5, "inserted", None, 0, 1)]
    assert bag(keyed.diff_by_key(old_df, new_df, ["id"])) == bag(
        updates + deletes_and_inserts
    )


def test_column_changes_are_counted_for_one_to_one_matches_only(spark):
    v1, v2, v3 = stamps(3)
    old_rows = [
        (1, None, "a"),
        (2, NAN, "a"),
        (3, 1.0, ""),
        (3, 1.0, ""),
        (4, 1.0, "a"),
        (4, 2.0, "a"),
        (5, 1.0, "a"),
    ]
    new_rows = [
        (1, 1.0, None),
        (2, NAN, "b"),
        (3, 1.0, ""),
        (4, 1.0, "a"),
        (6, 1.0, "a"),
    ]
    versioned_rows = [(v1, *row) for row in old_rows] + [(v2, *row) for row in new_rows]
    counts_df = keyed.count_column_changes(
        make_df(spark, versioned_rows, f"version_ts string, {SCHEMA}"),
        stamps(3),
        ["id"],
    )
    assert sorted(collect_tuples(counts_df)) == [
        (v2, "note", 3, 0, 1, 1),
        (v2, "value", 3, 1, 0, 0),
        (v3, "note", 0, 0, 0, 0),
        (v3, "value", 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("max_folders", [1, 3])
def test_upserts_are_order_independent_and_idempotent(spark, tmp_path, max_folders):
    v1, v2, v3 = stamps(3)
    rows_by_version = {
        v1: [(1, 1.0, "a"), (2, 1.0, "a"), (3, NAN, None), (3, NAN, None)],
        v2: [(1, 2.0, "a"), (2, 2.0, "a"), (2, 2.0, "b")],
        v3: [(1, 1.0, "a"), (4, None, "")],
    }
    table = BatchTable(
        spark, str(tmp_path), lambda df: keyed.keep_latest(df, ["id"]), max_folders
    )
    for batch_id, version in [
        ("x", v3),
        ("y", v1),
        ("z", v2),
        ("z", v2),
        ("resent/y", v1),
    ]:
        batch_df = make_df(spark, rows_by_version[version], SCHEMA)
        table.merge(
            batch_id,
            batch_df.withColumns(
                {"version_ts": F.lit(version), "first_version": F.lit(version)}
            ),
        )
    assert len(table.folders()) <= max_folders
    assert bag(table.read()) == bag(
        [
            (1, 1.0, "a", v3, v1),
            (2, 2.0, "a", v2, v1),
            (2, 2.0, "b", v2, v1),
            (3, NAN, None, v1, v1),
            (4, None, "", v3, v3),
        ]
    )
