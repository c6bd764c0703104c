"""Tests for jobs on empty input tables, which have no current version and no training data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapdelta.queries import (
    chunk_files,
    csv_loading,
    history,
    learned,
    patches,
    publishing,
    reading,
    store_upkeep,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("empty")
    for file in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), out_dir / file.name)
    return str(out_dir)


@pytest.mark.parametrize(
    ("job", "width"),
    [
        (publishing.publish_air_dataset, 14),
        (publishing.publish_next_version, 8),
        (publishing.rollback_version, 26),
        (publishing.catch_up_mirror, 24),
        (publishing.read_current_version, 22),
        (csv_loading.merge_csv_folders, 6),
        (chunk_files.write_parquet_chunks, 27),
        (history.row_validity_history, 26),
        (patches.apply_patches, 26),
        (reading.serve_range_requests, 5),
        (reading.read_stored_range, 27),
        (reading.fetch_chunks_by_tag, 27),
        (store_upkeep.maintain_chunk_store, 9),
        (store_upkeep.refresh_summary_from_diff, 8),
        (learned.learn_spatial_buckets, 6),
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job, width):
    result = job(spark, empty_dir)
    assert len(result.columns) == width and result.isEmpty()


def test_fields_without_values_are_inferred_as_string(spark, empty_dir):
    inferred = sorted(collect_tuples(csv_loading.infer_csv_schema(spark, empty_dir)))
    assert inferred == [(position, "string", 0, 0) for position in range(1, 12)]
