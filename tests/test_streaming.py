"""Streaming jobs must produce the same result regardless of input order, batching, restarts and replays."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from snapdelta.queries import streams
from snapdelta.queries.tables import WEATHER
from snapdelta.sources.batch_table import BatchTable
from snapdelta.streaming.landing import CsvLoader
from snapdelta.streaming.patch_feed import PatchedMirror
from tests.support import bag, make_df, collect_tuples

STREAMED_TABLES = {
    "stream_load_csv_files": "weather_files",
    "stream_chunk_labels": "air_daily",
    "stream_apply_patches": "air_patches",
    "stream_first_seen_rows": "weather_daily",
    "stream_patch_activity": "air_patches",
    "stream_upload_batches": "air_files",
}


def simulate_crash_before_first_commit(job_dir: Path):
    """Delete batch 0 from the checkpoint commit log to simulate a crash between writing output and committing."""
    for name in ("0", ".0.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_result_is_unaffected_by_input_order_restart_and_replay(
    spark, duck, data_dir, tmp_path, name, table
):
    job = getattr(streams, name)
    job_dir = tmp_path / "job"
    source_dir = tmp_path / f"{table}.parquet"
    (tmp_path / "air_canon.parquet").symlink_to(f"{data_dir}/air_canon.parquet")
    source_dir.mkdir()
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    shuffled_indices = Random(0).sample(range(len(rows)), len(rows))

    pq.write_table(rows.take(shuffled_indices[::2]), source_dir / "early.parquet")
    job(spark, str(tmp_path), str(job_dir))
    simulate_crash_before_first_commit(job_dir)
    pq.write_table(rows.take(shuffled_indices[1::2]), source_dir / "late.parquet")
    result_df = job(spark, str(tmp_path), str(job_dir))

    assert bag(result_df) == bag(
        duck.sql(getattr(streams, f"{name.upper()}_SQL")).fetchall()
    )


def test_loader_writes_no_duplicates_after_failure_before_ledger_write(
    spark, data_dir, tmp_path, monkeypatch
):
    original_merge = BatchTable.merge

    def fail_on_ledger_write(table, batch, rows):
        if "status" in rows.columns:
            raise ConnectionError("stopped on purpose")
        original_merge(table, batch, rows)

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patcher.setattr(BatchTable, "merge", fail_on_ledger_write)
        streams.stream_load_csv_files(spark, data_dir, str(tmp_path))
    ledger_df = streams.stream_load_csv_files(spark, data_dir, str(tmp_path))

    loader = CsvLoader(spark, str(tmp_path), WEATHER)
    assert loader.rows.read().columns == ["file_id", "folder", *WEATHER.columns]
    for output_table, count_col in [
        (loader.rows, "n_loaded"),
        (loader.quarantine, "n_malformed"),
    ]:
        ledger_counts_df = ledger_df.select("file_id", count_col).filter(
            f"{count_col} > 0"
        )
        assert bag(output_table.read().groupBy("file_id").count()) == bag(
            ledger_counts_df
        )


def test_mirror_is_readable_before_first_patch(spark, tmp_path):
    mirror = PatchedMirror(spark, str(tmp_path), ["n"])
    mirror.start_from(make_df(spark, [(1,), (1,)], "n int"))
    mirror.start_from(make_df(spark, [(2,)], "n int"))
    assert collect_tuples(mirror.read()) == [(1, None)]
