"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from snapdelta.queries import csv_loading, diffs, history, layouts, preparation
from snapdelta.sources.chunk_files import (
    write_file_per_chunk,
    write_grouped_files,
    write_packed_chunks,
)
from tests.support import make_df, month_layout, physical_plan, settings

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def full_plan(spark, job, data_dir):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        return physical_plan(job(spark, data_dir))


def test_chunk_labels_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = full_plan(spark, layouts.chunk_labels, data_dir)
    assert (
        "ReadSchema: struct<source:string,latitude:double,longitude:double,date_local:date>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(date_local\)", plan)


@pytest.mark.parametrize(
    "job",
    [
        diffs.version_diff,
        diffs.version_diff_copies,
        history.weather_version_diffs,
        history.row_validity_history,
    ],
)
def test_version_comparison_uses_single_shuffle(spark, data_dir, job):
    plan = full_plan(spark, job, data_dir)
    assert plan.count("Exchange") == 1
    assert "partial_" in plan and "Sort" not in plan


def test_change_counts_do_not_shuffle_measurement_columns(spark, data_dir):
    shuffles = re.findall(
        "Exchange .*", full_plan(spark, diffs.diff_chunk_tags, data_dir)
    )
    assert shuffles and not any("mean_value" in shuffle for shuffle in shuffles)


def test_time_travel_pushes_down_version_filter(spark, data_dir):
    assert re.search(
        r"PushedFilters: \[[^]]*In\(version_ts",
        full_plan(spark, history.read_version_as_of, data_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        csv_loading.load_air_csv,
        csv_loading.load_weather_csv_by_header,
        preparation.row_superkeys,
    ],
)
def test_wide_row_parsing_and_hashing_avoid_shuffles_and_fit_jit_limit(
    spark, data_dir, capsys, job
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = job(spark, data_dir)
        assert "Exchange" not in physical_plan(df)
        df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "write", [write_packed_chunks, write_grouped_files, write_file_per_chunk]
)
@pytest.mark.parametrize(
    "chunk_length", [70, 10_000], ids=["long buckets", "short buckets"]
)
def test_layout_write_shuffles_full_rows_once_without_checkpointing_them(
    spark, tmp_path, monkeypatch, write, chunk_length
):
    df = make_df(
        spark, [("a", float(i), 0.0, date(2019, 1, 1), 1.0, "") for i in range(300)]
    ).checkpoint()
    original_checkpoint = type(df).checkpoint
    original_parquet = DataFrameWriter.parquet
    checkpoint_counts = []
    plans = []

    def checkpoint_spy(input_df):
        checkpoint_counts.append(input_df.count() if "note" in input_df.columns else 0)
        return original_checkpoint(input_df)

    def parquet_spy(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(type(df), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    write(df, month_layout(chunk_length), ["source"], str(tmp_path / "out"))
    # The only other exchanges carry the cut points and the totals for rows that span a cut point.
    shuffles = re.findall(r"\bExchange (?!SinglePartition, ENSURE|.*_cut#).*", plans[0])
    assert len(shuffles) == 1 and not any(checkpoint_counts)
