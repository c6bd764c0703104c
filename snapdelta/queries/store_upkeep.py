"""Maintenance jobs for a versioned store: file cleanup, schema evolution and incremental refresh from diffs."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import FILE_ROWS, FILENAME, NUM_ROWS, SOURCE, VERSION
from snapdelta.datasets import load_spec_json
from snapdelta.operators.fingerprints import STATUS_COL
from snapdelta.operators.history import list_versions
from snapdelta.operators.projection import to_published
from snapdelta.plans import evolve
from snapdelta.plans.inspection import plan_cleanup
from snapdelta.plans.publish import publish_version
from snapdelta.plans.revise import MIN_LIVE_RATIO, publish_changed_chunks
from snapdelta.plans.summaries import StoredSummary
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    BUCKETS,
    CURRENT_VERSION_TS,
    NEXT_VERSION_TS,
    SPACE_FIRST,
    WEATHER,
    WEATHER_SOURCE,
    read_air_delivery,
    create_store,
    create_store_with_current_air,
    read_weather_deliveries,
)
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import read_table, create_local_dataframe
from snapdelta.sources.store import TableStore
from snapdelta.spec import Table, parse_spec

# A layout with one chunk per bucket, so each bucket is stored in a single file.
_UNSPLIT_LAYOUT = replace(SPACE_FIRST, max_chunk_length=2**40)
_MAINTENANCE_SCHEMA = """
    version_ts string, lat_bucket double, lng_bucket int, month string, num_rows bigint, unchanged boolean,
    filename string, file_rows bigint, expired boolean
"""


def maintain_chunk_store(
    spark: SparkSession,
    data_dir: str,
    min_live_share: float = MIN_LIVE_RATIO,
    versions_kept: int = 3,
) -> DataFrame:
    """Publish the weather deliveries sequentially with chunk reuse, and write a list of the files to delete.

    Returns one row per version and bucket: whether it is `unchanged` from the previous version, its `filename`, that
    file's total row count (`file_rows`), and whether the file has `expired` because no retained version references
    it. An unchanged bucket reuses its file unless the file's live ratio falls below `min_live_share`.
    """
    store = create_store(spark, WEATHER.with_layouts(_UNSPLIT_LAYOUT))
    deliveries = read_weather_deliveries(spark, data_dir)
    manifests = []
    for version_ts in list_versions(deliveries):
        delivery = (
            deliveries.filter(F.col(VERSION) == version_ts)
            .drop(VERSION)
            .withColumn(SOURCE, F.lit(WEATHER_SOURCE))
        )
        if store.current_stamp():
            (report,) = publish_changed_chunks(
                store, delivery, version_ts, min_live_share
            ).values()
            bucket_status = report.select(
                *BUCKETS, (F.col(STATUS_COL) == "unchanged").alias("unchanged")
            )
            manifests.append(
                store.manifest(version_ts).join(bucket_status, list(BUCKETS))
            )
        else:
            publish_version(store, delivery, version_ts)
            manifests.append(
                store.manifest(version_ts).withColumn("unchanged", F.lit(False))
            )

    cleanup_plan = plan_cleanup(store, versions_kept)
    folder = new_folder(spark, "files-to-delete")
    cleanup_plan.write.parquet(folder)
    expired = (
        spark.read.schema(cleanup_plan.schema)
        .parquet(folder)
        .select(FILENAME, F.lit(True).alias("expired"))
    )
    if not manifests:
        return create_local_dataframe(spark, [], _MAINTENANCE_SCHEMA)
    chunks = (
        reduce(DataFrame.unionByName, manifests)
        .join(expired, FILENAME, "left")
        .fillna(False, ["expired"])
    )
    return chunks.select(
        VERSION, *BUCKETS, NUM_ROWS, "unchanged", FILENAME, FILE_ROWS, "expired"
    )


def _build_evolved_air_table() -> Table:
    dataset_spec = load_spec_json(AIR.dataset)
    source_spec = dataset_spec["sources"][0]
    del source_spec["columns"]["Datum"]
    source_spec["columns"] |= {"Arithmetic Mean": "daily_mean", "POC": "poc"}
    source_spec["changes"] = {
        "dropped": ["datum"],
        "renamed": {"mean_value": "daily_mean"},
        "widened": {"observation_count": "bigint"},
        "added": {"poc": "int"},
    }
    return parse_spec(dataset_spec).tables[0].with_layouts(SPACE_FIRST)


def publish_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the air delivery with an updated spec, and read both versions with the new schema.

    The spec drops `datum`, renames `mean_value` to `daily_mean`, widens `observation_count` and adds `poc`, which is
    null in the old version. The old version's files are not rewritten.
    """
    store = TableStore(
        spark,
        str(create_store_with_current_air(spark, data_dir, SPACE_FIRST).root),
        _build_evolved_air_table(),
    )
    delivery = to_published(
        read_table(spark, data_dir, "air_daily"), store.table, [SOURCE]
    )
    evolve.publish_schema_change(store, delivery, NEXT_VERSION_TS)
    return evolve.read_all_versions(store)


_EVOLVED_COLUMNS = (
    sql.AIR_COLUMNS.replace("datum, ", "")
    .replace("mean_value", "mean_value AS daily_mean")
    .replace("observation_count", "observation_count::BIGINT AS observation_count")
)
PUBLISH_SCHEMA_CHANGE_SQL = f"""
SELECT '{CURRENT_VERSION_TS}' AS version_ts, source, {_EVOLVED_COLUMNS}, NULL::INT AS poc FROM air_canon
UNION ALL
SELECT '{NEXT_VERSION_TS}', source, {_EVOLVED_COLUMNS}, poc
FROM (SELECT source, poc, {sql.published(AIR)} FROM air_daily) WHERE {sql.HAS_KEYS}
"""


def refresh_summary_from_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a monthly air-quality summary from the stored diff after publishing a new version.

    Returns one row per source and bucket of the new version, aggregated over its distinct rows. `refreshed` marks
    buckets affected by the diff; all other rows are carried over from the previous summary.
    """
    store = create_store_with_current_air(spark, data_dir, SPACE_FIRST)
    aggregates = [
        F.count("*").alias(NUM_ROWS),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
    ]
    summary = StoredSummary(store, new_folder(spark, "summary"), aggregates)
    summary.refresh()
    publish_version(store, read_air_delivery(spark, data_dir), NEXT_VERSION_TS)
    summary.refresh()
    return summary.read()


REFRESH_SUMMARY_FROM_DIFF_SQL = f"""
SELECT source, {sql.BUCKET_COLUMNS}, count(*) AS num_rows, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
    touched IS NOT NULL AS refreshed
FROM {sql.with_buckets(f"(SELECT DISTINCT * FROM {sql.AIR_DELIVERY})")}
LEFT JOIN (SELECT DISTINCT source, {sql.BUCKET_COLUMNS}, true AS touched FROM {sql.with_buckets(sql.AIR_DIFF)})
USING (source, {sql.BUCKET_COLUMNS})
GROUP BY ALL
"""
