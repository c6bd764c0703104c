"""Input tables for the built-in jobs, with their specs, layouts and version timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, SOURCE, VERSION
from snapdelta.datasets import find_dataset
from snapdelta.layout import Bucket, Layout
from snapdelta.operators.chunks import flat_labels, drop_missing_keys
from snapdelta.operators.projection import to_published
from snapdelta.plans.publish import publish_version
from snapdelta.scratch import new_folder
from snapdelta.sources.csv_text import CsvText
from snapdelta.sources.readers import read_table
from snapdelta.sources.store import TableStore
from snapdelta.spec import Table

(AIR,) = find_dataset("epa_aqs").tables
(WEATHER,) = find_dataset("noaa").tables
WEATHER_SOURCE = WEATHER.sources[0].name

# The version stored in air_canon, and the version assigned to new deliveries.
CURRENT_VERSION_TS = "20200203-060000"
NEXT_VERSION_TS = "20200305-120000"

# Both datasets declare the same two layouts.
SPACE_FIRST = AIR.layout("approxlat_approxlng_yyyy_mm")
TIME_FIRST = AIR.layout("yyyy_mm_approxlat_approxlng")
LAT_BUCKET, LNG_BUCKET, MONTH_BUCKET = SPACE_FIRST.buckets
DAY_BUCKET = Bucket("day_bucket", "date")

KEYS = SPACE_FIRST.keys
BUCKETS = tuple(SPACE_FIRST.bucket_names)
BY_CELL = Layout("approxlat_approxlng", KEYS, (LAT_BUCKET, LNG_BUCKET))
BY_MONTH = Layout("yyyy_mm", TIME_FIRST.keys, (MONTH_BUCKET,))


def size_and_labels() -> list[Column]:
    """Return `num_rows` followed by both labels, flattened into latitude, longitude and date columns."""
    return [F.col(NUM_ROWS), *flat_labels(KEYS)]


def read_air_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the new air delivery, with `source` and the published columns."""
    return to_published(read_table(spark, data_dir, "air_daily"), AIR, [SOURCE])


def read_current_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current air version, with `source` and the published columns."""
    return read_table(spark, data_dir, "air_canon").select(SOURCE, *AIR.columns)


def read_air_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current air version and the next one (the new delivery, excluding rows with missing keys)."""
    return read_current_air(spark, data_dir), drop_missing_keys(
        read_air_delivery(spark, data_dir), KEYS
    )


def read_weather_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of every weather delivery, with `version_ts` and the published columns."""
    return to_published(
        read_table(spark, data_dir, "weather_daily"), WEATHER, [VERSION]
    )


def landed_csv(spark: SparkSession, data_dir: str, name: str) -> CsvText:
    """Read the CSV files from the named landing table."""
    return CsvText.from_contents(read_table(spark, data_dir, name))


def create_store(spark: SparkSession, table: Table) -> TableStore:
    """Create an empty store for a table."""
    return TableStore(spark, new_folder(spark, "store"), table)


def create_store_with_current_air(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> TableStore:
    """Create a store and publish the current air version to it in the given layouts."""
    store = create_store(spark, AIR.with_layouts(*layouts))
    publish_version(store, read_current_air(spark, data_dir), CURRENT_VERSION_TS)
    return store
