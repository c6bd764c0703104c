"""Default Spark session configuration and helpers for running jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 16

# Settings that must be in place before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One publication generates more classes than the default codegen cache holds, and each new one needs JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM interprets longer methods instead of JIT-compiling them, which makes wide rows several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Streams that never expire their state store it on disk and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of disk even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the settings above. Cluster sizing is left to spark-submit."""
    builder = SparkSession.builder.appName("snapdelta").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in {**SQL_DEFAULTS, **ROCKSDB_STATE_SETTINGS}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same configuration plus `overrides`, leaving the original unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Application-wide settings cannot be changed at runtime, and already apply to both sessions.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that uses the RocksDB state store."""
    return clone_session(spark, ROCKSDB_STATE_SETTINGS)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_metadata(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect job metadata, such as version stamps, to the driver. Raise if there are more than `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected
