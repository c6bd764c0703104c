"""Publish a dataset from its raw files according to its spec."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import FILE_ID, NUM_ROWS, SOURCE
from snapdelta.datasets import find_dataset
from snapdelta.errors import SpecError, StoreError
from snapdelta.functions.names import quoted
from snapdelta.layout import Layout
from snapdelta.operators.chunks import has_missing_key
from snapdelta.operators.projection import to_published, with_superkey
from snapdelta.plans.evolve import publish_schema_change
from snapdelta.plans.loading import build_file_ledger, load_records
from snapdelta.plans.publish import publish_version, list_unpublished_versions
from snapdelta.plans.revise import publish_changed_chunks
from snapdelta.scratch import staged
from snapdelta.session import run_concurrently
from snapdelta.sources.csv_records import get_valid_records, get_quarantined_records
from snapdelta.sources.csv_text import CsvText
from snapdelta.sources.filesystem import RecordLog
from snapdelta.sources.readers import read_source, create_local_dataframe
from snapdelta.sources.store import TableStore
from snapdelta.spec import Dataset, Source, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a CSV load. `folder` contains the file ledger (`files`) and malformed records (`quarantine`).

    `rows_without_keys` counts loaded rows excluded from the table's first layout because a layout key is missing.
    """

    folder: str
    files_loaded: int
    files_rejected: int
    rows_loaded: int
    records_malformed: int
    rows_without_keys: int


@dataclass(frozen=True)
class PublishedTable:
    """The result of publishing a table. `report` is None if no CSV load was needed."""

    store: TableStore
    report: LoadReport | None = None


def publish_dataset(
    spark: SparkSession,
    dataset: str | Dataset,
    store_root: str,
    stamp: str,
    landed_files: DataFrame | None = None,
    reuse_chunks: bool = False,
) -> list[PublishedTable]:
    """Load all sources of a dataset, add superkeys, and publish every layout as version `stamp`.

    `dataset` is a built-in dataset name, a spec file path, or a spec. Sources are read from the paths in
    the spec unless `landed_files` provides the files as rows (see `CsvText.from_contents`). That DataFrame
    needs a `source` column if the dataset has multiple sources. With `reuse_chunks`, only the buckets that
    differ from the current version are written.
    """
    spec = find_dataset(dataset, spark) if isinstance(dataset, str) else dataset
    if landed_files is None:
        spec.require_paths()
    elif SOURCE not in landed_files.columns:
        if len(spec.sources) > 1:
            raise SpecError(
                f"dataset {spec.name!r} has several sources, so landed files need a source column"
            )
        landed_files = landed_files.withColumn(SOURCE, F.lit(spec.sources[0].name))

    def get_table_files(table: Table) -> DataFrame | None:
        if landed_files is None or len(spec.tables) == 1:
            return landed_files
        return landed_files.filter(
            F.col(SOURCE).isin([source.name for source in table.sources])
        )

    stores = [TableStore(spark, store_root, table) for table in spec.tables]
    return [
        _publish_table(store, stamp, get_table_files(store.table), reuse_chunks)
        for store in stores
    ]


def publish_paths(
    spark: SparkSession,
    dataset: str,
    paths: Mapping[str, str],
    store_root: str,
    stamp: str,
) -> DataFrame:
    """Publish the CSV files at each source's path as version `stamp` and return a reconciliation report.

    The report has one row per source and layout. `n_files` counts all files, including the `n_rejected` files with
    a mismatched header. Each record in the remaining files is counted once, in `n_malformed`, `n_skipped` (missing
    key) or `num_rows`. `num_rows`, `n_chunks` and each key's `min_` and `max_` are read back through the manifest.
    """
    spec = find_dataset(dataset, spark).with_only_sources(paths)
    if not spec.tables or any(source.format != "csv" for source in spec.sources):
        raise SpecError("give the path of at least one source, and of CSV sources only")
    published = publish_dataset(spark, spec, store_root, stamp)
    reports = [
        _reconcile_source_counts(table.store, layout, stamp)
        for table in published
        for layout in table.store.table.layouts
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def read_ledger(store: TableStore, stamp: str) -> DataFrame:
    """Read the ledger of the CSV files a version was loaded from (see `build_file_ledger`)."""
    for folder in _get_report_log(store, stamp).last():
        return store.spark.read.parquet(str(store.root / folder / "files"))
    raise StoreError(f"version {stamp} was not loaded from CSV files")


def _get_report_log(store: TableStore, stamp: str) -> RecordLog:
    """Return the log of a version's report folders, with one entry per publish attempt."""
    return RecordLog(
        store.root
        / "reports"
        / store.table.dataset
        / store.table.name
        / stamp
        / "attempts"
    )


def _reconcile_source_counts(
    store: TableStore, layout: Layout, stamp: str
) -> DataFrame:
    file_stats = (
        read_ledger(store, stamp)
        .groupBy(SOURCE)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("status") == "rejected").alias("n_rejected"),
            *[F.sum(name).alias(name) for name in ("n_malformed", "n_loaded")],
        )
    )
    rows = store.read_tagged_chunks(
        store.manifest(stamp, layout.name), layout, store.version(stamp).schema, "_tag"
    )
    key_bounds = {
        f"{agg_fn.__name__}_{key}": agg_fn(quoted(key))
        for key in layout.keys
        for agg_fn in (F.min, F.max)
    }
    stored_stats = rows.groupBy(SOURCE).agg(
        F.count_distinct("_tag").alias("n_chunks"),
        F.count("*").alias(NUM_ROWS),
        *[bound.alias(name) for name, bound in key_bounds.items()],
    )
    source_rows = [
        (store.table.dataset, source.name, layout.name)
        for source in store.table.sources
    ]
    sources = create_local_dataframe(
        store.spark, source_rows, f"dataset string, {SOURCE} string, layout string"
    )
    count_cols = [
        "n_files",
        "n_rejected",
        "n_malformed",
        "n_skipped",
        "n_chunks",
        NUM_ROWS,
    ]
    return (
        sources.join(file_stats, SOURCE, "left")
        .join(stored_stats, SOURCE, "left")
        .withColumn("n_skipped", F.col("n_loaded") - F.coalesce(NUM_ROWS, F.lit(0)))
        .fillna(0, count_cols)
        .select(*sources.columns, *count_cols, *map(quoted, key_bounds))
    )


def csv_text_of(spark: SparkSession, source: Source, table: Table) -> CsvText:
    """Read the CSV files at a source's path. Sources configured without a header use the table's expected header."""
    text = CsvText.from_path(spark, source.path, source.delimiter, source.has_header)
    header_override = {} if source.has_header else {"header": F.lit(table.header)}
    return text.with_columns(source=F.lit(source.name), **header_override)


def _read_typed_source(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    rows = read_source(spark, source.path, source.format).withColumn(
        SOURCE, F.lit(source.name)
    )
    return with_superkey(to_published(rows, table, [SOURCE]), table.columns)


def _publish_table(
    store: TableStore, stamp: str, landed_files: DataFrame | None, reuse_chunks: bool
) -> PublishedTable:
    spark, table = store.spark, store.table
    if not list_unpublished_versions(store, [stamp]):
        return PublishedTable(store)
    if landed_files is None:
        csv_sources = [source for source in table.sources if source.format == "csv"]
        texts = run_concurrently(
            spark,
            [partial(csv_text_of, spark, source, table) for source in csv_sources],
        )
        source_dfs = [
            _read_typed_source(spark, source, table)
            for source in table.sources
            if source.format != "csv"
        ]
    else:
        texts = [CsvText.from_contents(landed_files)]
        source_dfs = []

    report = None
    with ExitStack() as stack:
        if texts:
            text = reduce(CsvText.union, texts)
            records = with_superkey(
                load_records(text, table, [FILE_ID, SOURCE]), table.columns
            )
            records = stack.enter_context(staged(records))
            report = _write_report(store, stamp, text, records)
            source_dfs.append(get_valid_records(records).drop(FILE_ID))
        rows = reduce(DataFrame.unionByName, source_dfs)
        current_stamp = store.current_stamp()
        if (
            current_stamp
            and table.changes
            and dict(store.read().dtypes) != dict(rows.dtypes)
        ):
            publish_schema_change(store, rows, stamp)
        elif current_stamp and reuse_chunks:
            publish_changed_chunks(store, rows, stamp)
        else:
            publish_version(store, rows, stamp)
    return PublishedTable(store, report)


def _write_report(
    store: TableStore, stamp: str, text: CsvText, records: DataFrame
) -> LoadReport:
    relative_path = store.new_folder("reports", stamp)
    folder = store.root / relative_path
    ledger = build_file_ledger(text, records, store.table, [FILE_ID, SOURCE])
    missing_key_rows = get_valid_records(records).filter(
        has_missing_key(records, store.table.layouts[0].keys)
    )
    actions = [
        missing_key_rows.count,
        lambda: ledger.write.parquet(str(folder / "files")),
        lambda: get_quarantined_records(records).write.parquet(
            str(folder / "quarantine")
        ),
    ]
    rows_without_keys, *_ = run_concurrently(store.spark, actions)
    _get_report_log(store, stamp).append(relative_path)
    totals = (
        store.spark.read.schema(ledger.schema)
        .parquet(str(folder / "files"))
        .agg(
            *[
                F.count_if(F.col("status") == status)
                for status in ("loaded", "rejected")
            ],
            *[
                F.coalesce(F.sum(name), F.lit(0))
                for name in ("n_loaded", "n_malformed")
            ],
        )
    )
    report = LoadReport(str(folder), *totals.first(), rows_without_keys)
    log.info("%s.%s %s: %s", store.table.dataset, store.table.name, stamp, report)
    return report
