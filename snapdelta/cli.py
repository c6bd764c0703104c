"""Publish versions of a dataset and look after its store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from snapdelta.columns import VERSION
from snapdelta.datasets import find_dataset
from snapdelta.errors import SchemaMismatchError, SpecError, StoreError
from snapdelta.functions.stamps import check_stamp, stamp_at
from snapdelta.plans.datasets import csv_text_of, publish_dataset
from snapdelta.plans.folder_merge import merge_folders
from snapdelta.plans.inspection import audit_version, plan_cleanup, get_version_history
from snapdelta.plans.loading import check_sources
from snapdelta.plans.revise import roll_back
from snapdelta.plans.serving import export_csv, export_manifest
from snapdelta.session import build_session
from snapdelta.sources.csv_text import CSV_GLOB
from snapdelta.sources.readers import stream_landed_paths
from snapdelta.sources.store import TableStore
from snapdelta.spec import Dataset, Source, Table
from snapdelta.streaming.base import run_available_now
from snapdelta.streaming.landing import CsvLoader

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Dataset, argparse.Namespace], int | None]


def _get_table_stores(
    spark: SparkSession, dataset: Dataset, options: argparse.Namespace
) -> list[TableStore]:
    return [TableStore(spark, options.store, table) for table in dataset.tables]


def _get_csv_sources(dataset: Dataset) -> list[tuple[Source, Table]]:
    dataset.require_paths()
    return [
        (source, table)
        for table in dataset.tables
        for source in table.sources
        if source.format == "csv"
    ]


def _get_plain_csv_sources(dataset: Dataset) -> list[tuple[Source, Table]]:
    sources = _get_csv_sources(dataset)
    if unsupported := [
        source.name
        for source, _ in sources
        if source.delimiter != "," or not source.has_header
    ]:
        raise SpecError(
            f"this command needs comma-separated files with a header, which {unsupported} do not have"
        )
    return sources


def check(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> None:
    """Read every CSV source, and report its files, rows and time."""
    sources = _get_csv_sources(dataset)
    check_sources(
        spark,
        {
            source.name: partial(csv_text_of, spark, source, table)
            for source, table in sources
        },
    )


def merge(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> None:
    """Join the CSV files of each source into one file per folder."""
    for source, table in _get_plain_csv_sources(dataset):
        output_path, report_path = (
            f"{options.output}/{subdir}/{source.name}"
            for subdir in ("merged", "report")
        )
        merge_folders(
            csv_text_of(spark, source, table), table.header, output_path, report_path
        ).show(truncate=False)


def load(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> None:
    """Load the CSV files that have landed since the last call with the same output folder."""
    for source, table in _get_plain_csv_sources(dataset):
        loader = CsvLoader(spark, f"{options.output}/{source.name}", table)
        run_available_now(
            loader.writer(stream_landed_paths(spark, source.path, CSV_GLOB))
        )


def publish(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> None:
    """Load all sources and publish them as a new version."""
    publish_dataset(
        spark, dataset, options.store, options.stamp, reuse_chunks=options.reuse_chunks
    )
    print(options.stamp)


def versions(
    spark: SparkSession, dataset: Dataset, options: argparse.Namespace
) -> None:
    """List the published versions."""
    for store in _get_table_stores(spark, dataset, options):
        print(store.table.name)
        get_version_history(store).orderBy(VERSION).show(
            len(store.stamps()), truncate=False
        )


def rollback(
    spark: SparkSession, dataset: Dataset, options: argparse.Namespace
) -> None:
    """Make an earlier version's content current again."""
    for store in _get_table_stores(spark, dataset, options):
        roll_back(store, options.to, options.stamp)
    print(options.stamp)


def audit(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> int:
    """Check a version's files against its manifests."""
    exit_code = 0
    for store in _get_table_stores(spark, dataset, options):
        for layout in store.table.layouts:
            issues_df = audit_version(store, layout.name, options.version)
            is_valid = issues_df.isEmpty()
            print(
                f"{store.table.name} {layout.name}: {'sound' if is_valid else 'damaged'}"
            )
            if not is_valid:
                issues_df.show(truncate=False)
                exit_code = 1
    return exit_code


def cleanup(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> None:
    """Write a list of the files that the newest versions do not need. Nothing is deleted."""
    for store in _get_table_stores(spark, dataset, options):
        plan_cleanup(store, options.keep).write.csv(
            f"{options.output}/{store.table.name}", header=True
        )


def manifest(
    spark: SparkSession, dataset: Dataset, options: argparse.Namespace
) -> None:
    """Write a version's JSON manifest."""
    for store in _get_table_stores(spark, dataset, options):
        export_manifest(store, f"{options.output}/{store.table.name}", options.version)


def export(spark: SparkSession, dataset: Dataset, options: argparse.Namespace) -> None:
    """Write a version as sorted CSV files for download."""
    for store in _get_table_stores(spark, dataset, options):
        export_csv(store, f"{options.output}/{store.table.name}", options.version)


def _source_path(text: str) -> tuple[str, str]:
    source, path = text.split("=", 1)
    return source, path


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "--store": {"required": True, "help": "root of the store"},
        "--source": {
            "type": _source_path,
            "action": "append",
            "metavar": "NAME=PATH",
            "help": "a source's files",
        },
        "--stamp": {
            "type": check_stamp,
            "default": stamp_at(datetime.now(UTC)),
            "help": "new stamp (default: now)",
        },
        "--to": {
            "type": check_stamp,
            "required": True,
            "help": "stamp of the version to restore",
        },
        "--output": {"required": True, "help": "folder to write to"},
        "--version": {
            "type": check_stamp,
            "help": "stamp of the version to read (default: the current one)",
        },
        "--keep": {
            "type": int,
            "required": True,
            "help": "number of versions that must stay readable",
        },
        "--reuse-chunks": {
            "action": "store_true",
            "help": "write only the buckets that changed",
        },
    }
    command_flags: dict[Command, list[str]] = {
        check: ["--source"],
        merge: ["--source", "--output"],
        load: ["--source", "--output"],
        publish: ["--store", "--source", "--stamp", "--reuse-chunks"],
        versions: ["--store"],
        rollback: ["--store", "--to", "--stamp"],
        audit: ["--store", "--version"],
        cleanup: ["--store", "--keep", "--output"],
        manifest: ["--store", "--output", "--version"],
        export: ["--store", "--output", "--version"],
    }
    parser = argparse.ArgumentParser(prog="snapdelta", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, flags in command_flags.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.add_argument(
            "dataset", help="a built-in dataset's name or the path of a spec file"
        )
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])
        subparser.set_defaults(command=command, source=[])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snapdelta").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        dataset = find_dataset(options.dataset, spark).with_paths(dict(options.source))
        return options.command(spark, dataset, options) or 0
    except (SpecError, SchemaMismatchError, StoreError) as error:
        log.error("%s", error)
        return 2
