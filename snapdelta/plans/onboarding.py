"""Onboard a source of timestamped, geolocated events: infer and save its spec, then publish it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import (
    ACTION,
    CHUNK_SEQ,
    FILENAME,
    FILE_ID,
    SOURCE,
    SUPERKEY,
    VERSION,
)
from snapdelta.functions.buckets import BUCKET_NAMES
from snapdelta.functions.csv_fields import has_value, cast_field
from snapdelta.functions.names import clean_name
from snapdelta.operators.projection import to_published
from snapdelta.plans.publish import publish_version
from snapdelta.scratch import staged
from snapdelta.sources.csv_headers import most_common_header
from snapdelta.sources.csv_inference import infer_types
from snapdelta.sources.csv_records import (
    REASON,
    TEXTS,
    extract_fields_by_position,
    cast_fields_by_position,
)
from snapdelta.sources.csv_text import LINE, LINE_NO, CsvText
from snapdelta.sources.filesystem import StoragePath
from snapdelta.sources.store import TableStore
from snapdelta.spec import Field, parse_spec

log = logging.getLogger(__name__)

# Column names added during publishing, which source columns must not collide with.
_RESERVED_NAMES = (
    "date",
    SOURCE,
    VERSION,
    SUPERKEY,
    ACTION,
    CHUNK_SEQ,
    FILENAME,
    *BUCKET_NAMES.values(),
)


@dataclass(frozen=True)
class NewSourceConfig:
    """Settings required to onboard a source, including its field count and 1-based key positions."""

    dataset: str
    name: str
    width: int
    time_position: int
    latitude_position: int
    longitude_position: int


@dataclass(frozen=True)
class OnboardedSource:
    """The result of onboarding: the store, the saved spec path, and the location and count of skipped records."""

    store: TableStore
    spec_path: str
    skipped_folder: str
    records_skipped: int


def onboard_source(
    spark: SparkSession,
    source: NewSourceConfig,
    text: CsvText,
    store_root: str,
    stamp: str,
) -> OnboardedSource:
    """Publish the source's records as version `stamp`, bucketed by month and location and sorted newest first.

    The first load takes column names from the most common header, infers types from all files and
    saves the resulting spec in the store. Later loads reuse that spec to prevent schema drift.
    A record is skipped if it has the wrong field count, an invalid timestamp or coordinates, or a value that
    cannot be cast to its type in the saved spec.
    """
    spec_file = (
        StoragePath(spark, store_root)
        / "specs"
        / source.dataset
        / f"{source.name}.json"
    )
    table = (
        parse_spec(spec_file.read_record()).tables[0] if spec_file.exists() else None
    )
    reason = _rejection_reason(source, table.fields if table else ())
    validated_records = extract_fields_by_position(
        text, source.width, [FILE_ID, LINE_NO, LINE]
    ).withColumn(REASON, reason)
    is_skipped = F.col(REASON).isNotNull()
    with staged(
        validated_records.withColumn(LINE, F.when(is_skipped, F.col(LINE)))
    ) as records:
        if table is None:
            spec_dict = _infer_spec(source, text, records)
            (table,) = parse_spec(spec_dict).tables
            spec_file.write_record(spec_dict)
        store = TableStore(spark, store_root, table)

        skipped_records = records.filter(is_skipped).drop(TEXTS)
        skipped_folder = str(
            store.root / store.new_folder("reports", stamp) / "skipped"
        )
        skipped_records.write.parquet(skipped_folder)
        result = OnboardedSource(
            store, str(spec_file), skipped_folder, skipped_records.count()
        )
        log.info(
            "%s: %d records skipped, see %s",
            source.name,
            result.records_skipped,
            skipped_folder,
        )

        valid_records = records.filter(~is_skipped).select(
            F.lit(source.name).alias(SOURCE), TEXTS
        )
        publish_version(
            store,
            to_published(
                cast_fields_by_position(valid_records, table.fields), table, [SOURCE]
            ),
            stamp,
        )
    return result


def _rejection_reason(source: NewSourceConfig, spec_fields: Sequence[Field]) -> Column:
    def cast_at(position: int, field_type: str) -> Column:
        return cast_field(F.get(TEXTS, position - 1), field_type)

    latitude = cast_at(source.latitude_position, "double")
    longitude = cast_at(source.longitude_position, "double")
    has_valid_coordinates = F.coalesce(
        (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), F.lit(False)
    )
    reason = (
        F.when(F.col(TEXTS).isNull(), "wrong_field_count")
        .when(cast_at(source.time_position, "timestamp").isNull(), "bad_time")
        .when(~has_valid_coordinates, "bad_position")
    )
    for position, field in enumerate(spec_fields, 1):
        reason = reason.when(
            has_value(F.get(TEXTS, position - 1))
            & cast_at(position, field.type).isNull(),
            "bad_value",
        )
    return reason


def _deduplicate_headers(header: Sequence[str], positions: range) -> dict[int, str]:
    """Map each position to a unique name, appending the position if the cleaned name is empty, reserved or in use."""
    raw_headers = dict(zip(positions, header))
    used_names = {"", *_RESERVED_NAMES}
    unique_headers = {}
    for position in positions:
        name = raw_headers.get(position, "")
        while clean_name(name) in used_names:
            name = f"{name or 'Field'} {position}"
        used_names.add(clean_name(name))
        unique_headers[position] = name
    return unique_headers


def _infer_spec(
    source: NewSourceConfig, text: CsvText, records: DataFrame
) -> dict[str, Any]:
    positions = range(1, source.width + 1)
    headers = _deduplicate_headers(most_common_header(text.files) or [], positions)
    names = {position: clean_name(header) for position, header in headers.items()}

    types = {
        row.position: row.inferred_type
        for row in infer_types(records, source.width).take(source.width)
    }
    # Records with invalid keys are skipped, so they must not widen a key's inferred type to string.
    time_pos = source.time_position
    lat_pos = source.latitude_position
    lng_pos = source.longitude_position
    types.update({time_pos: "timestamp", lat_pos: "double", lng_pos: "double"})

    keys = [("date", "yyyy_mm"), (names[lat_pos], "lat"), (names[lng_pos], "lng")]
    source_spec = {
        "name": source.name,
        "fields": [
            {"header": headers[pos], "name": names[pos], "type": types[pos]}
            for pos in positions
        ],
        "columns": {
            headers[pos]: [names[pos], "date"] if pos == time_pos else names[pos]
            for pos in positions
        },
        "transform": "time_and_day",
        "layouts": [
            {
                "name": "yyyy_mm_approxlat_approxlng",
                "keys": [
                    {"column": column, "function": function}
                    for column, function in keys
                ],
            }
        ],
    }
    return {"name": source.dataset, "sources": [source_spec]}
