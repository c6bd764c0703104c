"""Exact deduplication of a growing folder of Parquet files, using stateful streaming.

One stream hashes documents as their files arrive and appends the digests to a ledger. A second stream aggregates
the ledger into RocksDB state that never expires: for each digest, the id and locator (file and row index) of the
surviving row, the locator of the first row seen, and a count. Duplicates are partially aggregated before the
shuffle, and the state holds no text. When a digest repeats, the texts are read back by locator and compared
byte for byte. Hash collisions are flagged, and the affected rows are grouped by their content instead.
"""

import string
from collections.abc import Callable
from contextlib import suppress
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdelta.llm.documents import DOC_ID, filter_by_keys, text_or_empty
from snapdelta.operators.skew import Measure, lookup_join, with_group_aggregates
from snapdelta.scratch import new_folder, materialize_and_count, staged
from snapdelta.session import ROCKSDB_STATE_SETTINGS, clone_session
from snapdelta.sources.batch_table import BatchTable
from snapdelta.sources.filesystem import StoragePath
from snapdelta.sources.readers import escape_glob
from snapdelta.streaming.base import run_available_now

DIGEST = "digest"

_LOCATOR = "locator"
_SURVIVOR = "keeper"
_GROUP_SIZE = "group_size"
_AMBIGUOUS = "ambiguous"
_CONTENT = "content"

# Each ingest aggregates the ledger in one batch, so leaving state stores open would only waste off-heap memory.
_STATE_STORE_CONF = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised_text() -> Column:
    """Return the text with A-Z lower-cased and all other characters unchanged."""
    text = text_or_empty()
    # `lower` is far faster than `translate`, but would also change non-ASCII letters.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias(_LOCATOR)


def _latest_per_digest(updates: DataFrame) -> DataFrame:
    """Return the latest state per digest. `max` works because the survivor, size and collision flag never decrease."""
    return updates.groupBy(DIGEST).agg(
        *[F.max(name).alias(name) for name in (_SURVIVOR, _GROUP_SIZE, _AMBIGUOUS)]
    )


class ExactDeduplicator:
    """Deduplicates the Parquet files with `schema` in the folder or glob `source`, storing its state in `folder`.

    Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. The row with
    the largest id is kept; null ids sort first, and exactly one of any identical rows is kept. Source files
    must not change once written.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: StructType,
        folder: str,
        digest: Callable[[Column], Column] = _sha256,
    ):
        self._spark = spark
        self._source = source
        self._schema = schema
        self._folder = folder
        self._digest = digest
        self._groups = BatchTable(spark, f"{folder}/groups", _latest_per_digest)

    def ingest(self, max_files_per_batch: int = 10_000) -> None:
        """Ingest the files added since the last call. Safe to retry after a failure."""
        session = clone_session(self._spark, _STATE_STORE_CONF)
        entries = self._entries(session, max_files_per_batch)
        run_available_now(
            entries.writeStream.format("parquet").options(
                **self._checkpoint("ledger"), path=self._ledger_folder
            )
        )

        ledger_stream = session.readStream.schema(entries.schema).parquet(
            self._ledger_folder
        )
        first_seen = F.min(F.struct("batch_time", _LOCATOR))[_LOCATOR]
        timestamped = ledger_stream.withColumn("batch_time", F.current_timestamp())
        state = timestamped.groupBy(DIGEST).agg(
            first_seen.alias(_LOCATOR),
            F.max(F.struct(DOC_ID, _LOCATOR)).alias(_SURVIVOR),
            F.count("*").alias(_GROUP_SIZE),
        )
        combined = state.unionByName(
            ledger_stream.drop(DOC_ID), allowMissingColumns=True
        )
        run_available_now(
            combined.writeStream.outputMode("update")
            .options(**self._checkpoint("state"))
            .foreachBatch(self._commit)
        )

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for each ingested row."""
        ledger = self._ledger()
        if self._groups.folders():
            groups = self._groups.read()
            rows = lookup_join(
                ledger, groups, [DIGEST], spread_by=[_LOCATOR], how="inner"
            )
            resolved = rows.filter(~F.col(_AMBIGUOUS)).drop(_AMBIGUOUS)
            if not groups.filter(_AMBIGUOUS).isEmpty():
                resolved = resolved.unionByName(
                    _add_group_stats(
                        self._fetch(rows.filter(_AMBIGUOUS)), _CONTENT
                    ).drop(_CONTENT)
                )
        else:
            resolved = _add_group_stats(ledger.filter(F.lit(False)), DIGEST)
        survivor = F.col(_SURVIVOR)
        is_survivor = survivor[_LOCATOR] == F.col(_LOCATOR)
        return resolved.select(
            DOC_ID,
            survivor[DOC_ID].alias("keep_id"),
            _GROUP_SIZE,
            is_survivor.alias("kept"),
            DIGEST,
            _LOCATOR,
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all their source columns."""
        source_df = self._files_of(self._ledger())
        if source_df is None:
            return self._spark.read.schema(self._schema).parquet()
        duplicates = materialize_and_count(
            self.decisions().filter(~F.col("kept")).select(_LOCATOR)
        )
        return filter_by_keys(
            source_df, _row_locator(source_df), *duplicates, "left_anti"
        )

    @property
    def _ledger_folder(self) -> str:
        return f"{self._folder}/ledger"

    def _checkpoint(self, stream_name: str) -> dict[str, str]:
        return {"checkpointLocation": f"{self._folder}/checkpoints/{stream_name}"}

    def _entries(
        self, session: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        source_df = session.readStream.load(
            self._source,
            "parquet",
            self._schema,
            maxFilesPerTrigger=max_files_per_batch,
        )
        return source_df.select(
            DOC_ID,
            self._digest(normalised_text()).alias(DIGEST),
            _row_locator(source_df),
        )

    def _ledger(self) -> DataFrame:
        return self._spark.read.schema(self._entries(self._spark).schema).parquet(
            self._ledger_folder
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the groups a batch changed, comparing duplicates with their digest's first text to flag collisions."""
        with staged(batch_df) as rows:
            groups = rows.filter(F.col(_GROUP_SIZE).isNotNull()).select(
                DIGEST, _SURVIVOR, _GROUP_SIZE
            )
            repeated_digests = groups.filter(F.col(_GROUP_SIZE) > 1).select(DIGEST)
            if num_repeated := repeated_digests.count():
                texts = self._fetch(
                    lookup_join(
                        rows,
                        repeated_digests,
                        [DIGEST],
                        [_LOCATOR],
                        "inner",
                        num_repeated,
                    )
                )
                texts_by_digest = (
                    texts.select(_CONTENT)
                    .distinct()
                    .groupBy(self._digest(F.col(_CONTENT)).alias(DIGEST))
                )
                collisions = texts_by_digest.agg(
                    (F.count("*") > 1).alias(_AMBIGUOUS)
                ).filter(_AMBIGUOUS)
                updates = groups.join(collisions, DIGEST, "left").fillna(
                    False, [_AMBIGUOUS]
                )
            else:
                updates = groups.withColumn(_AMBIGUOUS, F.lit(False))
            self._groups.merge(batch_id, updates)

    def _files_of(self, rows: DataFrame) -> DataFrame | None:
        """Return a scan of only the files referenced by the rows' locators, or None if there are no rows.

        Only the distinct file paths are collected, which the driver has to hold for any scan anyway.
        """
        file_uris = rows.select(F.col(_LOCATOR)["file"]).distinct().collect()
        paths = [escape_glob(unquote(uri)) for (uri,) in file_uris]
        return (
            rows.sparkSession.read.schema(self._schema).parquet(*paths)
            if paths
            else None
        )

    def _fetch(self, rows: DataFrame) -> DataFrame:
        """Return the ledger entries for `rows` with their normalised `content`. `rows` must not be empty."""
        locators, num_locators = materialize_and_count(rows.select(_LOCATOR))
        source_df = self._files_of(locators)
        with_locators = source_df.select(
            DOC_ID, text_or_empty().alias("text"), _row_locator(source_df)
        )
        matched = filter_by_keys(
            with_locators, F.col(_LOCATOR), locators, num_locators, "left_semi"
        )
        texts = matched.select(DOC_ID, _LOCATOR, normalised_text().alias(_CONTENT))
        return texts.withColumn(DIGEST, self._digest(F.col(_CONTENT)))


def _add_group_stats(entries: DataFrame, group_key: str) -> DataFrame:
    measures = {
        _SURVIVOR: Measure(F.max, F.struct(DOC_ID, _LOCATOR)),
        _GROUP_SIZE: Measure(F.sum, F.lit(1)),
    }
    return with_group_aggregates(entries, [group_key], [_LOCATOR], **measures)


def _get_scan_path(docs: DataFrame) -> str | None:
    """Return the source folder if Spark can prove that `docs` is a plain, full scan of one Parquet folder, else None."""
    spark = docs.sparkSession
    files = [name.rpartition("/") for name in docs.inputFiles()]
    parents = {parent for parent, _, _ in files}
    if len(parents) != 1:
        return None
    visible_names = {
        name
        for name in StoragePath(spark, unquote(*parents)).names()
        if not name.startswith(("_", "."))
    }
    if visible_names != {unquote(name) for _, _, name in files}:
        return None
    # Spark compares paths as they were given, so try both the fully qualified URI and the bare path.
    for candidate_path in (*parents, urlsplit(*parents).path):
        folder = escape_glob(unquote(candidate_path))
        with suppress(AnalysisException):
            if spark.read.schema(docs.schema).parquet(folder).sameSemantics(docs):
                return folder
    return None


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates from `docs` using an `ExactDeduplicator`.

    A plain scan of a Parquet folder is streamed in place. Any other input is first staged in the shared folder.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "exact-dedup")
    source = _get_scan_path(docs)
    if source is None:
        source = f"{folder}/landed"
        docs.write.parquet(source)
    deduplicator = ExactDeduplicator(spark, source, docs.schema, folder)
    deduplicator.ingest()
    return deduplicator.kept_documents()
