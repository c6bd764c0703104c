"""Predefined jobs that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.documents import DOC_ID, LABEL, text_or_empty
from snapdelta.llm.exact_dedup import DIGEST, ExactDeduplicator
from snapdelta.llm.line_dedup import drop_similar_lines
from snapdelta.llm.mixing import compute_source_quotas, schedule_mixture
from snapdelta.llm.near_dedup import group_near_copies
from snapdelta.llm.pii import detect_pii
from snapdelta.llm.pii_kinds import PII_KINDS
from snapdelta.llm.quality_classifier import fit_quality_model, score_quality
from snapdelta.llm.quality_rules import fit_line_model, evaluate_documents
from snapdelta.llm.sentence_pieces import encode_pieces
from snapdelta.llm.sharding import SHARD, SLOT, document_size, shard_by_bytes
from snapdelta.llm.token_counts import N_TOKENS_COL, TokenCache, count_tokens
from snapdelta.llm.tokenizer_files import resolve_tokenizer_path
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import read_table, table_glob

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
NUM_SHARDS = 40
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return read_table(spark, data_dir, "documents")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `label` for the documents that have a quality label."""
    return read_table(spark, data_dir, "labels").select(
        DOC_ID, F.col("quality").alias(LABEL)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context length. The cache starts empty."""
    cache = TokenCache(
        spark,
        new_folder(spark, "token-cache"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return count_tokens(documents(spark, data_dir), cache).withColumn(
        "over_limit", F.col(N_TOKENS_COL) > TOKEN_LIMIT
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest, along with the retained id and size of its exact-duplicate group."""
    source_glob = table_glob(data_dir, "documents")
    schema = documents(spark, data_dir).schema
    deduplicator = ExactDeduplicator(
        spark, source_glob, schema, new_folder(spark, "exact-dedup")
    )
    deduplicator.ingest()
    return deduplicator.decisions().select(
        DOC_ID, "keep_id", "group_size", "kept", F.col(DIGEST).alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = """
    WITH normalised AS (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
    FROM normalised
    WINDOW copies AS (PARTITION BY content)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its line labels and whether it passes the quality filter."""
    docs = documents(spark, data_dir)
    return evaluate_documents(
        docs, fit_line_model(docs, quality_labels(spark, data_dir))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that caps every source at the average source size."""
    docs = documents(spark, data_dir)
    return schedule_mixture(docs, compute_source_quotas(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are near-duplicates of an earlier line in the corpus."""
    return drop_similar_lines(documents(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode_pieces(
        documents(spark, data_dir), resolve_tokenizer_path(PIECE_TOKENIZER)
    )


def _listed(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")


def _count_spans(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and digest of each document's base PII spans, plus all its spans as `kind:start:end`."""
    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_pii(documents(spark, data_dir)).documents.select(
        DOC_ID,
        *[_count_spans(base_spans, kind.name) for kind in PII_KINDS if kind.base],
        F.sha2(_listed(base_spans), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, with shards approximately balanced by byte size."""
    sized_docs = documents(spark, data_dir).withColumns(
        {"size": document_size(), "text_crc32": F.crc32(text_or_empty())}
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_by_bytes(sized_docs, NUM_SHARDS).select(
        DOC_ID, "size", "text_crc32", strategy, SHARD, SLOT, grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with one of the five folds held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col(DOC_ID).cast("string")) % NUM_FOLDS == 0
    model = fit_quality_model(docs, quality_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        DOC_ID, held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum id in its near-duplicate group."""
    groups = group_near_copies(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
