"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except
the last preserves the input schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from snapdelta.llm.exact_dedup import drop_exact_copies
from snapdelta.llm.mixing import compute_source_quotas, mix_sources
from snapdelta.llm.near_dedup import drop_near_copies
from snapdelta.llm.quality_rules import drop_low_quality, fit_line_model
from snapdelta.llm.queries import PIECE_TOKENIZER, documents, quality_labels
from snapdelta.llm.sentence_pieces import encode_pieces
from snapdelta.llm.tokenizer_files import resolve_tokenizer_path
from snapdelta.scratch import new_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are mostly content. Empty documents are dropped."""
    return drop_low_quality(docs, fit_line_model(docs, quality_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per text, with the largest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (4-word shingle SimHash, Hamming distance <= 4) and keep one lowest-id row of each."""
    return drop_near_copies(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each at the average source size. Null is treated as a separate source."""
    return mix_sources(docs, compute_source_quotas(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `token_ids`, `n_tokens` and `lossless`."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = documents(spark, sf_dir)
    staging_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{staging_dir}/{name}")
    return docs
