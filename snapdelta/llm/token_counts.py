"""Count tokens using a persistent cache, so each distinct text is encoded only once per tokenizer version.

The cache is a Parquet table of content digests and token counts, partitioned by tokenizer version. Entries
are immutable, so interrupted or repeated appends are safe.
"""

import hashlib
import json
import re
from collections.abc import Callable
from functools import partial

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.batches import TextWorker, map_text_batches
from snapdelta.llm.documents import DOC_ID, filter_by_keys, text_or_empty
from snapdelta.llm.tokenizer_files import read_tokenizer
from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import checkpoint, materialize_and_count
from snapdelta.sources.filesystem import StoragePath
from snapdelta.sources.readers import escape_glob, create_local_dataframe

DIGEST = "content_digest"
N_TOKENS_COL = "n_tokens"

_CACHE_SCHEMA = f"{DIGEST} binary, {N_TOKENS_COL} bigint"
_WORD_CACHE_SIZE = 600_000
# Matches a space after a visible character, where byte-level pre-tokenisation always starts a new word.
_WORD_SEPARATOR_PATTERN = re.compile(r" (?<=[^\s\u180e\ufeff] )")


class _CachedWordTokenCounter:
    """Sums per-word token counts for each text, encoding only its first word and any uncached words."""

    def __init__(self, count: Callable[[list[str]], list[int]]):
        self._count = count
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words_per_text = [_WORD_SEPARATOR_PATTERN.split(text) for text in texts]
        first_word_counts = self._count([words.pop(0) for words in words_per_text])
        uncached_words = list(set().union(*words_per_text).difference(self._known))
        self._known.update(
            zip(uncached_words, self._count([f" {word}" for word in uncached_words]))
        )
        return [
            sum(map(self._known.__getitem__, words), first_count)
            for first_count, words in zip(first_word_counts, words_per_text)
        ]


def _encodes_words_independently(config: dict) -> bool:
    """Check whether the tokenizer config guarantees that a word's tokens do not depend on adjacent words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _json_counter(content: bytes) -> TextWorker:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]

    counter = (
        _CachedWordTokenCounter(count)
        if _encodes_words_independently(json.loads(content))
        else count
    )
    return lambda texts: [counter([text.decode(errors="replace") for text in texts])]


def _model_counter(content: bytes) -> TextWorker:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        [len(processor.encode(text.decode(errors="replace"))) for text in texts]
    ]


_TOKENIZER_BACKENDS = {
    "json": (tokenizers, _json_counter),
    "model": (sentencepiece, _model_counter),
}


class TokenCache:
    """Token count cache stored in `folder` for a `.json` (tokenizers) or `.model` (sentencepiece) tokenizer.

    The tokenizer version is a digest of the tokenizer file and the backend library's name and version.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        extension = tokenizer_path.rpartition(".")[2]
        if extension not in _TOKENIZER_BACKENDS:
            raise ValueError(
                f"{tokenizer_path} is neither a .json nor a .model tokenizer"
            )
        library, counter_factory = _TOKENIZER_BACKENDS[extension]
        content = read_tokenizer(spark, tokenizer_path)
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + content
        ).hexdigest()
        self._spark = spark
        self._folder = StoragePath(spark, folder) / f"tokenizer_version={self.version}"
        self._start_counter = partial(counter_factory, content)

    def counts(self) -> DataFrame:
        """Return the cached `content_digest` and `n_tokens` rows, which may include duplicates."""
        if not self._folder.exists():
            return create_local_dataframe(self._spark, [], _CACHE_SCHEMA)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(
            escape_glob(str(self._folder))
        )

    def add(self, docs: DataFrame, text: Column) -> None:
        """Encode the `text` of every row and append its token count to the cache."""
        token_count = map_text_batches(
            text, self._start_counter, f"{N_TOKENS_COL} bigint"
        )[N_TOKENS_COL]
        docs.select(_digest(text), token_count.alias(N_TOKENS_COL)).write.mode(
            "append"
        ).parquet(str(self._folder))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias(DIGEST)


def count_tokens(
    docs: DataFrame,
    cache: TokenCache,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` of the full text for each row of `docs`, including duplicates.

    Texts are normalised before hashing and encoding: null becomes an empty string (zero tokens), then
    `normalise` is applied if given. No special tokens are added, and truncation and padding are disabled.
    Cache misses are deduplicated, encoded and appended to the cache.
    """
    text = normalise(text_or_empty()) if normalise else text_or_empty()
    digests_df = checkpoint(
        docs.select(
            DOC_ID,
            F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
            _digest(text),
        )
    )

    distinct_df = digests_df.groupBy(DIGEST).agg(F.min(DOC_ID).alias(DOC_ID))
    misses_df, num_misses = materialize_and_count(
        distinct_df.join(cache.counts(), DIGEST, "left_anti").select(
            F.struct(DOC_ID, DIGEST)
        )
    )
    if num_misses:
        cache.add(
            filter_by_keys(
                docs,
                F.struct(DOC_ID, _digest(text)),
                misses_df,
                num_misses,
                "left_semi",
            ),
            text,
        )

    counts_df = (
        cache.counts().groupBy(DIGEST).agg(F.min(N_TOKENS_COL).alias(N_TOKENS_COL))
    )
    return lookup_join(digests_df, counts_df, [DIGEST], spread_by=[DOC_ID]).drop(DIGEST)
