"""A split block Bloom filter over a version's rows, stored as a table so it need not fit on one machine.

Each row hashes to one block of eight 64-bit words and sets one bit in each word. At two bytes per row,
the false positive rate is about 0.1%. There are no false negatives.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.hashing import row_hash
from snapdelta.functions.names import quoted
from snapdelta.operators.grouping import distinct_rows
from snapdelta.scratch import checkpoint, staged

ROWS_PER_BLOCK = 32
# The prefilter is broadcast, so its size is capped. Beyond the cap, its false positive rate rises instead.
MAX_SIEVE_BLOCKS = 500_000

_WORDS = tuple(f"word_{index}" for index in range(8))


def _with_hashes(rows: DataFrame) -> DataFrame:
    columns = sorted(rows.columns)
    return rows.withColumns(
        {"_place": row_hash(columns, 0), "_bits": row_hash(columns, 1)}
    )


def _with_block_index(hashed_df: DataFrame, num_blocks: int) -> DataFrame:
    return hashed_df.withColumn("block", F.pmod("_place", F.lit(num_blocks)))


def _word_bitmask(index: int) -> Column:
    return F.expr(f"shiftleft(1L, cast(shiftright(_bits, {6 * index}) & 63 as int))")


def _build_blocks(hashed_df: DataFrame, num_blocks: int) -> DataFrame:
    words = [
        F.bit_or(_word_bitmask(index)).alias(word) for index, word in enumerate(_WORDS)
    ]
    return _with_block_index(hashed_df, num_blocks).groupBy("block").agg(*words)


def _probe_filter(
    hashed_df: DataFrame, blocks_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Add a `_found` column indicating whether the filter might contain each row."""
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(_word_bitmask(index)) != 0
            for index, word in enumerate(_WORDS)
        ],
    )
    joined_df = _with_block_index(hashed_df, num_blocks).join(
        blocks_df, "block", "left"
    )
    return joined_df.withColumn("_found", F.coalesce(all_bits_set, F.lit(False)))


def build_bloom_filter(rows: DataFrame) -> DataFrame:
    """Build a Bloom filter as a table of blocks, each with its index, its words and the filter's `num_blocks`."""
    num_blocks = rows.count() // ROWS_PER_BLOCK + 1
    return _build_blocks(_with_hashes(rows), num_blocks).withColumn(
        "num_blocks", F.lit(num_blocks).cast("bigint")
    )


def find_definitely_absent_rows(rows: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are definitely absent from the version the filter was built on.

    The first pass shuffles only row hashes to probe the filter. The misses are used to build a small broadcast
    prefilter, and only rows that match it are shuffled in full for the final lookup.
    """
    (num_blocks,) = blocks_df.select("num_blocks").first() or (1,)
    columns = [quoted(name) for name in rows.columns]

    def find_absent(hashed_df: DataFrame) -> DataFrame:
        return _probe_filter(
            hashed_df, blocks_df.hint("shuffle_hash"), num_blocks
        ).filter("NOT _found")

    with staged(
        find_absent(_with_hashes(rows)).select("_place", "_bits")
    ) as absent_hashes_df:
        num_prefilter_blocks = min(
            absent_hashes_df.count() // ROWS_PER_BLOCK + 1, MAX_SIEVE_BLOCKS
        )
        prefilter_df = checkpoint(_build_blocks(absent_hashes_df, num_prefilter_blocks))
    candidates_df = (
        _probe_filter(
            _with_hashes(rows), F.broadcast(prefilter_df), num_prefilter_blocks
        )
        .filter("_found")
        .select(*columns)
    )
    return find_absent(_with_hashes(distinct_rows(candidates_df))).select(*columns)
