"""Apply chains of patches to a table version.

A patch is a table row plus `version_ts` and `action_code`. Patches apply in version order, and within a
version deletions come before additions. A row's latest patch therefore determines whether it is present, so
a chain of any length can be applied in a single aggregation, regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import ACTION, ADDITION, DELETION, VERSION
from snapdelta.functions.hashing import ROW_FINGERPRINT, row_fingerprint
from snapdelta.functions.names import quoted
from snapdelta.functions.stamps import number_to_stamp, stamp_to_number
from snapdelta.operators.diff import project_with_fingerprint, require_same_schema
from snapdelta.operators.grouping import distinct_rows, group_rows
from snapdelta.operators.ordering import with_prefix_aggregates
from snapdelta.operators.skew import Measure, with_group_aggregates

PATCH_ID_COL = "patch_id"
PATCHED_IN_COL = "patched_in"


def _overlay_patches(
    patches: DataFrame, columns: Sequence[str], **versions: DataFrame
) -> DataFrame:
    """Return each distinct row with its latest patch's action and version, if any, and a presence flag per version."""
    data_cols = [quoted(name) for name in columns]
    combined = patches.select(
        *data_cols, (2 * stamp_to_number(F.col(VERSION)) + F.col(ACTION)).alias("_turn")
    )
    for flag, rows in versions.items():
        require_same_schema(rows.schema, patches.select(*data_cols).schema)
        combined = combined.unionByName(
            rows.withColumn(flag, F.lit(True)), allowMissingColumns=True
        )
    latest_seq = F.col("_turn")
    max_measures = {name: Measure(F.max, F.col(name)) for name in ("_turn", *versions)}
    return group_rows(combined, columns, **max_measures).select(
        *data_cols,
        (latest_seq % 2).cast("int").alias(ACTION),
        number_to_stamp(F.shiftright(latest_seq, 1)).alias(VERSION),
        *[F.col(flag).isNotNull().alias(flag) for flag in versions],
    )


def _is_present_after_patches() -> Column:
    return F.coalesce(F.col(ACTION) == ADDITION, F.col("_in_base"))


def deciding_patches(patches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest patch for each patched row. The resulting chain has the same effect on any base."""
    return _overlay_patches(patches, columns)


def apply_chain(base: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the distinct rows present after patching, with the version that last added each in `patched_in`."""
    present = _overlay_patches(patches, base.columns, _in_base=base).filter(
        _is_present_after_patches()
    )
    return present.withColumnRenamed(VERSION, PATCHED_IN_COL).drop(ACTION, "_in_base")


def squash_chain(base: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the minimal chain with the same effect on `base`: the latest patch per row, excluding no-ops.

    The base is usually far larger than the chain, so only its fingerprints are shuffled.
    """
    latest_patches = deciding_patches(patches, base.columns).select(
        "*", *row_fingerprint(base.columns)
    )
    base_fingerprints = _get_patched_base_fingerprints(base, patches).withColumn(
        "_in_base", F.lit(True)
    )
    return (
        latest_patches.join(base_fingerprints, list(ROW_FINGERPRINT), "left")
        .filter((F.col(ACTION) == ADDITION) == F.isnull("_in_base"))
        .drop(*ROW_FINGERPRINT, "_in_base")
    )


def _get_patched_base_fingerprints(base: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the distinct fingerprints of base rows that match at least one patch."""
    patch_rows = patches.select(*map(quoted, base.columns))
    require_same_schema(base.schema, patch_rows.schema)
    base_fingerprints, patch_fingerprints = (
        distinct_rows(project_with_fingerprint(rows, [])) for rows in (base, patch_rows)
    )
    return base_fingerprints.join(
        patch_fingerprints, list(ROW_FINGERPRINT), "left_semi"
    )


def find_invalid_patches(
    base: DataFrame, patches: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the patches that delete a missing row or add an existing one, with the row's `prior_patch_id`.

    Patches with the same version and action apply in `patch_id` order, and each id counts once. Rows are
    reduced to fingerprints before the shuffle; `keep` lists columns to carry through to the output.
    """
    order_cols = [VERSION, ACTION, PATCH_ID_COL]
    chain = patches.select(
        *row_fingerprint(base.columns), *order_cols, *keep
    ).distinct()

    # Model each base row as an addition with a null version and id, so it sorts before all patches to that row.
    base_additions = _get_patched_base_fingerprints(base, patches).withColumn(
        ACTION, F.lit(ADDITION)
    )
    events = chain.unionByName(base_additions, allowMissingColumns=True)
    with_prior = with_prefix_aggregates(
        events,
        ROW_FINGERPRINT,
        [F.asc_nulls_first(name) for name in order_cols],
        _prior=Measure(F.max, F.struct(*order_cols)),
    )
    is_noop = F.col(ACTION) == F.coalesce(F.col("_prior")[ACTION], F.lit(DELETION))
    problem = F.when(F.col(ACTION) == ADDITION, "adds_present_row").otherwise(
        "deletes_absent_row"
    )
    return with_prior.filter(F.col(PATCH_ID_COL).isNotNull() & is_noop).select(
        PATCH_ID_COL,
        VERSION,
        *keep,
        problem.alias("problem"),
        F.col("_prior")[PATCH_ID_COL].alias("prior_patch_id"),
    )


def merge_three_ways(
    base: DataFrame, delivery: DataFrame, patches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Three-way merge a full delivery with patches made independently against the same base.

    A base row is retained if both sides keep it; rows added by either side are included. `origin` is 'base',
    'delivery', 'patches' or 'both'. `conflict` flags rows added by only one side when the other side
    added a different row with the same `key_cols` values.
    """
    in_base = F.col("_in_base")
    in_delivery = F.col("_in_delivery")
    in_patched = _is_present_after_patches()
    origin = (
        F.when(in_delivery & in_patched, F.when(in_base, "base").otherwise("both"))
        .when(in_delivery & ~in_base, "delivery")
        .when(in_patched & ~in_base, "patches")
    )
    merged = _overlay_patches(
        patches, base.columns, _in_base=base, _in_delivery=delivery
    ).select(*base.columns, origin.alias("origin"))
    # Both branches reuse the same shuffle, and only the few one-sided rows are shuffled again.
    common = merged.filter(F.col("origin").isin("base", "both")).withColumn(
        "conflict", F.lit(False)
    )
    one_sided = with_group_aggregates(
        merged.filter(F.col("origin").isin("delivery", "patches")),
        key_cols,
        spread_by=base.columns,
        _delivered=Measure(F.bool_or, F.col("origin") == "delivery"),
        _patched=Measure(F.bool_or, F.col("origin") == "patches"),
    )
    conflict = (F.col("_delivered") & F.col("_patched")).alias("conflict")
    return common.unionByName(one_sided.select(*merged.columns, conflict))
