"""Predict which chunks will change in the next version. Here a chunk is one month of one entity, e.g. a station.

Recent months are revised more often than old ones, large chunks more often than small ones, and change rates
vary by entity. A logistic regression combines these features.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, VERSION
from snapdelta.functions.buckets import year_month
from snapdelta.functions.hashing import row_hash
from snapdelta.functions.stamps import parse_stamp
from snapdelta.operators.history import version_number

CHANGED = "changed"

FEATURES = ("is_open", "recency", "log_rows", "entity_log_odds")

# Pseudocounts of changed and unchanged chunks, used to smooth each entity's change rate.
_PRIOR_CHANGED, _PRIOR_UNCHANGED = 1.0, 3.0


def label_chunk_changes(
    rows: DataFrame, stamps: Sequence[str], entity_col: str
) -> DataFrame:
    """Per version and chunk, count distinct rows (`num_rows`) and label whether they `changed` in the next version.

    A chunk missing from the next version counts as changed. The latest version has no outcome yet, so its label is null.
    """
    columns = [name for name in rows.columns if name != VERSION]
    hashes = {f"_hash_{seed}": row_hash(columns, seed) for seed in range(2)}
    chunk_keys = [entity_col, "month_start"]
    chunk_stats_df = (
        rows.filter(F.col("date").isNotNull())
        .withColumns({"month_start": F.trunc("date", "month"), **hashes})
        .select(VERSION, *chunk_keys, *hashes)
        .distinct()
        .groupBy(VERSION, *chunk_keys)
        .agg(
            F.count("*").alias(NUM_ROWS),
            *[F.bit_xor(name).alias(name) for name in hashes],
        )
    )
    version_no = version_number(stamps)
    next_state = F.lead(F.array(version_no - 1, *hashes)).over(
        Window.partitionBy(*chunk_keys).orderBy(VERSION)
    )
    has_changed = F.when(
        version_no < len(stamps), ~next_state.eqNullSafe(F.array(version_no, *hashes))
    )
    month = year_month(F.col("month_start")).alias("month")
    return chunk_stats_df.select(
        VERSION, *chunk_keys, month, NUM_ROWS, has_changed.alias(CHANGED)
    )


def add_features(labeled_df: DataFrame, entity_col: str) -> DataFrame:
    """Add FEATURES to the output of `label_chunk_changes`. Same-version labels are excluded to avoid target leakage.

    Window partitions are bounded because each entity has one row per version and month.
    """
    version_month = F.trunc(parse_stamp(F.col(VERSION)).cast("date"), "month")
    age_months = F.greatest(F.months_between(version_month, "month_start"), F.lit(0.0))
    closed_month_label = F.when(age_months > 0, F.col(CHANGED).cast("int"))

    def sum_other_versions(value: Column) -> Column:
        def sum_over(*partition_cols: str) -> Column:
            return F.coalesce(
                F.sum(value).over(Window.partitionBy(*partition_cols)), F.lit(0)
            )

        return sum_over(entity_col) - sum_over(entity_col, VERSION)

    num_changed = sum_other_versions(closed_month_label)
    num_unchanged = sum_other_versions(1 - closed_month_label)
    feature_exprs = [
        (age_months == 0).cast("double"),
        1 / (1 + age_months),
        F.log(NUM_ROWS),
        F.log((num_changed + _PRIOR_CHANGED) / (num_unchanged + _PRIOR_UNCHANGED)),
    ]
    return labeled_df.withColumns(dict(zip(FEATURES, feature_exprs, strict=True)))


def train_change_model(features_df: DataFrame) -> PipelineModel:
    """Fit the model on the chunks with a non-null label."""
    train_df = features_df.filter(F.isnotnull(CHANGED)).select(
        *FEATURES, F.col(CHANGED).cast("double").alias("label")
    )
    # Add one all-zero example per class so the fit is defined even when the history is empty or has a single class.
    dummy_df = features_df.sparkSession.range(0, 2, 1, 1).select(
        *[F.lit(0.0) for _ in FEATURES], F.col("id").cast("double")
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df.union(dummy_df))


def predict_changes(
    model: PipelineModel, features_df: DataFrame, entity_col: str
) -> DataFrame:
    """Return the `probability` that each chunk changes in the next version."""
    predictions_df = model.transform(features_df)
    return predictions_df.select(
        entity_col, "month", vector_to_array("probability")[1].alias("probability")
    )
