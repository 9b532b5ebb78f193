"""Evaluation metrics for comparing models on the same labelled dataset."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns, column
from txnmill.plans.offsets import with_offset
from txnmill.plans.scratch import materialise


def log_loss(log_odds: Column) -> Column:
    """Compute the per-row log loss against ``label`` in a form that cannot overflow."""
    neg_margin = F.when(F.col("label") == 1, -log_odds).otherwise(log_odds)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def compare_models(
    df: DataFrame, log_odds: Mapping[str, Column], baseline: str
) -> DataFrame:
    """Return one row of metrics per model, in a single pass over data with a 0/1 ``label``.

    Reports the exact ``auc`` and ``log_loss``, plus ``log_loss_increase`` over the baseline and
    its standard error. The comparison is paired by row, which keeps the standard error small.
    """
    names = list(log_odds)
    scored = df.select("label", *alias_columns(log_odds))
    logit = F.col("odds")
    loss_diff = log_loss(logit) - log_loss(column(baseline))
    score_stats = materialise(
        scored.select(
            "*", F.posexplode(F.array(*map(column, names))).alias("place", "odds")
        )
        .groupBy("place", "odds")
        .agg(
            F.count_if(F.col("label") == 1).alias("frauds"),
            F.count_if(F.col("label") == 0).alias("others"),
            F.sum(log_loss(logit)).alias("loss"),
            F.sum(loss_diff).alias("increase"),
            F.sum(loss_diff * loss_diff).alias("squared_increase"),
        )
    )
    # All models score the same rows, so each preceding model adds the negative count to the offset.
    negatives = (
        score_stats.filter(F.col("place") == 0).agg(F.sum("others")).first()[0] or 0
    )
    ranked = with_offset(score_stats, ["place", "odds"], "others", "below")
    negatives_below = (
        F.col("below") - F.col("place").cast("long") * negatives + F.col("others") / 2
    )
    row_count = F.sum("frauds") + F.sum("others")
    mean_diff = F.sum("increase") / row_count
    variance = F.greatest(
        F.sum("squared_increase") / row_count - mean_diff**2, F.lit(0.0)
    )
    return (
        ranked.withColumn("won", F.col("frauds") * negatives_below)
        .groupBy(F.get(F.lit(names), F.col("place")).alias("model"))
        .agg(
            row_count.cast("long").alias("test_rows"),
            F.try_divide(F.sum("won"), F.sum("frauds") * float(negatives)).alias("auc"),
            (F.sum("loss") / row_count).alias("log_loss"),
            mean_diff.alias("log_loss_increase"),
            F.sqrt(F.try_divide(variance, row_count - 1)).alias(
                "log_loss_increase_stderr"
            ),
        )
    )
