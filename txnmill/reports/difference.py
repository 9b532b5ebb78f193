"""Row-level table comparison for validating a rerun, a rewrite or a migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.schema import require_schema


def compare_tables(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return a single row with the total and unmatched row counts of each table.

    No join key is needed, and row, column and file order are ignored. Duplicates are counted, null
    equals null and NaN equals NaN. Both directions share one pre-aggregated shuffle.
    """
    require_schema(left_df, right_df.schema)
    require_schema(right_df, left_df.schema)
    all_cols = [column(name) for name in left_df.columns]
    counts_df = (
        left_df.withColumn("_is_left", F.lit(True))
        .unionByName(right_df.withColumn("_is_left", F.lit(False)))
        .groupBy(*all_cols)
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
    )
    left_count = F.col("_left")
    right_count = F.col("_right")
    matched_count = F.least(left_count, right_count)
    totals = {
        "left_rows": left_count,
        "right_rows": right_count,
        "only_left": left_count - matched_count,
        "only_right": right_count - matched_count,
    }
    return counts_df.agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in totals.items())
    )
