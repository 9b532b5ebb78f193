"""Data quality reports to run on raw transactions before joining, grouping or encoding them."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.operators.layout import union_tables
from txnmill.schema import CATEGORIES


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs and classify each as ``copies``, ``collision`` or ``mixed``.

    All three aggregations use map-side partial aggregation, and rows with a heavily skewed ID are
    first distributed across partitions by their other columns.
    """
    all_cols = map(column, df.columns)
    row_counts_df = df.groupBy(*all_cols).agg(F.count("*").alias("_copies"))
    per_user_df = row_counts_df.groupBy("transaction_id", "user_id").agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    per_id_df = per_user_df.groupBy("transaction_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("user_id").alias("distinct_users"),
    )
    row_count = F.col("row_count")
    distinct_count = F.col("distinct_rows")
    kind = (
        F.when(distinct_count == 1, "copies")
        .when(distinct_count == row_count, "collision")
        .otherwise("mixed")
    )
    return per_id_df.filter(row_count > 1).withColumn("kind", kind)


def find_skewed_keys(df: DataFrame, key: str, one_in: int = 1000) -> DataFrame:
    """Find keys with at least ``1 / one_in`` of all rows, and their ratio to the mean group size."""
    counts_df = df.groupBy(column(key)).agg(F.count("*").alias("row_count"))
    row_count = F.col("row_count")
    global_stats = counts_df.agg(
        F.struct(F.sum(row_count).alias("rows"), F.avg(row_count).alias("mean"))
    ).scalar()
    return counts_df.filter(row_count * one_in >= global_stats["rows"]).withColumns(
        {
            "row_share": row_count / global_stats["rows"],
            "skew_factor": row_count / global_stats["mean"],
        }
    )


def find_unlisted_categories(
    sources: Mapping[str, DataFrame], vocabulary: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Find each source's out-of-vocabulary categories, which would one-hot encode as all zeros.

    ``likely_category`` is the vocabulary entry, if any, that differs only in ASCII case and padding.
    """
    category = F.col("category")
    row_count = F.col("row_count")
    normalised = F.translate(
        F.trim(category), string.ascii_uppercase, string.ascii_lowercase
    )
    reports = []
    for name, source_df in sources.items():
        counts_df = source_df.groupBy(category).agg(F.count("*").alias("row_count"))
        reports.append(
            counts_df.filter(~category.isin(*vocabulary)).select(
                F.lit(name).alias("source_table"),
                category,
                row_count,
                (row_count / counts_df.agg(F.sum(row_count)).scalar()).alias(
                    "row_share"
                ),
                F.when(normalised.isin(*vocabulary), normalised).alias(
                    "likely_category"
                ),
            )
        )
    return union_tables(reports)
