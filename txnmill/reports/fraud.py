"""Reports relating features to the fraud label. Labels other than 0 and 1 count as unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns
from txnmill.operators.ranking import rank_bins
from txnmill.operators.statistics import correlations
from txnmill.operators.validation import has_label
from txnmill.recipe import AmountStats, row_features
from txnmill.schema import CATEGORIES


def _fraud_counts() -> list[Column]:
    row_count = F.count("*")
    fraud_count = F.count_if(F.col("label") == 1)
    return alias_columns(
        {
            "row_count": row_count,
            "fraud_count": fraud_count,
            "fraud_rate": fraud_count / row_count,
        }
    )


def rate_by_flag_and_category(df: DataFrame, amount_stats: AmountStats) -> DataFrame:
    """Return fraud rate and lift over the overall rate by standard category and high-value flag."""
    category = F.col("category")
    group = F.when(category.isNull(), "missing").when(
        category.isin(*CATEGORIES), category
    )
    keys = {
        "category_group": group.otherwise("other"),
        "high_value_flag": amount_stats.flag(),
    }
    rates_df = (
        df.filter(has_label()).groupBy(*alias_columns(keys)).agg(*_fraud_counts())
    )
    overall_rate = rates_df.agg(F.sum("fraud_count") / F.sum("row_count")).scalar()
    return rates_df.withColumn("lift", F.try_divide("fraud_rate", overall_rate))


def rate_by_decile(df: DataFrame) -> DataFrame:
    """Return the fraud rate and value range per non-empty decile of each row-level feature."""
    features = row_features()
    labelled_df = df.filter(has_label()).select("label", *alias_columns(features))
    bin_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            decile.alias("decile"),
            F.col(name).alias("value"),
        )
        for name, decile in rank_bins(labelled_df, list(features), bins=10).items()
    ]
    return (
        labelled_df.select("label", F.inline(F.array(*bin_structs)))
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "decile")
        .agg(
            *_fraud_counts(),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value")
        )
    )


def feature_correlations(df: DataFrame, amount_stats: AmountStats) -> DataFrame:
    """Return pairwise correlations among the numeric features and the label."""
    variables = {
        **amount_stats.features(),
        "label": F.when(has_label(), F.col("label")),
    }
    renames = {"column_a": "feature_a", "column_b": "feature_b"}
    return correlations(df, variables).withColumnsRenamed(renames)
