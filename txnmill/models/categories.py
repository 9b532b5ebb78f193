"""Category indexing for models. The mapping stays a DataFrame, so it scales to any cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.models.logistic import CATEGORY_INDEX
from txnmill.plans.joins import join_lookup
from txnmill.plans.offsets import with_offset
from txnmill.plans.scratch import materialise

# Cap the number of weights, because MLlib broadcasts all of them on every iteration.
MAX_CATEGORY_WEIGHTS = 100_000


def index_categories(
    history: DataFrame, weights: int = MAX_CATEGORY_WEIGHTS
) -> DataFrame:
    """Assign each ``category`` an index by descending frequency, starting at 0.

    With more than ``weights`` categories, the rarer ones share the upper half of the index range.
    """
    by_category = history.filter(F.col("category").isNotNull()).groupBy("category")
    counts = by_category.agg((-F.count("*")).alias("rarity"))
    ranked = with_offset(counts, ["rarity", "category"], F.lit(1), "rank")
    rank = F.col("rank")
    shared_index = weights - 1 - rank % max(weights // 2, 1)
    index = F.when(rank < weights, rank).otherwise(shared_index).cast("int")
    return materialise(ranked.select("category", index.alias(CATEGORY_INDEX)))


def with_category_index(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category index column, which is null for a null or unseen category."""
    return join_lookup(transactions.drop(CATEGORY_INDEX), categories, ["category"])
