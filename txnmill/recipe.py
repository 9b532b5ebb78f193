"""Transaction feature engineering: fit parameters on a table once, then transform each row.

============================  ===============================================================
``amount_log``                ``ln(1 + amount)``, which removes most of the right skew
``amount_zscore``             distance from the mean amount, in sample standard deviations
``amount_per_tenure``         ``amount / (tenure_days + 1)``
``high_value_flag``           1 if the amount is strictly above the 95th percentile
``txn_velocity``              ``num_past_txns / (tenure_days + 1)``
``cat_<value>``               one 0/1 column per category, in place of ``category``
============================  ===============================================================
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions import numeric
from txnmill.functions.columns import ColumnLike, alias_columns, column
from txnmill.functions.encoding import one_hot_columns
from txnmill.operators.distribution import Distribution, Quantile
from txnmill.operators.encoding import MAX_INDICATORS, vocabulary
from txnmill.operators.features import HIGH_VALUE_QUANTILE, flag_for_missing_value
from txnmill.operators.groups import GROUP_COLUMNS
from txnmill.plans.local import create_local_dataframe
from txnmill.schema import CATEGORIES, require_columns
from txnmill.sources.parquet import write_table

REQUIRED_COLUMNS = ("amount", "tenure_days", "num_past_txns", "category")
NUMERIC_FEATURES = (
    "amount_log",
    "amount_zscore",
    "amount_per_tenure",
    "high_value_flag",
    "txn_velocity",
)
CATEGORY_PREFIX = "cat"

# Schema of the derived columns when one-hot encoding the standard categories.
STANDARD_FEATURES_SCHEMA = ", ".join(
    [
        f"{name} {'int' if name == 'high_value_flag' else 'double'}"
        for name in NUMERIC_FEATURES
    ]
    + [f"{CATEGORY_PREFIX}_{category} int" for category in CATEGORIES]
)


@dataclass(frozen=True)
class Profile:
    """Configuration for the high-value threshold and the category vocabulary.

    Without ``rank_error`` the p95 is exact and a missing amount is flagged 0; with it the p95 is
    approximate and the flag is null. Without ``categories`` the vocabulary is inferred and a null
    category encodes as zeros; with them the schema is fixed and a null category encodes as nulls.
    Inferring more than ``max_categories`` raises an error, which bounds the number of columns.
    """

    name: str
    rank_error: float | None = None
    categories: tuple[str, ...] | None = None
    max_categories: int | None = MAX_INDICATORS


EXACT = Profile("exact")
APPROX = Profile("approx", rank_error=0.001, categories=CATEGORIES)
# For tables that grow over time: an exact threshold with a fixed schema.
STABLE = Profile("stable", categories=CATEGORIES)
PROFILES = {profile.name: profile for profile in (EXACT, APPROX, STABLE)}


@dataclass(frozen=True)
class AmountStats:
    """Summary statistics used to compute the amount features."""

    row_count: int
    amount_count: int
    mean_amount: float | None
    stddev_amount: float | None
    p95_amount: float | None
    rank_error: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        amount_col: ColumnLike = "amount",
        rank_error: float | None = None,
    ) -> Self:
        """Compute the statistics, reading only the amount column."""
        name = "amount"
        distribution = Distribution.of_columns(df, {name: amount_col})
        (threshold,) = distribution.quantiles(
            [Quantile(name, HIGH_VALUE_QUANTILE, rank_error)]
        )
        moments = distribution.moments(name)
        counts = (distribution.row_count(name), moments.value_count)
        return cls(*counts, moments.mean, moments.stddev, threshold, rank_error)

    def zscore(self, amount_col: ColumnLike = "amount") -> Column:
        """Return the amount's z-score using the fitted mean and standard deviation."""
        return numeric.zscore(amount_col, self.mean_amount, self.stddev_amount)

    def flag(self, amount_col: ColumnLike = "amount") -> Column:
        """Return a flag that is 1 if the amount is strictly above the fitted p95."""
        return numeric.exceeds_threshold(
            amount_col, self.p95_amount, flag_for_missing_value(self.rank_error)
        )

    def features(self) -> dict[str, Column]:
        """Return the five numeric feature expressions using these statistics."""
        return _numeric_features(self.zscore(), self.flag())


def row_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the current row."""
    return {
        "amount_log": numeric.log1p("amount"),
        "amount_per_tenure": numeric.safe_divide("amount", "tenure_days"),
        "txn_velocity": numeric.safe_divide("num_past_txns", "tenure_days"),
    }


def _numeric_features(zscore: Column, flag: Column) -> dict[str, Column]:
    features = {**row_features(), "amount_zscore": zscore, "high_value_flag": flag}
    return {name: features[name] for name in NUMERIC_FEATURES}


def _build_feature_table(
    df: DataFrame,
    features: dict[str, Column],
    categories: Sequence[str],
    null_as_zero: bool,
    dropped: Iterable[str] = (),
) -> DataFrame:
    """Select passthrough columns in order, then features and one-hot columns, in one projection."""
    excluded_cols = {"category", *features, *dropped}
    passthrough_cols = [name for name in df.columns if name not in excluded_cols]
    encoded_cols = one_hot_columns(
        "category",
        categories,
        CATEGORY_PREFIX,
        null_as_zero=null_as_zero,
        taken=passthrough_cols,
    )
    return df.select(
        *map(column, passthrough_cols),
        *alias_columns(features),
        *alias_columns(encoded_cols),
    )


@dataclass(frozen=True)
class FeatureParams:
    """Parameters fitted on one table, used to scale and encode other tables consistently."""

    scale: AmountStats
    categories: tuple[str, ...]
    categories_discovered: bool

    SCHEMA = (
        "row_count bigint, amount_count bigint, mean_amount double, stddev_amount double, "
        "p95_amount double, rank_error double, categories array<string>, "
        "categories_discovered boolean"
    )

    @classmethod
    def fit(cls, df: DataFrame, profile: Profile = EXACT) -> Self:
        """Fit the amount statistics, and infer the categories unless the profile specifies them."""
        require_columns(df, REQUIRED_COLUMNS)
        amount_stats = AmountStats.fit(df, rank_error=profile.rank_error)
        if profile.categories is not None:
            return cls(amount_stats, profile.categories, categories_discovered=False)
        categories = vocabulary(df, "category", profile.max_categories)
        return cls(amount_stats, tuple(categories), categories_discovered=True)

    def transform(self, df: DataFrame) -> DataFrame:
        """Compute features for each row. This is a plain projection, so it supports streaming."""
        require_columns(df, REQUIRED_COLUMNS)
        features = self.scale.features()
        return _build_feature_table(
            df, features, self.categories, self.categories_discovered
        )

    def indicator_columns(self, features_df: DataFrame) -> list[str]:
        """Return the one-hot column names of a transformed table, in ``categories`` order."""
        return features_df.columns[len(features_df.columns) - len(self.categories) :]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a single-row DataFrame."""
        row = (*astuple(self.scale), list(self.categories), self.categories_discovered)
        return create_local_dataframe(spark, [row], self.SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a single-row Parquet table, overwriting any existing one."""
        write_table(self.to_table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load parameters written by ``save``."""
        rows = spark.read.schema(cls.SCHEMA).parquet(path).take(2)
        if len(rows) != 1 or rows[0].categories is None:
            raise ValueError(f"{path} does not hold one set of feature parameters")
        *stats_values, categories, categories_discovered = rows[0]
        return cls(AmountStats(*stats_values), tuple(categories), categories_discovered)


def transaction_features(df: DataFrame, profile: Profile = EXACT) -> DataFrame:
    """Fit feature parameters on ``df`` and return its feature table."""
    return FeatureParams.fit(df, profile).transform(df)


def build_features_from_group_stats(df: DataFrame) -> DataFrame:
    """Build features from the per-group (e.g. daily) statistics in each row's ``GROUP_COLUMNS``.

    Uses the standard categories, so all groups share a schema.
    """
    require_columns(df, REQUIRED_COLUMNS)
    features = _numeric_features(
        numeric.zscore("amount", F.col("group_mean"), F.col("group_stddev")),
        numeric.exceeds_threshold("amount", F.col("group_quantile"), missing=0),
    )
    return _build_feature_table(
        df, features, CATEGORIES, null_as_zero=False, dropped=GROUP_COLUMNS
    )
