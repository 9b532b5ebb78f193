"""Training, scoring and persistence for the two fraud models built on the feature table.

The ``features`` model uses only the engineered features, so that its weights are interpretable.
The ``scoring`` model adds the other transaction columns, has a weight for every category in the
training data, and handles missing values.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns, to_column_map, column
from txnmill.functions.draws import uniform
from txnmill.functions.numeric import finite_or_null, signed_log1p
from txnmill.models.categories import (
    MAX_CATEGORY_WEIGHTS,
    index_categories,
    with_category_index,
)
from txnmill.models.logistic import (
    CATEGORY_INDEX,
    LogisticModel,
    InputScaler,
    TrainingSet,
)
from txnmill.operators.layout import bounded_partitions
from txnmill.operators.validation import has_label, transaction_rules
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import cached, materialise
from txnmill.plans.settings import limit_codegen_method_size
from txnmill.recipe import NUMERIC_FEATURES, STABLE, FeatureParams, Profile
from txnmill.sources.files import join
from txnmill.sources.parquet import read_output, write_table

FEATURES_PENALTY = 0.01
SCORING_PENALTY = 0.001

# The scoring model uses the category index, so it needs no one-hot columns.
SCORING = Profile("scoring", categories=())

# A cached training row is about ten times its Parquet size, and is re-read on every iteration.
MAX_PARTITION_ROWS = 500_000

# Outlier z-scores reach the hundreds; without clipping, a few rows would dominate that weight.
_MAX_ZSCORE = 6.0
_DRAW_MARGIN = 1.2
_TRAINING_ROWS_PER_TASK = 100_000
_LAST_NIGHT_HOUR, _FIRST_WEEKEND_DAY = 4, 5
_MISSING_INDICATOR_INPUTS = (
    "amount_log",
    "tenure_days_log",
    "num_past_txns_log",
    "avg_past_amount_log",
    "holder_age",
)

_TERMS_SCHEMA = (
    "term string, weight double, mean double, stddev double, is_scaled boolean, "
    "place int, kind string, penalty double, training_rows bigint"
)
_CATEGORIES_SCHEMA = f"category string, {CATEGORY_INDEX} int, weight double"


def build_feature_inputs(
    transactions: DataFrame, params: FeatureParams, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and the engineered features, which are null where undefined."""
    features = params.transform(transactions)
    inputs = to_column_map([*NUMERIC_FEATURES, *params.indicator_columns(features)])
    # Training standardises every input, which turns the amount into its z-score.
    inputs["amount_zscore"] = finite_or_null("amount")
    return features.select(*keep, *alias_columns(inputs))


def build_scoring_inputs(
    transactions: DataFrame,
    params: FeatureParams,
    categories: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, engineered features and other columns except ids and label.

    Long-tailed inputs are log-transformed. Missing or invalid values are imputed with 0; where 0 is
    far from typical, a missing-value indicator lets the model learn the difference.
    """
    features = params.transform(with_category_index(transactions, categories))
    valid = {
        name: F.when(rule, F.col(name)) for name, rule in transaction_rules().items()
    }
    hour_angle = valid["hour_of_day"] * (2 * math.pi / 24)
    zscore = finite_or_null("amount_zscore")
    inputs = {
        **to_column_map(NUMERIC_FEATURES),
        "amount_zscore": F.signum(zscore) * F.least(F.abs(zscore), F.lit(_MAX_ZSCORE)),
        "amount_per_tenure": signed_log1p("amount_per_tenure"),
        "txn_velocity": signed_log1p("txn_velocity"),
        "tenure_days_log": F.log1p(valid["tenure_days"]),
        "num_past_txns_log": F.log1p(valid["num_past_txns"]),
        "avg_past_amount_log": F.log1p(valid["avg_past_amount"]),
        "holder_age": valid["age"],
        "is_abroad": valid["is_international"],
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
        "is_night": (valid["hour_of_day"] <= _LAST_NIGHT_HOUR).cast("int"),
        "is_weekend": (valid["day_of_week"] >= _FIRST_WEEKEND_DAY).cast("int"),
    }
    inputs |= {
        f"{name}_missing": inputs[name].isNull().cast("int")
        for name in _MISSING_INDICATOR_INPUTS
    }
    zero = F.lit(0.0)
    imputed = {name: F.coalesce(value, zero) for name, value in inputs.items()}
    return features.select(*keep, *alias_columns(imputed), CATEGORY_INDEX)


@dataclass(frozen=True)
class FraudModel:
    """A fitted model with the feature parameters and optional category index used in training."""

    kind: str
    params: FeatureParams
    model: LogisticModel
    categories: DataFrame | None = field(default=None, compare=False)

    def score(self, transactions: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``fraud_score``, a non-null probability."""
        if self.kind == SCORING.name:
            inputs = build_scoring_inputs(
                transactions, self.params, self.categories, keep
            )
        else:
            inputs = build_feature_inputs(transactions, self.params, keep)
        return self.model.with_probability(inputs, "fraud_score").select(
            *keep, "fraud_score"
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row for the intercept and one per input, with its weight and scaling."""
        model = self.model
        terms = [
            (
                name,
                weight,
                *model.scalings.get(name, (None, None)),
                name in model.scalings,
            )
            for name, weight in {"intercept": model.intercept, **model.weights}.items()
        ]
        metadata = (self.kind, model.penalty, model.training_rows)
        rows = [(*term, position, *metadata) for position, term in enumerate(terms)]
        return create_local_dataframe(spark, rows, _TERMS_SCHEMA)

    def category_weights(self) -> DataFrame:
        """Return the scoring model's categories, each with its index and ``weight``."""
        return self.categories.withColumn("weight", self.model.category_term())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the feature parameters, the terms and any category weights as Parquet tables."""
        self.params.save(spark, join(folder, "params"))
        if self.kind == SCORING.name:
            write_table(self.category_weights(), join(folder, "categories"))
        write_table(self.terms(spark).coalesce(1), join(folder, "terms"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        term_rows = (
            spark.read.schema(_TERMS_SCHEMA).parquet(join(folder, "terms")).collect()
        )
        bias, *terms = sorted(term_rows, key=lambda row: row.place)
        categories, weight_rows = None, []
        if bias.kind == SCORING.name:
            weights_df = read_output(
                spark, join(folder, "categories"), _CATEGORIES_SCHEMA
            )
            categories = weights_df.drop("weight")
            weight_rows = (
                sorted(weights_df.drop("category").distinct().collect())
                if terms
                else []
            )
        model = LogisticModel(
            {row.term: row.weight for row in terms},
            {
                row.term: InputScaler(row.mean, row.stddev)
                for row in terms
                if row.is_scaled
            },
            bias.weight,
            bias.penalty,
            bias.training_rows,
            tuple(weight for _, weight in weight_rows),
        )
        return cls(
            bias.kind,
            FeatureParams.load(spark, join(folder, "params")),
            model,
            categories,
        )


def fit_feature_model(
    history: DataFrame, penalty: float = FEATURES_PENALTY
) -> FraudModel:
    """Fit the ``features`` model on the labelled rows that have no missing features."""
    params = FeatureParams.fit(history, STABLE)
    with bounded_partitions(history, MAX_PARTITION_ROWS) as df:
        train_df = build_feature_inputs(
            df.filter(has_label()), params, keep=["label"]
        ).dropna()
        with cached(train_df):
            model = TrainingSet.of(train_df).standardised().fit(penalty)
    return FraudModel("features", params, model)


@contextmanager
def labelled_inputs(
    transactions: DataFrame,
    params: FeatureParams,
    categories: DataFrame,
    max_rows: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the label and scoring inputs of the labelled rows, cached for the ``with`` block.

    Larger inputs are downsampled to ``max_rows`` using a hash of each row's content.
    """
    labelled = transactions.filter(has_label())
    if max_rows is not None and (total := labelled.count()) > max_rows:
        draw = uniform(F.xxhash64(*map(column, labelled.columns)), 0, "training")
        # Pre-filter so that the sort handles only slightly more than max_rows rows.
        sample = (
            labelled.filter(draw < _DRAW_MARGIN * max_rows / total)
            .orderBy(draw)
            .limit(max_rows)
        )
        labelled = materialise(sample).repartition(
            -(-max_rows // _TRAINING_ROWS_PER_TASK)
        )
    inputs = build_scoring_inputs(labelled, params, categories, keep=["label"])
    with limit_codegen_method_size(transactions.sparkSession), cached(inputs):
        yield inputs


def fit_scoring_model(
    history: DataFrame,
    penalty: float = SCORING_PENALTY,
    category_weights: int = MAX_CATEGORY_WEIGHTS,
) -> FraudModel:
    """Fit the ``scoring`` model on all labelled rows, with any number of categories.

    If there are more than ``category_weights`` categories, the rare ones share weights.
    """
    params = FeatureParams.fit(history, SCORING)
    categories = index_categories(history, category_weights)
    with (
        bounded_partitions(history, MAX_PARTITION_ROWS) as df,
        labelled_inputs(df, params, categories) as inputs,
    ):
        return FraudModel(
            SCORING.name, params, TrainingSet.of(inputs).fit(penalty), categories
        )
