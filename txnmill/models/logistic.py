"""Ridge logistic regression on named columns, trained with MLlib and scored with SQL expressions.

One additional input may be a category index. It is trained as a sparse one-hot vector and scored
with a single weight lookup, so the per-row cost is independent of the number of categories.
"""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.operators.statistics import column_moments

CATEGORY_INDEX = "category_number"

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


class InputScaler(NamedTuple):
    """Standardises one input. Missing values are mean-imputed, and a constant input maps to 0."""

    mean: float | None
    stddev: float | None

    def apply(self, value: Column) -> Column:
        if not self.stddev:
            return F.lit(0.0)
        return F.coalesce((value - self.mean) / self.stddev, F.lit(0.0))


def _standardise(df: DataFrame, scalers: Mapping[str, InputScaler]) -> DataFrame:
    return df.withColumns(
        {name: scaler.apply(column(name)) for name, scaler in scalers.items()}
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. The weights apply to the inputs after any ``scalings``.

    A model trained on a single class is intercept-only and predicts the same odds for every row.
    """

    weights: dict[str, float]
    scalings: dict[str, InputScaler]
    intercept: float
    penalty: float
    training_rows: int
    category_weights: tuple[float, ...] = ()

    def category_term(self) -> Column:
        """Look up the weight of each row's category, or 0 if the category has no index."""
        weights = F.from_json(F.lit(json.dumps(self.category_weights)), "array<double>")
        return F.coalesce(F.get(weights, CATEGORY_INDEX), F.lit(0.0))

    def log_odds(self) -> Column:
        """Return the log-odds expression for rows in the format of ``TrainingSet.rows``."""
        terms = [column(name) * weight for name, weight in self.weights.items()]
        if self.category_weights:
            terms.append(self.category_term())
        return sum(terms, F.lit(self.intercept))

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Scale the inputs as in training, and add the probability of label 1."""
        probability = 1.0 / (1.0 + F.exp(-self.log_odds()))
        return _standardise(df, self.scalings).withColumn(output_col, probability)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with a 0/1 ``label`` and finite inputs. Cache them, as each fit scans twice.

    If ``CATEGORY_INDEX`` is among the inputs, it is null or less than ``categories``.
    """

    rows: DataFrame
    size: int
    positives: int
    categories: int = 0
    scalings: dict[str, InputScaler] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a training set, counting its rows, positive labels and categories."""
        counts = [F.count("*"), F.count_if(F.col("label") == 1)]
        if CATEGORY_INDEX in df.columns:
            counts.append(F.coalesce(F.max(CATEGORY_INDEX) + 1, F.lit(0)))
        return cls(df, *df.agg(*counts).first())

    @property
    def inputs(self) -> list[str]:
        return [name for name in self.rows.columns if name != "label"]

    def standardised(self) -> Self:
        """Scale each input to zero mean and unit sample variance so that weights are comparable."""
        moments = column_moments(self.rows, self.inputs)
        scalers = {
            name: InputScaler(stats.mean, stats.stddev)
            for name, stats in moments.items()
        }
        return replace(self, rows=_standardise(self.rows, scalers), scalings=scalers)

    def _vectors(self, input_cols: list[str], include_category: bool) -> DataFrame:
        """Return ``label`` and a ``features`` vector: the inputs, then the one-hot category."""
        dense = array_to_vector(F.array(*map(column, input_cols)))
        if not include_category:
            return self.rows.select("label", dense.alias("features"))
        # Size metadata saves MLlib a scan. The last level represents null and encodes as all zeros.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.categories + 1}}
        df = self.rows.select(
            "label",
            dense.alias("dense", metadata={"ml_attr": {"num_attrs": len(input_cols)}}),
            F.coalesce(CATEGORY_INDEX, F.lit(self.categories)).alias(
                "level", metadata=metadata
            ),
        )
        df = (
            OneHotEncoder(inputCol="level", outputCol="indicators")
            .fit(df)
            .transform(df)
        )
        assembler = VectorAssembler(
            inputCols=["dense", "indicators"], outputCol="features"
        )
        return assembler.transform(df).select("label", "features")

    def fit(self, penalty: float, exclude: Collection[str] = ()) -> LogisticModel:
        """Minimise the mean log loss plus ``penalty / 2`` times the squared standardised weights.

        The intercept is not penalised, and a constant input gets weight 0.
        """
        negatives = self.size - self.positives
        if not self.positives or not negatives:
            smoothed_odds = (self.positives + 0.5) / (negatives + 0.5)
            return LogisticModel({}, {}, math.log(smoothed_odds), penalty, self.size)
        cols = [name for name in self.inputs if name not in (*exclude, CATEGORY_INDEX)]
        vectors = self._vectors(
            cols, self.categories > 0 and CATEGORY_INDEX not in exclude
        )
        estimator = LogisticRegression(
            regParam=penalty, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = estimator.fit(vectors)
        coefs = model.coefficients.toArray().tolist()
        weights = dict(zip(cols, coefs, strict=False))
        category_weights = tuple(coefs[len(cols) :])
        return LogisticModel(
            weights,
            self.scalings,
            model.intercept,
            penalty,
            self.size,
            category_weights,
        )
