"""Feature ablation: measure each engineered feature's contribution to the scoring model."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.functions.draws import uniform
from txnmill.models.categories import MAX_CATEGORY_WEIGHTS, index_categories
from txnmill.models.evaluation import compare_models, log_loss
from txnmill.models.fraud import SCORING, labelled_inputs
from txnmill.models.logistic import CATEGORY_INDEX, LogisticModel, TrainingSet
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import materialise
from txnmill.recipe import NUMERIC_FEATURES, FeatureParams

PENALTIES = (0.0001, 0.001, 0.01)
NO_FEATURE_REMOVED = "nothing"
MAX_TRAINING_ROWS = 1_000_000

_VALIDATION_FRACTION = 0.2


def _fit_in_parallel(
    spark: SparkSession,
    fit: Callable[..., LogisticModel],
    fit_args: Iterable,
    parallelism: int,
) -> list[LogisticModel]:
    """Fit models concurrently to keep executors busy between each model's iterations."""
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit), fit_args))


def tune_penalty(
    training: TrainingSet,
    penalties: Sequence[float],
    seed: int = 0,
    parallelism: int = 4,
) -> float:
    """Return the penalty with the lowest log loss on a 20% validation split.

    Rows are split by content hash, so duplicates cannot leak between training and validation.
    """
    row_hash = F.xxhash64(*map(column, training.inputs))
    is_validation = uniform(row_hash, seed, "validation") < _VALIDATION_FRACTION
    train_split = TrainingSet.of(training.rows.filter(~is_validation))
    models = _fit_in_parallel(
        training.rows.sparkSession, train_split.fit, penalties, parallelism
    )
    losses = [F.sum(log_loss(model.log_odds())) for model in models]
    totals = training.rows.filter(is_validation).agg(*losses).first()
    return min(zip(penalties, totals, strict=True), key=lambda trial: trial[1] or 0.0)[
        0
    ]


def _removed_inputs_by_variant() -> dict[str, list[str]]:
    """Map each model variant to the input columns it excludes."""
    groups = {name: [name] for name in NUMERIC_FEATURES}
    groups["category_indicators"] = [CATEGORY_INDEX]
    return {
        NO_FEATURE_REMOVED: [],
        **groups,
        "all_engineered": list(chain(*groups.values())),
    }


def feature_ablation(
    history: DataFrame,
    holdout: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    parallelism: int = 4,
    max_training_rows: int = MAX_TRAINING_ROWS,
    category_weights: int = MAX_CATEGORY_WEIGHTS,
) -> DataFrame:
    """Retrain without each feature, and without all of them, then evaluate on later transactions.

    Scaling, tuning and training use only ``history``. The row where ``removed`` is ``nothing`` is
    the full model. A feature is useful if ``log_loss_increase`` is well above its standard
    error; mutually redundant features only show an effect when all are removed.

    Models are trained on at most ``max_training_rows`` labelled rows. Scaling is fitted on all
    of ``history``, and evaluation covers all labelled rows of ``holdout``.
    """
    spark = history.sparkSession
    params = FeatureParams.fit(history, SCORING)
    categories = index_categories(history, category_weights)
    with labelled_inputs(history, params, categories, max_training_rows) as inputs:
        training = TrainingSet.of(inputs)
        penalty = tune_penalty(training, penalties, parallelism=parallelism)
        ablations = _removed_inputs_by_variant()
        models = _fit_in_parallel(
            spark, partial(training.fit, penalty), ablations.values(), parallelism
        )
    log_odds = dict(zip(ablations, (model.log_odds() for model in models), strict=True))
    with labelled_inputs(holdout, params, categories) as test_rows:
        comparison = compare_models(test_rows, log_odds, baseline=NO_FEATURE_REMOVED)
        metrics = materialise(comparison.withColumnRenamed("model", "removed"))

    variants = create_local_dataframe(
        spark,
        [(removed, penalty, training.size) for removed in ablations],
        "removed string, penalty double, training_rows bigint",
    )
    baseline_auc = (
        metrics.filter(F.col("removed") == NO_FEATURE_REMOVED).select("auc").scalar()
    )
    metrics = metrics.withColumn("auc_drop", baseline_auc - F.col("auc"))
    return variants.join(metrics, "removed", "left").fillna({"test_rows": 0})
