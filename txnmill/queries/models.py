"""Queries for fraud models and target encodings fitted on the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.jobs import fraud, fraud_rates
from txnmill.models.ablation import feature_ablation
from txnmill.models.fraud import FraudModel, fit_feature_model
from txnmill.operators.records import deduplicate_records
from txnmill.plans.scratch import new_scratch_path
from txnmill.queries import tables
from txnmill.schema import TRANSACTION_COLUMNS
from txnmill.sources.files import join
from txnmill.sources.parquet import read_output


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the engineered features, save it, and return its standardised weights.

    The result is empty if either label class is missing from the history, as training needs both.
    """
    model_dir = new_scratch_path(spark, "feature-model")
    fit_feature_model(tables.history(spark, data_dir)).save(spark, model_dir)
    loaded_model = FraudModel.load(spark, model_dir)
    terms_df = loaded_model.terms(spark).filter(F.lit(bool(loaded_model.model.weights)))
    return terms_df.select("term", "weight", "training_rows")


def feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the scoring model, then write a fraud probability for every feed record."""
    scratch_dir = new_scratch_path(spark, "fraud-scores")
    model_dir = join(scratch_dir, "model")
    scores_dir = join(scratch_dir, "scores")
    fraud.train(tables.history(spark, data_dir), model_dir)
    fraud.score_feed(tables.feed(spark, data_dir), model_dir, scores_dir)
    return spark.read.parquet(scores_dir)


def ablation_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tuned scoring model on the feed with each engineered feature removed in turn."""
    test_df = deduplicate_records(
        tables.feed(spark, data_dir).select("record_id", *TRANSACTION_COLUMNS)
    )
    return feature_ablation(tables.history(spark, data_dir), test_df)


def fraud_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode user and category as fraud rates.

    History rows use out-of-fold rates; feed records use rates from the full history.
    """
    scratch_dir = new_scratch_path(spark, "fraud-rates")
    encoding_dir, history_dir, feed_dir = (
        join(scratch_dir, name) for name in ("encoding", "history", "feed")
    )
    columns = ("transaction_id", "user_id", "category", "label")
    fraud_rates.target_encode_history(
        tables.history(spark, data_dir).select(*columns), encoding_dir, history_dir
    )
    feed_df = tables.feed(spark, data_dir).select("record_id", *columns)
    fraud_rates.target_encode_feed(feed_df, encoding_dir, feed_dir)
    schema = (
        "record_id bigint, fold int, transaction_id bigint, user_id bigint, category string, "
        "label bigint, user_fraud_rate double, category_fraud_rate double"
    )
    return read_output(spark, history_dir, schema).union(
        read_output(spark, feed_dir, schema)
    )
