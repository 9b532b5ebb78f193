"""Train a fraud model on historical data and score the feed with the saved model."""

from pyspark.sql import DataFrame

from txnmill.models.categories import MAX_CATEGORY_WEIGHTS
from txnmill.models.fraud import FraudModel, fit_scoring_model
from txnmill.operators.records import deduplicate_records
from txnmill.plans.settings import limit_codegen_method_size
from txnmill.sources.files import require_no_path_overlap
from txnmill.sources.parquet import write_table


def train(
    history: DataFrame, model_dir: str, category_weights: int = MAX_CATEGORY_WEIGHTS
) -> FraudModel:
    """Fit the scoring model and save it with its feature parameters."""
    model = fit_scoring_model(history, category_weights=category_weights)
    model.save(history.sparkSession, model_dir)
    return model


def score_feed(feed: DataFrame, model_dir: str, output_dir: str) -> None:
    """Write ``record_id``, ``label`` and ``fraud_score`` for each record.

    Duplicates get the same score, so deduplication runs after scoring, when the rows are narrow.
    """
    require_no_path_overlap(feed.sparkSession, model_dir, output_dir)
    scores = FraudModel.load(feed.sparkSession, model_dir).score(
        feed, keep=["record_id", "label"]
    )
    with limit_codegen_method_size(feed.sparkSession):
        write_table(deduplicate_records(scores), output_dir)
