"""Target-encode users and categories by fraud rate, for both historical and new records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.operators.rate_encoding import FOLD, RateEncoding
from txnmill.operators.records import deduplicate_records
from txnmill.sources.files import require_no_path_overlap
from txnmill.sources.parquet import write_table

RATE_COLUMNS = {"user_fraud_rate": "user_id", "category_fraud_rate": "category"}
FOLDS = 5


def target_encode_history(
    history: DataFrame, encoding_dir: str, output_dir: str
) -> None:
    """Fit and save the encodings, then write each row with its ``fold`` and out-of-fold rates.

    Folds are derived from ``transaction_id``, so labels cannot leak through duplicate rows either.
    """
    require_no_path_overlap(history.sparkSession, encoding_dir, output_dir)
    history_with_folds = history.withColumn(
        FOLD, F.pmod("transaction_id", FOLDS).cast("int")
    )
    encoding = RateEncoding.fit(history_with_folds, encoding_dir, RATE_COLUMNS, FOLDS)
    write_table(encoding.transform(history_with_folds), output_dir)


def target_encode_feed(feed: DataFrame, encoding_dir: str, output_dir: str) -> None:
    """Write deduplicated feed records with the saved fraud rates from the full history."""
    require_no_path_overlap(feed.sparkSession, encoding_dir, output_dir)
    encoding = RateEncoding.load(feed.sparkSession, encoding_dir)
    encoded = encoding.transform(feed.withColumn(FOLD, F.lit(None).cast("int")))
    write_table(deduplicate_records(encoded), output_dir)
