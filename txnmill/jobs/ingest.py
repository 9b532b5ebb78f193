"""Parse transaction CSV exports and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.operators.validation import transaction_rules, with_failed_columns
from txnmill.schema import TRANSACTION_SCHEMA, require_columns, require_schema
from txnmill.sources.csv import (
    BAD_NUMBER,
    FIELD_COUNT,
    parse_valid_transactions,
    parse_lines,
    with_status,
)
from txnmill.sources.files import require_no_path_overlap
from txnmill.sources.parquet import write_table


def _require_disjoint_paths(
    df: DataFrame, output_dir: str, quarantine_dir: str
) -> None:
    require_no_path_overlap(df.sparkSession, output_dir, quarantine_dir)
    require_no_path_overlap(df.sparkSession, quarantine_dir, output_dir)


def convert_csv(lines: DataFrame, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid lines as typed transactions and quarantine malformed lines with their status.

    Returns every line with its status and parsed values, for reporting.
    """
    require_columns(lines, ["line_id", "file_name", "line"])
    _require_disjoint_paths(lines, output_dir, quarantine_dir)
    write_table(parse_valid_transactions(lines), output_dir)
    malformed = with_status(lines).filter(F.col("status").isin(FIELD_COUNT, BAD_NUMBER))
    write_table(
        malformed.select("file_name", "line_id", "line", "status"), quarantine_dir
    )
    return parse_lines(lines)


def split_valid(transactions: DataFrame, output_dir: str, quarantine_dir: str) -> None:
    """Write valid rows unchanged and quarantine invalid rows with their ``failed_columns``."""
    require_schema(transactions, TRANSACTION_SCHEMA)
    _require_disjoint_paths(transactions, output_dir, quarantine_dir)
    validated = with_failed_columns(transactions, transaction_rules())
    is_valid = F.col("failed_columns") == ""
    write_table(validated.filter(is_valid).drop("failed_columns"), output_dir)
    write_table(validated.filter(~is_valid), quarantine_dir)
