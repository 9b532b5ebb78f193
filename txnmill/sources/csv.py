"""Strict parsing of CSV transaction exports.

Spark's CSV reader accepts exponents, NaN, padding and quotes, and does not say why it rejects a
line. Valid exports contain none of these, so such lines are reported as malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

OK = "ok"
SKIPPED = "skipped"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

_HEADER_PREFIX = f"{TRANSACTION_COLUMNS[0]},"

# Validation regex for each data type. Any field may also be empty, which is parsed as null.
_FIELD_PATTERNS = {
    "bigint": r"(?:-?[0-9]{1,18})?",
    "double": r"(?:-?[0-9]{1,18}(?:\.[0-9]+)?)?",
    "string": r"[^,]*",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id``, ``file_name`` and ``line`` columns."""
    return spark.read.text(str(path), lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def _strip_carriage_return() -> Column:
    """Return the ``line`` column without the carriage return of a CRLF line ending."""
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def with_status(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` for each ``line``. Blank lines and headers are marked skipped."""
    text = F.col("_text")
    row_pattern = ",".join(
        _FIELD_PATTERNS[f.dataType.simpleString()] for f in TRANSACTION_SCHEMA
    )
    status = (
        F.when(text.isNull() | (text == "") | text.startswith(_HEADER_PREFIX), SKIPPED)
        .when(text.rlike(rf"\A{row_pattern}\z"), OK)
        .when(F.size(F.split(text, ",")) != len(TRANSACTION_SCHEMA), FIELD_COUNT)
        .otherwise(BAD_NUMBER)
    )
    return (
        lines.withColumn("_text", _strip_carriage_return())
        .withColumn("status", status)
        .drop("_text")
    )


def _with_typed_columns(lines: DataFrame, valid_text: Column) -> DataFrame:
    typed_columns = {
        field.name: F.nullif(F.get("_fields", index), F.lit("")).cast(field.dataType)
        for index, field in enumerate(TRANSACTION_SCHEMA)
    }
    return (
        lines.withColumn("_fields", F.split(valid_text, ","))
        .withColumns(typed_columns)
        .drop("_fields")
    )


def parse_valid_transactions(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed transactions and drop the rest."""
    valid_lines = with_status(lines).filter(F.col("status") == OK)
    return _with_typed_columns(valid_lines, _strip_carriage_return()).select(
        *TRANSACTION_COLUMNS
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its status and transaction columns (null unless the line is valid)."""
    return _with_typed_columns(
        with_status(lines), F.when(F.col("status") == OK, _strip_carriage_return())
    )
