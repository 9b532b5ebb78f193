"""Temporary Spark session config overrides, scoped to one step of a job."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Methods above this bytecode size are not JIT-compiled; the JVM interprets them, ten times slower.
_JIT_METHOD_LIMIT = 8000


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply the settings while the context is active, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap whole-stage codegen methods at the JIT limit, for jobs that compute dozens of columns."""
    return session_settings(
        spark, {"spark.sql.codegen.hugeMethodLimit": _JIT_METHOD_LIMIT}
    )
