"""Seeded synthetic transaction datasets of any size, generated on the executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions import draws
from txnmill.functions.columns import alias_columns, column
from txnmill.functions.numeric import double, finite_or_null
from txnmill.plans.joins import broadcast_if_small
from txnmill.plans.offsets import with_offset
from txnmill.plans.scratch import materialise
from txnmill.schema import CATEGORIES, TRANSACTION_COLUMNS

DEFAULT_ROWS = 10_000_000
DEFAULT_SEED = 42
DEFAULT_SHARDS = 10

# Distribution parameters: inclusive ranges for uniform integers, means for exponential amounts,
# and Bernoulli probabilities for 0/1 flags. The category is uniformly distributed.
INTEGER_RANGES = {
    "user_id": (1, 999_999),
    "transaction_id": (1, 99_999_999),
    "age": (18, 79),
    "tenure_days": (1, 3_649),
    "num_past_txns": (0, 499),
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
}
AMOUNT_MEANS = {"amount": 50.0, "avg_past_amount": 45.0}
FLAG_RATES = {"is_international": 0.15, "label": 0.03}

_ROWS_PER_TASK = 4_000_000
# Sample with an inline expression up to this many distinct values, and with a join above it.
_MAX_INLINE_VALUES = 32


def _task_count(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)


def generate_row_ids(
    spark: SparkSession, rows: int, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Generate ``row_id`` 0 to ``rows - 1``, round-robin across one partition per ``shard_id``.

    The first ``rows % shards`` shards get one extra row. No shuffle is required.
    """
    if rows < 0 or shards < 1:
        raise ValueError(
            "rows must not be negative, and there must be at least one shard"
        )
    rows_per_shard = max(-(-rows // shards), 1)
    shard = F.expr(f"id div {rows_per_shard}")
    position = F.col("id") % rows_per_shard
    return (
        spark.range(0, rows_per_shard * shards, 1, shards)
        .select(
            shard.cast("int").alias("shard_id"),
            (position * shards + shard).alias("row_id"),
        )
        .filter(F.col("row_id") < rows)
    )


def random_transaction_columns(seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """Return the twelve transaction columns as independent random expressions of ``row_id``."""
    uniform_draws = {
        name: draws.uniform("row_id", seed, name) for name in TRANSACTION_COLUMNS
    }
    exprs = {"category": draws.choice(uniform_draws["category"], CATEGORIES)}
    for name, (low, high) in INTEGER_RANGES.items():
        exprs[name] = draws.uniform_int(uniform_draws[name], low, high)
    for name, mean in AMOUNT_MEANS.items():
        exprs[name] = draws.exponential(uniform_draws[name], mean)
    for name, rate in FLAG_RATES.items():
        exprs[name] = draws.choice(uniform_draws[name], (0, 1), (1 - rate, rate)).cast(
            "long"
        )
    return {name: exprs[name] for name in TRANSACTION_COLUMNS}


def generate_transactions(
    spark: SparkSession,
    rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Generate a transaction table with one partition per shard.

    The default shard count scales with ``rows``. The generated rows do not depend on ``shards``.
    """
    shards = _task_count(spark, rows) if shards is None else shards
    return generate_row_ids(spark, rows, shards).select(
        *alias_columns(random_transaction_columns(seed))
    )


def synthesize_from_source(
    source: DataFrame,
    exponential: tuple[str, ...] = ("amount",),
    integers: tuple[str, ...] = ("tenure_days", "num_past_txns"),
    observed: tuple[str, ...] = ("category", "is_international", "label"),
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample independent columns from distributions fitted to ``source``.

    ``exponential`` columns preserve the mean of their non-negative values, ``integers`` are uniform
    over their non-negative range, and ``observed`` columns follow their empirical distribution,
    including nulls. A column with no usable values is null. ``rows`` defaults to the source row
    count. No source row is copied.
    """
    spark = source.sparkSession
    amounts = [
        F.when(finite_or_null(name) >= 0, finite_or_null(name)) for name in exponential
    ]
    counts = [F.when(column(name) >= 0, column(name)) for name in integers]
    source_count, means, ranges = source.agg(
        F.count("*"),
        F.array(*map(F.avg, amounts)),
        F.array(*(F.array(F.min(count), F.max(count)) for count in counts)),
    ).first()
    rows = source_count if rows is None else rows

    exprs = {}
    for name, mean in zip(exponential, means, strict=True):
        draw = draws.uniform("row_id", seed, name)
        # Round the mean to keep the output deterministic: its last digits vary with summation order.
        exprs[name] = (
            double(None)
            if mean is None
            else draws.exponential(draw, float(f"{mean:.8g}"))
        )
    for name, (low, high) in zip(integers, ranges, strict=True):
        draw = draws.uniform("row_id", seed, name)
        exprs[name] = (
            F.lit(None).cast("long")
            if low is None
            else draws.uniform_int(draw, low, high)
        )

    table = (
        spark.range(0, rows, 1, _task_count(spark, rows))
        .toDF("row_id")
        .withColumns(exprs)
    )
    for name in observed:
        frequencies = source.groupBy(column(name)).agg(F.count("*").alias("_count"))
        table = _with_empirical_sample(
            table, frequencies, name, draws.uniform("row_id", seed, name)
        )
    return table


def _with_empirical_sample(
    table: DataFrame, frequencies: DataFrame, name: str, draw: Column
) -> DataFrame:
    """Add a column sampled from the values in ``frequencies``, weighted by their counts."""
    value_counts = (
        frequencies.orderBy(column(name)).limit(_MAX_INLINE_VALUES + 1).collect()
    )
    if len(value_counts) > _MAX_INLINE_VALUES:
        return _with_empirical_sample_via_join(table, frequencies, name, draw)
    value = (
        draws.choice(draw, *zip(*value_counts, strict=True))
        if value_counts
        else F.lit(None)
    )
    return table.withColumn(name, value.cast(frequencies.schema[name].dataType))


def _with_empirical_sample_via_join(
    table: DataFrame, frequencies: DataFrame, name: str, draw: Column
) -> DataFrame:
    """Sample a high-cardinality column by looking up a random position in its sorted values.

    Each distinct value covers a range of positions. Binning the ranges into equal-width blocks
    turns the range join into an equi-join. Draws are uniform, so the join key is not skewed.
    """
    ranges = with_offset(frequencies, [name], "_count", "_first")
    distinct_count, total_count = ranges.agg(F.count("*"), F.sum("_count")).first()
    bin_width = total_count // distinct_count
    bin_ids = F.expr(
        f"sequence(_first div {bin_width}, (_first + _count - 1) div {bin_width})"
    )
    binned_ranges = materialise(ranges.withColumn("_block", F.explode(bin_ids)))
    return (
        table.withColumn("_place", draws.uniform_int(draw, 0, total_count - 1))
        .withColumn("_block", F.expr(f"_place div {bin_width}"))
        .join(broadcast_if_small(binned_ranges), "_block")
        .filter((F.col("_place") - F.col("_first")).between(0, F.col("_count") - 1))
        .drop("_place", "_block", "_first", "_count")
    )
