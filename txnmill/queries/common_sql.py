"""Shared fragments for the DuckDB reference SQL. They favour readability over performance."""

# The deduplicated feed, with each record's delivery date as batch_date.
DEDUPLICATED_FEED = "(SELECT DISTINCT *, received_ts::DATE AS batch_date FROM txn_feed)"

PASSTHROUGH_COLUMNS = """user_id, transaction_id, amount, age, tenure_days, num_past_txns,
    avg_past_amount, is_international, hour_of_day, day_of_week, label"""

STANDARD_CATEGORIES = "('entertainment', 'food', 'health', 'shopping', 'travel')"

STANDARD_INDICATORS = """
    (category = 'entertainment')::INT AS cat_entertainment,
    (category = 'food')::INT AS cat_food,
    (category = 'health')::INT AS cat_health,
    (category = 'shopping')::INT AS cat_shopping,
    (category = 'travel')::INT AS cat_travel"""


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END)"


def log1p(value: str) -> str:
    return f"ln(CASE WHEN {finite(value)} > -1 THEN 1 + {finite(value)} END)"


def ratio(numerator: str, denominator: str) -> str:
    return f"({finite(numerator)} / nullif({finite(denominator)} + 1, 0))"


def stddev(value: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, exactly 0 for two or more equal values."""
    return f"""(CASE WHEN min({value}) {over} < max({value}) {over} THEN stddev_samp({value}) {over}
        WHEN count({value}) {over} > 1 THEN 0 END)"""


AMOUNT = finite("amount")
AMOUNT_LOG = log1p("amount")
AMOUNT_PER_TENURE = ratio("amount", "tenure_days")
TXN_VELOCITY = ratio("num_past_txns", "tenure_days")

# These three require mean, sd and p95 from ``with_amount_stats`` or ``with_group_amount_stats``.
ZSCORE = f"(({AMOUNT} - mean) / nullif(sd, 0))"
HIGH_VALUE = f"coalesce({AMOUNT} > p95, false)::INT"
FEATURES = f"""
    {AMOUNT_LOG} AS amount_log,
    {ZSCORE} AS amount_zscore,
    {AMOUNT_PER_TENURE} AS amount_per_tenure,
    {HIGH_VALUE} AS high_value_flag,
    {TXN_VELOCITY} AS txn_velocity"""


def with_amount_stats(table: str, scale_of: str = "raw_transactions") -> str:
    """Return a subquery adding the mean, sd and p95 of the amounts in ``scale_of`` to ``table``."""
    return f"""(SELECT *,
        (SELECT avg({AMOUNT}) FROM {scale_of}) AS mean,
        (SELECT {stddev(AMOUNT)} FROM {scale_of}) AS sd,
        (SELECT quantile_cont({AMOUNT}, 0.95) FROM {scale_of}) AS p95
    FROM {table})"""


def with_group_amount_stats(table: str, key: str) -> str:
    """Return a subquery adding the count n, mean, sd and p95 of the amounts, partitioned by ``key``."""
    return f"""(SELECT *,
        count({AMOUNT}) OVER own AS n,
        avg({AMOUNT}) OVER own AS mean,
        {stddev(AMOUNT, "OVER own")} AS sd,
        quantile_cont({AMOUNT}, 0.95) OVER own AS p95
    FROM {table} WINDOW own AS (PARTITION BY {key}))"""


def vocabulary(table: str, column: str) -> str:
    """Return a subquery of a column's distinct non-null values and their zero-based sort index."""
    return f"""(SELECT {column}, (row_number() OVER (ORDER BY {column}) - 1)::INT AS indicator_position
    FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL))"""


def sorted_distinct_values(table: str, column: str) -> str:
    return f"""(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), [])
    FROM {table} WHERE {column} IS NOT NULL)"""


def indicator_array(column: str, values: str) -> str:
    return f"[({column} IS NOT DISTINCT FROM item)::INT FOR item IN {values}]"


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)
