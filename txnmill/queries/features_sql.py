"""SQL definitions of the queries in ``features``."""

from txnmill.queries import common_sql as common
from txnmill.queries.common_sql import (
    HIGH_VALUE,
    PASSTHROUGH_COLUMNS,
    DEDUPLICATED_FEED,
    STANDARD_INDICATORS,
    ZSCORE,
    finite,
    indicator_array,
    log1p,
    with_amount_stats,
    with_group_amount_stats,
    ratio,
    sorted_distinct_values,
    stddev,
)


def _zscore(column: str) -> str:
    value = finite(column)
    return f"({value} - avg({value}) OVER ()) / nullif({stddev(value, 'OVER ()')}, 0)"


def _above_quantile(value: str, quantile: float) -> str:
    return f"coalesce({value} > quantile_cont({value}, {quantile}) OVER (), false)::INT"


LOG_COLUMNS = f"""
SELECT transaction_id, amount, avg_past_amount, num_past_txns, {log1p("amount")} AS amount_log,
    {log1p("avg_past_amount")} AS avg_past_amount_log, {log1p("num_past_txns")} AS num_past_txns_log
FROM raw_transactions
"""

AMOUNT_LOG = f"SELECT transaction_id, amount, amount_log FROM ({LOG_COLUMNS})"

RATIO_COLUMNS = f"""
SELECT transaction_id, {common.AMOUNT_PER_TENURE} AS amount_per_tenure,
    {common.TXN_VELOCITY} AS txn_velocity,
    {ratio("amount", "avg_past_amount")} AS amount_per_past_average
FROM raw_transactions
"""

AMOUNT_PER_TENURE = f"SELECT transaction_id, amount_per_tenure FROM ({RATIO_COLUMNS})"

TXN_VELOCITY = f"SELECT transaction_id, txn_velocity FROM ({RATIO_COLUMNS})"

ZSCORE_COLUMNS = f"""
SELECT transaction_id,
    {_zscore("amount")} AS amount_zscore,
    {_zscore("avg_past_amount")} AS avg_past_amount_zscore,
    {_zscore("age")} AS age_zscore,
    {_zscore("tenure_days")} AS tenure_days_zscore,
    {_zscore("num_past_txns")} AS num_past_txns_zscore
FROM raw_transactions
"""

AMOUNT_ZSCORE = f"""
SELECT transaction_id, amount, {ZSCORE} AS amount_zscore FROM {with_amount_stats("raw_transactions")}
"""

EXACT_FLAGS = f"""
SELECT transaction_id, amount,
    {_above_quantile(common.AMOUNT, 0.95)} AS amount_above_p95,
    {_above_quantile(common.AMOUNT, 0.99)} AS amount_above_p99,
    {_above_quantile(finite("avg_past_amount"), 0.95)} AS past_average_above_p95,
    {_above_quantile(common.TXN_VELOCITY, 0.95)} AS velocity_above_p95
FROM raw_transactions
"""

EXACT_HIGH_VALUE = f"""
SELECT transaction_id, amount, {HIGH_VALUE} AS high_value_flag FROM {with_amount_stats("raw_transactions")}
"""

DISCOVERED_INDICATORS = f"""
SELECT transaction_id, amount,
    {indicator_array("category", "categories")} AS category_indicators,
    {indicator_array("channel", "channels")} AS channel_indicators
FROM (
    SELECT *, {sorted_distinct_values("txn_legacy", "category")} AS categories,
        {sorted_distinct_values("txn_legacy", "channel")} AS channels
    FROM txn_legacy
)
"""

ENCODED_CATEGORY = (
    f"SELECT {PASSTHROUGH_COLUMNS}, {STANDARD_INDICATORS} FROM raw_transactions"
)

FIXED_INDICATORS = f"""
SELECT * EXCLUDE (day_of_week),
    {", ".join(f"(day_of_week = {day})::INT AS dow_{day}" for day in range(7))}
FROM ({ENCODED_CATEGORY})
"""

SCORES_WITHIN_CATEGORY = f"""
SELECT transaction_id, category, amount, {ZSCORE} AS amount_zscore, {HIGH_VALUE} AS high_value_flag
FROM {with_group_amount_stats("raw_transactions", "category")}
"""

SCORES_WITHIN_USER = f"""
SELECT transaction_id, user_id, amount,
    if(user_id IS NULL, 0, n) AS user_amount_count,
    if(user_id IS NULL, NULL, {ZSCORE}) AS amount_zscore,
    if(user_id IS NULL, 0, {HIGH_VALUE}) AS high_value_flag
FROM {with_group_amount_stats("raw_transactions", "user_id")}
"""

ORDER_FEATURES = f"""
WITH priced AS (
    SELECT *, o_totalprice AS amount, {sorted_distinct_values("orders", "o_orderpriority")} AS priorities
    FROM orders
)
SELECT o_orderkey, {common.AMOUNT_LOG} AS price_log, {ZSCORE} AS price_zscore,
    {HIGH_VALUE} AS high_value_flag,
    {indicator_array("o_orderpriority", "priorities")} AS priority_indicators
FROM {with_amount_stats("priced", scale_of="priced")}
"""

USER_HISTORY = f"""
SELECT record_id, past_txn_count, past_avg_amount,
    {ratio("past_txn_count", "tenure_days")} AS past_velocity
FROM (
    SELECT *,
        if(placed, count(*) OVER past, NULL) AS past_txn_count,
        if(placed, avg({common.AMOUNT}) OVER past, NULL) AS past_avg_amount
    FROM (SELECT *, user_id IS NOT NULL AND txn_ts IS NOT NULL AS placed FROM {DEDUPLICATED_FEED})
    WINDOW past AS (
        PARTITION BY user_id, placed ORDER BY txn_ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
"""


def _recent_count(period: str) -> str:
    return f"""if(user_id IS NULL OR txn_ts IS NULL, NULL, count(*) OVER (
        PARTITION BY user_id ORDER BY txn_ts
        RANGE BETWEEN INTERVAL {period} PRECEDING AND CURRENT ROW EXCLUDE GROUP))"""


USER_RECENT_VELOCITY = f"""
SELECT record_id, {_recent_count("1 HOUR")} AS txns_last_hour, {_recent_count("1 DAY")} AS txns_last_day,
    {_recent_count("7 DAYS")} AS txns_last_week
FROM {DEDUPLICATED_FEED}
"""
