"""SQL definitions of the queries in ``streams``: each is the batch result over the whole feed."""

from txnmill.queries.common_sql import (
    AMOUNT,
    AMOUNT_LOG,
    AMOUNT_PER_TENURE,
    FEATURES,
    HIGH_VALUE,
    DEDUPLICATED_FEED,
    STANDARD_INDICATORS,
    TXN_VELOCITY,
    with_amount_stats,
    stddev,
)

STREAMED_FEATURES = f"SELECT record_id, {FEATURES}, {STANDARD_INDICATORS} FROM {with_amount_stats(DEDUPLICATED_FEED)}"

LATEST_USER_FEATURES = f"""
SELECT user_id, record_id, txn_ts, {AMOUNT_LOG} AS amount_log,
    {AMOUNT_PER_TENURE} AS amount_per_tenure, {TXN_VELOCITY} AS txn_velocity
FROM txn_feed WHERE user_id IS NOT NULL AND txn_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY txn_ts DESC, record_id DESC) = 1
"""

RUNNING_CATEGORY_STATS = f"""
SELECT category, count(*) AS record_count, count({AMOUNT}) AS amount_count,
    avg({AMOUNT}) AS mean_amount, {stddev(AMOUNT)} AS stddev_amount
FROM {DEDUPLICATED_FEED} GROUP BY category
"""

HOURLY_HIGH_VALUE = f"""
SELECT date_trunc('hour', txn_ts) AS hour_start, count(*) AS txn_count,
    sum({HIGH_VALUE})::BIGINT AS high_value_count
FROM {with_amount_stats(DEDUPLICATED_FEED)} WHERE txn_ts >= received_ts - INTERVAL 24 HOURS GROUP BY 1
"""

NEW_CATEGORIES = f"""
SELECT category, count(*) AS record_count, min(received_ts) AS first_received_ts,
    first(record_id ORDER BY received_ts, record_id) AS first_record_id
FROM {DEDUPLICATED_FEED}
WHERE category IS NOT NULL
    AND category NOT IN (SELECT category FROM raw_transactions WHERE category IS NOT NULL)
GROUP BY category
"""
