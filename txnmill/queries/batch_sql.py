"""Reference SQL for the queries in ``batch``."""

from txnmill.queries.common_sql import (
    AMOUNT,
    FEATURES,
    PASSTHROUGH_COLUMNS,
    DEDUPLICATED_FEED,
    with_amount_stats,
    sorted_distinct_values,
    stddev,
    vocabulary,
)

EXACT_FEATURES = f"""
SELECT {PASSTHROUGH_COLUMNS}, {FEATURES},
    (SELECT count(DISTINCT category) FROM raw_transactions)::INT AS indicator_count,
    indicator_position
FROM {with_amount_stats("raw_transactions")}
LEFT JOIN {vocabulary("raw_transactions", "category")} USING (category)
"""

FITTED_PARAMS = f"""
SELECT count(*) AS row_count, count({AMOUNT}) AS amount_count, avg({AMOUNT}) AS mean_amount,
    {stddev(AMOUNT)} AS stddev_amount, quantile_cont({AMOUNT}, 0.95) AS p95_amount,
    {sorted_distinct_values("raw_transactions", "category")} AS categories
FROM raw_transactions
"""

FEED_FEATURES_FROM_PARAMS = f"""
SELECT record_id, {FEATURES}, indicator_position
FROM {with_amount_stats(DEDUPLICATED_FEED)}
LEFT JOIN {vocabulary("raw_transactions", "category")} USING (category)
"""
