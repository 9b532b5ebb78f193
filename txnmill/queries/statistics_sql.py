"""SQL definitions of the queries in ``statistics``."""

from txnmill.queries.common_sql import (
    AMOUNT,
    AMOUNT_PER_TENURE,
    finite,
    stddev,
    union_all,
)

MEASURE_STATS = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(v) AS value_count,
        avg(v) AS mean, {stddev("v")} AS stddev
    FROM (SELECT {finite(name)} AS v FROM raw_transactions)"""
    for name in ("amount", "avg_past_amount", "age", "tenure_days", "num_past_txns")
)

ROW_COUNT = "SELECT count(*) AS row_count FROM raw_transactions"

MEAN_AMOUNT = f"SELECT avg({AMOUNT}) AS mean_amount FROM raw_transactions"

STDDEV_AMOUNT = f"SELECT {stddev(AMOUNT)} AS stddev_amount FROM raw_transactions"

EXACT_QUANTILES = union_all(
    f"""SELECT '{name}' AS column_name, {pct} AS pct,
        quantile_cont({finite(name)}, {pct / 100}) AS quantile_value
    FROM raw_transactions"""
    for name in ("amount", "avg_past_amount", "tenure_days")
    for pct in (0, 25, 50, 75, 95, 99, 100)
)

EXACT_RATIO_QUANTILES = union_all(
    f"""SELECT {pct} AS pct, count(v) AS value_count,
        quantile_cont(v, {pct / 100}) AS quantile_value
    FROM (SELECT {AMOUNT_PER_TENURE} AS v FROM raw_transactions)"""
    for pct in (50, 95, 99)
)

CATEGORY_VOCABULARY = """
SELECT category AS category_value,
    (row_number() OVER (ORDER BY category) - 1)::INT AS vocab_position,
    'cat_' || category AS indicator_name, count(*) AS row_count
FROM raw_transactions WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_AMOUNT_STATS = f"""
SELECT category, count(*) AS row_count, count({AMOUNT}) AS amount_count,
    avg({AMOUNT}) AS mean_amount, {stddev(AMOUNT)} AS stddev_amount,
    quantile_cont({AMOUNT}, 0.95) AS p95_amount
FROM raw_transactions GROUP BY category
"""
