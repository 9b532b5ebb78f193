"""SQL definitions of the queries in ``reports``."""

from itertools import combinations

from txnmill.queries.common_sql import (
    AMOUNT,
    AMOUNT_LOG,
    AMOUNT_PER_TENURE,
    FEATURES,
    HIGH_VALUE,
    DEDUPLICATED_FEED,
    STANDARD_CATEGORIES,
    TXN_VELOCITY,
    ZSCORE,
    with_amount_stats,
    stddev,
    union_all,
)

_FEATURES_CTE = f"""featured AS (
    SELECT {AMOUNT} AS amount, {FEATURES}, if(label IN (0, 1), label, NULL) AS label
    FROM {with_amount_stats("raw_transactions")}
)"""

DUPLICATE_IDS = """
SELECT *, CASE distinct_rows WHEN 1 THEN 'copies' WHEN row_count THEN 'collision' ELSE 'mixed' END
    AS kind
FROM (
    SELECT transaction_id, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
        count(DISTINCT user_id) AS distinct_users
    FROM raw_transactions AS whole_row GROUP BY transaction_id HAVING count(*) > 1
)
"""

HEAVY_USERS = """
SELECT user_id, row_count, row_count / sum(row_count) OVER () AS row_share,
    row_count / avg(row_count) OVER () AS skew_factor
FROM (SELECT user_id, count(*) AS row_count FROM raw_transactions GROUP BY user_id)
QUALIFY row_count * 1000 >= sum(row_count) OVER ()
"""

UNLISTED_CATEGORIES = f"""
WITH counted AS (
    SELECT source_table, category, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_share,
        translate(regexp_replace(category, '^ +| +$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidied
    FROM (
        SELECT 'raw_transactions' AS source_table, category FROM raw_transactions
        UNION ALL SELECT 'txn_legacy', category FROM txn_legacy
        UNION ALL SELECT 'txn_feed', category FROM {DEDUPLICATED_FEED}
    )
    GROUP BY source_table, category
)
SELECT * EXCLUDE (tidied), if(tidied IN {STANDARD_CATEGORIES}, tidied, NULL) AS likely_category
FROM counted WHERE category NOT IN {STANDARD_CATEGORIES}
"""

FEATURE_AUDIT = f"WITH {_FEATURES_CTE}" + union_all(
    f"""
    SELECT '{name}' AS feature, count(*) - count(v) AS null_count, min(v) AS min_value,
        max(v) AS max_value, {stddev("v")} AS stddev,
        if(min(v) < max(v), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skewness
    FROM (SELECT {name} AS v, {name} - avg({name}) OVER () AS d FROM featured)"""
    for name in (
        "amount",
        "amount_log",
        "amount_zscore",
        "amount_per_tenure",
        "txn_velocity",
    )
)

LARGEST_TRANSACTIONS = f"""
SELECT rank() OVER (ORDER BY amount DESC) AS amount_rank, user_id, transaction_id, amount,
    category, label, {ZSCORE} AS amount_zscore
FROM {with_amount_stats("raw_transactions")} WHERE isfinite(amount)
QUALIFY amount_rank <= 100
"""

USER_ROLLUP = f"""
SELECT user_id, count(*) AS txn_count, avg({AMOUNT_LOG}) AS mean_amount_log,
    max({ZSCORE}) AS max_amount_zscore, sum({HIGH_VALUE})::BIGINT AS high_value_count,
    avg(if(category = 'entertainment', 1, 0)) AS share_entertainment,
    avg(if(category = 'food', 1, 0)) AS share_food,
    avg(if(category = 'health', 1, 0)) AS share_health,
    avg(if(category = 'shopping', 1, 0)) AS share_shopping,
    avg(if(category = 'travel', 1, 0)) AS share_travel
FROM {with_amount_stats("raw_transactions")} WHERE user_id IS NOT NULL GROUP BY user_id
"""

DRIFT_BY_DAY = f"""
SELECT batch_date, count(*) AS record_count, avg({ZSCORE}) AS mean_zscore,
    avg(({AMOUNT} > p95)::INT) AS high_value_share,
    avg(({AMOUNT} IS NULL)::INT) AS null_amount_share,
    avg((category IS NOT NULL AND category NOT IN (
        SELECT category FROM raw_transactions WHERE category IS NOT NULL
    ))::INT) AS unseen_category_share
FROM {with_amount_stats(DEDUPLICATED_FEED)} GROUP BY batch_date
"""

STABILITY_BY_WEEK = union_all(
    f"""(
    WITH past AS (SELECT {feature} AS v FROM raw_transactions),
    cuts AS (
        SELECT coalesce(list(v), []) AS cuts
        FROM (
            SELECT v, row_number() OVER (ORDER BY v) AS place, count(*) OVER () AS n
            FROM past WHERE v IS NOT NULL
        )
        JOIN range(1, 10) AS tenths(tenth) ON place = (tenth * n + 9) // 10
    ),
    binned AS (
        SELECT week_start, if(v IS NULL, 0, 1 + len([cut FOR cut IN cuts IF v > cut])) AS bin
        FROM (
            SELECT *, (SELECT cuts FROM cuts) AS cuts
            FROM (
                SELECT date_trunc('week', batch_date)::DATE AS week_start, {feature} AS v
                FROM {DEDUPLICATED_FEED} UNION ALL SELECT NULL, v FROM past
            )
        )
    ),
    shares AS (
        SELECT week_start, count(*) AS n, unnest(range(11)) AS bin, histogram(bin) AS sizes
        FROM binned GROUP BY week_start
    ),
    smoothed AS (SELECT *, (coalesce(sizes[bin], 0) + 0.5) / (n + 5.5) AS share FROM shares)
    SELECT week.week_start, '{name}' AS feature, week.n AS record_count,
        sum((week.share - base.share) * ln(week.share / base.share)) AS stability_index
    FROM smoothed AS week JOIN smoothed AS base USING (bin)
    WHERE week.week_start IS NOT NULL AND base.week_start IS NULL GROUP BY ALL
    )"""
    for name, feature in {
        "amount_log": AMOUNT_LOG,
        "amount_per_tenure": AMOUNT_PER_TENURE,
        "txn_velocity": TXN_VELOCITY,
    }.items()
)

FRAUD_BY_FLAG_AND_CATEGORY = f"""
SELECT CASE WHEN category IS NULL THEN 'missing'
        WHEN category IN {STANDARD_CATEGORIES} THEN category ELSE 'other' END AS category_group,
    {HIGH_VALUE} AS high_value_flag, count(*) AS row_count, sum(label)::BIGINT AS fraud_count,
    avg(label) AS fraud_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM raw_transactions WHERE label IN (0, 1)) AS lift
FROM {with_amount_stats("raw_transactions")} WHERE label IN (0, 1) GROUP BY 1, 2
"""

FRAUD_BY_DECILE = f"WITH {_FEATURES_CTE}" + union_all(f"""
    SELECT '{name}' AS feature, decile, count(*) AS row_count, sum(label)::BIGINT AS fraud_count,
        avg(label) AS fraud_rate, min(v) AS min_value, max(v) AS max_value
    FROM (
        SELECT label, {name} AS v,
            (1 + 10 * (rank() OVER (ORDER BY {name}) - 1) // count(*) OVER ())::INT AS decile
        FROM featured WHERE label IS NOT NULL AND {name} IS NOT NULL
    )
    GROUP BY decile""" for name in ("amount_log", "amount_per_tenure", "txn_velocity"))

FEATURE_CORRELATIONS = f"WITH {_FEATURES_CTE}" + union_all(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM featured WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(
        "amount_log amount_zscore amount_per_tenure high_value_flag txn_velocity label".split(),
        2,
    )
)
