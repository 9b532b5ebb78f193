"""SQL definitions of the queries in ``incremental``, each written as a full recomputation."""

from txnmill.queries.common_sql import (
    AMOUNT,
    FEATURES,
    HIGH_VALUE,
    DEDUPLICATED_FEED,
    STANDARD_INDICATORS,
    ZSCORE,
    with_amount_stats,
    with_group_amount_stats,
    stddev,
)
from txnmill.recipe import NUMERIC_FEATURES
from txnmill.schema import TRANSACTION_COLUMNS

DAILY_FEATURES = f"""
SELECT record_id, batch_date, {FEATURES}, {STANDARD_INDICATORS}
FROM {with_group_amount_stats(DEDUPLICATED_FEED, "batch_date")}
"""

RUNNING_AMOUNT_STATS = f"""
SELECT DISTINCT batch_date,
    count(v) OVER (PARTITION BY batch_date) AS day_count,
    count(v) OVER so_far AS total_count,
    avg(v) OVER so_far AS mean_amount,
    {stddev("v", "OVER so_far")} AS stddev_amount
FROM (
    SELECT NULL::DATE AS batch_date, {AMOUNT} AS v FROM raw_transactions
    UNION ALL SELECT batch_date, {AMOUNT} FROM {DEDUPLICATED_FEED}
)
WINDOW so_far AS (ORDER BY batch_date NULLS FIRST)
QUALIFY batch_date IS NOT NULL AND row_number() OVER (PARTITION BY batch_date) = 1
"""

FEATURES_BY_TRANSACTION_DATE = f"""
WITH dated AS (SELECT *, txn_ts::DATE AS txn_date FROM {DEDUPLICATED_FEED} WHERE txn_ts IS NOT NULL)
SELECT record_id, txn_date, batch_date > txn_date AS is_late, {ZSCORE} AS amount_zscore,
    {HIGH_VALUE} AS high_value_flag
FROM {with_group_amount_stats("dated", "txn_date")}
"""

# Defines the ``remaining`` CTE: the non-voided records after applying each record's latest correction.
_CORRECTION_CTES = f"""winners AS (
    SELECT * FROM txn_corrections
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY issued_ts DESC, correction_id DESC
    ) = 1
), remaining AS (
    SELECT * FROM winners WHERE NOT is_void
    UNION ALL BY NAME
    SELECT * FROM {DEDUPLICATED_FEED} WHERE record_id NOT IN (SELECT record_id FROM winners)
)"""

CORRECTED_FEATURES = f"""
WITH {_CORRECTION_CTES}
SELECT record_id, correction_id, amount, {FEATURES} FROM {with_amount_stats("remaining")}
"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name}"
    + (
        f" AND (abs(o.{name} - n.{name}) <= 0.01) IS NOT TRUE"
        if name == "amount_zscore"
        else ""
    )
    + f" THEN '{name}' END"
    for name in sorted([*TRANSACTION_COLUMNS, *NUMERIC_FEATURES])
)

FEATURE_CHANGES = f"""
WITH {_CORRECTION_CTES},
o AS (SELECT *, {FEATURES} FROM {with_amount_stats(DEDUPLICATED_FEED, DEDUPLICATED_FEED)}),
n AS (SELECT *, {FEATURES} FROM {with_amount_stats("remaining", "remaining")})
SELECT record_id,
    CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    if(change_type = 'changed', concat_ws(',', {_DIFFERENCES}), '') AS changed_columns,
    o.high_value_flag AS old_flag, n.high_value_flag AS new_flag
FROM o FULL JOIN n USING (record_id)
WHERE change_type <> 'changed' OR changed_columns <> ''
"""

FEATURE_VERSIONS = f"""
WITH versions AS (
    SELECT *, received_ts AS valid_from, false AS is_void FROM {DEDUPLICATED_FEED}
    UNION ALL BY NAME SELECT DISTINCT *, issued_ts AS valid_from FROM txn_corrections
), periods AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY record_id ORDER BY issued_ts NULLS FIRST, correction_id
    ) AS valid_to
    FROM versions
)
SELECT record_id, valid_from, valid_to, correction_id, amount, label, {FEATURES}
FROM {with_amount_stats("periods")} WHERE NOT is_void AND coalesce(valid_to > valid_from, true)
"""

# Step n holds the parameter version for week n: carried over from week n - 1, or refitted on week n - 1.
REFITTED_FEATURES = f"""
WITH RECURSIVE records AS (
    SELECT record_id, amount, date_trunc('week', batch_date)::DATE AS week_start,
        dense_rank() OVER (ORDER BY week_start) AS step
    FROM {DEDUPLICATED_FEED}
), weeks AS (
    SELECT step, list({AMOUNT}) FILTER ({AMOUNT} IS NOT NULL) AS amounts, avg({AMOUNT}) AS own_mean,
        {stddev(AMOUNT)} AS own_sd, quantile_cont({AMOUNT}, 0.95) AS own_p95
    FROM records GROUP BY step
), used AS (
    SELECT 1 AS step, 1 AS params_version, mean, sd, p95 FROM {with_amount_stats("(SELECT 1)")}
    UNION ALL
    SELECT step + 1, params_version + drifted::INT, if(drifted, own_mean, mean),
        if(drifted, own_sd, sd), if(drifted, own_p95, p95)
    FROM (
        SELECT *, coalesce(100 * len([a FOR a IN amounts IF a > p95])
            NOT BETWEEN 4 * len(amounts) AND 6 * len(amounts), false) AS drifted
        FROM used JOIN weeks USING (step)
    )
)
SELECT record_id, week_start, params_version, {ZSCORE} AS amount_zscore,
    {HIGH_VALUE} AS high_value_flag
FROM records JOIN used USING (step)
"""
