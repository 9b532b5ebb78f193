"""SQL definitions of the queries in ``storage``."""

from txnmill.queries.common_sql import STANDARD_CATEGORIES

HISTORY_ROWS = "SELECT * FROM raw_transactions"

ALL_TRANSACTIONS = """
SELECT * FROM raw_transactions
UNION ALL BY NAME SELECT * FROM txn_legacy
UNION ALL BY NAME SELECT * FROM txn_feed
"""

CONVERTED_CSV = r"""
WITH trimmed AS (
    SELECT line_id, regexp_replace(line, '\r\z', '') AS body FROM txn_csv_lines
), cut AS (
    SELECT *, string_split(body, ',') AS f FROM trimmed
), checked AS (
    SELECT *, CASE
        WHEN body IS NULL OR body = '' OR starts_with(body, 'user_id,') THEN 'skipped'
        WHEN len(f) <> 12 THEN 'field_count'
        WHEN list_bool_and([regexp_full_match(x, '(-?[0-9]{1,18})?')
                FOR x IN [f[1], f[2], f[5], f[6], f[7], f[9], f[10], f[11], f[12]]])
            AND list_bool_and([regexp_full_match(x, '(-?[0-9]{1,18}(\.[0-9]+)?)?')
                FOR x IN [f[3], f[8]]]) THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM cut
), kept AS (
    SELECT line_id, status, CASE WHEN status = 'ok' THEN [nullif(x, '') FOR x IN f] END AS v
    FROM checked
)
SELECT line_id, status, v[1]::BIGINT AS user_id, v[2]::BIGINT AS transaction_id,
    v[3]::DOUBLE AS amount, v[4] AS category, v[5]::BIGINT AS age, v[6]::BIGINT AS tenure_days,
    v[7]::BIGINT AS num_past_txns, v[8]::DOUBLE AS avg_past_amount,
    v[9]::BIGINT AS is_international, v[10]::BIGINT AS hour_of_day, v[11]::BIGINT AS day_of_week,
    v[12]::BIGINT AS label
FROM kept
"""

VALIDATED_TRANSACTIONS = f"""
SELECT *, failed_columns = '' AS is_valid
FROM (
    SELECT *, concat_ws(',',
        if(user_id >= 1, NULL, 'user_id'),
        if(transaction_id >= 1, NULL, 'transaction_id'),
        if(isfinite(amount) AND amount >= 0, NULL, 'amount'),
        if(category IN {STANDARD_CATEGORIES}, NULL, 'category'),
        if(age BETWEEN 18 AND 79, NULL, 'age'),
        if(tenure_days >= 0, NULL, 'tenure_days'),
        if(num_past_txns >= 0, NULL, 'num_past_txns'),
        if(isfinite(avg_past_amount) AND avg_past_amount >= 0, NULL, 'avg_past_amount'),
        if(is_international IN (0, 1), NULL, 'is_international'),
        if(hour_of_day BETWEEN 0 AND 23, NULL, 'hour_of_day'),
        if(day_of_week BETWEEN 0 AND 6, NULL, 'day_of_week'),
        if(label IN (0, 1), NULL, 'label')) AS failed_columns
    FROM raw_transactions
)
"""
