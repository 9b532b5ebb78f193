"""SQL definitions of the queries in ``models`` that have deterministic results."""

from txnmill.queries.common_sql import DEDUPLICATED_FEED

# Feed records are assigned to fold 5, so their out-of-fold data is the entire history (folds 0-4).
FRAUD_RATE_FEATURES = f"""
WITH history AS (SELECT *, ((transaction_id % 5 + 5) % 5)::INT AS fold FROM raw_transactions),
evidence AS (
    SELECT own_fold, user_id, category, label FROM history, range(6) AS folds(own_fold)
    WHERE label IN (0, 1) AND fold <> own_fold
),
priors AS (SELECT own_fold, avg(label) AS prior FROM evidence GROUP BY ALL),
users AS (SELECT own_fold, user_id, sum(label) AS f, count(*) AS m FROM evidence GROUP BY ALL),
kinds AS (SELECT own_fold, category, sum(label) AS f, count(*) AS m FROM evidence GROUP BY ALL),
encoded AS (
    SELECT *, coalesce(fold, 5) AS own_fold
    FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM {DEDUPLICATED_FEED})
)
SELECT record_id, fold, transaction_id, user_id, category, label,
    (coalesce(users.f, 0) + 20 * prior) / (coalesce(users.m, 0) + 20) AS user_fraud_rate,
    (coalesce(kinds.f, 0) + 20 * prior) / (coalesce(kinds.m, 0) + 20) AS category_fraud_rate
FROM encoded
LEFT JOIN priors USING (own_fold)
LEFT JOIN users USING (own_fold, user_id)
LEFT JOIN kinds USING (own_fold, category)
"""
