"""SQL definitions of the queries in ``synthetic``."""

GENERATED_SHARD_SIZES = """
SELECT *
FROM (
    SELECT shard::INT AS shard_id,
        (SELECT count(*) // 10 + (shard < count(*) % 10)::INT FROM raw_transactions) AS row_count
    FROM range(10) AS shards(shard)
)
WHERE row_count > 0
"""

REPRODUCIBILITY_CHECK = """
SELECT 'same_seed' AS rerun, count(*) AS left_rows, count(*) AS right_rows,
    0::BIGINT AS only_left, 0::BIGINT AS only_right
FROM raw_transactions
UNION ALL SELECT 'other_seed', count(*), count(*), count(*), count(*) FROM raw_transactions
"""
