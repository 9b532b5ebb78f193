"""Check every query that can be expressed in SQL against its reference SQL."""

import pytest

from tests.compare import assert_same_table, run_sql
from txnmill.queries import (
    batch,
    batch_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    statistics,
    statistics_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    synthetic,
    synthetic_sql,
)

REFERENCE_SQL = {
    batch.exact_feature_job: batch_sql.EXACT_FEATURES,
    batch.fitted_params: batch_sql.FITTED_PARAMS,
    batch.feed_features_from_params: batch_sql.FEED_FEATURES_FROM_PARAMS,
    synthetic.generated_shard_sizes: synthetic_sql.GENERATED_SHARD_SIZES,
    synthetic.reproducibility_check: synthetic_sql.REPRODUCIBILITY_CHECK,
    storage.all_transactions: storage_sql.ALL_TRANSACTIONS,
    storage.replaced_table: storage_sql.HISTORY_ROWS,
    storage.converted_csv: storage_sql.CONVERTED_CSV,
    storage.validated_transactions: storage_sql.VALIDATED_TRANSACTIONS,
    statistics.measure_stats: statistics_sql.MEASURE_STATS,
    statistics.exact_quantiles: statistics_sql.EXACT_QUANTILES,
    statistics.exact_ratio_quantiles: statistics_sql.EXACT_RATIO_QUANTILES,
    statistics.category_vocabulary: statistics_sql.CATEGORY_VOCABULARY,
    statistics.category_amount_stats: statistics_sql.CATEGORY_AMOUNT_STATS,
    features.log_columns: features_sql.LOG_COLUMNS,
    features.ratio_columns: features_sql.RATIO_COLUMNS,
    features.zscore_columns: features_sql.ZSCORE_COLUMNS,
    features.exact_flags: features_sql.EXACT_FLAGS,
    features.discovered_indicators: features_sql.DISCOVERED_INDICATORS,
    features.fixed_indicators: features_sql.FIXED_INDICATORS,
    features.scores_within_category: features_sql.SCORES_WITHIN_CATEGORY,
    features.scores_within_user: features_sql.SCORES_WITHIN_USER,
    features.order_features: features_sql.ORDER_FEATURES,
    features.user_history: features_sql.USER_HISTORY,
    features.user_recent_velocity: features_sql.USER_RECENT_VELOCITY,
    incremental.daily_features: incremental_sql.DAILY_FEATURES,
    incremental.running_amount_stats: incremental_sql.RUNNING_AMOUNT_STATS,
    incremental.features_by_transaction_date: incremental_sql.FEATURES_BY_TRANSACTION_DATE,
    incremental.corrected_features: incremental_sql.CORRECTED_FEATURES,
    incremental.feature_versions: incremental_sql.FEATURE_VERSIONS,
    incremental.feature_changes: incremental_sql.FEATURE_CHANGES,
    incremental.refitted_features: incremental_sql.REFITTED_FEATURES,
    reports.repeated_ids: reports_sql.DUPLICATE_IDS,
    reports.heavy_users: reports_sql.HEAVY_USERS,
    reports.unlisted_categories: reports_sql.UNLISTED_CATEGORIES,
    reports.feature_audit: reports_sql.FEATURE_AUDIT,
    reports.largest_transactions: reports_sql.LARGEST_TRANSACTIONS,
    reports.user_rollup: reports_sql.USER_ROLLUP,
    reports.drift_by_day: reports_sql.DRIFT_BY_DAY,
    reports.stability_by_week: reports_sql.STABILITY_BY_WEEK,
    reports.fraud_by_flag_and_category: reports_sql.FRAUD_BY_FLAG_AND_CATEGORY,
    reports.fraud_by_decile: reports_sql.FRAUD_BY_DECILE,
    reports.feature_correlations: reports_sql.FEATURE_CORRELATIONS,
    streams.streamed_features: streams_sql.STREAMED_FEATURES,
    streams.latest_user_features: streams_sql.LATEST_USER_FEATURES,
    streams.running_category_stats: streams_sql.RUNNING_CATEGORY_STATS,
    streams.hourly_high_value: streams_sql.HOURLY_HIGH_VALUE,
    streams.new_categories: streams_sql.NEW_CATEGORIES,
    models.fraud_rate_features: models_sql.FRAUD_RATE_FEATURES,
}

# Narrower variants of the queries above, so the edge-case dataset is sufficient coverage.
NARROW_REFERENCE_SQL = {
    batch.exact_features: batch_sql.EXACT_FEATURES,
    statistics.row_count: statistics_sql.ROW_COUNT,
    statistics.mean_amount: statistics_sql.MEAN_AMOUNT,
    statistics.stddev_amount: statistics_sql.STDDEV_AMOUNT,
    features.amount_log: features_sql.AMOUNT_LOG,
    features.amount_per_tenure: features_sql.AMOUNT_PER_TENURE,
    features.txn_velocity: features_sql.TXN_VELOCITY,
    features.amount_zscore: features_sql.AMOUNT_ZSCORE,
    features.exact_high_value: features_sql.EXACT_HIGH_VALUE,
    features.encoded_category: features_sql.ENCODED_CATEGORY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))


@pytest.mark.parametrize("query", NARROW_REFERENCE_SQL)
def test_narrow_query_matches_reference_sql(spark, odd_dir, query):
    assert_same_table(
        query(spark, odd_dir), run_sql(odd_dir, NARROW_REFERENCE_SQL[query])
    )
