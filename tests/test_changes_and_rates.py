"""Test feature change detection and fraud-rate target encoding against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.datasets import make_df, make_record, make_transaction
from txnmill import cli
from txnmill.jobs import fraud_rates
from txnmill.operators.changes import diff_by_key
from txnmill.plans.local import create_local_dataframe
from txnmill.queries import incremental
from txnmill.sources.parquet import table_path

VERSION_SCHEMA = "id int, score double, name string, amount double"


def test_diff_by_key_handles_null_nan_case_and_tolerance(spark):
    old_rows = [
        (1, 1.0, "a", math.nan),
        (2, 1.0, "a", None),
        (3, None, "a", 1.0),
        (4, 1.0, None, 1.0),
    ]
    new_rows = [(1, 1.005, "a", math.nan), (2, 1.02, "A", math.nan), (3, 0.0, "a", 1.0)]
    new_rows.append((5, None, None, None))
    dfs = (
        create_local_dataframe(spark, rows, VERSION_SCHEMA)
        for rows in (old_rows, new_rows)
    )
    changes = diff_by_key(*dfs, "id", {"score": 0.01}).orderBy("id").collect()
    assert [row[:3] for row in changes] == [
        (2, "changed", "amount,name,score"),
        (3, "changed", "score"),
        (4, "removed", ""),
        (5, "added", ""),
    ]
    assert [(row.old, row.new) for row in changes[2:]] == [
        (old_rows[3][1:], None),
        (None, new_rows[3][1:]),
    ]


def test_changes_command_writes_both_snapshots_and_diff(spark, odd_dir, tmp_path):
    feed_path, corrections_path = (
        table_path(odd_dir, name) for name in ("txn_feed", "txn_corrections")
    )
    argv = [
        "changes",
        "--feed",
        feed_path,
        "--corrections",
        corrections_path,
        "--output",
        str(tmp_path),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    old_df, new_df, changes_df = (
        spark.read.parquet(str(tmp_path / n)) for n in ("old", "new", "changes")
    )
    for side, snapshot_df in (("old", old_df), ("new", new_df)):
        side_df = changes_df.filter(F.col(side).isNotNull()).select(
            "record_id", f"{side}.*"
        )
        assert_same_table(side_df, snapshot_df.join(changes_df, "record_id", "semi"))
    assert changes_df.count() == incremental.feature_changes(spark, odd_dir).count() > 0


def test_target_encoding_does_not_leak_labels_from_own_fold_or_feed(spark, tmp_path):
    labels = [
        (0, 1, 1),
        (-5, 1, 1),
        (1, 1, 0),
        (1, 2, 0),
        (-3, 2, 1),
        (2, None, 0),
        (3, 1, None),
    ]
    rows = [
        make_transaction(transaction_id=txn_id, user_id=user_id, label=label)
        for txn_id, user_id, label in labels
    ]
    paths = [str(tmp_path / name) for name in ("encoding", "history", "feed")]
    fraud_rates.target_encode_history(
        make_df(spark, "raw_transactions", rows), *paths[:2]
    )
    encoded_history = spark.read.parquet(paths[1]).collect()
    rates = {(row.fold, row.user_id): row.user_fraud_rate for row in encoded_history}
    # The out-of-fold fraud rate is 1/4 for fold 0, 3/4 for fold 1 and 2/4 for fold 2.
    assert len(encoded_history) == len(rows) and rates == pytest.approx(
        {
            (0, 1): (0 + 5) / 21,
            (1, 1): (2 + 15) / 22,
            (1, 2): (1 + 15) / 21,
            (2, 2): (0 + 10) / 21,
            (2, None): 0.5,
            (3, 1): (2 + 10) / 23,
        }
    )
    records = [make_record(1, user_id=1, label=0)] * 2 + [
        make_record(2, user_id=99, label=1)
    ]
    fraud_rates.target_encode_feed(
        make_df(spark, "txn_feed", records), paths[0], paths[2]
    )
    encoded_feed = spark.read.parquet(paths[2]).orderBy("record_id").collect()
    assert [row.user_fraud_rate for row in encoded_feed] == pytest.approx(
        [12 / 23, 0.5]
    )
