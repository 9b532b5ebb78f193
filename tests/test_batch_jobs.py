import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_approx_features, assert_same_table
from tests.datasets import VALID_CSV_LINE, make_df, make_transaction
from txnmill.jobs.features import apply_params, build_features, fit_params, run_profiles
from txnmill.jobs.ingest import convert_csv, split_valid
from txnmill.queries import tables
from txnmill.recipe import APPROX, EXACT, transaction_features
from txnmill.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA, SchemaError
from txnmill.sources.csv import read_lines
from txnmill.sources.parquet import read_shards, table_path


@pytest.fixture
def shards(odd_dir) -> str:
    return table_path(odd_dir, "raw_transactions")


def test_job_overwrites_output_from_different_profile(spark, odd_dir, shards, tmp_path):
    build_features(spark, shards, str(tmp_path), EXACT)
    run = build_features(spark, shards, str(tmp_path), APPROX, workers=2)
    output_table = (
        spark.read.option("mergeSchema", True).parquet(run.output_path).toArrow()
    )
    assert run.total_rows == output_table.num_rows
    assert len(list(tmp_path.glob("*.parquet"))) == 8
    assert_approx_features(output_table, odd_dir)


def test_job_recovers_from_partial_write(spark, odd_dir, shards, tmp_path):
    features_df = transaction_features(read_shards(spark, shards), APPROX)
    failing_df = features_df.withColumn(
        "amount", F.raise_error("stopped").cast("double")
    )
    # With the v2 committer, completed tasks leave their files behind when a later task fails.
    committer_options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    valid_dfs = [features_df] * spark.sparkContext.defaultParallelism
    for valid_df in valid_dfs:
        failing_df = valid_df.union(failing_df)
    with pytest.raises(SparkRuntimeException):
        failing_df.write.mode("overwrite").options(**committer_options).parquet(
            str(tmp_path)
        )
    assert list(tmp_path.glob("*.parquet"))
    assert not (tmp_path / "_SUCCESS").exists()

    build_features(spark, shards, str(tmp_path), APPROX)
    first_output = spark.read.parquet(str(tmp_path)).toArrow()
    assert_approx_features(first_output, odd_dir)
    build_features(spark, shards, str(tmp_path), APPROX)
    assert_same_table(spark.read.parquet(str(tmp_path)), first_output)


def test_job_refuses_to_overwrite_its_input(spark, shards):
    with pytest.raises(ValueError, match="would replace"):
        build_features(spark, shards, str(Path(shards).parent))


@pytest.mark.parametrize("mode", ["exact", "approx", "both"])
def test_mode_determines_outputs_and_metrics(spark, shards, tmp_path, mode):
    runs = run_profiles(
        spark, shards, str(tmp_path / "out"), str(tmp_path / "metrics"), mode
    )
    profiles = ["approx", "exact"] if mode == "both" else [mode]
    assert (
        sorted(path.name for path in (tmp_path / "out").iterdir())
        == sorted(runs)
        == profiles
    )
    metrics_file = tmp_path / "metrics" / "metrics.json"
    assert metrics_file.exists() == (mode == "both")
    if mode == "both":
        for profile, metrics in json.loads(metrics_file.read_text()).items():
            phase_total_s = (
                metrics["load_time_s"]
                + metrics["transform_time_s"]
                + metrics["save_time_s"]
            )
            assert metrics["total_time_s"] == pytest.approx(phase_total_s, abs=0.01)
            assert metrics["output_path"] == str(tmp_path / "out" / profile)
            assert (
                metrics["total_rows"]
                == spark.read.parquet(metrics["output_path"]).count()
            )


def test_failure_is_logged_and_reraised(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.ERROR), pytest.raises(SchemaError, match="amount"):
        run_profiles(
            spark, table_path(odd_dir, "orders"), str(tmp_path / "out"), str(tmp_path)
        )
    assert "failed" in caplog.text
    assert not (tmp_path / "out").exists()


def test_new_batch_is_one_hot_encoded_with_fitted_categories_only(spark, tmp_path):
    def make_transactions_df(*categories):
        return make_df(
            spark,
            "raw_transactions",
            [make_transaction(category=c) for c in categories],
        )

    params_path = str(tmp_path / "params")
    output_path = str(tmp_path / "features")
    fit_params(make_transactions_df("stale"), params_path)
    fit_params(make_transactions_df("b", "a"), params_path)
    apply_params(make_transactions_df("b", "unseen"), params_path, output_path)
    output_df = spark.read.parquet(output_path)
    assert output_df.columns[16:] == ["cat_a", "cat_b"]
    assert sorted(row[16:] for row in output_df.collect()) == [(0, 0), (0, 1)]


def test_convert_csv_writes_typed_rows_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic export with two deliberately malformed lines.
    lines = [
        ",".join(TRANSACTION_COLUMNS),
        VALID_CSV_LINE,
        "",
        "1;2",
        VALID_CSV_LINE.replace("12.50", "1e3"),
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    output_path = str(tmp_path / "rows")
    quarantine_path = str(tmp_path / "bad")
    convert_csv(
        read_lines(spark, str(tmp_path / "export.csv")), output_path, quarantine_path
    )
    valid_df = spark.read.parquet(output_path)
    assert valid_df.schema == TRANSACTION_SCHEMA
    assert valid_df.collect() == [(7, 11, 12.5, "food", 30, 100, 5, 40.25, 0, 13, 2, 0)]
    assert sorted(map(tuple, spark.read.parquet(quarantine_path).collect())) == [
        ("export.csv", 3, "1;2\r", "field_count"),
        ("export.csv", 4, lines[4], "bad_number"),
    ]


def test_convert_csv_routes_lines_by_status(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "rows")
    quarantine_path = str(tmp_path / "bad")
    parsed_df = convert_csv(
        tables.csv_lines(spark, odd_dir), output_path, quarantine_path
    )
    valid_df = parsed_df.filter("status = 'ok'").select(*TRANSACTION_COLUMNS)
    assert_same_table(spark.read.parquet(output_path), valid_df)
    malformed_df = parsed_df.filter("status NOT IN ('ok', 'skipped')")
    assert_same_table(
        spark.read.parquet(quarantine_path),
        malformed_df.select("file_name", "line_id", "line", "status"),
    )


def test_split_valid_rejects_wrong_types_and_overlapping_output_paths(spark, tmp_path):
    transactions_df = make_df(spark, "raw_transactions", [make_transaction()])
    with pytest.raises(SchemaError, match="age is string, expected bigint"):
        split_valid(
            transactions_df.withColumn("age", F.lit("30")),
            str(tmp_path / "a"),
            str(tmp_path / "b"),
        )
    with pytest.raises(ValueError, match="would replace"):
        split_valid(transactions_df, str(tmp_path / "a"), str(tmp_path))
