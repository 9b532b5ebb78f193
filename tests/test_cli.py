import json
import shlex
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import VALID_CSV_LINE
from txnmill import cli
from txnmill.sources.atomic import AtomicTable


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands {data} to the edge-case data dir and {out} to a temp dir."""

    def run_command(command: str) -> None:
        argv = shlex.split(command.format(data=odd_dir, out=tmp_path))
        cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


def test_generate_then_derive_features(run, tmp_path, capsys):
    run("generate --rows 1000 --seed 7 --shards 3 --output {out}/raw")
    run("features --input {out}/raw --output {out}/features --metrics {out}/metrics")
    metrics = json.loads((tmp_path / "metrics" / "metrics.json").read_text())
    assert json.loads(capsys.readouterr().out) == metrics
    assert [metrics[profile]["total_rows"] for profile in ("exact", "approx")] == [
        1000,
        1000,
    ]


def test_diff_counts_unmatched_rows(run, tmp_path, capsys):
    nan = float("nan")
    values_by_table = {
        "a": [1, 1, 1, None, nan],
        "b": [nan, None, 1, 2],
        "c": [2, 1, None, nan],
    }
    for name, values in values_by_table.items():
        pq.write_table(pa.table({"x": values}), tmp_path / f"{name}.parquet")
    with pytest.raises(SystemExit, match="1"):
        run("diff --left {out}/a.parquet --right {out}/b.parquet")
    counts = json.loads(capsys.readouterr().out)
    assert counts == {"left_rows": 5, "right_rows": 4, "only_left": 2, "only_right": 1}
    run("diff --left {out}/b.parquet --right {out}/c.parquet")


def test_ingest_and_layout_commands(run, spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{VALID_CSV_LINE}\n" * 5)
    run(
        "convert-csv --input {out}/export.csv --output {out}/a --quarantine {out}/damaged"
    )
    run("validate --input {out}/a --output {out}/b --quarantine {out}/invalid")
    run("reshard --input {out}/b --output {out}/c --shards 4")
    run("compact --input {out}/c --output {out}/d")
    assert [len(list((tmp_path / name).glob("*.parquet"))) for name in "cd"] == [4, 1]
    assert spark.read.parquet(str(tmp_path / "d")).count() == 5


def test_feed_commands(run, spark, tmp_path, capsys):
    history_arg = "--history {data}/raw_transactions.parquet"
    feed_arg = "--feed {data}/txn_feed.parquet"
    params_arg = "--params {out}/params"
    run(f"fit {history_arg} {params_arg} --profile stable")
    run(f"apply {feed_arg} {params_arg} --output {{out}}/applied")
    run(f"daily {feed_arg} --output {{out}}/daily --day 2025-03-09")
    run(f"daily {feed_arg} --output {{out}}/daily")
    run(f"summarise {history_arg} {feed_arg} --state {{out}}/summaries")
    run(f"backfill {feed_arg} --state {{out}}/summaries --output {{out}}/backfilled")
    run(f"train {history_arg} --model {{out}}/model")
    run(f"score {feed_arg} --model {{out}}/model --output {{out}}/scores")
    for name in ("applied", "daily", "backfilled", "scores"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 401
    stdout = capsys.readouterr().out
    assert "2025-03-08" in stdout and "2025-04-07" in stdout
    run("summarise --state {out}/summaries --output {out}/figures")
    assert spark.read.parquet(str(tmp_path / "figures")).count() == stdout.count(
        "|2025-"
    )

    run(f"load-late {feed_arg} --output {{out}}/late --name all")
    output_dfs = [
        spark.read.parquet(str(tmp_path / "late" / name))
        for name in ("features", "undated")
    ]
    assert sum(df.count() for df in output_dfs) == 401
    corrections_arg = "--corrections {data}/txn_corrections.parquet"
    run(f"correct {feed_arg} {corrections_arg} {params_arg} --output {{out}}/fixed")
    assert AtomicTable(spark, str(tmp_path / "fixed")).read().count() > 401
    run(f"versions {feed_arg} {corrections_arg} {params_arg} --output {{out}}/versions")
    assert AtomicTable(spark, str(tmp_path / "versions")).read().count() > 401
    run(f"refit {history_arg} {feed_arg} --output {{out}}/weekly")
    run(f"intake {feed_arg} --output {{out}}/intake --number 1")
    for name in ("weekly/features", "intake/records"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 401


def test_all_streaming_jobs_run_concurrently(run, spark, tmp_path):
    table_names = (
        "latest-users",
        "category-stats",
        "threshold",
        "new-categories",
        "hourly",
    )
    job_args = " ".join(f"--job {name}" for name in ("features", *table_names))
    path_args = "--feed {data}/txn_feed.parquet --params {out}/p --state {out}/s --output {out}/live"
    run("fit --history {data}/raw_transactions.parquet --params {out}/p")
    run(f"stream {path_args} {job_args}")
    output_dir = tmp_path / "live"
    rows_by_table = {
        name: AtomicTable(spark, str(output_dir / name)).read().collect()
        for name in table_names
    }
    excluded_count = spark.read.parquet(str(output_dir / "set-aside")).count()
    assert spark.read.parquet(str(output_dir / "features")).count() == 401
    assert sum(row.record_count for row in rows_by_table["category-stats"]) == 401
    assert sum(row.txn_count for row in rows_by_table["hourly"]) + excluded_count == 401
    assert {row.category for row in rows_by_table["new-categories"]} == {
        "Crypto",
        "crypto",
        "crypto ",
    }


def test_new_categories_are_detected_against_history_regardless_of_profile(
    run, spark, tmp_path
):
    history_arg = "--history {data}/raw_transactions.parquet"
    path_args = "--feed {data}/txn_feed.parquet --params {out}/p --state {out}/s --output {out}/live"
    run(f"fit {history_arg} --params {{out}}/p --profile stable")
    with pytest.raises(ValueError, match="--history"):
        run(f"stream {path_args} --job new-categories")
    run(f"stream {path_args} {history_arg} --job new-categories")
    new_categories = (
        AtomicTable(spark, str(tmp_path / "live" / "new-categories")).read().collect()
    )
    assert {row.category for row in new_categories} == {"Crypto", "crypto", "crypto "}


def test_max_categories_limit_is_configurable(run):
    path_args = "--input {data}/raw_transactions.parquet --output {out}/features"
    with pytest.raises(ValueError, match="more than 3 distinct"):
        run(f"features {path_args} --mode exact --max-categories 3")


def test_ablate_prints_results(run, flat_dir, capsys):
    run(
        f"ablate --history {flat_dir}/raw_transactions.parquet --feed {flat_dir}/txn_feed.parquet"
    )
    assert "all_engineered" in capsys.readouterr().out


def test_report_prints_to_stdout_or_writes_parquet(run, spark, tmp_path, capsys):
    run("report heavy_users --data {data}")
    assert "skew_factor" in capsys.readouterr().out
    run("report feature_audit --data {data} --output {out}/audit")
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 5


def test_command_refuses_to_overwrite_its_input(run):
    with pytest.raises(ValueError, match="would replace"):
        run(
            "validate --input {data}/raw_transactions.parquet --output {out}/a --quarantine {data}"
        )


def test_module_entry_point_creates_its_own_spark_session(tmp_path, pytestconfig):
    argv = [
        "--master",
        "local[2]",
        "generate",
        "--rows",
        "25",
        "--output",
        str(tmp_path),
    ]
    command = [sys.executable, "-m", "txnmill", *argv]
    subprocess.run(command, check=True, timeout=300, cwd=pytestconfig.rootpath)
    assert pq.read_table(tmp_path).num_rows == 25
