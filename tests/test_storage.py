import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.plans import get_query_plan
from txnmill.jobs.compact import compact
from txnmill.jobs.generate import generate_dataset
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import new_scratch_path, materialise, get_scratch_dir
from txnmill.plans.settings import session_settings
from txnmill.sources import atomic, footers
from txnmill.sources.atomic import AtomicTable
from txnmill.sources.files import HadoopFileSystems, require_no_path_overlap
from txnmill.sources.parquet import read_shards, write_even_shards, write_table
from txnmill.sources.synthetic import generate_transactions

CHANGES_SCHEMA = "key int, version int, part int, value string"


def list_shard_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("*.parquet"))


def write_shard(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.mark.parametrize("subfolder", [None, "archive", "day=1", "old.parquet"])
def test_only_top_level_shards_are_read(spark, tmp_path, subfolder):
    input_dir = tmp_path / "in[1] {a,b} 100%"
    write_shard(input_dir / "a.parquet", x=[1])
    write_shard(input_dir / "b[0]*.parquet", x=[2])
    shutil.copy(input_dir / "a.parquet", input_dir / "a.parquet.bak")
    (input_dir / "notes.txt").write_text("not a shard")
    if subfolder:
        write_shard(input_dir / subfolder / "a.parquet", other=[3])
    df = read_shards(spark, str(input_dir), merge_schema=True)
    assert sorted(map(tuple, df.collect())) == [(1,), (2,)]


def test_schema_merge_keeps_columns_from_all_shards(spark, tmp_path):
    write_shard(tmp_path / "a.parquet", x=[1], y=["a"])
    write_shard(tmp_path / "b.parquet", z=[0.5], x=[2])
    rows = (
        read_shards(spark, str(tmp_path), merge_schema=True)
        .select("x", "y", "z")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(1, "a", None), (2, None, 0.5)]


def test_integer_and_double_shards_are_read_as_double(spark, tmp_path):
    write_shard(tmp_path / "in" / "a.parquet", x=[1, 2], y=["a", "b"])
    write_shard(tmp_path / "in" / "b.parquet", x=[2.5, None])
    write_shard(tmp_path / "in" / "c.parquet", x=[4], y=["c"])
    df = read_shards(spark, str(tmp_path / "in"))
    assert df.dtypes == [("x", "double"), ("y", "string")]
    assert set(df.collect()) == {
        (1, "a"),
        (2, "b"),
        (2.5, None),
        (None, None),
        (4, "c"),
    }
    write_even_shards(df, str(tmp_path / "out"), 2, stored=True)
    assert_same_table(spark.read.parquet(str(tmp_path / "out")), df)


@pytest.mark.parametrize("first", [1, 1.0])
def test_hidden_shards_are_read_once_and_left_in_place(spark, tmp_path, first):
    names = ["a.parquet", "_x.parquet", ".y.parquet", "_day=1.parquet"]
    for name, value in zip(names, [first, 2, 3, 4], strict=True):
        write_shard(tmp_path / name, x=[value])
    assert sorted(row.x for row in read_shards(spark, str(tmp_path)).collect()) == [
        1,
        2,
        3,
        4,
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(names)


@pytest.mark.parametrize("arrow_reaches_store", [True, False])
def test_driver_does_not_open_hidden_or_mixed_schema_shards(
    spark, tmp_path, monkeypatch, arrow_reaches_store
):
    input_dir = tmp_path / "in[1] {a,b} 100%"
    values = {
        "a b.parquet": 1,
        "c.parquet": 2.5,
        "_X,é%.parquet": 3,
        ".y[0].parquet": 4.5,
    }
    for name, value in values.items():
        write_shard(input_dir / name, x=[value], y=[name])

    def fail_on_open(*args):
        raise AssertionError("a shard was opened outside a task")

    # Workers run in separate processes, so these patches only affect the driver.
    for target, name in [
        (HadoopFileSystems, "copy"),
        (pq, "read_metadata"),
        (pq, "ParquetFile"),
    ]:
        monkeypatch.setattr(target, name, fail_on_open)
    if not arrow_reaches_store:
        monkeypatch.setattr(footers, "ARROW_SCHEMES", {})
    scratch_paths = set(Path(get_scratch_dir(spark)).glob("*/*"))
    df = read_shards(spark, str(input_dir))
    assert dict(df.select("y", "x").collect()) == values
    assert set(Path(get_scratch_dir(spark)).glob("*/*")) == scratch_paths
    assert get_query_plan(df.select("y")).count("ReadSchema: struct<y:string>") == 2


def test_reads_mixed_schema_and_hidden_shards_from_hadoop_only_filesystem(
    spark, tmp_path
):
    for name, value in {"a.parquet": 1, "b.parquet": 2.5, "_c.parquet": 3}.items():
        write_shard(tmp_path / "in" / name, x=[value])
    with session_settings(
        spark, {"fs.viewfs.mounttable.store.link./data": tmp_path.as_uri()}
    ):
        rows = read_shards(spark, "viewfs://store/data/in").collect()
    assert sorted(row.x for row in rows) == [1, 2.5, 3]


def test_hidden_shard_supports_splitting_and_predicate_pushdown(spark, tmp_path):
    shard = tmp_path / "_only.parquet"
    pq.write_table(pa.table({"x": range(50_000)}), shard, row_group_size=5_000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        for path in (tmp_path, shard):
            filtered_df = read_shards(spark, str(path)).filter("x >= 100")
            sizes = dict(filtered_df.groupBy(F.spark_partition_id()).count().collect())
            assert len(sizes) > 1 and sum(sizes.values()) == 49_900
            assert "GreaterThanOrEqual(x,100)" in get_query_plan(filtered_df)


def test_subdirectory_does_not_trigger_python_file_listing(
    spark, tmp_path, monkeypatch
):
    for shard_id in range(100):
        write_shard(tmp_path / f"{shard_id}.parquet", x=[shard_id])
    write_shard(tmp_path / "archive" / "old.parquet", x=[-1])
    listed_files = []
    list_files = HadoopFileSystems.files
    monkeypatch.setattr(
        HadoopFileSystems,
        "files",
        lambda *args: listed_files.extend(list_files(*args)) or listed_files,
    )
    assert read_shards(spark, str(tmp_path)).agg(F.min("x"), F.count("*")).first() == (
        0,
        100,
    )
    assert listed_files == []


def test_appended_changes_are_merged_on_read_and_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(atomic, "MAX_DELTAS", 2)
    table = AtomicTable(spark, str(tmp_path))
    expected = {}
    for step, (key, version) in enumerate(
        [(1, 5), (2, 1), (1, 3), (2, 2), (3, 1), (1, 9), (4, 1)]
    ):
        files_before = set(tmp_path.glob("part=*/*/*.parquet"))
        change = (key, version, key % 2, f"step {step}")
        table.append_changes(
            create_local_dataframe(spark, [change], CHANGES_SCHEMA),
            "key",
            ["version"],
            "part",
        )
        expected[key] = max(expected.get(key, change), change)
        assert sorted(table.read().collect()) == sorted(expected.values())
        assert (set(tmp_path.glob("part=*/*/*.parquet")) != files_before) == (
            step % 3 == 2
        )
    assert {row.key for row in table.read([0]).collect()} == {2, 4}


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path / "absent"))


def test_writes_snappy_regardless_of_session_codec(spark, tmp_path):
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        write_table(spark.range(100), str(tmp_path))
    codecs = {
        pq.read_metadata(f).row_group(0).column(0).compression
        for f in list_shard_files(tmp_path)
    }
    assert codecs == {"SNAPPY"}


@pytest.mark.parametrize(
    ("rows", "sizes"), [(103, [11] * 3 + [10] * 7), (3, [1] * 3), (0, [0])]
)
def test_shard_sizes(spark, tmp_path, rows, sizes):
    shuffled_df = spark.range(rows).repartition(7, F.col("id") % 3)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 4}):
        write_even_shards(shuffled_df, str(tmp_path / "dealt"), 10)
        generate_dataset(spark, str(tmp_path / "generated"), rows)
    for name in ("dealt", "generated"):
        assert [
            pq.read_metadata(f).num_rows for f in list_shard_files(tmp_path / name)
        ] == sizes
    assert_same_table(spark.read.parquet(str(tmp_path / "dealt")), spark.range(rows))


@pytest.mark.parametrize("files", [1, 7, 60])
def test_compaction_meets_target_file_size(spark, tmp_path, files):
    source = tmp_path / "small"
    output = tmp_path / "compact"
    min_bytes = 100_000
    generate_dataset(spark, str(source), rows=30_000, shards=files)
    mtimes_before = {path: path.stat().st_mtime_ns for path in source.iterdir()}
    layout = compact(spark, str(source), str(output), min_bytes)
    sizes = [path.stat().st_size for path in list_shard_files(output)]
    assert layout == (len(sizes), sum(sizes), max(sizes))
    assert max(sizes) <= 2 * min_bytes
    assert (len(sizes) - 1) * min_bytes < sum(sizes)
    assert (
        spark.read.parquet(str(output))
        .exceptAll(generate_transactions(spark, 30_000))
        .isEmpty()
    )
    assert spark.read.parquet(str(output)).count() == 30_000
    assert {path: path.stat().st_mtime_ns for path in source.iterdir()} == mtimes_before


def test_rejects_output_path_containing_input(spark, tmp_path):
    source = tmp_path / "data" / "raw"
    for output in (source, f"file://{source}/", source.parent, source / "x" / ".."):
        with pytest.raises(ValueError, match="would replace"):
            require_no_path_overlap(spark, str(source), str(output))
    require_no_path_overlap(spark, str(source), f"{source}2", str(source / "features"))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        checkpoint_dir in path for path in materialise(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def upsert(table: AtomicTable, *rows: tuple) -> list[str]:
    return table.upsert(
        create_local_dataframe(table.spark, rows, CHANGES_SCHEMA),
        "key",
        ["version"],
        "part",
    )


def read_sorted_rows(table: AtomicTable, partitions=None) -> list[tuple]:
    return sorted(map(tuple, table.read(partitions).collect()))


def test_upsert_keeps_latest_version_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    table = AtomicTable(spark, str(tmp_path))
    assert upsert(table, (1, None, 0, "a"), (2, 5, 1, "b"), (2, 4, 1, "old")) == [
        "0",
        "1",
    ]
    assert upsert(table, (1, 1, 9, "c"), (2, 3, 1, "old"), (3, 1, 2, "d")) == ["0", "2"]
    assert upsert(table, (1, 1, 9, "c"), (1, None, 0, "a")) == []
    assert read_sorted_rows(table) == [(1, 1, 0, "c"), (2, 5, 1, "b"), (3, 1, 2, "d")]
    assert read_sorted_rows(table, partitions=[1, 7]) == [(2, 5, 1, "b")]


def test_upsert_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = AtomicTable(spark, str(tmp_path))
    upsert(table, (1, 1, 0, "a"), (2, 1, 0, "b"))
    upsert(table, (1, 2, 0, "c"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(HadoopFileSystems, "publish_json", None)
        upsert(table, (1, 3, 0, "lost"), (3, 1, 1, "lost"))
    assert read_sorted_rows(table) == [(1, 2, 0, "c"), (2, 1, 0, "b")]
    upsert(table, (2, 2, 0, "d"), (4, 1, 1, "e"))
    assert read_sorted_rows(table) == [(1, 2, 0, "c"), (2, 2, 0, "d"), (4, 1, 1, "e")]


def test_table_can_be_replaced_from_its_own_rows(spark, tmp_path):
    table = AtomicTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    for _ in range(3):
        table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert read_sorted_rows(table) == [(30,), (31,)]
