"""Read sharded Parquet directories and write Snappy-compressed Parquet files."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnmill.functions.columns import column
from txnmill.plans.joins import broadcast_if_small
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import materialise
from txnmill.plans.settings import session_settings
from txnmill.sources.aliases import PathAliases, is_hidden
from txnmill.sources.files import HadoopFileSystems, escape_glob, join
from txnmill.sources.footers import group_by_layout

SHARD_PATTERN = "*.parquet"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single file or a directory of shards."""
    return join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_shards(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read a single ``.parquet`` file, or those at the top level of a directory, as one table.

    Other files and subdirectories are ignored, but names starting with ``_`` or ``.`` are included.
    Schemas are merged across shards, and a column with both integer and double types is widened to
    double. Without ``merge_schema`` only one footer is read, and all shards must share a schema.
    No files are copied, and both footers and rows are read only on the executors.
    """
    fs = HadoopFileSystems(spark)
    if not fs.exists(path):
        raise FileNotFoundError(f"no such input: {path}")
    candidates = (
        [str(path)] if fs.is_file(path) else fs.files(path, f"[_.]{SHARD_PATTERN}")
    )
    hidden = PathAliases(
        [fs.uri(shard) for shard in candidates if is_hidden(shard)], ".parquet"
    )
    visible = _shard_globs(fs, path)

    def create_reader(file_format: str) -> DataFrameReader:
        return spark.read.format(file_format).options(
            pathGlobFilter=SHARD_PATTERN, **hidden.options
        )

    # By default Spark launches one listing task per path.
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        try:
            return create_reader("parquet").load(
                visible + hidden.paths, mergeSchema=merge_schema
            )
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        # Fall back to one scan per distinct schema and let the union widen the types.
        listing = (
            create_reader("binaryFile")
            .load(visible)
            .select("path", "_metadata.file_path")
        )
        schema_groups = group_by_layout(
            hidden.table(spark).union(listing), create_reader("binaryFile")
        )
        scans = [
            create_reader("parquet").load(list(map(escape_glob, paths)))
            for paths in schema_groups
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )


def _shard_globs(fs: HadoopFileSystems, path: str) -> list[str]:
    """Return the fewest globs that exclude subdirectories, which Spark would read as partitions."""
    if not fs.has_match(path, "*/*"):
        return [escape_glob(str(path))]
    if not fs.has_match(path, SHARD_PATTERN):
        raise FileNotFoundError(f"no {SHARD_PATTERN} files directly in {path}")
    if not fs.has_match(path, f"{SHARD_PATTERN}/*"):
        return [join(escape_glob(str(path)), SHARD_PATTERN)]
    return [escape_glob(shard) for shard in fs.files(path, SHARD_PATTERN)]


def read_partitions(
    spark: SparkSession,
    path: str,
    by: str,
    values: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """Read the given partitions, skipping missing ones. No other directories are listed."""
    partition_dirs = filter(
        HadoopFileSystems(spark).exists,
        (join(path, f"{by}={value}") for value in values),
    )
    if not (patterns := [escape_glob(directory) for directory in partition_dirs]):
        return create_local_dataframe(spark, [], schema)
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return (
            spark.read.schema(schema).option("basePath", str(path)).parquet(*patterns)
        )


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an output with a known schema, or return an empty DataFrame if it does not exist yet."""
    if not HadoopFileSystems(spark).exists(path):
        return create_local_dataframe(spark, [], schema)
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(str(path)))
        .select(*map(column, names))
    )


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("compression", "snappy")


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite the directory with ``df``, also removing any files left by an interrupted run."""
    _overwrite_writer(df).parquet(str(path))


def write_file_per_partition(df: DataFrame, path: str) -> None:
    """Like ``write_table``, but write exactly one file per non-empty partition."""
    _overwrite_writer(df).option("maxRecordsPerFile", 0).parquet(str(path))


def replace_partitions(
    df: DataFrame, path: str, by: Sequence[str], gather: bool = True
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    With ``gather``, each partition is rebalanced into a few files and large partitions are split
    across tasks. Without it, each task writes a file for every partition it has rows for.
    """
    writer = _overwrite_writer(df.hint("rebalance", *map(column, by)) if gather else df)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(
        str(path)
    )


def append_partitions(
    df: DataFrame, path: str, by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Append rows to their partitions, rebalancing to avoid small files.

    Each file is sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """
    rebalanced = df.hint("rebalance", *map(column, by))
    writer = rebalanced.sortWithinPartitions(*map(column, [*by, *sort_by])).write.mode(
        "append"
    )
    writer.option("compression", "snappy").partitionBy(*by).parquet(str(path))


def shard_id() -> Column:
    """Return the part number of each row's source file in a directory written by Spark."""
    return F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name`` and ``file_bytes`` for each shard in a directory without opening it."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", SHARD_PATTERN)
    listing = reader.load(escape_glob(str(path)))
    return listing.select("_metadata.file_name", F.col("length").alias("file_bytes"))


def _is_single_scan(df: DataFrame) -> bool:
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def write_even_shards(
    df: DataFrame, path: str, shards: int, stored: bool = False
) -> None:
    """Write one file per shard, with equal row counts; any remainder goes to the first shards.

    Rows are assigned round-robin by position in the source files, which is stable on task retries.
    Pass ``stored=True`` for an unfiltered Parquet scan; any other input is materialised first.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    source = df if stored and _is_single_scan(df) else materialise(df)
    indexed = source.withColumns(
        {
            "_file": F.xxhash64("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
    )
    # Safe to collect: two numbers per file is less than the driver already holds to plan the scan.
    row_counts = dict(sorted(indexed.groupBy("_file").count().collect()))
    file_offsets = zip(
        row_counts, accumulate(row_counts.values(), initial=0), strict=False
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, file_offsets, "_file bigint, _start bigint"
    )
    shard = ((F.col("_start") + F.col("_row")) % shards).cast("int")
    sharded = indexed.join(broadcast_if_small(offsets_df), "_file").select(
        *map(column, df.columns), shard.alias("_shard")
    )
    write_file_per_partition(
        sharded.repartitionById(shards, "_shard").drop("_shard"), path
    )
