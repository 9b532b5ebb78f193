"""Group Parquet files by schema, reading their footers on the executors."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from txnmill.sources.files import escape_glob

# Hadoop URI schemes that Arrow supports, mapped to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "gs": "gs",
    "s3": "s3",
    "s3a": "s3",
    "abfs": "abfs",
    "abfss": "abfss",
}
# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


def _layout(source: Column) -> Column:
    """Return a file's schema string from its URI or footer bytes, or null if Arrow cannot open it.

    The functions are nested so they are pickled by value and executors do not need this package.
    """
    schemes = dict(ARROW_SCHEMES)

    def open_file(file: str | bytes) -> pa.NativeFile:
        if isinstance(file, bytes):
            return pa.BufferReader(file)
        scheme, _, rest = file.partition(":")
        fs, path = FileSystem.from_uri(f"{schemes[scheme]}:{rest}")
        return fs.open_input_file(path)

    def read_schemas(files: pa.Array) -> pa.Array:
        file_schemas = [None] * len(files)
        for index, file in enumerate(files.to_pylist()):
            try:
                with open_file(file) as stream:
                    columns = pq.read_metadata(stream).schema
            except (KeyError, OSError, pa.ArrowException):
                break
            file_schemas[index] = str(
                [(c.path, c.physical_type, str(c.logical_type)) for c in columns]
            )
        return pa.array(file_schemas, pa.string())

    return F.arrow_udf(read_schemas, "string")(source)


def _extract_footer(content: Column) -> Column:
    hex_bytes = (
        F.hex(F.substring(content, offset - _TRAILER_BYTES, 1))
        for offset in (3, 2, 1, 0)
    )
    length = F.conv(F.concat(*hex_bytes), 16, 10).cast("int") + _TRAILER_BYTES
    return F.substring(content, -length, length)


def _collect_paths_by_layout(
    files: DataFrame, schema: Column
) -> dict[str | None, list[str]]:
    file_schemas = files.select("path", schema.alias("layout"))
    return dict(file_schemas.groupBy("layout").agg(F.collect_list("path")).collect())


def group_by_layout(
    files: DataFrame, binary_reader: DataFrameReader
) -> list[list[str]]:
    """Group the files' ``path`` values into one sorted list per schema.

    Executors fetch only the footer from each file's ``uri``. If Arrow cannot reach the storage or
    lacks permission, Spark reads the whole file instead, which must then be under 2 GB. Only the
    paths are collected to the driver, which needs them anyway to plan a scan.
    """
    groups = _collect_paths_by_layout(files, _layout(F.col("uri")))
    if fallback_paths := groups.pop(None, None):
        binary_files = binary_reader.load(
            [escape_glob(path) for path in fallback_paths]
        )
        for schema, paths in _collect_paths_by_layout(
            binary_files, _layout(_extract_footer(F.col("content")))
        ).items():
            if schema is None:
                raise OSError(f"a Parquet footer is damaged in or near {min(paths)}")
            groups.setdefault(schema, []).extend(paths)
    return sorted(sorted(paths) for paths in groups.values())
