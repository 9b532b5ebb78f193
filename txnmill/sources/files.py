"""File listing and small JSON file I/O on any file system available to the Spark session."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def join(directory: str, *parts: str) -> str:
    """Join path components. Unlike ``pathlib``, this preserves ``scheme://``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


class HadoopFileSystems:
    """A wrapper around the Hadoop FileSystem API that uses a Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for use in path comparisons."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a URI with special characters escaped."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def _matches(self, directory: str, pattern: str) -> Any:
        fs, hadoop_path = self._open(join(escape_glob(str(directory)), pattern))
        return fs.globStatus(hadoop_path) or []

    def has_match(self, directory: str, pattern: str) -> bool:
        """Return whether any path matches a glob pattern, without fetching matches from the JVM."""
        return len(self._matches(directory, pattern)) > 0

    def files(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths of the regular files that match a glob pattern."""
        matches = self._matches(directory, pattern)
        return [status.getPath().toString() for status in matches if status.isFile()]

    def last(self, directory: str, pattern: str) -> str | None:
        """Return the last matching path in sorted order, without fetching the others."""
        matches = self._matches(directory, pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def move(self, source: str, target: str) -> None:
        """Move a file within the same file system."""
        fs, hadoop_path = self._open(source)
        if not fs.rename(hadoop_path, self._open(target)[1]):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path. The data is streamed through the driver JVM."""
        copy_args = *self._open(source), *self._open(target)
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, False, self._configuration
        )

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self._open(path)
        fs.create(hadoop_path, True).close()

    def write_json(self, path: str, document: Any) -> None:
        """Write a small JSON file, overwriting any existing one."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()

    def publish_json(self, path: str, document: Any) -> None:
        """Atomically create a new JSON file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_path, document)
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._open(temp_path)[1], hadoop_path
        ):
            raise FileExistsError(f"{path} was published by another writer")

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            )
        finally:
            stream.close()


def require_no_path_overlap(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise ``ValueError`` if overwriting an output directory would also delete the source."""
    fs = HadoopFileSystems(spark)
    qualified_source = join(fs.qualified(source), "")
    for output in outputs:
        if qualified_source.startswith(join(fs.qualified(output), "")):
            raise ValueError(f"the output {output} would replace {source}")
