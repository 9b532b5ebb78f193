"""Path aliases for reading hidden files in place.

Spark treats files whose names start with ``_`` or ``.`` as metadata and skips them. Hadoop's ViewFs
can expose any file under another name, and its mount table can be passed as per-read options.
Executors can then read the file without copying it, with the usual splitting and pruning.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnmill.plans.local import create_local_dataframe


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip the file because of its name."""
    name = path.rpartition("/")[2]
    return name.startswith(".") or name.startswith("_") and "=" not in name


class PathAliases:
    """Non-hidden ViewFs ``paths`` for file URIs. Pass ``options`` to the reader to resolve them."""

    def __init__(self, uris: Sequence[str], suffix: str):
        # Hadoop caches one file system per mount table name, so identical tables share a name.
        mount_table = (
            "aliases-" + hashlib.sha256(" ".join(uris).encode()).hexdigest()[:32]
        )
        mount_points = [f"/{index}{suffix}" for index in range(len(uris))]
        self._uris = list(uris)
        self.paths = [
            f"viewfs://{mount_table}{mount_point}" for mount_point in mount_points
        ]
        self.options = {
            f"fs.viewfs.mounttable.{mount_table}.link.{mount_point}": uri
            for mount_point, uri in zip(mount_points, uris, strict=True)
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame mapping each alias ``path`` to its original ``uri``."""
        rows = zip(self.paths, self._uris, strict=True)
        return create_local_dataframe(spark, rows, "path string, uri string")
