"""A Parquet table with atomic commits that can safely be updated from its own rows.

Overwriting a directory in place loses data if the job fails midway, and this table holds the only
copy. Each partition therefore has two slots, ``<column>=<value>/slot=0`` and ``slot=1``. An update
writes to the inactive slots, then publishes a small commit file that records the active slots.
Until then, readers and reruns see the previous snapshot. Concurrent writers are not supported.

Small changes that span all partitions can be appended as deltas instead. Deltas are merged on read
and compacted into the partitions once ``MAX_DELTAS`` of them have accumulated.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnmill.functions.columns import column
from txnmill.operators.records import latest_per_key
from txnmill.plans.joins import broadcast_if_small
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import cached
from txnmill.sources.files import HadoopFileSystems, escape_glob, join
from txnmill.sources.parquet import replace_partitions, write_table

MAX_DELTAS = 16

_SLOT_COLUMN = "slot"
_UNPARTITIONED = ""


class _Commit(NamedTuple):
    version: int
    schema: dict
    partition_by: str | None
    slots: dict[str, int]
    deltas: Sequence[int] = ()
    key: str | None = None
    version_columns: Sequence[str] = ()


class AtomicTable:
    """A table at ``path``, unpartitioned or partitioned by a non-null date or integer column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = HadoopFileSystems(spark)

    def exists(self) -> bool:
        return self._current() is not None

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition values.

        The DataFrame stays valid through the next update; the one after that may reuse its slots.
        """
        commit = self._current()
        if commit is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        stored = self._stored(commit, partitions)
        if not commit.deltas:
            return stored
        changes = self._deltas(commit)
        if partitions is not None:
            selected = [str(value) for value in partitions]
            changes = changes.filter(
                column(commit.partition_by).cast("string").isin(selected)
            )
        return latest_per_key(
            stored.unionByName(changes), commit.key, commit.version_columns
        )

    def _deltas(self, commit: _Commit) -> DataFrame:
        paths = [escape_glob(self._delta_folder(version)) for version in commit.deltas]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _delta_folder(self, version: int) -> str:
        """Return a delta's directory, rotating through enough that none is overwritten in use."""
        return join(self.path, "deltas", str(version % (2 * MAX_DELTAS + 2)))

    def _stored(self, commit: _Commit, partitions: Iterable | None) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        selected = (
            commit.slots
            if partitions is None
            else commit.slots.keys() & map(str, partitions)
        )
        paths = [
            self._folder(commit.partition_by, value, commit.slots[value])
            for value in selected
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(escape_glob, paths)).select(
            *map(column, schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite an unpartitioned table with ``df``."""
        commit = self._current()
        slot = 1 - commit.slots[_UNPARTITIONED] if commit else 0
        write_table(df, self._folder(None, _UNPARTITIONED, slot))
        self._publish(commit, df.schema, None, {_UNPARTITIONED: slot})

    def update(
        self,
        changes: DataFrame,
        partition_by: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions by applying ``merge`` to their rows plus ``changes``.

        Existing rows are projected to the columns of ``changes``. No partition may end up empty.
        """
        commit = self._current()
        affected = _partition_values(changes, partition_by)
        if commit:
            changes = changes.union(
                self.read(affected).select(*map(column, changes.columns))
            )
        self._rewrite(commit, merge(changes), partition_by, affected)

    def append_changes(
        self, changes: DataFrame, key: str, version: Sequence[str], partition_by: str
    ) -> None:
        """Upsert via a delta, compacting periodically. The key must determine the partition."""
        commit = self._current()
        latest = latest_per_key(changes, key, version)
        if commit and len(commit.deltas) >= MAX_DELTAS:
            with cached(latest.unionByName(self._deltas(commit))) as pending:
                affected = _partition_values(pending, partition_by)
                rows = latest_per_key(
                    self._stored(commit, affected).unionByName(pending), key, version
                )
                self._rewrite(commit, rows, partition_by, affected)
            return
        next_version = commit.version + 1 if commit else 1
        write_table(latest, self._delta_folder(next_version))
        slots, deltas = (commit.slots, commit.deltas) if commit else ({}, ())
        self._publish(
            commit,
            latest.schema,
            partition_by,
            slots,
            [*deltas, next_version],
            key,
            version,
        )

    def upsert(
        self, changes: DataFrame, key: str, version: Sequence[str], partition_by: str
    ) -> list[str]:
        """Upsert ``changes``, keeping the row with the highest version for each key.

        Keys must be non-null numbers or strings; an existing key stays in its partition. Only
        partitions with changed rows are rewritten, and their values are returned. The operation is
        idempotent and accepts out-of-order changes.
        """
        commit = self._current()
        if commit and commit.deltas:
            raise ValueError(
                f"{self.path} has deltas, so it takes changes by append_changes"
            )
        with cached(latest_per_key(changes, key, version)) as latest:
            if commit is None:
                affected = _partition_values(latest, partition_by)
                return self._rewrite(None, latest, partition_by, affected)
            # If keys increase over time, pushing down their range skips most of the table.
            min_key, max_key = latest.agg(
                F.min(column(key)), F.max(column(key))
            ).first()
            candidates = self.read().filter(column(key).between(min_key, max_key))
            with cached(
                _filter_newer_changes(latest, candidates, key, version, partition_by)
            ) as upserts:
                affected = _partition_values(upserts, partition_by)
                if not affected:
                    return []
                upsert_keys = broadcast_if_small(upserts.select(column(key)))
                unchanged = self.read(affected).join(upsert_keys, key, "anti")
                return self._rewrite(
                    commit, unchanged.unionByName(upserts), partition_by, affected
                )

    def _rewrite(
        self,
        commit: _Commit | None,
        rows: DataFrame,
        partition_by: str,
        partitions: list[str],
    ) -> list[str]:
        slots = dict(commit.slots) if commit else {}
        slots.update({value: 1 - slots.get(value, 1) for value in partitions})
        slot_one_partitions = [value for value in partitions if slots[value] == 1]
        slot = column(partition_by).cast("string").isin(slot_one_partitions).cast("int")
        replace_partitions(
            rows.withColumn(_SLOT_COLUMN, slot), self.path, [partition_by, _SLOT_COLUMN]
        )
        self._publish(commit, rows.schema, partition_by, slots)
        return partitions

    def _folder(self, partition_by: str | None, value: str, slot: int) -> str:
        partition = [f"{partition_by}={value}"] if partition_by else []
        return join(self.path, *partition, f"{_SLOT_COLUMN}={slot}")

    def _document(self, version: int) -> str:
        return join(self.path, "_commits", f"{version:012}.json")

    def _current(self) -> _Commit | None:
        """Find the latest commit. Versions are contiguous, so exponential search avoids listing."""
        latest_version, step = 0, 1
        while self._files.exists(self._document(step)):
            latest_version, step = step, 2 * step
        while (step := step // 2) > 0:
            if self._files.exists(self._document(latest_version + step)):
                latest_version += step
        return (
            _Commit(**self._files.read_json(self._document(latest_version)))
            if latest_version
            else None
        )

    def _publish(
        self,
        previous: _Commit | None,
        schema: StructType,
        partition_by: str | None,
        slots: dict[str, int],
        *delta_fields: object,
    ) -> None:
        version = previous.version + 1 if previous else 1
        commit = _Commit(
            version, schema.toNullable().jsonValue(), partition_by, slots, *delta_fields
        )
        self._files.publish_json(self._document(version), commit._asdict())


def _filter_newer_changes(
    changes: DataFrame,
    stored: DataFrame,
    key: str,
    version: Sequence[str],
    partition_by: str,
) -> DataFrame:
    """Return changes with a new key or a higher version. Existing keys keep their partition."""
    row_version = F.struct(*map(column, version))
    existing = stored.join(
        broadcast_if_small(changes.select(column(key))), key, "semi"
    ).select(
        column(key), row_version.alias("_version"), column(partition_by).alias("_home")
    )
    return (
        changes.join(existing, key, "left")
        .filter(F.col("_version").isNull() | (row_version > F.col("_version")))
        .withColumn(partition_by, F.coalesce("_home", column(partition_by)))
        .select(*map(column, changes.columns))
    )


def _partition_values(df: DataFrame, partition_by: str) -> list[str]:
    """Collect partition values as they appear in paths. The result is small: one per directory."""
    values = [
        row[0]
        for row in df.select(column(partition_by).cast("string")).distinct().collect()
    ]
    if None in values:
        raise ValueError(f"{partition_by} must not be null")
    return sorted(values)
