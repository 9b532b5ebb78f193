"""Helpers for running Arrow functions on bounded-size chunks in Spark tasks."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnmill.llm.arrays import lengths_to_offsets, iter_row_chunks

CHUNK_BYTES = 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024**2
_WORKER_ENVIRONMENT = {
    "TOKENIZERS_PARALLELISM": "false",
    "OPENBLAS_NUM_THREADS": "1",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def configure_workers(spark: SparkSession) -> None:
    """Configure Python workers to find this package, use one core each and receive small batches.

    Existing session settings are not overridden.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
    for name, value in _WORKER_ENVIRONMENT.items():
        environment.setdefault(name, value)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _release_memory() -> None:
    """Return unused memory to the OS at the end of a task, since other jobs reuse the worker."""
    pa.system_memory_pool().release_unused()


def _chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return iter_row_chunks(
        lengths_to_offsets(lengths.fill_null(0).to_numpy() + 64), size
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``size`` bytes of ``column``, or one oversized value."""
    for batch in batches:
        for rows in _chunk_slices(batch[column], size):
            yield batch[rows]


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    release: bool = True,
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, configuring the workers for this package.

    If ``release`` is false, a worker retains its freed memory, avoiding page faults in its next task.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        if release:
            _release_memory()

    configure_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``function`` to batches of whole groups, sorted by all keys and grouped by the first.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must bound the
    group size. If groups are numbered from 0, pass ``n_partitions`` to distribute them evenly,
    round-robin, across that many partitions.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            group_keys = batch[keys[0]].to_numpy()
            last_group_start = int(np.searchsorted(group_keys, group_keys[-1]))
            if last_group_start or (
                buffer and buffer[-1][keys[0]][-1].as_py() != group_keys[0]
            ):
                yield pa.record_batch(
                    function(pa.concat_batches([*buffer, batch[:last_group_start]]))
                )
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield pa.record_batch(function(pa.concat_batches(buffer)))

    if n_partitions is None:
        partitioned_df = df.repartition(keys[0])
    else:
        partitioned_df = df.repartitionById(
            n_partitions, F.pmod(keys[0], n_partitions).cast("int")
        )
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys), process_partition, schema
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_batch_columns(
    df: DataFrame,
    function: Callable[..., dict],
    schema: str,
    *inputs: Column,
    size: int = CHUNK_BYTES,
    release: bool = True,
) -> DataFrame:
    """Add the columns that ``function`` computes from ``inputs`` (by default, the ``text`` column).

    The function is broadcast, so any model bound to it is sent to each worker only once. It receives
    chunks of about ``size`` bytes or elements of the first input. Other columns stay in the JVM.
    See ``map_batches`` for ``release``.
    """
    configure_workers(df.sparkSession)
    broadcast_function = df.sparkSession.sparkContext.broadcast(function)
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def process_batch(columns: Sequence[pa.Array]) -> pa.Array:
        chunks = []
        for rows in _chunk_slices(columns[0], size):
            outputs = broadcast_function.value(*(values[rows] for values in columns))
            chunks.append(
                pa.StructArray.from_arrays([outputs[name] for name in names], names)
            )
        return pa.concat_arrays(chunks)

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            yield process_batch(columns if isinstance(columns, tuple) else (columns,))
        if release:
            _release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(process_partition, return_type).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(
        result_col, udf(*(inputs or [F.col("text").cast("string")]))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in names}
    ).drop(result_col)
