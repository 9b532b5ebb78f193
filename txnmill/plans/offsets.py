"""Global running totals without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, alias_columns, column
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import materialise


def with_offset(
    df: DataFrame, order_cols: Sequence[str], size: ColumnLike, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size``. ``order_cols`` must form a unique sort key.

    The rows are range-partitioned and each partition is summed independently, offset by the total
    of the preceding partitions. Only one total per shuffle partition is collected to the driver.
    """
    sort_keys = [column(key) for key in order_cols]
    helper_cols = {"_range": F.spark_partition_id(), "_size": column(size).cast("long")}
    # Every job resamples the range bounds, so materialise one partitioning for both uses below.
    ranges_df = materialise(
        df.repartitionByRange(*sort_keys).select("*", *alias_columns(helper_cols))
    )
    totals = dict(sorted(ranges_df.groupBy("_range").agg(F.sum("_size")).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0), strict=False)
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _range_start bigint"
    )
    window = Window.partitionBy("_range").orderBy(*sort_keys)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            output_col,
            F.col("_range_start") + F.sum("_size").over(window) - F.col("_size"),
        )
        .drop("_range", "_size", "_range_start")
    )
