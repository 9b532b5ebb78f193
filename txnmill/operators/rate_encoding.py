"""Target encoding of high-cardinality columns using smoothed fraud rates.

Including a row's own label in its rate would cause target leakage, so the history is split into
folds and each row gets out-of-fold rates. New rows get rates computed from the full history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns, column
from txnmill.operators.validation import has_label
from txnmill.plans.joins import join_lookup
from txnmill.sources.files import HadoopFileSystems, escape_glob, join
from txnmill.sources.parquet import write_table

FOLD = "fold"


def _out_of_fold_aggregates(num_folds: int) -> dict[str, tuple[Column, Column]]:
    """Return out-of-fold (fraud count, row count) aggregates per fold, then a pair for all folds."""
    fold_filters = {
        f"rate_outside_fold_{fold}": F.col(FOLD) != fold for fold in range(num_folds)
    }
    fold_filters["rate_of_all_folds"] = F.lit(True)
    return {
        name: (F.count_if(condition & (F.col("label") == 1)), F.count_if(condition))
        for name, condition in fold_filters.items()
    }


@dataclass(frozen=True)
class RateEncoding:
    """A saved target encoding: one value-to-rate lookup table per output column, plus the priors."""

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    priors: Sequence[float | None]

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        folder: str,
        columns: Mapping[str, str],
        num_folds: int,
        smoothing: float = 20,
    ) -> Self:
        """Compute and save the rates. ``columns`` maps each output column to its input column.

        Uses the rows labelled 0 or 1, each with a ``fold`` from 0 to ``num_folds - 1``. Each rate
        adds ``smoothing`` pseudo-observations at the prior, the fraud rate across all values.
        Counts are aggregated map-side, and the lookup tables are never collected to the driver.
        """
        labelled_df = history.filter(has_label())
        aggregates = _out_of_fold_aggregates(num_folds)
        priors = labelled_df.agg(
            *(F.try_divide(*counts) for counts in aggregates.values())
        ).first()
        rates = {
            name: F.try_divide(
                frauds + smoothing * F.lit(prior).cast("double"), total + smoothing
            )
            for (name, (frauds, total)), prior in zip(
                aggregates.items(), priors, strict=True
            )
        }
        for output_col, input_col in columns.items():
            by_value = labelled_df.filter(column(input_col).isNotNull()).groupBy(
                column(input_col)
            )
            write_table(by_value.agg(*alias_columns(rates)), join(folder, output_col))
        metadata = {"columns": dict(columns), "priors": list(priors)}
        HadoopFileSystems(history.sparkSession).write_json(
            join(folder, "encoding.json"), metadata
        )
        return cls(history.sparkSession, folder, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an encoding saved by ``fit``."""
        return cls(
            spark,
            folder,
            **HadoopFileSystems(spark).read_json(join(folder, "encoding.json")),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's out-of-fold rates, or the rates over all folds where ``fold`` is null.

        Null and unseen values fall back to the prior. With no labelled rows, the rate is null.
        """
        num_folds = len(self.priors) - 1
        fold = F.coalesce(FOLD, F.lit(num_folds))
        rate_cols = list(_out_of_fold_aggregates(num_folds))
        prior = F.lit(list(self.priors)).cast("array<double>")[fold]
        for output_col, input_col in self.columns.items():
            rates_df = self.spark.read.parquet(
                escape_glob(join(self.folder, output_col))
            )
            df = join_lookup(df, rates_df, [input_col])
            df = df.withColumn(
                output_col, F.coalesce(F.array(*rate_cols)[fold], prior)
            ).drop(*rate_cols)
        return df
