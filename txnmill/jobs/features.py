"""Batch job that builds a feature table from a directory of transaction shards."""

import logging
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from txnmill.operators.encoding import MAX_INDICATORS
from txnmill.operators.layout import rebalance
from txnmill.recipe import APPROX, EXACT, FeatureParams, Profile
from txnmill.sources.files import HadoopFileSystems, join, require_no_path_overlap
from txnmill.sources.parquet import read_shards, write_table

log = logging.getLogger(__name__)

MODES = {"exact": (EXACT,), "approx": (APPROX,), "both": (EXACT, APPROX)}
METRICS_FILE = "metrics.json"


@dataclass(frozen=True)
class FeatureRun:
    """Fitted parameters, output path and timings of a single run.

    Load time covers listing the shards and reading their footers, and transform time covers fitting
    the parameters. Feature columns are evaluated lazily, so their cost is included in save time.
    """

    profile: str
    params: FeatureParams
    output_path: str
    load_seconds: float
    transform_seconds: float
    save_seconds: float

    @property
    def total_rows(self) -> int:
        return self.params.scale.row_count

    @property
    def total_seconds(self) -> float:
        return self.load_seconds + self.transform_seconds + self.save_seconds

    def metrics(self) -> dict:
        """Return this run's entry for the metrics file."""
        return {
            "profile": self.profile,
            "total_rows": self.total_rows,
            "load_time_s": round(self.load_seconds, 3),
            "transform_time_s": round(self.transform_seconds, 3),
            "save_time_s": round(self.save_seconds, 3),
            "total_time_s": round(self.total_seconds, 3),
            "output_path": self.output_path,
        }


def build_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    profile: Profile = APPROX,
    workers: int | None = None,
) -> FeatureRun:
    """Compute features for all shards in ``input_dir`` and overwrite ``output_dir``.

    Rows are written without a shuffle unless ``workers`` is set, in which case they are rebalanced
    first. The job is idempotent, so it is safe to rerun after an interruption.
    """
    require_no_path_overlap(spark, input_dir, output_dir)
    started_at = time.perf_counter()
    transactions = read_shards(spark, input_dir, merge_schema=True)
    loaded_at = time.perf_counter()
    params = FeatureParams.fit(transactions, profile)
    df = transactions if workers is None else rebalance(transactions, workers)
    features = params.transform(df)
    transformed_at = time.perf_counter()
    write_table(features, output_dir)
    durations = (
        loaded_at - started_at,
        transformed_at - loaded_at,
        time.perf_counter() - transformed_at,
    )
    run = FeatureRun(profile.name, params, str(output_dir), *durations)
    log.info(
        "%s profile: wrote %d rows to %s in %.2f s",
        run.profile,
        run.total_rows,
        run.output_path,
        run.total_seconds,
    )
    return run


def run_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    metrics_dir: str,
    mode: str = "both",
    workers: int | None = None,
    max_categories: int = MAX_INDICATORS,
) -> dict[str, FeatureRun]:
    """Run one or both profiles, writing each to ``<output_dir>/<profile>``.

    When both are run, their metrics are written to ``<metrics_dir>/metrics.json`` for comparison.
    """
    try:
        if mode not in MODES:
            raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
        profiles = [
            replace(profile, max_categories=max_categories) for profile in MODES[mode]
        ]
        runs = {
            profile.name: build_features(
                spark, input_dir, join(output_dir, profile.name), profile, workers
            )
            for profile in profiles
        }
        if len(runs) > 1:
            metrics = {name: run.metrics() for name, run in runs.items()}
            HadoopFileSystems(spark).write_json(
                join(metrics_dir, METRICS_FILE), metrics
            )
    except Exception:
        log.exception("the feature job on %s failed", input_dir)
        raise
    return runs


def fit_params(
    history: DataFrame, params_dir: str, profile: Profile = EXACT
) -> FeatureParams:
    """Fit feature parameters on historical data and save them, overwriting any existing ones.

    Categories are stored as a single list rather than as columns, so cardinality is not limited.
    """
    params = FeatureParams.fit(history, replace(profile, max_categories=None))
    params.save(history.sparkSession, params_dir)
    return params


def apply_params(batch: DataFrame, params_dir: str, output_dir: str) -> FeatureParams:
    """Write features for a new batch using the saved statistics and the saved one-hot columns only."""
    require_no_path_overlap(batch.sparkSession, params_dir, output_dir)
    params = FeatureParams.load(batch.sparkSession, params_dir)
    write_table(params.transform(batch), output_dir)
    return params
