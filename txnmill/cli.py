"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnmill.jobs import changes, daily, fraud, fraud_rates
from txnmill.jobs.compact import compact
from txnmill.jobs.corrections import CorrectedFeatureTable
from txnmill.jobs.features import MODES, apply_params, fit_params, run_profiles
from txnmill.jobs.generate import generate_dataset
from txnmill.jobs.ingest import convert_csv, split_valid
from txnmill.jobs.intake import FeedIngestor
from txnmill.jobs.late import TransactionDateTable
from txnmill.jobs.refit import WeeklyRefitFeatureTable
from txnmill.jobs.summaries import AmountSummaries, backfill_features
from txnmill.jobs.versions import VersionedFeatureTable
from txnmill.models.ablation import MAX_TRAINING_ROWS, feature_ablation
from txnmill.models.categories import MAX_CATEGORY_WEIGHTS
from txnmill.operators.encoding import MAX_INDICATORS
from txnmill.operators.records import deduplicate_records
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import materialise
from txnmill.queries import reports
from txnmill.recipe import PROFILES, FeatureParams
from txnmill.reports.difference import compare_tables
from txnmill.sources import synthetic
from txnmill.sources.csv import read_lines
from txnmill.sources.files import join, require_no_path_overlap
from txnmill.sources.parquet import read_shards, write_even_shards, write_table
from txnmill.streaming import monitors
from txnmill.streaming.features import append_features, keep_latest_user_features
from txnmill.streaming.feed import FeedStream, await_all

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

# Recording the Python call site of every expression doubles the time it takes to build a plan.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Path options that commands read from and overwrite, respectively.
_INPUT_PATH_ARGS = ("input", "history", "feed", "corrections", "data")
_OUTPUT_PATH_ARGS = ("output", "quarantine", "params", "model", "state")

_STREAM_JOBS = (
    "features",
    "latest-users",
    "category-stats",
    "threshold",
    "new-categories",
    "hourly",
)

_REPORTS = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__
}


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write a seeded synthetic dataset."""
    generate_dataset(spark, args.output, args.rows, args.seed, args.shards)


def _features(spark: SparkSession, args: Arguments) -> None:
    """Compute the feature table for a directory of shards using one or both profiles."""
    paths = args.input, args.output, args.metrics
    runs = run_profiles(spark, *paths, args.mode, args.workers, args.max_categories)
    print(json.dumps({name: run.metrics() for name, run in runs.items()}, indent=2))


def _fit(spark: SparkSession, args: Arguments) -> None:
    """Fit feature parameters on historical data and save them."""
    fit_params(read_shards(spark, args.history), args.params, PROFILES[args.profile])


def _apply(spark: SparkSession, args: Arguments) -> None:
    """Compute features for deduplicated feed records using saved parameters."""
    apply_params(
        deduplicate_records(read_shards(spark, args.feed)), args.params, args.output
    )


def _convert_csv(spark: SparkSession, args: Arguments) -> None:
    """Convert CSV exports to Parquet and quarantine malformed lines."""
    convert_csv(read_lines(spark, args.input), args.output, args.quarantine)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Write valid transactions and quarantine invalid ones."""
    split_valid(read_shards(spark, args.input), args.output, args.quarantine)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files into files of 128 to 256 MiB."""
    compact(spark, args.input, args.output)


def _reshard(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table as a given number of files with equal row counts."""
    write_even_shards(
        read_shards(spark, args.input), args.output, args.shards, stored=True
    )


def _diff(spark: SparkSession, args: Arguments) -> None:
    """Compare two datasets row by row, and exit with status 1 if they differ."""
    left, right = (read_shards(spark, path) for path in (args.left, args.right))
    diff = compare_tables(left, right).first()
    print(json.dumps(diff.asDict()))
    if diff.only_left or diff.only_right:
        raise SystemExit(1)


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Build feature partitions for the given batch dates, or for all missing or stale ones."""
    feed = read_shards(spark, args.feed)
    if args.day:
        daily.build_daily_partitions(feed, args.output, args.day)
    else:
        daily.catch_up(feed, args.output)


def _load_late(spark: SparkSession, args: Arguments) -> None:
    """Load a batch into the feature table partitioned by transaction date."""
    TransactionDateTable(spark, args.output).load(
        read_shards(spark, args.feed), args.name
    )


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge feed records, corrections or both into the corrected feature table."""
    table = CorrectedFeatureTable(
        spark, args.output, FeatureParams.load(spark, args.params)
    )
    if args.feed:
        table.load_feed(read_shards(spark, args.feed))
    if args.corrections:
        table.merge_corrections(read_shards(spark, args.corrections))


def _versions(spark: SparkSession, args: Arguments) -> None:
    """Load feed records, corrections or both into the versioned feature table."""
    table = VersionedFeatureTable(
        spark, args.output, FeatureParams.load(spark, args.params).scale
    )
    if args.feed:
        table.load_feed(read_shards(spark, args.feed))
    if args.corrections:
        table.load_corrections(read_shards(spark, args.corrections))


def _changes(spark: SparkSession, args: Arguments) -> None:
    """Write feature snapshots before and after corrections, and the changes between them."""
    old_dir, new_dir, changes_dir = (
        join(args.output, name) for name in ("old", "new", "changes")
    )
    if args.feed:
        changes.write_feed_features(read_shards(spark, args.feed), old_dir)
    changes.rebuild_with_corrections(
        old_dir, read_shards(spark, args.corrections), new_dir
    )
    changes.publish_changes(spark, old_dir, new_dir, changes_dir)


def _refit(spark: SparkSession, args: Arguments) -> None:
    """Write features for complete weeks, refitting the parameters after a week with drift."""
    job = WeeklyRefitFeatureTable(spark, args.output)
    if args.history:
        job.fit_history(read_shards(spark, args.history))
    job.run(read_shards(spark, args.feed))


def _intake(spark: SparkSession, args: Arguments) -> None:
    """Ingest the new records in a batch and record the load in the ledger."""
    FeedIngestor(spark, args.output).take(read_shards(spark, args.feed), args.number)


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Save amount summaries for historical data or daily batches, and report daily statistics."""
    summaries = AmountSummaries(spark, args.state)
    if args.history:
        summaries.load_history(read_shards(spark, args.history))
    if args.feed:
        summaries.load_days(read_shards(spark, args.feed), args.day)
    daily_stats = summaries.running_stats().join(
        summaries.trailing_thresholds(), "batch_date"
    )
    if args.output:
        write_table(daily_stats.coalesce(1), args.output)
    else:
        daily_stats.orderBy("batch_date").show(daily_stats.count())


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill point-in-time z-scores and flags using only data from before each batch date."""
    summaries = AmountSummaries(spark, args.state)
    backfill_features(read_shards(spark, args.feed), summaries, args.output)


def _known_categories(
    spark: SparkSession, args: Arguments, params: FeatureParams
) -> DataFrame:
    if args.history:
        return materialise(
            read_shards(spark, args.history).select("category").distinct()
        )
    if not params.categories_discovered:
        raise ValueError(
            "new-categories needs --history, or parameters of the exact profile"
        )
    return create_local_dataframe(spark, zip(params.categories), "category string")


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run streaming jobs on incoming files, each writing to its own output subdirectory."""
    stream = FeedStream(spark, args.feed, args.state, args.interval)
    params = FeatureParams.load(spark, args.params)
    jobs = dict.fromkeys(args.job or ["features"])
    known_categories = (
        _known_categories(spark, args, params) if "new-categories" in jobs else None
    )
    job_launchers = {
        "features": partial(append_features, stream, params),
        "latest-users": partial(keep_latest_user_features, stream),
        "category-stats": partial(monitors.track_category_stats, stream),
        "threshold": partial(monitors.track_threshold, stream),
        "new-categories": partial(
            monitors.track_new_categories, stream, known_categories
        ),
        "hourly": partial(
            monitors.track_hourly_counts,
            stream,
            params.scale,
            set_aside_dir=join(args.output, "set-aside"),
        ),
    }
    await_all(
        [query for job in jobs for query in job_launchers[job](join(args.output, job))]
    )


def _encode_rates(spark: SparkSession, args: Arguments) -> None:
    """Save user and category fraud rates, and use them to target-encode the history or feed."""
    if args.history:
        history = read_shards(spark, args.history)
        fraud_rates.target_encode_history(
            history, args.params, join(args.output, "history")
        )
    if args.feed:
        feed = read_shards(spark, args.feed)
        fraud_rates.target_encode_feed(feed, args.params, join(args.output, "feed"))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save the fraud scoring model."""
    fraud.train(read_shards(spark, args.history), args.model, args.category_weights)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Write a fraud probability for each feed record."""
    fraud.score_feed(read_shards(spark, args.feed), args.model, args.output)


def _ablate(spark: SparkSession, args: Arguments) -> None:
    """Show how removing each feature affects model performance on the feed."""
    eval_df = deduplicate_records(read_shards(spark, args.feed))
    history = read_shards(spark, args.history)
    limits = {
        name: vars(args)[name] for name in ("max_training_rows", "category_weights")
    }
    feature_ablation(history, eval_df, **limits).show()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report on a data directory, and show its first rows or write the full result."""
    report = _REPORTS[args.name](spark, args.data)
    if args.output:
        write_table(report, args.output)
    else:
        report.show(100, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="txnmill", description="Transaction features on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as 'local[4]'")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *required: str, optional: Sequence[str] = ()
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in (*required, *optional):
            command.add_argument(
                f"--{option}", required=option in required, metavar="FOLDER"
            )
        return command

    day_kwargs = {
        "action": "append",
        "type": date.fromisoformat,
        "help": "delivery day; may be repeated",
    }
    weights_kwargs = {
        "type": int,
        "default": MAX_CATEGORY_WEIGHTS,
        "help": "rarer categories share these",
    }

    command = add_command("generate", _generate, "output")
    command.add_argument("--rows", type=int, default=synthetic.DEFAULT_ROWS)
    command.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    command.add_argument("--shards", type=int, default=synthetic.DEFAULT_SHARDS)
    command = add_command("features", _features, "input", "output")
    command.add_argument("--metrics", default="metrics", metavar="FOLDER")
    command.add_argument("--mode", choices=MODES, default="both")
    command.add_argument(
        "--workers", type=int, help="first rebalance the rows for this many"
    )
    command.add_argument("--max-categories", type=int, default=MAX_INDICATORS)
    command = add_command("fit", _fit, "history", "params")
    command.add_argument("--profile", choices=PROFILES, default="exact")
    add_command("apply", _apply, "feed", "params", "output")
    add_command("convert-csv", _convert_csv, "input", "output", "quarantine")
    add_command("validate", _validate, "input", "output", "quarantine")
    add_command("compact", _compact, "input", "output")
    add_command("reshard", _reshard, "input", "output").add_argument(
        "--shards", type=int, required=True
    )
    add_command("diff", _diff, "left", "right")
    add_command("daily", _daily, "feed", "output").add_argument("--day", **day_kwargs)
    command = add_command("load-late", _load_late, "feed", "output")
    command.add_argument(
        "--name", required=True, help="name of the load; reuse it to repeat one"
    )
    add_command(
        "correct", _correct, "params", "output", optional=["feed", "corrections"]
    )
    add_command(
        "versions", _versions, "params", "output", optional=["feed", "corrections"]
    )
    add_command("changes", _changes, "corrections", "output", optional=["feed"])
    add_command("refit", _refit, "feed", "output", optional=["history"])
    command = add_command("intake", _intake, "feed", "output")
    command.add_argument(
        "--number", type=int, required=True, help="reuse it to repeat a load"
    )
    command = add_command(
        "summarise", _summarise, "state", optional=["history", "feed", "output"]
    )
    command.add_argument("--day", **day_kwargs)
    add_command("backfill", _backfill, "feed", "state", "output")
    command = add_command(
        "stream", _stream, "feed", "params", "state", "output", optional=["history"]
    )
    command.add_argument(
        "--job", action="append", choices=_STREAM_JOBS, help="default: features"
    )
    command.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    add_command(
        "encode-rates", _encode_rates, "params", "output", optional=["history", "feed"]
    )
    add_command("train", _train, "history", "model").add_argument(
        "--category-weights", **weights_kwargs
    )
    add_command("score", _score, "feed", "model", "output")
    command = add_command("ablate", _ablate, "history", "feed")
    command.add_argument("--max-training-rows", type=int, default=MAX_TRAINING_ROWS)
    command.add_argument("--category-weights", **weights_kwargs)
    add_command("report", _report, "data", optional=["output"]).add_argument(
        "name", choices=_REPORTS
    )
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command, unless it would replace its own input."""
    options = vars(args)
    output_paths = [options[name] for name in _OUTPUT_PATH_ARGS if options.get(name)]
    for name in filter(options.get, _INPUT_PATH_ARGS):
        require_no_path_overlap(spark, options[name], *output_paths)
    args.run(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnmill").setLevel(logging.INFO)
    settings = _SESSION_DEFAULTS | dict(setting.split("=", 1) for setting in args.conf)
    builder = SparkSession.builder.appName("txnmill").config(map=settings)
    with (
        builder.master(args.master) if args.master else builder
    ).getOrCreate() as spark:
        run(spark, args)
