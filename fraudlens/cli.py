"""Command-line entry points for a scheduler. The exit status is 0 on success and 1 on failure."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs import (
    balancing,
    baseline,
    cleaning,
    end_to_end,
    ingest,
    mirror,
    scoring,
    training,
    tuning,
    validation,
)
from fraudlens.operators.comparison import ALPHA, RESAMPLES
from fraudlens.operators.evaluation import PerformanceTargets
from fraudlens.operators.features import FeatureRequest, all_features
from fraudlens.operators.models import ForestSize
from fraudlens.operators.requests import (
    FEATURES_ROUTE,
    TRANSACTION_ROUTE,
    get_route_requests,
)
from fraudlens.operators.taxi_features import HOURLY_STATS, TRIP_STATS, VIEWS
from fraudlens.plans.catalogue import ready_made_queries
from fraudlens.plans.features import load_histories
from fraudlens.schemas import TABLES
from fraudlens.session import build_session
from fraudlens.sources.tables import (
    INPUT_FORMATS,
    WRITE_MODES,
    check_locations,
    write_parquet,
)
from fraudlens.sources.topics import (
    START_POSITIONS,
    RecordedTopic,
    Sink,
    Source,
    resolve_topic,
)
from fraudlens.stores.feature_store import FeatureStore
from fraudlens.stores.registry import DEFAULT_MODEL, await_validation, promote_if_better
from fraudlens.stores.run_log import RunLog
from fraudlens.streaming import alerts, loaders, monitors, scorer
from fraudlens.streaming.replay import stream_parquet
from fraudlens.streaming.running import Schedule

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame | None]

# Streaming jobs by source: TOPIC_STREAMS consume a topic, TABLE_STREAMS read new Parquet files of the named table.
TOPIC_STREAMS = {
    "decode": loaders.load_decoded_messages,
    "clean": loaders.load_cleaned_messages,
    "hourly-fraud": monitors.monitor_hourly_fraud,
}
TABLE_STREAMS = {
    HOURLY_STATS.name: partial(loaders.load_current_features, view=HOURLY_STATS),
    TRIP_STATS.name: partial(loaders.load_current_features, view=TRIP_STATS),
    "model_predictions": monitors.monitor_model_quality,
    "scoring_requests": monitors.monitor_request_outcomes,
    "metric_samples": alerts.monitor_alerts,
}

# Option definitions for all commands. Options without a default are required.
OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"help": "location to read"},
    "output": {"help": "location to write"},
    "data": {"help": "folder that holds the platform's tables as NAME.parquet"},
    "store": {"help": "folder of the store of current features"},
    "features": {
        "nargs": "+",
        "default": all_features(*VIEWS),
        "help": "features as VIEW:FEATURE; by default all",
    },
    "registry": {"help": "folder of the model registry"},
    "checkpoint": {"help": "folder in which the stream keeps its position and state"},
    "home": {"help": "folder for the cleaned table, the registry and the checkpoint"},
    "format": {
        "choices": INPUT_FORMATS,
        "default": "auto",
        "help": "auto means Parquet if the path has that word",
    },
    "mode": {
        "choices": WRITE_MODES,
        "default": "overwrite",
        "help": "what to do if the output exists",
    },
    "mirror": {"help": "location of the mirror of raw files"},
    "prefix": {
        "default": "",
        "help": "mirror only the paths that start with this, and cut it off",
    },
    "delivery": {"type": int, "help": "number of the delivery"},
    "end": {"type": datetime.fromisoformat, "help": "end time of the load, in UTC"},
    "rebuild": {
        "action": "store_true",
        "default": False,
        "help": "replace the snapshots instead of upserting",
    },
    "label": {"default": "is_fraud", "help": "the 0/1 label column"},
    "key": {"default": "transaction_id", "help": "the unique id column"},
    "model-name": {
        "default": DEFAULT_MODEL,
        "help": "name of the model in the registry",
    },
    "version": {
        "type": int,
        "default": None,
        "help": "version to use instead of the one in Production",
    },
    "trees": {"type": int, "default": ForestSize.num_trees, "help": "number of trees"},
    "depth": {
        "type": int,
        "default": ForestSize.max_depth,
        "help": "greatest depth of a tree",
    },
    "row-cap": {
        "type": int,
        "default": 0,
        "help": "use at most this many rows; 0 means all",
    },
    "as-challenger": {
        "action": "store_true",
        "default": False,
        "help": "leave the decision to the validation job",
    },
    "target-recall": {
        "type": Fraction,
        "default": PerformanceTargets.min_recall,
        "help": "share of frauds to catch",
    },
    "key-file": {
        "type": Path,
        "help": "file that holds the secret key of the account tokens",
    },
    "run-key": {
        "default": None,
        "help": "names the run, so that a retry registers no second version",
    },
    "gate-run": {
        "type": int,
        "help": "number of the run, so that a retry applies the same decisions",
    },
    "resamples": {
        "type": int,
        "default": RESAMPLES,
        "help": "number of bootstrap resamples",
    },
    "alpha": {
        "type": float,
        "default": ALPHA,
        "help": "significance level of McNemar's test",
    },
    "training-input": {
        "help": "transactions to train on if no serving model is saved yet"
    },
    "source": {"help": "topic to read: kafka://host:port/name or a folder"},
    "sink": {"help": "topic to write: kafka://host:port/name or a folder"},
    "recorded": {
        "action": "store_true",
        "default": False,
        "help": "the source folder holds a Parquet message log",
    },
    "kafka-options": {
        "type": Path,
        "default": None,
        "help": "file of name=value lines for the Kafka connector",
    },
    "start": {
        "choices": START_POSITIONS,
        "default": "latest",
        "help": "where a stream without a checkpoint begins",
    },
    "intake": {
        "type": int,
        "default": None,
        "help": "most messages (Kafka) or files (folder) per batch",
    },
    "duration": {
        "type": float,
        "default": 180.0,
        "help": "seconds to run; 0 works off what is there and stops",
    },
    "trigger": {"type": float, "default": 5.0, "help": "seconds between batches"},
    "forget-after": {
        "type": float,
        "default": None,
        "help": "hours of delay to keep state for; by default any",
    },
    "state-partitions": {
        "type": int,
        "default": None,
        "help": "parts of a new stream's state; else the shuffle width",
    },
    "job": {"choices": tuple(TOPIC_STREAMS), "help": "what to do with the messages"},
    "table": {
        "choices": tuple(TABLE_STREAMS),
        "help": "which table the arriving files belong to",
    },
    "name": {
        "choices": sorted(ready_made_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "save": {
        "default": None,
        "help": "write the result to this new Parquet table instead of showing its start",
    },
}
_TOPIC_INPUT = ("source", "recorded", "kafka-options")
_SCHEDULE = ("duration", "trigger")
_STATE = ("forget-after", "state-partitions")
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fraudlens").setLevel(logging.INFO)
    job, _ = _COMMANDS[args.command]
    try:
        report_df = job(build_session(f"fraudlens {args.command}"), args)
        if report_df is not None:
            report_df.show(truncate=False)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fraudlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in OPTIONS[option],
                **OPTIONS[option],
            )
    return parser


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


@_register_command("mirror", "input", "output", "prefix", "format")
def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Sync a mirror with a directory of CSV files or a Parquet archive of them."""
    mirror.sync_mirror(spark, args.input, args.output, args.prefix, args.format)


@_register_command("land-mirror", "mirror", "output")
def _land_mirror(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a typed table from the days that changed in a mirror."""
    ingest.land_mirror(spark, args.mirror, args.output)


@_register_command("ingest", "input", "mirror", "output", "prefix", "format")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Sync a mirror with its source, then update the typed table from the mirror."""
    ingest.mirror_and_land(
        spark, args.input, args.mirror, args.output, args.prefix, args.format
    )


@_register_command("quarantine-lines", "input", "output")
def _quarantine_lines(spark: SparkSession, args: Namespace) -> None:
    """Quarantine raw CSV lines that fail schema validation, with their source file and errors."""
    ingest.quarantine_lines(spark, args.input, args.output)


@_register_command("land", "input", "output")
def _land(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of raw CSV files into a single typed table."""
    ingest.land_files(spark, args.input, args.output)


@_register_command("clean", "input", "output", "format", "mode")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw transactions and write them to a Parquet table."""
    cleaning.clean_table(spark, args.input, args.output, args.format, args.mode)


@_register_command("pseudonymise", "input", "output", "key-file", "format")
def _pseudonymise(spark: SparkSession, args: Namespace) -> None:
    """Clean raw transactions and write them with account names replaced by keyed tokens."""
    secret_key = args.key_file.read_bytes().rstrip(b"\r\n")
    cleaning.pseudonymise_table(spark, args.input, args.output, secret_key, args.format)


@_register_command("quarantine", "input", "output", "format")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine rows rejected during cleaning, with the rejection reason."""
    cleaning.quarantine(spark, args.input, args.output, args.format)


@_register_command("append-delivery", "input", "output", "delivery", "format")
def _append_delivery(spark: SparkSession, args: Namespace) -> None:
    """Clean one delivery and append it to a table idempotently."""
    cleaning.append_delivery(spark, args.input, args.output, args.delivery, args.format)


@_register_command("prepare", "input", "output")
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Copy a CSV table, dropping rows with missing values."""
    ingest.prepare_table(spark, args.input, args.output)


@_register_command("training-set", "data", "input", "output", "features")
def _training_set(spark: SparkSession, args: Namespace) -> None:
    """Add features to a table of entity keys and timestamps using a point-in-time join."""
    request = FeatureRequest(VIEWS, args.features)
    histories = load_histories(spark, args.data)
    _run_transform(
        spark, args, lambda entity_df: request.historical(entity_df, histories)
    )


@_register_command("load-features", "data", "store", "end", "rebuild")
def _load_features(spark: SparkSession, args: Namespace) -> None:
    """Materialise features into the feature store up to the given end time."""
    store = FeatureStore(spark, args.store, VIEWS, load_histories(spark, args.data))
    (store.rebuild if args.rebuild else store.refresh)(args.end)


@_register_command("lookup-features", "data", "store", "input", "output", "features")
def _lookup_features(spark: SparkSession, args: Namespace) -> None:
    """Join the feature store's current values to a table of entity keys."""
    store = FeatureStore(spark, args.store, VIEWS, load_histories(spark, args.data))
    _run_transform(
        spark, args, lambda entity_df: store.lookup(entity_df, args.features)
    )


@_register_command("train-baseline", "input", "registry", "label", "key")
def _train_baseline(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the logistic regression baseline."""
    baseline.train_baseline(spark, _numeric_table(args), args.registry)


@_register_command("evaluate-baseline", "input", "registry", "label", "key")
def _evaluate_baseline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the saved baseline on an entire table."""
    return baseline.evaluate_baseline(spark, _numeric_table(args), args.registry)


@_register_command("undersample", "input", "output", "label", "key")
def _undersample(spark: SparkSession, args: Namespace) -> None:
    """Write a balanced copy of a numeric table by undersampling the majority class."""
    balancing.undersample_table(spark, _numeric_table(args), args.output)


@_register_command("oversample", "input", "output", "label", "key")
def _oversample(spark: SparkSession, args: Namespace) -> None:
    """Write a balanced copy of a numeric table by adding synthetic fraud rows."""
    balancing.oversample_table(spark, _numeric_table(args), args.output)


@_register_command("compare-balancing", "input", "registry", "label", "key")
def _compare_balancing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare four class-balancing strategies for the baseline and register the best model as a challenger."""
    return balancing.compare_strategies(spark, _numeric_table(args), args.registry)


@_register_command(
    "train",
    "input",
    "registry",
    "model-name",
    "trees",
    "depth",
    "row-cap",
    "as-challenger",
    "run-key",
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the random forest fraud model, register it, and promote or archive it."""
    training.train_forest(
        spark,
        args.input,
        args.registry,
        size=ForestSize(args.trees, args.depth),
        policy=await_validation if args.as_challenger else promote_if_better,
        model_name=args.model_name,
        row_cap=args.row_cap,
        run_key=args.run_key,
    )


@_register_command("validate", "input", "registry", "model-name", "resamples", "alpha")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the challenger against the champion and update their registry stages."""
    validation.validate(
        spark, args.input, args.registry, args.model_name, args.resamples, args.alpha
    )


@_register_command(
    "retrain", "input", "registry", "model-name", "trees", "depth", "run-key"
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a challenger, then validate it."""
    size = ForestSize(args.trees, args.depth)
    validation.retrain(
        spark, args.input, args.registry, args.run_key, args.model_name, size
    )


@_register_command("search", "input", "registry", "model-name")
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search over random forest sizes and register the best model as a challenger."""
    return training.search_forest_sizes(
        spark, args.input, args.registry, model_name=args.model_name
    )


@_register_command("compare-families", "input", "registry", "model-name")
def _compare_families(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees, and register the best model as a challenger."""
    return tuning.compare_families(spark, args.input, args.registry, args.model_name)


@_register_command(
    "tune-cut", "input", "registry", "target-recall", "model-name", "trees", "depth"
)
def _tune_threshold(spark: SparkSession, args: Namespace) -> None:
    """Train the random forest, tune its decision threshold to a target recall, and register it as a challenger."""
    size = ForestSize(args.trees, args.depth)
    tuning.train_with_tuned_threshold(
        spark,
        args.input,
        args.registry,
        args.target_recall,
        size,
        model_name=args.model_name,
    )


@_register_command("backtest", "input", "trees", "depth")
def _backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest weekly retraining on cleaned transactions."""
    return training.backtest(spark, args.input, size=ForestSize(args.trees, args.depth))


@_register_command("gate", "input", "registry", "gate-run", "resamples", "alpha")
def _gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promote or archive the challengers of all models based on their stored predictions."""
    return validation.run_promotion_gate(
        spark.read.parquet(args.input),
        args.registry,
        args.gate_run,
        args.resamples,
        args.alpha,
    )


@_register_command("log-runs", "input", "output")
def _log_runs(spark: SparkSession, args: Namespace) -> None:
    """Append a table of training runs to a run log."""
    RunLog(spark, args.output).append(spark.read.parquet(args.input))


@_register_command("score", "input", "output", "registry", "model-name", "version")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a transaction table with a registered random forest."""
    scoring.score_table(
        spark,
        args.input,
        args.output,
        args.registry,
        args.model_name,
        version=args.version,
    )


@_register_command("train-serving", "input", "registry")
def _train_serving(spark: SparkSession, args: Namespace) -> None:
    """Train and save the compact random forest used by the scoring service."""
    scoring.train_serving_model(spark, args.input, args.registry)


@_register_command("score-requests", "input", "output", "registry", "training-input")
def _score_requests(spark: SparkSession, args: Namespace) -> None:
    """Validate and score the transaction requests in a request log."""

    def score_requests(request_log_df: DataFrame) -> DataFrame:
        requests_df = get_route_requests(request_log_df, TRANSACTION_ROUTE)
        return scoring.score_transaction_requests(
            requests_df, args.registry, args.training_input
        )

    _run_transform(spark, args, score_requests)


@_register_command("score-feature-lists", "input", "output", "registry")
def _score_feature_lists(spark: SparkSession, args: Namespace) -> None:
    """Score the feature-list requests in a request log with the saved baseline."""

    def score_requests(request_log_df: DataFrame) -> DataFrame:
        return baseline.score_feature_requests(
            get_route_requests(request_log_df, FEATURES_ROUTE), args.registry
        )

    _run_transform(spark, args, score_requests)


@_register_command("publish", "input", "sink", "kafka-options")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a transaction table to a topic as JSON messages."""
    scorer.publish_table(spark, args.input, _build_topic_sink(args.sink, args))


@_register_command(
    "score-stream",
    *_TOPIC_INPUT,
    "sink",
    "registry",
    "checkpoint",
    "model-name",
    "start",
    "intake",
    *_SCHEDULE,
)
def _score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score messages from a topic with the Production model."""
    scorer.score_stream(
        spark,
        _source(args),
        _build_topic_sink(args.sink, args),
        args.registry,
        args.checkpoint,
        model_name=args.model_name,
        start=args.start,
        schedule=_build_schedule(args),
        intake=args.intake,
    )


@_register_command(
    "follow-files", "input", "output", "checkpoint", "intake", *_SCHEDULE
)
def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw CSV files as they arrive."""
    schedule = _build_schedule(args)
    loaders.load_new_files(
        spark,
        args.input,
        args.output,
        args.checkpoint,
        schedule,
        files_per_batch=args.intake,
    )


@_register_command(
    "follow-topic",
    "job",
    *_TOPIC_INPUT,
    "output",
    "checkpoint",
    "start",
    "intake",
    *_STATE,
    *_SCHEDULE,
)
def _stream_topic(spark: SparkSession, args: Namespace) -> None:
    """Decode, clean or aggregate transaction messages from a topic."""
    messages_df = _source(args).subscribe(
        spark, args.checkpoint, args.start, args.intake
    )
    TOPIC_STREAMS[args.job](
        messages_df, args.output, args.checkpoint, _build_stateful_schedule(args)
    )


@_register_command(
    "follow-table", "table", "input", "output", "checkpoint", *_STATE, *_SCHEDULE
)
def _stream_table(spark: SparkSession, args: Namespace) -> None:
    """Keep features, model quality, request outcomes or alerts up to date from arriving Parquet files."""
    stream_df = stream_parquet(spark, args.input, TABLES[args.table])
    TABLE_STREAMS[args.table](
        stream_df, args.output, args.checkpoint, _build_stateful_schedule(args)
    )


@_register_command(
    "end-to-end", "input", *_TOPIC_INPUT, "sink", "home", "run-key", *_SCHEDULE
)
def _end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Clean raw files, train a random forest and use it to score messages from a topic."""
    sink = _build_topic_sink(args.sink, args)
    end_to_end.clean_train_and_score(
        spark,
        args.input,
        _source(args),
        sink,
        args.home,
        args.run_key,
        _build_schedule(args),
    )


@_register_command("query", "name", "data", "save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on a directory of tables."""
    result_df = ready_made_queries()[args.name](spark, args.data)
    if args.save is None:
        return result_df
    write_parquet(result_df, args.save, "errorifexists")
    return None


def _run_transform(
    spark: SparkSession, args: Namespace, transform: Callable[[DataFrame], DataFrame]
) -> None:
    check_locations(spark, args.input, args.output)
    write_parquet(transform(spark.read.parquet(args.input)), args.output)


def _numeric_table(args: Namespace) -> baseline.NumericTable:
    return baseline.NumericTable(args.input, args.label, args.key)


def _build_topic_sink(location: str, args: Namespace) -> Sink:
    lines = args.kafka_options.read_text().splitlines() if args.kafka_options else []
    return resolve_topic(
        location,
        dict(
            line.split("=", 1)
            for line in lines
            if "=" in line and not line.startswith("#")
        ),
    )


def _source(args: Namespace) -> Source:
    return (
        RecordedTopic(args.source)
        if args.recorded
        else _build_topic_sink(args.source, args)
    )


def _build_schedule(args: Namespace) -> Schedule:
    duration = timedelta(seconds=args.duration) if args.duration else None
    return Schedule(duration, trigger_interval=timedelta(seconds=args.trigger))


def _build_stateful_schedule(args: Namespace) -> Schedule:
    watermark_delay = timedelta(hours=args.forget_after) if args.forget_after else None
    return replace(
        _build_schedule(args),
        forget_after=watermark_delay,
        state_partitions=args.state_partitions,
    )
