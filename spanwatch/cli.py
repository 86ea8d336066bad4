"""Command-line interface: ingest raw files and run queries, batch jobs and streaming jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spanwatch.jobs.collected_log import (
    COLLECTED_LOG,
    backfill_from_log,
    load_log,
    read_collected_log,
)
from spanwatch.jobs.cycle import STAGES, Cycle
from spanwatch.jobs.events import merge_events, reload_events
from spanwatch.jobs.exploration import explore_log
from spanwatch.jobs.features import (
    build_causal_features,
    build_features_from_stream,
    relabel_features,
    reprocess_raw_feeds,
)
from spanwatch.jobs.history import load_history
from spanwatch.jobs.monitoring import reconcile_outcomes
from spanwatch.jobs.training import (
    retrain_if_better,
    train_per_bridge,
    read_training_view,
)
from spanwatch.jobs.tuning import tune
from spanwatch.jobs.upkeep import compact_tables
from spanwatch.jobs.validation import validate_log
from spanwatch.models.classifier import DEFAULT_SETTINGS, ClassifierSettings
from spanwatch.models.registry import Registry
from spanwatch.operators.pushes import ALL_MESSAGES, TYPE_FILTERS, BoundingBox
from spanwatch.plans import catalog
from spanwatch.session import build_session
from spanwatch.sources.bridge_states import ALL_EVENTS, EventScope
from spanwatch.sources.inputs import read_input, stream_input
from spanwatch.sources.raw import RAW_FORMATS
from spanwatch.storage.warehouse import EVENTS, FEATURES, POSITIONS, Warehouse
from spanwatch.streaming import collector, counts, forecasts, ships, slot_features
from spanwatch.streaming.landing import ingest_files
from spanwatch.streaming.runner import TriggerConfig

JOBS = [
    "load-history",
    "load-log",
    "backfill-log",
    "validate",
    "explore",
    "events",
    "features-from-stream",
    "causal-features",
    "relabel",
    "retrain",
    "tune",
    "train-per-bridge",
]
STREAMS = [
    "collector",
    "live-collector",
    "closed-pushes",
    "live-ships",
    "snapshots",
    "unique-messages",
    "progress",
    "busiest-ships",
    "zone-traffic",
    "slot-features",
    "slot-forecasts",
    "forecast-outcomes",
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spanwatch").setLevel(logging.INFO)
    if options.command == "list":
        _list_queries()
    else:
        options.run(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, handler: Callable, *dir_flags: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        dir_help = {
            "--data": "folder of the input tables",
            "--warehouse": "folder of the results",
        }
        for dir_flag in dir_flags:
            command.add_argument(dir_flag, required=True, help=dir_help[dir_flag])
        return command

    query = add_command("query", _run_query, "--data")
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query.add_argument("--out", help="new folder for the whole result as Parquet")

    cycle = add_command("cycle", _run_cycle, "--data", "--warehouse")
    cycle.add_argument("name", help="name of this cycle; the same name resumes it")
    cycle.add_argument("--stage", choices=STAGES, help="run this stage only")
    for setting, default in asdict(DEFAULT_SETTINGS).items():
        flag = f"--{setting.replace('_', '-')}"
        help_text = f"for training; {default} by default"
        cycle.add_argument(flag, type=type(default), default=default, help=help_text)

    job = add_command("job", _run_job, "--data", "--warehouse")
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--table-version", type=int, default=3, help="to write when relabelling"
    )
    job.add_argument(
        "--threshold", type=float, help="accuracy to exceed when retraining"
    )
    for command in (cycle, job):
        command.set_defaults(**asdict(ALL_EVENTS))
        command.add_argument(
            "--first-day", type=date.fromisoformat, help="of the events to take"
        )
        command.add_argument(
            "--last-day", type=date.fromisoformat, help="by default there is none"
        )
        command.add_argument(
            "--zone", help=f"of the bridges' clocks; {ALL_EVENTS.zone} by default"
        )

    land = add_command("land", _ingest_raw_files, "--data", "--warehouse")
    land.add_argument("format", choices=RAW_FORMATS)
    land.add_argument("folder", help="folder in which the raw files arrive")

    stream = add_command("stream", _run_stream, "--data", "--warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream.add_argument(
        "--types", choices=TYPE_FILTERS, help="message types for the collector"
    )
    stream.add_argument(
        "--box",
        nargs=4,
        type=float,
        action="append",
        default=[],
        metavar=tuple(field.upper() for field in BoundingBox._fields),
        help="area for the collector, in degrees; may be repeated",
    )
    for command in (job, stream):
        command.add_argument(
            "--collected", action="store_true", help="read the log of `load-log`"
        )
    for command in (cycle, job, stream):
        command.add_argument(
            "--model-version", type=int, help="to score with; else the newest"
        )
    for command in (land, stream):
        command.add_argument(
            "--every", type=_parse_seconds, help="seconds per batch; else catch up"
        )
        command.add_argument(
            "--timeout", type=_parse_seconds, help="seconds after which to stop"
        )

    add_command("repair", _repair_tables, "--warehouse")
    add_command("settle", _reconcile_outcomes, "--warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("models", _list_models, "--warehouse")
    add_command("report", _show_report, "--warehouse").add_argument("name")
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _scope(options: argparse.Namespace) -> EventScope:
    return EventScope(options.first_day, options.last_day, options.zone)


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:<33}{query.__doc__.splitlines()[0]}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write the full result."""
    result = catalog.get_all_queries()[options.name](spark, options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _run_cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Collect, backfill, build features, train and score."""
    settings = ClassifierSettings(
        **{name: getattr(options, name) for name in asdict(DEFAULT_SETTINGS)}
    )
    warehouse = Warehouse(spark, options.warehouse)
    scope = _scope(options)
    cycle = Cycle(
        warehouse, options.data, options.name, settings, scope, options.model_version
    )
    cycle.run(options.stage).show()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch job that is not part of the cycle, and show the first rows of its result."""
    warehouse = Warehouse(spark, options.warehouse)
    positions = warehouse.table(POSITIONS)
    events = warehouse.table(EVENTS)

    def load_input(name: str) -> DataFrame:
        if name == "vessel_log" and options.collected:
            return read_collected_log(warehouse)
        return read_input(spark, options.data, name)

    def load_event_sources() -> tuple[DataFrame, DataFrame, EventScope]:
        return load_input("bridge_events"), load_input("bridge_feeds"), _scope(options)

    match options.name:
        case "load-history":
            result = load_history(warehouse, load_input("backfill_lines"))
        case "load-log":
            result = load_log(warehouse)
        case "backfill-log":
            result = backfill_from_log(positions, load_input("vessel_log"))
        case "validate":
            result = validate_log(warehouse, load_input("vessel_log"))
        case "explore":
            result = explore_log(
                warehouse, load_input("vessel_log"), load_input("bridges")
            )
        case "events":
            result = merge_events(warehouse, *load_event_sources())
        case "features-from-stream":
            result = build_features_from_stream(warehouse, events.read())
        case "causal-features":
            sources = positions.read(), load_input("bridges"), events.read()
            result = build_causal_features(warehouse, *sources)
        case "relabel":
            scoped_events = reload_events(warehouse, *load_event_sources())
            result = relabel_features(
                warehouse, scoped_events, options.table_version
            ).read()
        case "retrain":
            inputs = map(
                load_input, ["ais_messages", "bridge_feeds", "bridge_events", "bridges"]
            )
            reprocess_raw_feeds(
                scratch := Warehouse.scratch(spark), *inputs, _scope(options)
            )
            new_features = scratch.table(FEATURES).read()
            baseline_args = (options.threshold, options.model_version)
            result = retrain_if_better(
                warehouse, Registry(warehouse), new_features, *baseline_args
            )
        case "tune":
            result = tune(warehouse, read_training_view(warehouse)).filter("is_best")
        case "train-per-bridge":
            result = train_per_bridge(warehouse)
    result.show(truncate=False)


def _ingest_raw_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a folder's new raw files to their input table."""
    warehouse = Warehouse(spark, options.warehouse)
    trigger = TriggerConfig(options.every, options.timeout)
    ingest_files(
        warehouse, options.folder, RAW_FORMATS[options.format], options.data, trigger
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    warehouse = Warehouse(spark, options.warehouse)
    trigger = TriggerConfig(options.every, options.timeout)
    boxes = [BoundingBox(*bounds) for bounds in options.box]
    subscription = replace(TYPE_FILTERS.get(options.types, ALL_MESSAGES), boxes=boxes)

    def read_stream(table: str = "ais_messages"):
        return stream_input(spark, options.data, table, options.files_per_batch)

    def read_bridges():
        return read_input(spark, options.data, "bridges")

    match options.name:
        case "collector":
            collector.collect(warehouse, read_stream(), trigger, subscription)
        case "live-collector":
            live_trigger = TriggerConfig(
                options.every or collector.LIVE_TRIGGER.every, options.timeout
            )
            collector.collect_live(warehouse, read_stream(), live_trigger, subscription)
        case "closed-pushes":
            ships.keep_closed_pushes(warehouse, read_stream(), trigger)
        case "live-ships":
            ships.stream_live_ships(warehouse, read_stream(), trigger)
        case "snapshots":
            ships.stream_snapshots(warehouse, read_stream(), trigger)
        case "unique-messages":
            ships.stream_unique_messages(warehouse, read_stream(), trigger)
        case "progress":
            counts.stream_progress(warehouse, read_stream(), trigger)
        case "busiest-ships":
            counts.keep_busiest_ships(warehouse, read_stream(), trigger)
        case "zone-traffic":
            counts.keep_zone_traffic(warehouse, read_stream(), read_bridges(), trigger)
        case "slot-features":
            log = (
                warehouse.table(COLLECTED_LOG)
                if options.collected
                else read_stream("vessel_log")
            )
            slot_features.keep_slot_features(warehouse, log, read_bridges(), trigger)
        case "slot-forecasts":
            model = Registry(warehouse).load(options.model_version)
            forecasts.stream_slot_forecasts(warehouse, model, trigger)
        case "forecast-outcomes":
            predictions = read_stream("bridge_predictions")
            state_changes = read_stream("bridge_events")
            forecasts.stream_forecast_outcomes(
                warehouse, predictions, state_changes, trigger
            )


def _repair_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover rows lost to failed table writes from the collector's log."""
    inserted = collector.repair_from_log(Warehouse(spark, options.warehouse))
    print(f"Inserted {inserted.count()} positions")


def _reconcile_outcomes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct the recorded outcomes of forecast windows that have ended."""
    warehouse = Warehouse(spark, options.warehouse)
    reconciled = reconcile_outcomes(warehouse, warehouse.table(EVENTS).read())
    print(f"Corrected {reconciled.filter('was_changed').count()} outcomes")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the tables' small files, and print the folders that may now be deleted."""
    for obsolete_dir in compact_tables(Warehouse(spark, options.warehouse)):
        print(obsolete_dir)


def _list_models(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the registered model versions with their settings and test metrics."""
    registry = Registry(Warehouse(spark, options.warehouse))
    for version in range(1, registry.latest_version() + 1):
        model_card = registry.card(version)
        print(version, model_card.settings, model_card.metrics)


def _show_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of the latest version of a report."""
    warehouse = Warehouse(spark, options.warehouse)
    available = warehouse.report_names()
    if options.name not in available:
        raise SystemExit(
            f"No report {options.name!r}. There are: {', '.join(available) or 'none'}"
        )
    warehouse.read_report(options.name).show(50, truncate=False)
