"""The command line: ``python -m isopleth <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isopleth.catalog import JOBS
from isopleth.models import portable, readings, serving, training, tuning
from isopleth.models.bundle import ModelBundle
from isopleth.models.retraining import OPTION_VARIABLES, RetrainOptions, Retrainer
from isopleth.operators.dedup import deduplicate_days_by_station
from isopleth.plans.archive import loading, upkeep
from isopleth.plans.forecasts.explanation import explain_served_forecast
from isopleth.schema import AS_OF_DATE, DAILY_SCHEMA
from isopleth.session import build_session
from isopleth.sources.csv_files import read_landed_files, read_station_archive
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import (
    open_writable_table,
    read_current_daily,
    read_table,
    read_tables,
    stream_table,
)
from isopleth.streaming import days, intake, revisions, summaries

# The streams that need only the table they follow, and those that follow daily_updates on top of the archive.
APPEND_STREAMS = {
    "drops": (intake.ingest_drops, "csv_drops"),
    "first-readings": (intake.pass_on_once, "obs_hourly"),
    "daily-statistics": (summaries.track_daily_statistics, "obs_hourly"),
    "conditions": (summaries.track_conditions, "obs_hourly"),
    "quality": (summaries.track_quality, "obs_daily"),
    "heatwaves": (revisions.track_heatwaves, "obs_daily"),
}
UPDATE_STREAMS = {
    "days": days.upsert_days,
    "drift": summaries.track_drift,
    "forecasts": revisions.refresh_forecasts,
}


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job of the catalogue with its default settings."""
    job = JOBS[args.job]
    depends_on_today = "as_of" in inspect.signature(job).parameters
    return (
        job(spark, args.data, as_of=args.as_of)
        if depends_on_today
        else job(spark, args.data)
    )


def append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the landed CSV files to the two archives."""
    drops = read_landed_files(spark, args.landing) if args.landing else None
    return loading.append_all_drops(spark, args.data, args.store or args.data, drops)


def import_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a new station to a data folder, from archives kept as CSV files."""
    paths = {
        grain: path
        for grain, path in (("days", args.daily), ("hours", args.hourly))
        if path
    }
    return loading.import_station(spark, args.data, args.station_id, paths)


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the latest fetch into the daily archive."""
    archive = open_writable_table(
        spark, args.data, "obs_daily", args.store or args.data
    )
    return upkeep.merge_into(archive, read_table(spark, args.data, "daily_updates"))


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extend each station's daily archive from its last day."""
    archive = open_writable_table(
        spark, args.data, "obs_daily", args.store or args.data
    )
    stations, updates = read_tables(spark, args.data, "stations", "daily_updates")
    return upkeep.refresh(archive, stations, updates, args.as_of, args.default_start)


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write recent readings as CSV."""
    hourly = read_table(spark, args.data, "obs_hourly")
    return upkeep.extract_readings(
        hourly, args.csv, args.measures, args.as_of, args.days_back, args.since
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, fit and save the daily models. --data may also name one station's archive as a CSV file."""
    if args.data.lower().endswith(".csv"):
        daily = read_station_archive(spark, args.data, DAILY_SCHEMA)
    else:
        daily = read_table(spark, args.data, "obs_daily")
    return training.train(daily, args.models, args.overwrite, args.trials)


def train_from_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save the models that learn from readings. --trials 0 takes the default settings."""
    return readings.train(
        *read_tables(spark, args.data, "obs_hourly", "obs_daily"),
        args.models,
        args.trials,
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain the stations that the latest fetch triggers, or those that are overdue."""
    options = RetrainOptions.for_scheduled_run(
        **{name: getattr(args, name) for name in ("as_of", *OPTION_VARIABLES)}
    )
    retrainer = Retrainer(spark, args.data, args.store or args.data, options)
    return retrainer.overdue() if args.overdue else retrainer.on_new_data()


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast five days for every station, from the models of its last retraining or else the network's."""
    stations, daily = read_tables(spark, args.data, "stations", "obs_daily")
    run_log = StoredTable(spark, f"{args.store or args.data}/retrain_log")
    retrained = (
        serving.retrained_stations(run_log.read(), args.as_of)
        if run_log.exists()
        else None
    )
    served = serving.serve(
        stations,
        deduplicate_days_by_station(daily),
        ModelBundle(spark, args.models),
        args.as_of,
        retrained,
    )
    return explain_served_forecast(served, daily) if args.explain else served


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show which of the saved models can be loaded."""
    return ModelBundle(spark, args.models).describe()


def score_onnx(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the daily archive with ONNX files."""
    return portable.score_with_onnx(read_current_daily(spark, args.data), args.onnx)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a stored table current. Without --every, catch up with what has arrived and stop."""
    if args.stream in APPEND_STREAMS:
        build, table = APPEND_STREAMS[args.stream]
        job = build(stream_table(spark, args.data, table), args.folder)
    else:
        inputs = read_table(spark, args.data, "obs_daily"), stream_table(
            spark, args.data, "daily_updates"
        )
        if args.stream in UPDATE_STREAMS:
            job = UPDATE_STREAMS[args.stream](*inputs, args.folder)
        else:
            bundle = ModelBundle(spark, args.models or f"{args.data}/models")
            job = revisions.score_arrivals(*inputs, bundle, args.folder)
    if args.every is None:
        return job.catch_up()
    job.start(args.every).awaitTermination()
    return job.read()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isopleth", description="Jobs for a network of weather stations."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--data": {"required": True, "help": "the folder of input tables"},
        "--out": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
        "--store": {"help": "where changed tables are kept (default: the data folder)"},
        "--models": {"required": True, "help": "the folder of saved models"},
        "--onnx": {"required": True, "help": "the folder of ONNX files"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": AS_OF_DATE,
            "help": "the job's today (default: %(default)s)",
        },
    }

    def command(handler, *options: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        for option in options:
            sub.add_argument(option, **shared[option])
        return sub

    sub = command(run, "--data", "--out", "--as-of")
    sub.add_argument("job", choices=JOBS, metavar="job", help="one of: %(choices)s")

    sub = command(import_csv, "--data", "--out")
    sub.add_argument("--station-id", type=int, default=1)
    sub.add_argument("--daily", help="the station's daily archive")
    sub.add_argument("--hourly", help="the station's hourly archive")

    sub = command(append, "--data", "--out", "--store")
    sub.add_argument(
        "--landing",
        help="read files under grain=<grain>/station_id=<id> here, not the table csv_drops",
    )

    command(merge, "--data", "--out", "--store")

    sub = command(refresh, "--data", "--out", "--store", "--as-of")
    sub.add_argument(
        "--default-start", type=date.fromisoformat, default=upkeep.DEFAULT_START
    )

    sub = command(extract, "--data", "--out", "--as-of")
    sub.add_argument("--csv", required=True, help="the new folder for the CSV files")
    sub.add_argument("--measures", nargs="+", default=upkeep.EXTRACT_MEASURES)
    start = sub.add_mutually_exclusive_group()
    start.add_argument("--days-back", type=int, default=upkeep.EXTRACT_DAYS)
    start.add_argument("--since", type=date.fromisoformat)

    sub = command(train, "--data", "--out", "--models")
    sub.add_argument(
        "--overwrite",
        action="store_true",
        help="replace the models that the folder already holds",
    )
    sub.add_argument("--trials", type=int, default=tuning.FULL_TRIALS)

    sub = command(train_from_readings, "--data", "--out", "--models")
    sub.add_argument("--trials", type=int, default=readings.FULL_TRIALS)

    sub = command(retrain, "--data", "--out", "--store", "--as-of")
    sub.add_argument(
        "--overdue",
        action="store_true",
        help="choose stations by the age of their models",
    )
    sub.add_argument(
        "--force",
        action=argparse.BooleanOptionalAction,
        help="retrain every station with fetched rows",
    )
    for option, name, meaning in (
        ("--trials", "n_trials", "settings to try per horizon"),
        ("--days-back", "days_back", "days of the fetch to use"),
        ("--min-samples", "min_new_days", "new days that trigger a station"),
        (
            "--min-days-newer",
            "min_days_newer",
            "days that the fetch must reach past the archive",
        ),
    ):
        sub.add_argument(
            option,
            dest=name,
            type=int,
            help=f"the number of {meaning}; or set {OPTION_VARIABLES[name]}",
        )

    sub = command(forecast, "--data", "--out", "--store", "--models", "--as-of")
    sub.add_argument(
        "--explain",
        action="store_true",
        help="return each day's contributions, range and analogues",
    )

    command(status, "--out", "--models")
    command(score_onnx, "--data", "--out", "--onnx")

    sub = command(stream, "--data", "--out")
    sub.add_argument(
        "stream", choices=[*APPEND_STREAMS, *UPDATE_STREAMS, "predictions"]
    )
    sub.add_argument(
        "--folder",
        required=True,
        help="where the stream keeps its checkpoint and tables",
    )
    sub.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    sub.add_argument(
        "--models",
        help="for predictions: the folder of saved models (default: <data>/models)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("isopleth").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.handler(
        SparkSession.getActiveSession() or build_session(settings=settings), args
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)
