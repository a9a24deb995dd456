"""Run the trip jobs from a shell or a scheduler."""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tripmill.models import demand_forecast, duration, fare
from tripmill.operators.csv_lines import parse_lines, resent_files
from tripmill.operators.insights import rain_demand_lift
from tripmill.operators.silver import split_by_pickup_date
from tripmill.plans import bronze, corrections, nightly, refresh
from tripmill.plans.compaction import TARGET_ROWS, compact_silver
from tripmill.plans.gold import build_gold, renew_surge
from tripmill.plans.guards import DataQualityError, validate_layers
from tripmill.plans.migration import migrate_lake
from tripmill.plans.reports import REPORTS, run_report
from tripmill.plans.rollback import roll_back_loads
from tripmill.plans.silver import append_passing_loads, build_latest_trips, build_silver
from tripmill.schema import RAIN_READING
from tripmill.session import get_session
from tripmill.sources.landing import FILE_FORMATS, read_lines
from tripmill.sources.layers import LakePaths, bronze_table, gold_table, silver_table
from tripmill.sources.tables import FORMAT_SETTING, WRITE_MODES, Table
from tripmill.streaming import aggregates, records, revenue
from tripmill.streaming.scoring import score_landing_files

log = logging.getLogger("tripmill")

# Exit code for data quality failures, so a scheduler knows that retrying will not help.
EXIT_BAD_DATA = 3

MODELS = {"fare": fare.train_and_test, "duration": duration.train_and_test}
STREAMS = {
    "hourly-demand": aggregates.stream_hourly_demand,
    "rejection-windows": aggregates.stream_rejection_windows,
    "distinct-records": records.stream_distinct_records,
    "vendor-revenue": revenue.stream_vendor_revenue,
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all landing files into bronze, or only new files if a checkpoint is given."""
    options = {"file_format": args.format, "checkpoint": args.checkpoint}
    bronze.load_bronze(spark, args.landing, args.bronze, args.mode, **options)


def _ingest_checked(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files with a valid header and record the rejected files."""
    bronze.load_checked_files(
        read_lines(spark, args.landing), args.bronze, args.refused
    )


def _find_malformed_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine malformed CSV lines that ingestion would pad, truncate or parse as null."""
    bronze.quarantine_malformed_lines(read_lines(spark, args.landing), args.output)


def _build_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split bronze into silver and quarantine, enforcing the rejection rate threshold."""
    counts = build_silver(spark, args.bronze, args.silver, args.quarantine, args.mode)
    log.info("Rejected %d of %d rows", counts.rejected, counts.total)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each bronze load to silver if it individually passes the rejection rate check."""
    loads_df = append_passing_loads(spark, args.bronze, args.silver, args.quarantine)
    log.info(
        "Held back %d of %d loads",
        loads_df.filter("NOT published").count(),
        loads_df.count(),
    )


def _build_latest_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a silver table with only the latest version of each trip."""
    build_latest_trips(spark, args.bronze, args.silver)


def _build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the three gold tables from silver."""
    build_gold(spark, args.silver, args.gold)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if the silver-to-bronze row count ratio is below the minimum."""
    validate_layers(spark, args.bronze, args.silver)


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, silver, gold and validation in order, with retries."""
    lake = LakePaths.under(args.lake)
    nightly_run = nightly.NightlyRun(
        spark, args.landing, lake, args.run_id, args.incremental, args.format
    )
    nightly_run.run(args.retries)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite only the silver months and gold dates affected by recent loads."""
    lake = LakePaths.under(args.lake)
    months = refresh.refresh_silver_months(spark, lake.bronze, lake.silver, args.since)
    dates = refresh.refresh_gold_dates(spark, lake.silver, lake.gold, args.since)
    renew_surge(spark, lake.silver, lake.gold, dates)
    log.info("Rewrote %d silver months and %d gold dates", len(months), len(dates))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert CSV records into a silver table with one row per trip ID."""
    source_df = parse_lines(read_lines(spark, args.landing))
    changes_df = corrections.merge_into_silver(source_df, args.silver, args.quarantine)
    log.info("Inserted or updated %d trips", changes_df.count())


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move repairable trips from quarantine into silver."""
    recovered_df = corrections.replay_quarantine(spark, args.quarantine, args.silver)
    log.info("Recovered %d trips", recovered_df.count())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the fragmented monthly partitions of silver."""
    log.info(
        "Compacted %d months", len(compact_silver(spark, args.silver, args.target_rows))
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the loads for the given dates in every layer."""
    roll_back_loads(spark, LakePaths.under(args.lake), args.load_dates)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a lake to another table format, verify that rows match, and build gold in the target."""
    source = LakePaths.under(args.source)
    target = LakePaths.under(args.target)
    migrate_lake(spark, source, target, args.source_format, args.target_format)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table with the bronze rows added since the last checkpoint."""
    STREAMS[args.job](
        bronze_table(spark, args.bronze).read_stream(), args.output, args.checkpoint
    )


def _stream_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route the bronze rows added since the last checkpoint to silver or quarantine."""
    stream_df = bronze_table(spark, args.bronze).read_stream()
    records.stream_silver(stream_df, args.silver, args.quarantine, args.checkpoint)


def _stream_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table of hours in which a borough's pickups exceed twice its baseline."""
    stream_df = bronze_table(spark, args.bronze).read_stream()
    history_table = silver_table(spark, args.silver)
    paths = args.output, args.checkpoint
    aggregates.stream_demand_alerts(
        stream_df, history_table.read(), args.watch_from, *paths
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast hourly demand one day ahead and write forecasts and errors to a new directory."""
    hourly_df = gold_table(spark, args.gold, "hourly_demand").read()
    demand_forecast.train_and_test(
        hourly_df, args.start, args.test_from, args.until, args.output
    )


def _analyse_rain_impact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the demand lift from rain using gauge readings and write the result."""
    readings_df = Table(spark, args.readings, RAIN_READING).read()
    rain_demand_lift(
        silver_table(spark, args.silver).read(), readings_df
    ).write.parquet(args.output)


def _find_duplicate_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a list of landing files that duplicate an earlier file under a different name."""
    resent_files(read_lines(spark, args.landing)).write.parquet(args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on silver, evaluate on later trips, and save model and results to a new directory."""
    trips_df = silver_table(spark, args.silver).read()
    MODELS[args.model](*split_by_pickup_date(trips_df, args.test_from), args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a saved fare model to the landing files added since the last checkpoint."""
    score_landing_files(spark, args.landing, args.model, args.output, args.checkpoint)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a lake and write it to Parquet or show its first rows."""
    report_df = run_report(spark, LakePaths.under(args.lake), args.name, args.as_of)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.rows, truncate=40)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``args.run`` to its handler."""
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    parser.add_argument(
        "--table-format", help="the format of all stored tables; parquet by default"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=f"{path_arg} path")
        return subparser

    ingest_parser = add_command("ingest", _ingest, "landing", "bronze")
    ingest_parser.add_argument("--mode", choices=WRITE_MODES, default="append")
    ingest_parser.add_argument("--format", choices=FILE_FORMATS, default="csv")
    ingest_parser.add_argument(
        "--checkpoint", help="load incrementally, keeping progress here"
    )
    add_command("ingest-checked", _ingest_checked, "landing", "bronze", "refused")
    add_command("malformed", _find_malformed_lines, "landing", "output")
    add_command("resent", _find_duplicate_files, "landing", "output")

    silver_parser = add_command(
        "silver", _build_silver, "bronze", "silver", "quarantine"
    )
    silver_parser.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    add_command("backfill", _backfill, "bronze", "silver", "quarantine")
    add_command("latest", _build_latest_silver, "bronze", "silver")
    add_command("gold", _build_gold, "silver", "gold")
    add_command("validate", _validate, "bronze", "silver")

    nightly_parser = add_command("nightly", _run_nightly, "landing", "lake")
    nightly_parser.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="repeat an id to resume its run"
    )
    nightly_parser.add_argument("--format", choices=FILE_FORMATS, default="csv")
    nightly_parser.add_argument("--retries", type=int, default=nightly.RETRIES)
    nightly_parser.add_argument(
        "--incremental", action="store_true", help="process only the new rows"
    )

    refresh_parser = add_command("refresh", _refresh, "lake")
    refresh_parser.add_argument(
        "--since",
        type=_parse_timestamp,
        required=True,
        help="load time, UTC by default",
    )
    add_command("merge", _merge, "landing", "silver", "quarantine")
    add_command("replay", _replay, "quarantine", "silver")
    compact_parser = add_command("compact", _compact, "silver")
    compact_parser.add_argument(
        "--target-rows", type=int, default=TARGET_ROWS, help="rows per file"
    )
    rollback_parser = add_command("rollback", _rollback, "lake")
    rollback_parser.add_argument(
        "load_dates", type=date.fromisoformat, nargs="+", help="dates in UTC"
    )
    migrate_parser = add_command("migrate", _migrate, "source", "target")
    migrate_parser.add_argument("--from", dest="source_format", default="parquet")
    migrate_parser.add_argument("--to", dest="target_format", required=True)

    stream_parser = add_command("stream", _stream, "bronze", "output", "checkpoint")
    stream_parser.add_argument("--job", choices=STREAMS, required=True)
    add_command(
        "stream-silver", _stream_silver, "bronze", "silver", "quarantine", "checkpoint"
    )
    alerts_parser = add_command(
        "stream-alerts", _stream_alerts, "bronze", "silver", "output", "checkpoint"
    )
    alerts_parser.add_argument("--watch-from", type=date.fromisoformat, required=True)

    train_parser = add_command("train", _train, "silver", "output")
    train_parser.add_argument("--model", choices=MODELS, required=True)
    train_parser.add_argument("--test-from", type=date.fromisoformat, required=True)
    add_command("score", _score, "landing", "model", "output", "checkpoint")
    forecast_parser = add_command("forecast", _forecast, "gold", "output")
    for date_option in ("--start", "--test-from", "--until"):
        forecast_parser.add_argument(
            date_option, type=date.fromisoformat, required=True
        )
    add_command("rain", _analyse_rain_impact, "silver", "readings", "output")

    report_parser = add_command("report", _run_report, "lake")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="today by default"
    )
    report_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    report_parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or get_session()
    if args.table_format:
        spark = spark.newSession()
        spark.conf.set(FORMAT_SETTING, args.table_format)
    try:
        args.run(spark, args)
    except DataQualityError as error:
        log.error("%s", error)
        return EXIT_BAD_DATA
    return 0
