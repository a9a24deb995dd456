"""Tests for the CLI and for reports run against a persisted data lake."""

from datetime import UTC, datetime, timedelta

import pytest

from tests import awkward
from tests.builders import (
    append_bronze,
    csv_line,
    trip,
    parse_utc,
    write_csv,
    write_lines,
)
from tests.comparison import assert_matches_sql
from tripmill.cli import EXIT_BAD_DATA, MODELS, STREAMS, main
from tripmill.plans.reports import REPORTS, run_report
from tripmill.queries.dataset import SNAPSHOT_DATE
from tripmill.queries.sql import load_statements
from tripmill.sources.layers import LakePaths


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def count(spark):
    return lambda path: spark.read.parquet(str(path)).count()


@pytest.fixture(scope="module")
def awkward_lake(spark, run, tmp_path_factory) -> LakePaths:
    root = tmp_path_factory.mktemp("lake")
    append_bronze(spark, f"{root}/bronze", awkward.generate_trips())
    assert run("nightly", tmp_path_factory.mktemp("landing"), root, "--retries", 0) == 0
    return LakePaths.under(str(root))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_persisted_layers_match_sql_on_raw_data(
    spark, awkward_lake, awkward_dir, name
):
    report_df = run_report(spark, awkward_lake, name, SNAPSHOT_DATE)
    assert report_df.collect()
    if name in load_statements():
        assert_matches_sql(report_df, load_statements()[name], awkward_dir)


def test_pipeline_stages_run_individually(
    spark, run, count, landing, lake, tmp_path, capsys
):
    root = tmp_path / "lake"
    write_csv(
        landing / "a.csv", [trip()] * 9 + [trip(pickup_datetime="2023-03-08T11:00:00")]
    )
    assert run("ingest", landing, lake.bronze, "--checkpoint", lake.state) == 0
    assert run("silver", lake.bronze, lake.silver, lake.quarantine) == 0
    assert run("replay", lake.quarantine, lake.silver) == 0
    assert run("compact", lake.silver) == 0
    assert run("gold", lake.silver, lake.gold) == 0
    assert run("validate", lake.bronze, lake.silver) == 0

    append_bronze(
        spark,
        lake.bronze,
        [trip("2023-04-01 10:00:00", ingested_at=parse_utc("2999-01-01"))],
    )
    assert run("refresh", root, "--since", "2999-01-01") == 0
    assert count(lake.silver) == 11

    report_args = ["report", root, "busiest_zones", "--as-of", "2023-04-01"]
    assert run(*report_args) == 0
    assert "Midharbor|11|132.0|" in capsys.readouterr().out.replace(" ", "")
    assert run(*report_args, "--output", tmp_path / "report") == 0
    assert count(tmp_path / "report") == 1


def test_bad_data_returns_dedicated_exit_code(spark, run, lake):
    append_bronze(spark, lake.bronze, [trip(fare_amount=0.0)])
    assert run("silver", lake.bronze, lake.silver, lake.quarantine) == EXIT_BAD_DATA
    assert run("validate", lake.bronze, lake.silver) == EXIT_BAD_DATA


def test_strict_csv_commands(run, count, landing, lake, tmp_path):
    write_csv(landing / "a.csv", [trip(), trip(trip_id="b", fare_amount="free")])
    write_lines(landing / "b.csv", ["not a header", csv_line(trip())])
    assert run("ingest-checked", landing, lake.bronze, tmp_path / "refused") == 0
    assert run("malformed", landing, tmp_path / "malformed") == 0
    assert run("merge", landing, lake.silver, lake.quarantine) == 0
    assert count(tmp_path / "refused") == count(tmp_path / "malformed") == 1
    assert [count(path) for path in (lake.bronze, lake.silver, lake.quarantine)] == [
        2,
        1,
        1,
    ]


def test_stream_commands(spark, run, count, lake, tmp_path):
    append_bronze(spark, lake.bronze, [trip()])
    assert (
        run("stream-silver", lake.bronze, lake.silver, lake.quarantine, lake.state) == 0
    )
    assert count(lake.silver) == 1
    for job in STREAMS:
        output_dir = tmp_path / job
        assert (
            run(
                "stream",
                lake.bronze,
                output_dir,
                tmp_path / f"{job}-state",
                "--job",
                job,
            )
            == 0
        )
        assert any(output_dir.rglob("*.parquet"))


def test_backfill_and_latest_commands(spark, run, count, lake, tmp_path):
    append_bronze(spark, lake.bronze, [trip(), trip()])
    assert run("backfill", lake.bronze, lake.silver, lake.quarantine) == 0
    assert run("latest", lake.bronze, tmp_path / "latest") == 0
    assert (count(lake.silver), count(tmp_path / "latest")) == (2, 1)


def test_trained_model_scores_new_files(run, count, awkward_lake, landing, tmp_path):
    for model in MODELS:
        options = "--model", model, "--test-from", "2023-03-25"
        assert run("train", awkward_lake.silver, tmp_path / model, *options) == 0
    write_csv(landing / "a.csv", [trip()])
    assert (
        run(
            "score",
            landing,
            tmp_path / "fare/model",
            tmp_path / "out",
            tmp_path / "state",
        )
        == 0
    )
    assert count(tmp_path / "out") == 1


def test_forecast_rain_and_alert_commands(
    spark, run, count, awkward_lake, awkward_dir, tmp_path
):
    period_args = (
        "--start",
        "2022-12-01",
        "--test-from",
        "2023-03-01",
        "--until",
        "2023-03-03",
    )
    assert run("forecast", awkward_lake.gold, tmp_path / "forecast", *period_args) == 0
    borough_count = (
        spark.read.parquet(awkward_lake.silver)
        .select("pickup_borough")
        .distinct()
        .count()
    )
    assert count(tmp_path / "forecast/predictions") == 48 * borough_count

    readings_path = f"{awkward_dir}/rain_readings.parquet"
    assert (
        run("rain", awkward_lake.silver, readings_path, tmp_path / "rain_demand_lift")
        == 0
    )
    paths = awkward_lake.bronze, awkward_lake.silver, tmp_path / "stream_demand_alerts"
    assert (
        run("stream-alerts", *paths, tmp_path / "state", "--watch-from", "2023-03-01")
        == 0
    )
    for name in ("rain_demand_lift", "stream_demand_alerts"):
        output_df = spark.read.parquet(str(tmp_path / name)).drop("month_start")
        assert_matches_sql(output_df, load_statements()[name], awkward_dir)


def test_resent_command_reports_duplicate_file(run, count, landing, tmp_path):
    for name, trip_id in {"a.csv": "a", "a-again.csv": "a", "b.csv": "b"}.items():
        write_csv(landing / name, [trip(trip_id=trip_id)])
    assert run("resent", landing, tmp_path / "resent") == 0
    assert count(tmp_path / "resent") == 1


def test_orc_lake_can_be_built_migrated_and_rolled_back(run, count, landing, tmp_path):
    write_csv(landing / "a.csv", [trip()] * 2)
    orc_root = tmp_path / "orc"
    parquet_root = tmp_path / "parquet"
    assert (
        run("--table-format", "orc", "nightly", landing, orc_root, "--retries", 0) == 0
    )
    assert any(orc_root.rglob("*.orc")) and not any(orc_root.rglob("*.parquet"))
    assert (
        run("migrate", orc_root, parquet_root, "--from", "orc", "--to", "parquet") == 0
    )
    assert count(parquet_root / "silver") == 2
    today = datetime.now(UTC).date()
    assert run("rollback", parquet_root, today - timedelta(days=1), today) == 0
    assert (
        count(parquet_root / "bronze")
        == count(parquet_root / "gold/surge_analysis")
        == 0
    )
