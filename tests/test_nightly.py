"""Tests for the nightly run: step order, alerts, retries and resuming after failure."""

import json
import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    append_bronze,
    list_data_files,
    trip,
    parse_utc,
    write_csv,
    write_lines,
)
from tests.comparison import assert_same_rows, collect_rows
from tripmill.plans.accounts import table_sizes
from tripmill.plans.corrections import replay_quarantine
from tripmill.plans.guards import LayerValidationError, RejectionRateError
from tripmill.plans.nightly import NightlyRun
from tripmill.plans.refresh import refresh_silver_months
from tripmill.sources.layers import lake_tables

STEPS = [
    "bronze",
    "silver",
    "hourly_demand",
    "driver_performance",
    "surge_analysis",
    "validation",
]
NO_DELAY = timedelta(0)


@pytest.fixture
def alerts() -> list:
    return []


@pytest.fixture
def night(spark, landing, lake, alerts) -> NightlyRun:
    append_bronze(spark, lake.bronze, [trip()] * 8)
    write_csv(landing / "a.csv", [trip("2023-04-01 09:00:00"), trip(passenger_count=0)])
    return NightlyRun(
        spark, str(landing), lake, "scheduled:02+00", notify=alerts.append
    )


def count_trips_by_table(nightly_run: NightlyRun) -> list[int]:
    """Return the trip counts for bronze, silver, quarantine and the three gold tables."""
    return [
        trip_count
        for _, _, trip_count in collect_rows(
            table_sizes(nightly_run.spark, nightly_run.lake)
        )
    ]


def get_alert_problems(alerts) -> list[tuple[str, str]]:
    return [(alert.stage, alert.problem) for alert in alerts]


def test_each_run_ingests_only_new_files(night, landing, alerts):
    completed_steps = []
    replace(night, on_step=completed_steps.append).attempt()
    assert completed_steps[:2] + completed_steps[5:] == [
        "bronze",
        "silver",
        "validation",
    ]
    assert set(completed_steps) == set(STEPS)
    assert count_trips_by_table(night) == [10, 9, 1, 9, 9, 9]

    write_csv(landing / "b.csv", [trip()])
    replace(night, run_id="the next night").attempt()
    assert count_trips_by_table(night) == [11, 10, 1, 10, 10, 10]
    assert alerts == []


def test_rejection_rate_error_stops_downstream_stages_without_retry(
    night, landing, alerts
):
    write_csv(landing / "b.csv", [trip(passenger_count=0)])
    with pytest.raises(RejectionRateError):
        night.run(retry_delay=NO_DELAY)
    assert count_trips_by_table(night) == [11, 0, 2, 0, 0, 0]
    assert get_alert_problems(alerts) == [("silver", "failed")]


def test_first_run_without_input_files_fails_validation(spark, landing, lake, alerts):
    with pytest.raises(LayerValidationError, match="silver_empty"):
        NightlyRun(spark, str(landing), lake, notify=alerts.append).run(
            retry_delay=NO_DELAY
        )
    assert get_alert_problems(alerts) == [("validation", "failed")]


def test_retries_resume_after_last_completed_step(night, alerts):
    completed_steps = []

    def fail_twice(step: str) -> None:
        completed_steps.append(step)
        if step in ("bronze", "hourly_demand"):
            raise OSError("cut off")

    replace(night, on_step=fail_twice, concurrent=False).run(retry_delay=NO_DELAY)
    assert completed_steps == STEPS
    assert get_alert_problems(alerts) == [("bronze", "failed"), ("gold", "failed")]
    assert count_trips_by_table(night) == [10, 9, 1, 9, 9, 9]


def test_run_fails_after_two_retries_and_new_instance_can_resume(night):
    def always_fail(step: str) -> None:
        raise OSError("cut off")

    with pytest.raises(OSError):
        replace(night, on_step=always_fail, concurrent=False).run(retry_delay=NO_DELAY)
    completed_steps = []
    NightlyRun(
        night.spark,
        night.landing_folder,
        night.lake,
        night.run_id,
        on_step=completed_steps.append,
    ).attempt()
    assert sorted(completed_steps) == sorted(STEPS[3:])
    assert count_trips_by_table(night) == [10, 9, 1, 9, 9, 9]


def test_missed_deadline_alerts_without_failing_run(night, alerts):
    replace(night, deadlines={"silver": NO_DELAY}).attempt()
    assert get_alert_problems(alerts) == [("silver", "overran")]
    assert count_trips_by_table(night) == [10, 9, 1, 9, 9, 9]


def assert_matches_full_rebuild(nightly_run: NightlyRun) -> None:
    tables = lake_tables(nightly_run.spark, nightly_run.lake)
    rows_before_rebuild = {
        name: collect_rows(table.read()) for name, table in tables.items()
    }
    replace(nightly_run, run_id="rebuild").attempt()
    for name, table in tables.items():
        assert_same_rows(rows_before_rebuild[name], collect_rows(table.read()))


def test_incremental_run_matches_full_rebuild_without_rewriting_unaffected_partitions(
    night, landing, lake
):
    def list_march_files() -> set[str]:
        data_files = list_data_files(lake.silver) | list_data_files(lake.gold)
        return {file for file in data_files if "month=3" in file or "2023-03" in file}

    replace(night, incremental=True).attempt()
    initial_march_files = list_march_files()
    replace(night, incremental=True, run_id="nothing new").attempt()
    write_csv(
        landing / "b.csv", [trip("2023-04-01 09:30:00")] * 9 + [trip(passenger_count=0)]
    )
    replace(night, incremental=True, run_id="late trips").attempt()

    assert count_trips_by_table(night) == [20, 18, 2, 18, 18, 18]
    assert list_march_files() == initial_march_files != set()
    assert_matches_full_rebuild(night)


def test_rejected_load_alerts_without_blocking_other_loads(night, landing, alerts):
    write_csv(landing / "history.csv", [trip()] * 90)
    night.attempt()
    write_csv(
        landing / "b.csv", [trip("2023-02-01 09:00:00"), *[trip(passenger_count=0)] * 5]
    )
    replace(night, incremental=True, run_id="refused").attempt()
    assert count_trips_by_table(night) == [106, 99, 6, 99, 99, 99]

    write_csv(landing / "c.csv", [trip()] * 2)
    replace(night, incremental=True, run_id="clean").attempt()
    assert count_trips_by_table(night) == [108, 101, 6, 101, 101, 101]
    assert (
        get_alert_problems(alerts) == [("silver", "refused a load")]
        and "5 of the 6" in alerts[0].detail
    )


def test_incremental_run_does_not_scan_old_loads_or_unaffected_partitions(
    night, landing, lake
):
    night.attempt()
    old_files = [
        *Path(lake.bronze).glob("*.parquet"),
        *Path(lake.silver).glob("*/*=3/*.parquet"),
    ]
    original_contents = {file: file.read_bytes() for file in old_files}
    for file, content in original_contents.items():
        # Zero out the data so reading rows fails. Keep the Parquet footer, which holds the row count.
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\0")
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
        os.utime(file, (1e9, 1e9))
    write_csv(landing / "b.csv", [trip("2023-04-02 09:30:00", fare_amount=30.0)] * 12)
    replace(night, incremental=True, run_id="april only").attempt()

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert count_trips_by_table(night) == [22, 21, 1, 21, 21, 21]
    assert_matches_full_rebuild(night)


def test_incremental_run_adds_no_duplicates_when_previous_run_failed_after_silver(
    night, landing
):
    def fail_after_silver(step: str) -> None:
        if step == "silver":
            raise OSError("cut off")

    night.attempt()
    write_csv(landing / "b.csv", [trip("2023-02-01 09:00:00")] * 2)
    with pytest.raises(OSError):
        replace(
            night, incremental=True, run_id="died", on_step=fail_after_silver
        ).attempt()
    write_csv(landing / "c.csv", [trip()])
    replace(night, incremental=True, run_id="the night after").attempt()
    assert count_trips_by_table(night) == [13, 12, 1, 12, 12, 12]
    assert_matches_full_rebuild(night)


def test_replayed_trips_propagate_to_gold_and_persist_across_rebuilds(
    spark, night, landing, lake
):
    write_csv(
        landing / "b.csv", [trip()] * 9 + [trip(pickup_datetime="03/08/2023 11:00:00")]
    )
    night.attempt()
    replay_quarantine(spark, lake.quarantine, lake.silver)
    write_csv(landing / "c.csv", [trip("2023-04-05 11:00:00")])
    replace(night, incremental=True, run_id="after the replay").attempt()
    assert count_trips_by_table(night) == [21, 20, 1, 20, 20, 20]

    refresh_silver_months(spark, lake.bronze, lake.silver, parse_utc("2023-01-01"))
    assert count_trips_by_table(night) == [21, 20, 1, 20, 20, 20]
    assert_matches_full_rebuild(night)


def test_run_ingests_json_and_alerts_on_hidden_files(spark, landing, lake, alerts):
    for name in ("a.json", "_b.json"):
        write_lines(landing / name, [json.dumps(trip(ingested_at=None))])
    nightly_run = NightlyRun(
        spark, str(landing), lake, file_format="json", notify=alerts.append
    )
    nightly_run.attempt()
    assert count_trips_by_table(nightly_run) == [1, 1, 0, 1, 1, 1]
    assert get_alert_problems(alerts) == [("bronze", "skipped files")]
