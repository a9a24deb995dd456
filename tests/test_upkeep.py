"""Tests for table maintenance: refresh, compaction, merge, rollback, migration and replay."""

from contextlib import contextmanager
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.builders import (
    append_bronze,
    make_bronze_df,
    list_data_files,
    make_silver_df,
    trip,
    parse_utc,
)
from tests.comparison import assert_same_frames, collect_rows
from tests.metrics import max_task_shuffle_read_rows
from tests.settings import settings
from tripmill.operators.gold import GOLD_BUILDERS
from tripmill.operators.silver import rejected_trips
from tripmill.plans.compaction import compact_silver, files_per_month
from tripmill.plans.corrections import merge_into_silver, replay_quarantine
from tripmill.plans.gold import build_gold
from tripmill.plans.migration import MigrationError, migrate_lake
from tripmill.plans.refresh import refresh_gold_dates, refresh_silver_months
from tripmill.plans.rollback import roll_back_loads
from tripmill.plans.silver import build_silver, write_silver
from tripmill.sources.layers import (
    LakePaths,
    gold_table,
    lake_tables,
    quarantine_table,
    silver_table,
)
from tripmill.sources.tables import FORMAT_SETTING, Table

LATER_INGESTED_AT = parse_utc("2023-03-25")
INITIAL_TRIPS = [
    trip("2023-01-05 08:00:00"),
    trip("2023-02-05 08:00:00"),
    trip("2023-01-06 08:00:00"),
]
INCREMENTAL_TRIPS = [
    trip("2023-01-05 08:30:00", fare_amount=20.0, ingested_at=LATER_INGESTED_AT),
    trip("2031-07-19 12:00:00", ingested_at=LATER_INGESTED_AT),
    trip("0001-01-08 12:00:00", ingested_at=LATER_INGESTED_AT),
    trip("2023-02-05 09:00:00", fare_amount=-1.0, ingested_at=LATER_INGESTED_AT),
]


def find_files_containing(path: str, substring: str) -> set[str]:
    matching_files = {file for file in list_data_files(path) if substring in file}
    assert matching_files
    return matching_files


def test_month_refresh_matches_full_rebuild_and_skips_unaffected_months(spark, lake):
    append_bronze(spark, lake.bronze, INITIAL_TRIPS)
    write_silver(spark, lake.bronze, lake.silver)
    february_files = find_files_containing(lake.silver, "pickup_month=2")
    assert (
        refresh_silver_months(spark, lake.bronze, lake.silver, LATER_INGESTED_AT) == []
    )

    append_bronze(spark, lake.bronze, INCREMENTAL_TRIPS)
    for _ in range(2):
        months = refresh_silver_months(
            spark, lake.bronze, lake.silver, LATER_INGESTED_AT
        )
        assert months == [date(1, 1, 1), date(2023, 1, 1), date(2031, 7, 1)]
        assert_same_frames(
            silver_table(spark, lake.silver).read(),
            make_silver_df(spark, INITIAL_TRIPS + INCREMENTAL_TRIPS),
        )
    assert find_files_containing(lake.silver, "pickup_month=2") == february_files


def test_date_refresh_matches_full_rebuild_and_skips_unaffected_dates(spark, lake):
    silver = silver_table(spark, lake.silver)
    silver.write(make_silver_df(spark, INITIAL_TRIPS))
    build_gold(spark, lake.silver, lake.gold)
    unaffected_files = find_files_containing(lake.gold, "2023-01-06")
    assert refresh_gold_dates(spark, lake.silver, lake.gold, LATER_INGESTED_AT) == []

    silver.write(make_silver_df(spark, INCREMENTAL_TRIPS), "append")
    for _ in range(2):
        dates = refresh_gold_dates(spark, lake.silver, lake.gold, LATER_INGESTED_AT)
        assert dates == [date(1, 1, 8), date(2023, 1, 5), date(2031, 7, 19)]
        for name in ("hourly_demand", "driver_performance"):
            stored_df = gold_table(spark, lake.gold, name).read()
            assert_same_frames(stored_df, GOLD_BUILDERS[name](silver.read()))
    assert find_files_containing(lake.gold, "2023-01-06") == unaffected_files


def test_compaction_merges_small_files_and_preserves_rows(spark, lake):
    silver = silver_table(spark, lake.silver)
    for row in INITIAL_TRIPS:
        silver.write(make_silver_df(spark, [row]), "append")
    february_files = find_files_containing(lake.silver, "pickup_month=2")

    assert compact_silver(spark, lake.silver, target_rows=1) == set()
    assert compact_silver(spark, lake.silver) == {"pickup_year=2023/pickup_month=1"}
    assert len(find_files_containing(lake.silver, "pickup_month=1")) == 1
    assert find_files_containing(lake.silver, "pickup_month=2") == february_files
    assert_same_frames(silver.read(), make_silver_df(spark, INITIAL_TRIPS))


@pytest.mark.parametrize(
    ("table_format", "ids"), [("parquet", 700), ("parquet", 1), ("orc", 700)]
)
def test_compaction_limits_task_input_to_max_rows_per_file(
    spark, lake, table_format, ids
):
    rows = [
        trip(f"2023-0{month}-05 08:00:00", trip_id=str(i % ids))
        for month in (1, 2, 3)
        for i in range(700)
    ]
    silver = silver_table(spark, lake.silver)
    trips = make_silver_df(spark, rows)
    with settings(spark, {FORMAT_SETTING: table_format}):
        silver.write(trips.repartition(12))
        compact = partial(compact_silver, spark, lake.silver, target_rows=100)

        assert max_task_shuffle_read_rows(spark, compact) <= 200
        assert [
            month.files for month in files_per_month(spark, lake.silver).collect()
        ] == [4, 4, 4]
        assert_same_frames(silver.read(), trips)


@contextmanager
def losing_partitions_of(path: str, monkeypatch):
    """Simulate a mid-commit failure after the table's old partitions have been deleted."""

    def truncate_and_fail(table, df, partitions, swap=Table._swap_partitions):
        swap(table, df.limit(0) if table.path == path else df, partitions)
        if table.path == path:
            raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Table, "_swap_partitions", truncate_and_fail)
        yield


def test_interrupted_compaction_recovers_within_file_limits(spark, lake, monkeypatch):
    trips = make_silver_df(spark, [trip(trip_id=str(i % 30)) for i in range(45)])
    silver_table(spark, lake.silver).write(trips.repartition(12))
    with losing_partitions_of(lake.silver, monkeypatch):
        compact_silver(spark, lake.silver, target_rows=10)
    compact_silver(spark, lake.silver, target_rows=10)

    compacted_files = list_data_files(lake.silver)
    row_counts = [
        pq.read_metadata(f"{lake.silver}/{file}").num_rows for file in compacted_files
    ]
    assert len(row_counts) <= 5 and max(row_counts) <= 20
    assert_same_frames(silver_table(spark, lake.silver).read(), trips)
    assert compact_silver(spark, lake.silver, target_rows=10) == set()
    assert list_data_files(lake.silver) == compacted_files


def test_interrupted_merge_recovers_without_data_loss(spark, lake, monkeypatch):
    silver_table(spark, lake.silver).write(
        make_silver_df(spark, [trip(), trip(trip_id="b")])
    )
    correction = trip(total_amount=15.0)
    with losing_partitions_of(lake.silver, monkeypatch):
        merge_into_silver(
            make_bronze_df(spark, [correction]), lake.silver, lake.quarantine
        )
    merge_into_silver(make_bronze_df(spark, [correction]), lake.silver, lake.quarantine)
    expected_df = make_silver_df(spark, [correction, trip(trip_id="b")])
    assert_same_frames(silver_table(spark, lake.silver).read(), expected_df)


def build_test_lake(spark, lake: LakePaths, rows: list[dict]) -> LakePaths:
    append_bronze(spark, lake.bronze, rows)
    build_silver(spark, lake.bronze, lake.silver, lake.quarantine, max_rejection_rate=1)
    build_gold(spark, lake.silver, lake.gold)
    return lake


def assert_same_lakes(actual: dict[str, Table], expected: dict[str, Table]) -> None:
    for name, table in expected.items():
        assert_same_frames(actual[name].read(), table.read())


def test_rollback_matches_lake_without_the_load_after_interruption(
    spark, lake, tmp_path, monkeypatch
):
    retained_rows = [
        *INITIAL_TRIPS,
        INCREMENTAL_TRIPS[0] | {"ingested_at": parse_utc("2023-03-26")},
        trip(fare_amount=0.0),
    ]
    build_test_lake(spark, lake, retained_rows + INCREMENTAL_TRIPS)
    unaffected_files = find_files_containing(
        lake.silver, "pickup_month=2"
    ) | find_files_containing(lake.gold, "2023-01-06")
    with losing_partitions_of(lake.silver, monkeypatch):
        roll_back_loads(spark, lake, [LATER_INGESTED_AT.date()])
    for _ in range(2):
        roll_back_loads(spark, lake, [LATER_INGESTED_AT.date()])

    expected_lake = build_test_lake(
        spark, LakePaths.under(str(tmp_path / "other")), retained_rows
    )
    assert_same_lakes(lake_tables(spark, lake), lake_tables(spark, expected_lake))
    assert unaffected_files < list_data_files(lake.silver) | list_data_files(lake.gold)


def test_migration_preserves_all_rows_or_raises(spark, lake, tmp_path):
    build_test_lake(
        spark,
        lake,
        [
            *awkward.generate_trips(200),
            trip(ingested_at=parse_utc("2023-03-09 02:00:00.000001")),
        ],
    )
    target = LakePaths.under(str(tmp_path / "target"))
    source_files = list_data_files(lake.silver)
    # JSON output truncates timestamps to millisecond precision.
    with pytest.raises(MigrationError):
        migrate_lake(spark, lake, target, "parquet", "json")
    migrate_lake(spark, lake, target, "parquet", "orc")
    assert_same_lakes(lake_tables(spark, target, "orc"), lake_tables(spark, lake))
    assert list_data_files(lake.silver) == source_files


def test_merge_upserts_and_quarantines_idempotently(spark, lake):
    existing = {
        "moved": trip("2002-01-01 10:00:00"),
        "tipped": trip(),
        "tied": trip(),
        "refunded": trip(),
        "newer": trip(ingested_at=LATER_INGESTED_AT),
        "aside": trip("2023-02-01 10:00:00"),
    }
    upserted = {
        "moved": trip("2023-01-01 10:00:00", ingested_at=LATER_INGESTED_AT),
        "tipped": trip(total_amount=15.0),
        "fresh": trip(ingested_at=LATER_INGESTED_AT),
    }
    ignored = {
        "tied": trip(vendor_id="other"),
        "newer": trip(total_amount=99.0),
        "fresh": trip(),
    }
    rejected = [
        trip(trip_id="refunded", fare_amount=-10.0, ingested_at=LATER_INGESTED_AT)
    ]
    rejected += [trip(trip_id=None)] * 2

    def assign_ids(rows_by_id: dict) -> list[dict]:
        return [row | {"trip_id": trip_id} for trip_id, row in rows_by_id.items()]

    silver = silver_table(spark, lake.silver)
    quarantine = quarantine_table(spark, lake.quarantine)
    merge_into_silver(
        make_bronze_df(spark, assign_ids(existing)), lake.silver, lake.quarantine
    )
    february_files = find_files_containing(lake.silver, "pickup_month=2")
    incoming_df = make_bronze_df(
        spark, assign_ids(upserted) + assign_ids(ignored) + rejected
    )

    changes_df = merge_into_silver(incoming_df, lake.silver, lake.quarantine)
    assert dict(collect_rows(changes_df)) == {
        "moved": "updated",
        "tipped": "updated",
        "fresh": "inserted",
    }
    assert_same_frames(
        silver.read(), make_silver_df(spark, assign_ids(existing | upserted))
    )
    assert find_files_containing(lake.silver, "pickup_month=2") == february_files

    files_after_merge = list_data_files(lake.silver)
    assert merge_into_silver(incoming_df, lake.silver, lake.quarantine).isEmpty()
    assert list_data_files(lake.silver) == files_after_merge
    assert quarantine.read().count() == len(rejected)


SWAPPED_COORDINATES = {"pickup_latitude": -73.9512, "pickup_longitude": 40.7023}
REPAIRABLE_TRIPS = [
    trip(trip_id="iso", pickup_datetime="2023-03-08T11:00:00"),
    trip(trip_id="axes", **SWAPPED_COORDINATES),
    trip(trip_id="both", dropoff_datetime="03/08/2023 11:12:00", **SWAPPED_COORDINATES),
]
UNREPAIRABLE_TRIPS = [
    trip(pickup_datetime="2023-03-08T11:00:00", fare_amount=0.0, **SWAPPED_COORDINATES),
    trip(pickup_datetime=" 03/08/2023 11:00:00"),
    trip(pickup_datetime="03/08/2023T11:00:00"),
    trip(pickup_latitude=-73.9512, pickup_longitude=None),
]


@pytest.fixture
def lake_with_rejects(spark, lake):
    append_bronze(spark, lake.bronze, [trip(), *REPAIRABLE_TRIPS, *UNREPAIRABLE_TRIPS])
    build_silver(spark, lake.bronze, lake.silver, lake.quarantine, max_rejection_rate=1)
    return lake


def assert_replayed(spark, lake) -> None:
    valid_df = make_silver_df(
        spark, [trip(trip_id=trip_id) for trip_id in ("a", "iso", "axes", "both")]
    )
    assert_same_frames(silver_table(spark, lake.silver).read(), valid_df)
    quarantined_df = quarantine_table(spark, lake.quarantine).read()
    assert_same_frames(
        quarantined_df, rejected_trips(make_bronze_df(spark, UNREPAIRABLE_TRIPS))
    )


def test_replay_moves_repaired_trips_to_silver_and_leaves_others_unchanged(
    spark, lake_with_rejects
):
    lake = lake_with_rejects
    recovered_df = replay_quarantine(spark, lake.quarantine, lake.silver)
    assert sorted(
        collect_rows(
            recovered_df.select("trip_id", "fixed_datetime", "fixed_coordinates")
        )
    ) == [
        ("axes", False, True),
        ("both", True, True),
        ("iso", True, False),
    ]
    assert replay_quarantine(spark, lake.quarantine, lake.silver).isEmpty()
    assert_replayed(spark, lake)


def test_replay_interrupted_between_writes_creates_no_duplicates(
    spark, lake_with_rejects, monkeypatch
):
    lake = lake_with_rejects
    original_write = Table.write

    def fail_on_quarantine(table, *args):
        if table.path == lake.quarantine:
            raise OSError("cut off")
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "write", fail_on_quarantine)
        replay_quarantine(spark, lake.quarantine, lake.silver)
    replay_quarantine(spark, lake.quarantine, lake.silver)
    assert_replayed(spark, lake)
