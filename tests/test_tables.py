"""Tests for table write modes, partition rewrites, and recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import list_data_files, make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.settings import settings
from tripmill.schema import INT, TEXT, build_schema
from tripmill.sources import files, tables
from tripmill.sources.tables import Table
from tripmill.sources.workspace import materialize, new_work_folder, shared_folder

TABLE_SCHEMA = build_schema(part=INT, key=TEXT, value=INT)


@pytest.fixture(params=[False, True], ids=["direct", "compact"])
def table(spark, tmp_path, request) -> Table:
    return Table(
        spark, str(tmp_path / "a table"), TABLE_SCHEMA, ("part",), compact=request.param
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, [dict(zip(TABLE_SCHEMA.names, v)) for v in values], TABLE_SCHEMA
    )


def assert_table_rows(table: Table, *expected: tuple) -> None:
    assert_same_rows(collect_rows(table.read()), expected)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(table):
    with pytest.raises(AnalysisException):
        table.read()
    assert table.read_or_empty().schema == TABLE_SCHEMA
    assert table.read_or_empty().isEmpty()


def test_write_rejects_unsupported_mode(table, rows):
    with pytest.raises(ValueError, match="write mode"):
        table.write(rows(), "ignore")


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, rows
):
    table.write(rows((1, "a", 1)))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.write(rows((2, "b", 2)))
    assert_table_rows(table, (2, "b", 2))


def test_append_once_is_idempotent_and_preserves_existing_rows(table, rows):
    table.write(rows((1, "batch", 0)))
    for write_id in ("first", "first", "second"):
        table.append_once(rows((1, "a", 1), (None, "b", 2)), write_id)
    assert_table_rows(table, (1, "batch", 0), *[(1, "a", 1), (None, "b", 2)] * 2)


def test_append_once_resumes_interrupted_file_move(table, rows, monkeypatch):
    def move_one_partition_and_fail(
        spark, pattern, destination_of, move=files.move_files
    ):
        move(spark, pattern.replace("/*/", "/part=1/"), destination_of)
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move_files", move_one_partition_and_fail)
        table.append_once(rows((1, "a", 1), (2, "b", 2)), "load")
    assert_table_rows(table, (1, "a", 1))
    table.append_once(rows((1, "a", 1), (2, "b", 2)), "load")
    assert_table_rows(table, (1, "a", 1), (2, "b", 2))


def test_append_once_does_not_expose_uncommitted_rows(table, rows, monkeypatch):
    def fail(spark, path):
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", fail)
        table.append_once(rows((1, "a", 1)), "load")
    assert_table_rows(table)
    table.append_once(rows((1, "a", 1)), "load")
    assert_table_rows(table, (1, "a", 1))


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(table, rows):
    table.write(
        rows((1, "a", 1), (1, None, 1), (2, "b", 1), (None, "c", 1), (None, "d", 1))
    )
    unaffected_files = {
        file for file in list_data_files(table.path) if file.startswith("part=2")
    }
    table.upsert(rows((1, None, 5), (3, "e", 5), (None, "c", 5)), ["part", "key"])
    unchanged_rows = (1, "a", 1), (2, "b", 1), (None, "d", 1)
    assert_table_rows(table, *unchanged_rows, (1, None, 5), (3, "e", 5), (None, "c", 5))
    assert unaffected_files < list_data_files(table.path)


def test_upsert_restores_partition_lost_in_interrupted_rewrite(
    table, rows, monkeypatch
):
    def truncate_partition_and_fail(self, merged_df, partitions):
        rows().drop("part").write.parquet(f"{self.path}/part=1", "overwrite")
        raise OSError("cut off")

    table.write(rows((1, "a", 1), (1, "b", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_swap_partitions", truncate_partition_and_fail)
        table.upsert(rows((1, "b", 2)), ["part", "key"])
    table.upsert(rows((1, "b", 2)), ["part", "key"])
    assert_table_rows(table, (1, "a", 1), (1, "b", 2))


@pytest.mark.parametrize("remaining", [[], [(2, "new", 2)]])
def test_rewrite_can_leave_partitions_empty(table, rows, remaining):
    table.write(rows((1, "a", 1), (2, "b", 1), (3, "c", 1)))
    table.rewrite_partitions({"part=1", "part=2"}, rows(*remaining))
    assert_table_rows(table, (3, "c", 1), *remaining)


def test_evaluation_error_during_write_leaves_table_unchanged(table, rows):
    table.write(rows((1, "a", 1)))
    failing_df = table.read().withColumn("value", F.raise_error("key").cast("int"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.write(failing_df)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.rewrite_partitions({"part=1"}, failing_df)
    assert_table_rows(table.recovered(), (1, "a", 1))


@pytest.mark.parametrize("stop_before", ["pending", "cleared", "done"])
def test_self_overwrite_recovers_from_failure_at_any_step(
    table, rows, monkeypatch, stop_before
):
    def rename_or_fail(spark, path, new_path, rename=files.rename):
        if new_path.endswith(stop_before):
            raise OSError("cut off")
        rename(spark, path, new_path)

    table.write(rows((1, "a", 1), (2, "b", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", rename_or_fail)
        table.write(table.read().filter("part = 2"))
    table.write(rows((3, "c", 1)), "append")
    retained_rows = [(1, "a", 1)] if stop_before == "pending" else []
    assert_table_rows(table, *retained_rows, (2, "b", 1), (3, "c", 1))


def test_staged_rows_are_cleaned_up_after_write(spark, table, rows, tmp_path):
    for value in range(3):
        table.upsert(rows((1, "a", value), (2, "b", value)), ["part", "key"])
    parquet_files = tmp_path.rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) == 2


@pytest.mark.parametrize("commits_by_itself", [False, True])
def test_session_config_overrides_table_format(
    spark, table, rows, monkeypatch, commits_by_itself
):
    if commits_by_itself:
        monkeypatch.setattr(tables, "_FILE_FORMATS", ())
    with settings(spark, {tables.FORMAT_SETTING: "ORC"}):
        for value in (1, 2):
            table.write(rows((1, "a", value)))
        table.append_once(rows((1, "b", 1)), "load")
        table.upsert(rows((1, "b", 3)), ["part", "key"])
    assert_table_rows(table.in_format("orc"), (1, "a", 2), (1, "b", 3))
    assert not list_data_files(table.path)


@pytest.mark.parametrize(
    "other", ["{}/x", "{}/x/", "file://{}/x", "{}/y/../x", "{}/x/inner", "{}"]
)
def test_equal_or_nested_paths_are_rejected_after_normalization(spark, tmp_path, other):
    with pytest.raises(ValueError, match="apart"):
        files.require_disjoint_paths(
            spark, one=f"{tmp_path}/x", other=other.format(tmp_path)
        )
    files.require_disjoint_paths(
        spark, one=f"{tmp_path}/x", other=f"{tmp_path}/x_rejected"
    )


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first, second = (Path(new_work_folder(spark, "job")) for _ in range(2))
    assert first != second
    assert second.parent == Path(shared_folder(spark))


def test_materialized_df_is_independent_of_source_and_executor_cache(
    spark, table, rows
):
    table.write(rows((1, "a", 1)))
    materialized_df = materialize(table.read())
    table.write(rows())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert collect_rows(materialized_df) == [(1, "a", 1)]


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
