"""Builders for small test inputs. All trips are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill import schema
from tripmill.operators.silver import valid_trips
from tripmill.sources.layers import bronze_table

CSV_HEADER = ",".join(schema.TRIP_COLUMNS)
NAN = float("nan")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def trip(at: str = "2023-03-08 11:00:00", minutes: float = 12, **overrides) -> dict:
    """Build a valid bronze row, then apply ``overrides``.

    ``at`` is the pickup time, which defaults to a Wednesday.
    """
    pickup_time = datetime.fromisoformat(at)
    row = {
        "trip_id": "a",
        "vendor_id": "7",
        "pickup_datetime": str(pickup_time),
        "dropoff_datetime": str(pickup_time + timedelta(seconds=round(minutes * 60))),
        "passenger_count": 1,
        "pickup_longitude": -73.9512,
        "pickup_latitude": 40.7023,
        "dropoff_longitude": -73.9034,
        "dropoff_latitude": 40.7345,
        "trip_distance": 2.5,
        "fare_amount": 10.0,
        "tip_amount": 1.5,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        "payment_type": "CRD",
        "pickup_borough": "Midharbor",
        "dropoff_borough": "Southbeck",
        "rate_code": "1",
        "ingested_at": parse_utc("2023-03-09 02:00:00"),
        "source_file": "a.csv",
    }
    assert overrides.keys() <= row.keys()
    return row | overrides


def make_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], spark_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schema.BRONZE)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return valid_trips(make_bronze_df(spark, rows))


def append_bronze(spark: SparkSession, path: str, rows: Iterable[dict]) -> None:
    """Append the rows to the bronze table at ``path`` as a single file."""
    bronze_table(spark, path).write(make_bronze_df(spark, rows).coalesce(1), "append")


def csv_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in schema.TRIP_COLUMNS
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_csv(path: Path, rows: Iterable[dict]) -> None:
    write_lines(path, [CSV_HEADER, *map(csv_line, rows)])


def make_landing_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build rows for a landing lines table. Files arrive on consecutive days from 2023-04-05."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "arrived_at": parse_utc("2023-04-05")
            + timedelta(days=day_offset, seconds=line_no),
            "line_text": text,
        }
        for day_offset, (name, lines) in enumerate(files.items())
        for line_no, text in enumerate(lines, start=1)
    ]


def write_data_folder(
    folder: Path,
    trips: Iterable[dict] = (),
    csv_files: Mapping[str, Sequence[str]] | None = None,
    rain: Iterable[dict] = (),
    json_files: Mapping[str, Sequence[str]] | None = None,
) -> str:
    tables = {
        "bronze_trips": make_arrow_table(trips, schema.BRONZE),
        "landing_csv_lines": make_arrow_table(
            make_landing_lines(csv_files or {}), schema.LANDING_LINE
        ),
        "landing_json_lines": make_arrow_table(
            make_landing_lines(json_files or {}), schema.LANDING_LINE
        ),
        "rain_readings": make_arrow_table(rain, schema.RAIN_READING),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def list_data_files(table_path: str) -> set[str]:
    """Return the paths of a table's non-hidden Parquet files, relative to the table root."""
    files = (
        file.relative_to(table_path) for file in Path(table_path).rglob("*.parquet")
    )
    return {str(file) for file in files if not file.parts[0].startswith(("_", "."))}


def list_partitions(table_path: str) -> set[str]:
    return {str(Path(file).parent) for file in list_data_files(table_path)}
