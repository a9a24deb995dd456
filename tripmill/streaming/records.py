"""Streaming jobs that validate bronze records into silver or deduplicate them.

Every job here and in the sibling modules takes a stream of bronze rows, processes all available
data and stops. When restarted with the same checkpoint, it processes only new data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill import schema
from tripmill.concurrency import run_concurrently
from tripmill.functions.clock import is_in_dates, month_start, parse_datetime, utc_date
from tripmill.functions.digests import DIGEST_SCHEMA, row_digest
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.silver import rejected_trips, valid_trips
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.layers import monthly_table, quarantine_table, silver_table
from tripmill.sources.tables import Table
from tripmill.sources.workspace import materialize
from tripmill.streaming.runner import run_available_now


def stream_silver(
    bronze: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str
) -> None:
    """Enrich each row and append it to silver or quarantine. No rejection limit is enforced."""
    spark = bronze.sparkSession
    require_disjoint_paths(spark, silver=silver_path, quarantine=quarantine_path)
    silver = silver_table(spark, silver_path)
    quarantine = quarantine_table(spark, quarantine_path)

    def route_batch(batch_df: DataFrame, write_id: str) -> None:
        write_valid = partial(silver.append_once, valid_trips(batch_df), write_id)
        write_rejected = partial(
            quarantine.append_once, rejected_trips(batch_df), write_id
        )
        run_concurrently(spark, [write_valid, write_rejected])

    run_available_now(bronze, checkpoint, route_batch)


def distinct_records_table(spark: SparkSession, path: str) -> Table:
    """Return the table of deduplicated trip records, with their digest and parsed pickup date."""
    table_schema = schema.build_schema(
        schema.TRIP, digest=DIGEST_SCHEMA, pickup_date=schema.DATE
    )
    return monthly_table(spark, path, table_schema, compact=False)


def stream_distinct_records(bronze: DataFrame, path: str, checkpoint: str) -> None:
    """Append each trip record once, dropping duplicates no matter how late they arrive.

    A record that differs in any trip column is a correction and is kept. Deduplicating against the
    output table avoids a second copy of the full history in a state store. Each batch reads only
    the stored digests for its own pickup dates, and only the matching ones are exchanged.
    """
    table = distinct_records_table(bronze.sparkSession, path)
    pickup_ts = parse_datetime(F.col("pickup_datetime"))
    derived_columns = (
        row_digest(schema.TRIP_COLUMNS),
        utc_date(pickup_ts).alias("pickup_date"),
        month_start(pickup_ts),
    )

    def append_new_records(batch_df: DataFrame, write_id: str) -> None:
        records_df = batch_df.select(*schema.TRIP_COLUMNS, *derived_columns)
        if table.exists():
            records_df = records_df.join(
                _find_existing_digests(records_df, table), "digest", "left_anti"
            )
        new_df = (
            records_df.select(*schema.TRIP_COLUMNS)
            .distinct()
            .select("*", *derived_columns)
        )
        # Sort by date so later lookups benefit from data skipping within each file.
        table.append_once(
            new_df.sortWithinPartitions("month_start", "pickup_date"), write_id
        )

    run_available_now(bronze, checkpoint, append_new_records)


def _find_existing_digests(records_df: DataFrame, table: Table) -> DataFrame:
    """Return the digests in ``records_df`` that already exist in the table."""
    incoming_df = materialize(
        records_df.select("digest", "pickup_date", "month_start").distinct()
    )
    pickup_date = F.col("pickup_date")
    dates = [
        date
        for (date,) in incoming_df.select(pickup_date).dropna().distinct().collect()
    ]
    candidates_df = table.read().filter(
        table.in_partitions(table.partitions_of(incoming_df))
        & (is_in_dates(pickup_date, dates) | pickup_date.isNull())
    )
    matched_df = candidates_df.select("digest").join(
        broadcast_if_small(incoming_df.select("digest")), "digest", "left_semi"
    )
    return broadcast_if_small(materialize(matched_df))
