"""Update the silver table by upserting corrected trips and replaying quarantined ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill import schema
from tripmill.functions.validity import is_rejected
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.repairs import repair_quarantined_rows
from tripmill.operators.silver import enrich_trips, exclude_already_quarantined
from tripmill.operators.versions import detect_changes, latest_versions
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.layers import quarantine_table, replays_table, silver_table
from tripmill.sources.workspace import materialize


def merge_into_silver(
    batch: DataFrame, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert bronze rows into a silver table that has one row per trip id.

    New ids are inserted, and later versions replace existing ones, even across month partitions.
    Only the affected partitions are rewritten. Rows that are invalid or have a null id are
    quarantined. The merge is idempotent: repeating a batch changes neither table.

    Returns the ``trip_id`` and ``change`` ("inserted" or "updated") of each upserted row.
    """
    spark = batch.sparkSession
    require_disjoint_paths(spark, silver=silver_path, quarantine=quarantine_path)
    silver = silver_table(spark, silver_path).recovered()
    quarantine = quarantine_table(spark, quarantine_path).recovered()
    trips = materialize(
        enrich_trips(batch).withColumn("refused", is_rejected() | F.isnull("trip_id"))
    )

    rejected = exclude_already_quarantined(
        trips.filter("refused"), quarantine.read_or_empty()
    )
    quarantine.write(rejected, "append")

    existing = silver.read_or_empty()
    accepted = trips.filter(~F.col("refused"))
    matched = existing.join(_trip_ids(accepted), "trip_id", "left_semi")
    changes = materialize(detect_changes(matched, latest_versions(accepted)))
    updates = changes.filter(F.col("change") == "updated")
    affected_months = changes.select(*schema.PICKUP_MONTH).union(
        updates.select("displaced.*")
    )
    partitions = silver.partitions_of(affected_months)

    unchanged = existing.filter(silver.in_partitions(partitions))
    unchanged = unchanged.join(_trip_ids(updates), "trip_id", "left_anti")
    silver.rewrite_partitions(
        partitions, unchanged.unionByName(changes.select(*schema.SILVER.names))
    )
    return changes.select("trip_id", "change")


def _trip_ids(trips: DataFrame) -> DataFrame:
    """Return the distinct trip ids, broadcast if small enough to avoid shuffling silver."""
    return broadcast_if_small(trips.select("trip_id").distinct())


def replay_quarantine(
    spark: SparkSession, quarantine_path: str, silver_path: str
) -> DataFrame:
    """Repair quarantined trips and move those that become valid into silver.

    Returns those trips with ``fixed_datetime`` and ``fixed_coordinates``; a rerun returns none.
    Their ingestion times and pickup dates are logged in the replays table, so that rebuilds keep
    them and the next gold refresh includes them. If interrupted, rerun before any other job.
    """
    require_disjoint_paths(spark, silver=silver_path, quarantine=quarantine_path)
    quarantine = quarantine_table(spark, quarantine_path).recovered()
    quarantined = quarantine.read()
    reprocessed = enrich_trips(repair_quarantined_rows(quarantined))
    recovered = materialize(
        reprocessed.filter(~is_rejected()).select(
            *schema.SILVER.names, "fixed_datetime", "fixed_coordinates"
        )
    )
    if not recovered.isEmpty():
        loads = recovered.select("ingested_at", "pickup_date").distinct()
        replay_log = loads.withColumn("replayed_at", F.current_timestamp())
        replays_table(spark, silver_path).write(replay_log, "append")
        # Derive an idempotency key from the quarantine's file names. If the replay stops before
        # its last write, the next one sees the same files and does not append their rows again.
        file_hashes = quarantined.select(
            F.xxhash64(F.input_file_name()).alias("name")
        ).distinct()
        [fingerprint] = file_hashes.agg(F.hex(F.bit_xor("name"))).first()
        silver_table(spark, silver_path).append_once(recovered, f"replay-{fingerprint}")
        quarantine.write(reprocessed.filter(is_rejected()).select("original.*"))
    return recovered
