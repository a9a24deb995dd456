"""Score trips from new landing files with a saved fare model."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tripmill.models.fare import predict_fares
from tripmill.operators.silver import valid_trips
from tripmill.schema import DOUBLE, TEXT, TIMESTAMP, build_schema
from tripmill.sources.landing import stream_landing
from tripmill.sources.tables import FILES_PER_BATCH, Table
from tripmill.streaming.runner import run_available_now


def fare_scores_table(spark: SparkSession, path: str) -> Table:
    """Return the table of actual and predicted fares for each scored trip."""
    table_schema = build_schema(
        trip_id=TEXT,
        pickup_datetime=TIMESTAMP,
        fare_amount=DOUBLE,
        predicted_fare=DOUBLE,
    )
    return Table(spark, path, table_schema)


def score_landing_files(
    spark: SparkSession,
    landing_folder: str,
    model_path: str,
    scores_path: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append a fare prediction for each valid trip in the CSV files not yet scored."""
    trips_df = valid_trips(
        stream_landing(spark, landing_folder, files_per_batch=files_per_batch)
    )
    scores_df = predict_fares(PipelineModel.load(model_path), trips_df)
    run_available_now(
        scores_df, checkpoint, fare_scores_table(spark, scores_path).append_once
    )
