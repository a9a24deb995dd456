"""Repairs for the two recoverable errors: non-standard datetime formats and swapped coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill import schema
from tripmill.functions.geo import TRIP_ENDS, in_service_area, coordinate_columns
from tripmill.functions.validity import is_rejected
from tripmill.operators.silver import enrich_trips

# Regex replacements that normalize the date part of yyyy-MM-dd'T'HH:mm:ss and MM/dd/yyyy HH:mm:ss.
_DATE_REWRITES = {
    r"\A(\d{4}-\d\d-\d\d)T": "$1 ",
    r"\A(\d\d)/(\d\d)/(\d{4}) ": "$3-$1-$2 ",
}


def _normalize_datetime(datetime_str: Column) -> Column:
    for pattern, replacement in _DATE_REWRITES.items():
        datetime_str = F.regexp_replace(datetime_str, pattern, replacement)
    return datetime_str


def repair_quarantined_rows(quarantine: DataFrame) -> DataFrame:
    """Convert quarantined rows back to bronze rows, applying all available repairs.

    ``fixed_datetime`` and ``fixed_coordinates`` flag which repairs changed the row, and
    ``original`` holds the unmodified row. Repaired rows still need to be validated.
    """
    columns = {name: F.col(name) for name in schema.BRONZE.names}
    fixed_datetime = fixed_coordinates = F.lit(False)

    for name, raw_name in schema.RAW_DATETIMES.items():
        columns[name] = _normalize_datetime(F.col(raw_name))
        fixed_datetime |= columns[name] != F.col(raw_name)

    for end in TRIP_ENDS:
        latitude, longitude = coordinate_columns(end)
        is_swapped = in_service_area(longitude, latitude)
        columns[f"{end}_latitude"] = F.when(is_swapped, longitude).otherwise(latitude)
        columns[f"{end}_longitude"] = F.when(is_swapped, latitude).otherwise(longitude)
        fixed_coordinates |= is_swapped

    return quarantine.select(
        *(column.alias(name) for name, column in columns.items()),
        fixed_datetime.alias("fixed_datetime"),
        fixed_coordinates.alias("fixed_coordinates"),
        F.struct(*quarantine.columns).alias("original"),
    )


def apply_valid_repairs(bronze: DataFrame) -> DataFrame:
    """Repair bronze rows where the result passes validation, leaving all other rows unchanged."""
    raw_cols = [schema.RAW_DATETIMES.get(name, name) for name in schema.BRONZE.names]
    repaired = enrich_trips(
        repair_quarantined_rows(
            bronze.withColumnsRenamed(schema.RAW_DATETIMES).select(*raw_cols)
        )
    )
    output_row = F.when(is_rejected(), F.col("original")).otherwise(F.struct(*raw_cols))
    return repaired.select(F.inline(F.array(output_row))).toDF(*schema.BRONZE.names)
