"""Explicit schemas for the raw files and the bronze, silver, quarantine and gold tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# Raw trip record schema, in CSV column order.
TRIP = build_schema(
    trip_id=TEXT,
    vendor_id=TEXT,
    pickup_datetime=TEXT,
    dropoff_datetime=TEXT,
    passenger_count=INT,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_type=TEXT,
    pickup_borough=TEXT,
    dropoff_borough=TEXT,
    rate_code=TEXT,
)
TRIP_COLUMNS = tuple(TRIP.names)

BRONZE = build_schema(TRIP, ingested_at=TIMESTAMP, source_file=TEXT)

# Maps each datetime column parsed in silver to the quarantine column that keeps its raw string.
RAW_DATETIMES = {
    "pickup_datetime": "raw_pickup_datetime",
    "dropoff_datetime": "raw_dropoff_datetime",
}

SILVER = build_schema(
    **{f.name: TIMESTAMP if f.name in RAW_DATETIMES else f.dataType for f in BRONZE},
    trip_duration_minutes=DOUBLE,
    fare_per_mile=DOUBLE,
    distance_category=TEXT,
    time_of_day=TEXT,
    pickup_hour=INT,
    day_type=TEXT,
    pickup_dow=INT,
    pickup_year=INT,
    pickup_month=INT,
    pickup_day=INT,
    pickup_date=DATE,
)
PICKUP_MONTH = ("pickup_year", "pickup_month")

# Trip columns with mostly unique values.
HIGH_CARDINALITY_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_per_mile",
    *RAW_DATETIMES.values(),
)

QUARANTINE = build_schema(SILVER, **dict.fromkeys(RAW_DATETIMES.values(), TEXT))

HOURLY_DEMAND = build_schema(
    pickup_date=DATE,
    pickup_hour=INT,
    pickup_borough=TEXT,
    trip_count=LONG,
    avg_fare=DOUBLE,
    avg_distance=DOUBLE,
    avg_duration_minutes=DOUBLE,
    total_revenue=DOUBLE,
)
HOURLY_DEMAND_KEY = ("pickup_date", "pickup_hour", "pickup_borough")

DRIVER_PERFORMANCE = build_schema(
    pickup_date=DATE,
    vendor_id=TEXT,
    total_trips=LONG,
    total_revenue=DOUBLE,
    avg_revenue_per_trip=DOUBLE,
    avg_trip_distance=DOUBLE,
    avg_tip_amount=DOUBLE,
    avg_passenger_count=DOUBLE,
)

SURGE_ANALYSIS = build_schema(
    pickup_hour=INT,
    day_type=TEXT,
    time_of_day=TEXT,
    trip_count=LONG,
    avg_fare=DOUBLE,
    median_fare_approx=DOUBLE,
    surge_multiplier=DOUBLE,
    is_peak_hour=BOOLEAN,
)

FARE_COUNT = build_schema(
    pickup_hour=INT, day_type=TEXT, time_of_day=TEXT, fare_amount=DOUBLE, frequency=LONG
)

REPLAY = build_schema(ingested_at=TIMESTAMP, pickup_date=DATE, replayed_at=TIMESTAMP)

# One row per line of a landing file. Line numbers start at 1.
LANDING_LINE = build_schema(
    file_name=TEXT, line_no=LONG, arrived_at=TIMESTAMP, line_text=TEXT
)

RAIN_READING = build_schema(
    reading_id=LONG, borough=TEXT, observed_at=TIMESTAMP, rain_mm=DOUBLE
)
