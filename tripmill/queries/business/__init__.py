"""Business queries on demand, pricing and vendors over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import insights, pricing, vendors
from tripmill.queries import dataset


def rush_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of daily activity in the two rush-hour periods, one row per date.

    Shift planners use it to see how concentrated demand is. Holidays show up as a low share.
    """
    return insights.rush_hour_share(dataset.trips(spark, data_dir))


def borough_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by pickups per hour and compare each with the next-ranked borough.

    Gives a baseline fleet allocation before drilling down to individual hours.
    """
    return insights.borough_trips_per_hour(dataset.hourly(spark, data_dir))


def weekend_night_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare per mile by time of week, with 22:00 to 02:00 as a separate bucket.

    Tests whether late weekend shifts pay better than other shifts.
    """
    return insights.weekend_night_fare_per_mile(dataset.trips(spark, data_dir))


def airport_fare_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per rate class as a multiple of the standard fare.

    Shows how many standard trips one airport trip is worth.
    """
    return insights.airport_fare_ratio(dataset.trips(spark, data_dir))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip-to-fare ratio for card, cash and other payments.

    Cash tips often go unrecorded, so the gap also shows how much revenue is missing from the data.
    """
    return insights.tip_rate_by_payment(dataset.trips(spark, data_dir))


def revenue_per_minute_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per occupied minute for each distance category.

    Fleets are time-constrained, so this determines whether long trips are worth taking.
    """
    return insights.revenue_per_minute_by_distance(dataset.trips(spark, data_dir))


def rain_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups just after wet and dry rain gauge readings, by borough and time of day.

    Dispatchers use it to estimate how many extra vehicles are needed when it starts to rain.
    """
    readings = dataset.rain_readings(spark, data_dir)
    return insights.rain_demand_lift(dataset.trips(spark, data_dir), readings)


def surge_by_weekday_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's weekly surge profile, flagging its most expensive time slot.

    The gold surge table has no borough or day-of-week dimension, so it cannot show local peaks.
    """
    return pricing.surge_by_weekday_and_borough(dataset.trips(spark, data_dir))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, duration and magnitude of each period of unusually high fares by borough.

    Lists the individual events that hour-of-day averages hide.
    """
    return pricing.surge_episodes(dataset.trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares that are outliers relative to comparable trips.

    Validation accepts any positive fare, so overcharging and faulty meters are only detected here.
    """
    return pricing.fare_outliers(dataset.trips(spark, data_dir))


def fare_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower, middle and upper fare-per-mile quantiles by vendor and trip length.

    Quantiles give a robust price comparison where a few bad fares would skew the mean.
    """
    return pricing.fare_per_mile_quantiles(dataset.trips(spark, data_dir))


def top_vendor_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each day's revenue that comes from its most active vendors.

    A rising share indicates that the platform depends on a few fleets.
    """
    return vendors.top_vendor_revenue_share(dataset.trips(spark, data_dir))


def vendor_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by weekly revenue and include the previous week's rank.

    Account managers use it to spot growing or declining vendors.
    """
    return vendors.weekly_ranking(dataset.trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's daily peak number of concurrent trips and when it occurred.

    The data has no vehicle IDs, so this is the best available lower bound on fleet size.
    """
    return vendors.peak_concurrent_trips(dataset.trips(spark, data_dir))


def eta_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last week's trips that exceeded the p95 duration of similar earlier trips, by vendor.

    A breach rate well above 5% means a vendor is slower than its routes and hours explain.
    """
    evaluation_start = dataset.SNAPSHOT_DATE - vendors.EVALUATION_PERIOD
    history = dataset.trips(spark, data_dir, end=evaluation_start)
    return vendors.duration_breaches(
        history, dataset.trips(spark, data_dir, start=evaluation_start)
    )
