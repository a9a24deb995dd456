"""Run reports and audits by name against the persisted lake layers."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.clock import date_or_today
from tripmill.models import least_squares
from tripmill.operators import (
    audits,
    demand,
    deployment,
    flows,
    insights,
    pricing,
    quality,
    regions,
    reports,
    stands,
    vendors,
)
from tripmill.operators.silver import picked_up_since, split_by_pickup_date
from tripmill.sources.layers import LakePaths, lake_tables

_HOURLY = "hourly_demand"
_SURGE = "surge_analysis"
_AS_OF = "as_of"


def _recent_breaches(trips: DataFrame, as_of: date | None) -> DataFrame:
    return vendors.duration_breaches(
        *split_by_pickup_date(trips, date_or_today(as_of) - vendors.EVALUATION_PERIOD)
    )


def _feature_ablation(trips: DataFrame) -> DataFrame:
    eligible_trips = trips.filter(picked_up_since(reports.FARE_FEATURES_START))
    return least_squares.fare_feature_ablation(eligible_trips)


# Maps report name to (operator, *inputs). Each input is a lake table name or the as-of date.
REPORTS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "busiest_zones": (reports.busiest_zones, _HOURLY, _AS_OF),
    "revenue_by_time_of_day": (reports.revenue_by_time_of_day, _HOURLY, _SURGE),
    "revenue_by_time_of_day_matched": (
        reports.revenue_by_time_of_day_matched,
        _HOURLY,
        _SURGE,
    ),
    "duration_distribution": (reports.duration_distribution, "silver", _AS_OF),
    "fare_features": (reports.fare_features, "silver"),
    "rolling_demand": (demand.rolling_demand, _HOURLY, _AS_OF),
    "rolling_demand_calendar": (demand.rolling_demand_calendar, _HOURLY, _AS_OF),
    "demand_forecast_backtest": (demand.forecast_backtest, _HOURLY, _AS_OF),
    "rush_hour_share": (insights.rush_hour_share, "silver"),
    "borough_trips_per_hour": (insights.borough_trips_per_hour, _HOURLY),
    "weekend_night_fare_per_mile": (insights.weekend_night_fare_per_mile, "silver"),
    "airport_fare_ratio": (insights.airport_fare_ratio, "silver"),
    "tip_rate_by_payment": (insights.tip_rate_by_payment, "silver"),
    "revenue_per_minute_by_distance": (
        insights.revenue_per_minute_by_distance,
        "silver",
    ),
    "surge_by_weekday_and_borough": (pricing.surge_by_weekday_and_borough, "silver"),
    "surge_episodes": (pricing.surge_episodes, "silver"),
    "fare_outliers": (pricing.fare_outliers, "silver"),
    "fare_per_mile_quantiles": (pricing.fare_per_mile_quantiles, "silver"),
    "top_vendor_revenue_share": (vendors.top_vendor_revenue_share, "silver"),
    "vendor_weekly_ranking": (vendors.weekly_ranking, "silver"),
    "peak_concurrent_trips": (vendors.peak_concurrent_trips, "silver"),
    "eta_sla_breaches": (_recent_breaches, "silver", _AS_OF),
    "fare_feature_ablation": (_feature_ablation, "silver"),
    "vendor_tariff_fit": (least_squares.vendor_tariffs, "silver"),
    "borough_pair_flows": (flows.borough_pair_flows, "silver"),
    "borough_hourly_imbalance": (flows.borough_hourly_imbalance, "silver"),
    "pickup_hotspots": (flows.pickup_hotspots, "silver"),
    "frequent_routes": (flows.frequent_routes, "silver"),
    "fleet_drift": (flows.fleet_drift, "silver"),
    "demand_regions": (regions.demand_regions, "silver"),
    "pickup_stands": (stands.place_stands, "silver"),
    "driver_deployment_plan": (deployment.deployment_plan, "silver", _AS_OF),
    "bronze_quality": (quality.bronze_quality, "bronze"),
    "rejection_stats": (quality.rejection_stats, "bronze"),
    "rejection_reasons_by_file": (quality.rejection_reasons_by_file, "bronze"),
    "distinct_counts_estimate": (quality.distinct_counts_estimate, "bronze"),
    "late_arrivals": (quality.late_arrivals, "silver"),
    "layer_reconciliation": (
        quality.layer_reconciliation,
        "bronze",
        "rejected",
        "silver",
        _HOURLY,
    ),
    "payment_code_audit": (audits.payment_code_audit, "bronze"),
    "bronze_column_profile": (audits.column_profile, "bronze"),
    "duplicate_trip_audit": (audits.duplicate_trip_audit, "bronze"),
    "charge_mismatch_audit": (audits.charge_mismatch_audit, "silver"),
    "implausible_trip_audit": (audits.implausible_trip_audit, "silver"),
    "borough_label_audit": (audits.borough_label_audit, "silver"),
}


def run_report(
    spark: SparkSession, lake: LakePaths, name: str, as_of: date | None = None
) -> DataFrame:
    """Run a report from ``REPORTS`` against the smallest layer that has the data it needs."""
    operator, *inputs = REPORTS[name]
    tables = lake_tables(spark, lake)
    return operator(*(as_of if key == _AS_OF else tables[key].read() for key in inputs))
