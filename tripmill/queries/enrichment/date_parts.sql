SELECT trip_id, pickup_date, pickup_year, pickup_month, pickup_day FROM enriched
