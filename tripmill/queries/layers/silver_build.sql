SELECT * FROM trips WHERE (SELECT count(*) FILTER (NOT is_valid) * 10 <= count(*) FROM enriched)
