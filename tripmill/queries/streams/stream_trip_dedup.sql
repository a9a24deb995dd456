SELECT DISTINCT * EXCLUDE (ingested_at, source_file) FROM bronze
