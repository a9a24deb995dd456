"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

Queries derive their inputs from the directory's raw tables, so they do not need an existing lake.
Those that write tables use a new directory under ``spark.checkpoint.dir``.
"""
