"""Ride-trip analytics on Spark: from landing files through bronze, silver and gold to reports."""

__version__ = "0.1.0"
