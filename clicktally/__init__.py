"""Windowed aggregation and analysis of ad clicks on Spark, for streaming logs and batch archives."""

__version__ = "0.1.0"
