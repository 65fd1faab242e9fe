"""Ratings analytics on Spark: ingest, quality gate, star-schema load, reports."""

__version__ = "0.1.0"
