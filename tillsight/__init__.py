"""Retail customer and order analytics on Spark, from file ingestion to KPIs."""

__version__ = "0.1.0"
