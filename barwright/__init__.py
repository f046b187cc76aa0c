"""Barwright: ingest, validate and analyse daily market prices with PySpark."""

__version__ = "0.1.0"
