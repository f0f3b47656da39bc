"""Kerbwatch: ingest, store and analyse readings from a city's sensor network on Spark."""

__version__ = "0.1.0"
