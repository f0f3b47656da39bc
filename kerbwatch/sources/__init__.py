"""Connectors for data outside the warehouse: topics, API pages, CSV digests and databases."""
