"""Ingestion: convert API pages to topic messages, and messages to enriched facts."""
