"""Parsing, validation, loading and publishing of historical digests."""
