"""Batch analytics on the fact tables: city conditions, resident exposure and network health."""
