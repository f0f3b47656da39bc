"""Structured Streaming jobs.

Readings can arrive days late and clocks can be off by decades, so a watermark would either drop
readings or never evict state. Instead, each micro-batch appends its partial results or changed keys
to a merge-on-read warehouse table. Write volume is proportional to the batch size, and reads are
limited to the hours affected by the batch.
"""
