"""Persistent cursor that tracks the incremental loader's high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from kerbwatch.functions.times import format_instant, parse_instant
from kerbwatch.sources.files import Location, count_numbered_files
from kerbwatch.warehouse.loads import Load


class Cursor:
    """A cursor stored as a folder with one numbered ISO 8601 timestamp file per run.

    The latest file holds the current position. Files are never overwritten, so a crash while
    saving leaves the previous position intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def position(self) -> datetime | None:
        """Return the timestamp up to which readings have been published, or None before the first run."""
        file_count = count_numbered_files(self._file)
        return (
            parse_instant(self._file(file_count - 1).first_line())
            if file_count
            else None
        )

    def next_load(self) -> Load:
        """Return the identifier of the next load, which is stable until the cursor advances."""
        return Load(self._folder.uri, count_numbered_files(self._file))

    def advance(self, position: datetime) -> None:
        with self._folder.temporary_child() as temp_file:
            temp_file.create(f"{format_instant(position)}\n")
            temp_file.rename(self._file(count_numbered_files(self._file)))

    def _file(self, sequence_number: int) -> Location:
        return self._folder / f"{sequence_number:010d}.txt"
