"""Readings API responses, stored in a landing directory as JSON Lines with one page per line."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from kerbwatch import schemas
from kerbwatch.operators.partitioning import ensure_parallelism
from kerbwatch.session import create_local_dataframe
from kerbwatch.sources.topics import stream_files

# Holds the raw line of a malformed page so that it can be quarantined.
CORRUPT_PAGE_COLUMN = "broken_page"

_SCHEMA = f"{schemas.API_PAGES}, {CORRUPT_PAGE_COLUMN} string"


class PageFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def land(self, pages: DataFrame) -> PageFolder:
        """Append ``pages`` to the landing directory as new files."""
        ensure_parallelism(pages).write.json(
            self.path, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
        return self

    def files(self) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of each landed file without opening it."""
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return listing.select(
            "path", "length", unix_millis("modificationTime").alias("modified")
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read pages from the given ``paths``, or from all files by default."""
        patterns = (
            [self.path]
            if paths is None
            else [re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths]
        )
        if not patterns:
            return create_local_dataframe(self.spark, _SCHEMA)
        return self.spark.read.json(
            patterns,
            _SCHEMA,
            columnNameOfCorruptRecord=CORRUPT_PAGE_COLUMN,
            recursiveFileLookup=True,
        )

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark,
            self.path,
            _SCHEMA,
            "json",
            columnNameOfCorruptRecord=CORRUPT_PAGE_COLUMN,
        )
