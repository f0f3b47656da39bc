"""An export of the sensor network's data, with one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch import schemas
from kerbwatch.sources.topics import FolderTopic, stream_files


class Dataset:
    """Reads ``<folder>/<table>.parquet`` with an explicit schema for each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def observations(self) -> DataFrame:
        """Read the fact table, which has one enriched reading per row."""
        return self._read("observations", schemas.OBSERVATIONS)

    def observation_history(self) -> DataFrame:
        """Read historical observations, downsampled to a few readings per day."""
        return self._read("observation_history", schemas.OBSERVATIONS)

    def nodes(self) -> DataFrame:
        return self._read("nodes", schemas.NODES)

    def sensors(self) -> DataFrame:
        return self._read("sensors", schemas.SENSORS)

    def topic(self) -> FolderTopic:
        """Return a file-backed topic containing the readings topic's retained messages."""
        return FolderTopic(self.spark, self._path("obs_messages"))

    def api_pages(self) -> DataFrame:
        return self._read("api_pages", schemas.API_PAGES)

    def digest_readings(self) -> DataFrame:
        return self._read(
            "digest_readings",
            schemas.build_string_schema(schemas.DIGEST_READING_FIELDS),
        )

    def digest_nodes(self) -> DataFrame:
        return self._read(
            "digest_nodes",
            f"line_no bigint, {schemas.build_string_schema(schemas.DIGEST_NODE_FIELDS)}",
        )

    def digest_sensors(self) -> DataFrame:
        return self._read(
            "digest_sensors", schemas.build_string_schema(schemas.DIGEST_SENSOR_FIELDS)
        )

    def digest_provenance(self) -> DataFrame:
        return self._read(
            "digest_provenance",
            schemas.build_string_schema(schemas.DIGEST_PROVENANCE_FIELDS),
        )

    def traces(self) -> DataFrame:
        """Read the location pings sent by the residents' app."""
        return self._read("location_traces", schemas.LOCATION_TRACES)

    def trip_plans(self) -> DataFrame:
        """Read the destinations entered in the residents' app."""
        return self._read("trip_plans", schemas.TRIP_PLANS)

    def trace_stream(self) -> DataFrame:
        return stream_files(
            self.spark, self._path("location_traces"), schemas.LOCATION_TRACES
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
