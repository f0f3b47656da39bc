"""The warehouse: a catalog database containing the fact table, both dimensions and job-specific tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from kerbwatch import schemas
from kerbwatch.session import new_scratch_path
from kerbwatch.warehouse.facts import CHUNK_SECONDS, FactTable
from kerbwatch.warehouse.table import REQUIRED_PROPERTY, MergeSpec, Slicing, Table


class Warehouse:
    """Open the database ``name``, creating it (at ``location``, if given) when it doesn't exist.

    If queries run concurrently with a stream, set ``keep_seconds`` to the longest query duration.
    Tables retain replaced files for that long.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        chunk_seconds: int = CHUNK_SECONDS,
        keep_seconds: float = 0,
    ):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name
        self.chunk_seconds = chunk_seconds
        self.keep_seconds = keep_seconds
        location_clause = (
            " LOCATION '{}'".format(re.sub(r"(['\\])", r"\\\1", location))
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")

    @classmethod
    def scratch(
        cls, spark: SparkSession, chunk_seconds: int = CHUNK_SECONDS
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(
            spark,
            f"kerbwatch_{uuid.uuid4().hex}",
            new_scratch_path(spark),
            chunk_seconds,
        )

    @property
    def observations(self) -> FactTable:
        return FactTable(
            self.spark,
            f"{self.name}.observations",
            self.chunk_seconds,
            self.keep_seconds,
        )

    @property
    def sensors(self) -> Table:
        return self.table("sensors", schemas.SENSORS, required=["sensor_path"])

    @property
    def nodes(self) -> Table:
        return self.table("nodes", schemas.NODES, required=["node_id"])

    def table(
        self,
        name: str,
        schema: str,
        slicing: Slicing | None = None,
        required: Sequence[str] = (),
        fold: MergeSpec | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.name}.{name}",
            schema,
            slicing,
            required,
            fold,
            self.keep_seconds,
        )

    def view(self, name: str, sql: str, **tables: Table) -> Callable[[], DataFrame]:
        """Create a view if it doesn't exist and return a function that reads it.

        ``sql`` references each of ``tables`` through a ``{key}`` placeholder.
        """
        definition = sql.format(**{key: table.name for key, table in tables.items()})
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name}.{name} AS {definition}")
        return lambda: self.spark.sql(
            sql, **{key: table.read() for key, table in tables.items()}
        )

    def star_schema(self) -> dict[str, Table]:
        """Return the fact table and both dimensions by name, creating any that don't exist."""
        return {
            "observations": self.observations,
            "sensors": self.sensors,
            "nodes": self.nodes,
        }

    def reset(self) -> None:
        """Drop the fact table and both dimensions, including their data, and recreate them empty.

        Nothing is dropped if one of the names belongs to a table that this library did not create.
        """
        for table in self.star_schema().values():
            table.drop()
        self.star_schema()

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per data column of the star schema, with its table's row count."""
        descriptions = []
        for name, table in self.star_schema().items():
            df = table.read()
            required_cols = table.setting(REQUIRED_PROPERTY).split(",")
            column_metadata = [
                struct(
                    lit(column).alias("column_name"),
                    lit(ordinal).alias("ordinal"),
                    lit(data_type).alias("data_type"),
                    lit(column in required_cols).alias("required"),
                )
                for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
            ]
            row_count_df = df.agg(count("*").alias("row_count"))
            descriptions.append(
                row_count_df.select(
                    lit(name).alias("table_name"),
                    inline(array(column_metadata)),
                    "row_count",
                )
            )
        return reduce(DataFrame.union, descriptions)
