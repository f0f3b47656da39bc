"""Ingest, store and analyse readings from a city's sensor network on Spark."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from kerbwatch import schemas
from kerbwatch.digest import loading, publishing, records
from kerbwatch.functions.sensors import AIR_QUALITY_PATHS
from kerbwatch.functions.times import epoch_seconds, parse_instant
from kerbwatch.ingest import messages, topic_loads
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.ingest.loader import DEFAULT_LOOKBACK, DEFAULT_PROJECT, Loader
from kerbwatch.plans import (
    city,
    history,
    ingestion,
    learning,
    live,
    network,
    residents,
    steps,
    storage,
)
from kerbwatch.session import build_session
from kerbwatch.sources.cursor import Cursor
from kerbwatch.sources.database import PASSWORD_VARIABLE, USER_VARIABLE, Database
from kerbwatch.sources.digest_files import DigestFolder
from kerbwatch.sources.pages import PageFolder
from kerbwatch.sources.topics import Topic, open_topic, stream_files
from kerbwatch.streaming.air_alerts import AirAlerts
from kerbwatch.streaming.anomalies import BaselineAnomalies
from kerbwatch.streaming.archive import LatenessRouter, TopicArchive
from kerbwatch.streaming.batches import BATCH_INTERVAL_SECONDS, Schedule
from kerbwatch.streaming.deduplication import DistinctReadings
from kerbwatch.streaming.enrichment import pages_to_facts, start_enrichment
from kerbwatch.streaming.matching import DustHumidityPairs, ResidentAlerts
from kerbwatch.streaming.route_advice import RouteAdvice
from kerbwatch.streaming.status import LatestReadings, NodeSessions
from kerbwatch.streaming.windows import BlockWindows, LiveHourlyRollup, SlidingAirMeans
from kerbwatch.warehouse import dimensions, maintenance
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.facts import CHUNK_SECONDS
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.summaries import HourlyRollup

REPORTS = {
    name: function
    for module in (
        ingestion,
        steps,
        storage,
        history,
        city,
        residents,
        network,
        learning,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LIVE_JOBS = {
    "block-windows": lambda warehouse: BlockWindows(
        warehouse, warehouse.nodes.read, warehouse.sensors.read
    ),
    "sliding-air-means": lambda warehouse: SlidingAirMeans(
        warehouse, warehouse.nodes.read, warehouse.sensors.read
    ),
    "hourly-rollup": LiveHourlyRollup,
    "distinct-readings": DistinctReadings,
    "latest-readings": LatestReadings,
    "node-sessions": NodeSessions,
    "air-alerts": lambda warehouse: AirAlerts(warehouse, warehouse.sensors.read),
    "dust-humidity": lambda warehouse: DustHumidityPairs(
        warehouse, warehouse.sensors.read
    ),
    "baseline-anomalies": BaselineAnomalies,
}
RESIDENT_JOBS = {"alerts": ResidentAlerts, "routes": RouteAdvice}

# Shared CLI option definitions. Each command lists the options it accepts, with optional ones in square brackets.
SETTINGS = {
    "warehouse": {
        "default": "kerbwatch",
        "help": "catalog database that holds the tables (default: %(default)s)",
    },
    "location": {"help": "folder for the warehouse, if it has to be created"},
    "chunk-seconds": {
        "type": int,
        "default": CHUNK_SECONDS,
        "help": "width of a new fact table's time chunks",
    },
    "keep-seconds": {
        "type": float,
        "default": 900,
        "help": "how long replaced files stay for queries that are still reading them (default: %(default)s)",
    },
    "database": {
        "help": f"JDBC URL; credentials are taken from {USER_VARIABLE} and {PASSWORD_VARIABLE}"
    },
    "hypertable": {
        "action": "store_true",
        "help": "have TimescaleDB split the facts into time chunks",
    },
    "topic": {"help": "a folder, or kafka://host:port[,host:port]/name"},
    "checkpoint": {"help": "shared folder in which the stream saves its progress"},
    "interval": {
        "type": float,
        "default": BATCH_INTERVAL_SECONDS,
        "help": "seconds per batch (default: %(default)s)",
    },
    "once": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "paths": {
        "nargs": "+",
        "default": AIR_QUALITY_PATHS,
        "help": "LIKE patterns of sensors (default: air quality)",
    },
    "keep-unknown-names": {
        "action": "store_true",
        "help": "keep the vsn of nodes that are not in the dimension",
    },
    "pages": {"help": "folder of landed API pages"},
    "project": {
        "default": DEFAULT_PROJECT,
        "help": "whose nodes count (default: %(default)s)",
    },
    "cursor": {"help": "shared folder in which the loader saves its position"},
    "now": {
        "type": parse_instant,
        "help": "the present, for a run without a saved cursor",
    },
    "lookback": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "default": DEFAULT_LOOKBACK,
        "help": "minutes to look back without a saved cursor (default: 60)",
    },
    "digest": {"help": "folder with a digest's CSV files"},
    "parquet": {
        "help": "Parquet with the dimension's own columns, instead of a digest"
    },
    "update": {"action": "store_true", "help": "also update stored nodes"},
    "strict": {
        "action": "store_true",
        "help": "fail on the first faulty row and store nothing",
    },
    "load-name": {"help": "names this load, so that repeating it adds nothing"},
    "chunks": {
        "nargs": "+",
        "type": int,
        "help": "numbers of the chunks to rewrite (default: all)",
    },
    "cutoff": {
        "type": epoch_seconds,
        "help": "ISO time before which whole chunks expire",
    },
    "job": {"choices": LIVE_JOBS},
    "advice": {"choices": RESIDENT_JOBS},
    "traces": {"help": "folder in which residents' positions land as Parquet"},
    "plans": {
        "help": "Parquet with the destinations that residents have entered, for the advice on routes"
    },
    "name": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "data": {"help": "folder with one Parquet file or folder per table"},
    "output": {"help": "folder to write to"},
}

_COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


def command(options: str) -> Callable:
    """Register a ``Commands`` method as a CLI subcommand named after it, with the given options."""

    def register(method: Callable) -> Callable:
        _COMMANDS[method.__name__.replace("_", "-")] = method, options.split()
        return method

    return register


class Commands:
    """CLI subcommand handlers, configured from parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @command("[warehouse] [location] [chunk-seconds] [database] [hypertable]")
    def reset(self) -> None:
        """Drop and recreate the fact table and both dimensions in the warehouse or database."""
        if self._database:
            self._database.reset(
                self.args.chunk_seconds if self.args.hypertable else None
            )
        else:
            self._warehouse.reset()

    @command("[digest] [parquet] [update] [warehouse]")
    def load_nodes(self) -> None:
        """Load nodes into the dimension, skipping or updating existing ones."""
        if self.args.parquet:
            incoming = self.spark.read.parquet(self.args.parquet).withColumn(
                "line_no", monotonically_increasing_id()
            )
        else:
            incoming = records.stage_nodes(self._digest.nodes())
        (dimensions.upsert_nodes if self.args.update else dimensions.insert_nodes)(
            self._warehouse, incoming
        )

    @command("[digest] [parquet] [strict] [warehouse]")
    def load_sensors(self) -> None:
        """Load sensors into the dimension, rejecting any batch with a duplicate sensor path."""
        if self.args.parquet:
            incoming = self.spark.read.parquet(self.args.parquet).withColumn(
                "batch", lit(self.args.parquet)
            )
        else:
            incoming = records.stage_sensors(self._digest.sensors())
        dimensions.insert_sensors(self._warehouse, incoming, self.args.strict)

    @command("database [warehouse]")
    def copy_dimensions(self) -> None:
        """Copy missing nodes and sensors from the warehouse to the database."""
        self._database.append_absent("nodes", self._warehouse.nodes.read())
        self._database.append_absent("sensors", self._warehouse.sensors.read())

    @command("pages digest topic cursor [project] [now] [lookback] [warehouse]")
    def ingest(self) -> None:
        """Publish a project's landed readings that are newer than the saved cursor."""
        self._loader.load_since(
            Cursor(self.spark, self.args.cursor), self.args.now, self.args.lookback
        )

    @command("pages digest topic checkpoint [project] [interval] [once] [warehouse]")
    def follow_pages(self) -> None:
        """Stream API pages as they land, publishing each of a project's readings once."""
        self._loader.follow(self._schedule).awaitTermination()

    @command(
        "topic checkpoint [paths] [keep-unknown-names] [interval] [once] [keep-seconds] [warehouse] [database]"
    )
    def enrich(self) -> None:
        """Stream the topic into the fact table, enriching readings with location and unit."""
        query = start_enrichment(
            self._topic,
            self._enrichment,
            self._warehouse,
            self._schedule,
            self._database,
        )
        query.awaitTermination()

    @command(
        "pages digest topic cursor checkpoint [project] [now] [lookback] [paths] [warehouse]"
    )
    def run(self) -> None:
        """Process new readings end to end, from landed pages through the topic into the fact table."""
        cursor = Cursor(self.spark, self.args.cursor)
        args = self.args
        pages_to_facts(
            self._loader,
            cursor,
            self._enrichment,
            args.checkpoint,
            args.now,
            args.lookback,
        )

    @command("topic [paths] [keep-unknown-names] [warehouse]")
    def replay(self) -> None:
        """Overwrite the fact table by replaying the topic's retained messages."""
        topic_loads.replay(self._topic.read(), self._enrichment, self._warehouse)

    @command("topic load-name [strict] [warehouse]")
    def append(self) -> None:
        """Append the topic's readings for all sensors without enriching them."""
        topic_loads.append_unenriched(
            self._topic.read(),
            self._warehouse,
            Load(self.args.load_name),
            self.args.strict,
        )

    @command("topic load-name [warehouse]")
    def validate(self) -> None:
        """Validate the topic's messages, splitting them into accepted and quarantined records."""
        topic_loads.validate(
            self._topic.read(), self._warehouse, Load(self.args.load_name)
        )

    @command("digest [paths] [warehouse]")
    def backfill(self) -> None:
        """Load a digest's readings into the fact table."""
        nodes = self._warehouse.nodes.read()
        sensors = self._warehouse.sensors.read()
        loading.backfill(self._digest, nodes, sensors, self._warehouse, self.args.paths)

    @command("digest [warehouse]")
    def merge_digest(self) -> None:
        """Insert only the digest readings that are missing from the fact table."""
        facts, sensors, nodes = self._warehouse.star_schema().values()
        loading.merge_missing(
            self._digest.readings(), nodes.read(), sensors.read(), facts
        )

    @command("digest output [project]")
    def publish(self) -> None:
        """Extract a single project's digest from a larger digest."""
        source = self._digest
        target = DigestFolder(self.spark, self.args.output)
        publishing.publish(
            source.readings(),
            source.nodes(),
            source.sensors(),
            source.provenance(),
            self.args.project,
            target,
        )

    @command("[chunks] [warehouse]")
    def compact(self) -> None:
        """Compact time chunks into fewer files and remove duplicate rows."""
        maintenance.compact(self._warehouse.observations, self.args.chunks)

    @command("[keep-seconds] [warehouse]")
    def consolidate(self) -> None:
        """Merge small loads in the fact and quarantine tables, and delete superseded files."""
        for table in (
            self._warehouse.observations,
            messages.quarantine_table(self._warehouse),
        ):
            table.drop_hidden()
            table.consolidate(max_loads=1)

    @command("[warehouse]")
    def repair(self) -> None:
        """Fill in missing locations and units in the fact table."""
        facts, sensors, nodes = self._warehouse.star_schema().values()
        maintenance.repair(facts, nodes.read(), sensors.read())

    @command("cutoff [warehouse]")
    def expire(self) -> None:
        """Drop old time chunks, keeping a daily summary."""
        maintenance.expire_chunks(self._warehouse, self.args.cutoff)

    @command("topic output checkpoint [interval] [once]")
    def archive(self) -> None:
        """Archive the topic to daily partitions."""
        TopicArchive(self.spark, self.args.output).start(
            self._topic.stream(), self._schedule
        ).awaitTermination()

    @command("topic output checkpoint [interval] [once]")
    def route_by_lateness(self) -> None:
        """Route the topic's messages to folders by lateness."""
        LatenessRouter(self.spark, self.args.output).start(
            self._topic.stream(), self._schedule
        ).awaitTermination()

    @command("[warehouse]")
    def learn_baselines(self) -> None:
        """Compute and store per-sensor baselines for the baseline-anomalies streaming job."""
        BaselineAnomalies(self._warehouse).learn(
            self._warehouse.observations.read(), self._warehouse.sensors.read()
        )

    @command("[warehouse]")
    def rebuild_rollup(self) -> None:
        """Aggregate the fact table by hour to initialize the hourly-rollup streaming job."""
        HourlyRollup(self._warehouse).rebuild(self._warehouse.observations.read())

    @command("job topic checkpoint [interval] [once] [keep-seconds] [warehouse]")
    def watch(self) -> None:
        """Run a streaming job that updates one of the live tables."""
        LIVE_JOBS[self.args.job](self._warehouse).start(
            self._topic.stream(), self._schedule
        ).awaitTermination()

    @command(
        "advice topic traces checkpoint [plans] [interval] [once] [keep-seconds] [warehouse]"
    )
    def advise(self) -> None:
        """Run a streaming job that updates residents' air quality alerts or route recommendations."""
        readers = [self._warehouse.nodes.read, self._warehouse.sensors.read]
        if self.args.plans and self.args.advice == "routes":
            readers.append(
                lambda: self.spark.read.schema(schemas.TRIP_PLANS).parquet(
                    self.args.plans
                )
            )
        job = RESIDENT_JOBS[self.args.advice](self._warehouse, *readers)
        traces = stream_files(self.spark, self.args.traces, schemas.LOCATION_TRACES)
        job.start(self._topic.stream(), traces, self._schedule).awaitTermination()

    @command("name data [output]")
    def report(self) -> None:
        """Run a predefined query on an exported dataset and write the result as Parquet or show the first rows."""
        result = REPORTS[self.args.name](self.spark, self.args.data)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    @cached_property
    def _warehouse(self) -> Warehouse:
        args = self.args
        return Warehouse(
            self.spark,
            args.warehouse,
            args.location,
            args.chunk_seconds,
            args.keep_seconds,
        )

    @cached_property
    def _database(self) -> Database | None:
        return Database(self.spark, self.args.database) if self.args.database else None

    @property
    def _topic(self) -> Topic:
        return open_topic(self.spark, self.args.topic)

    @property
    def _digest(self) -> DigestFolder:
        if not self.args.digest:
            raise SystemExit("give --digest or --parquet")
        return DigestFolder(self.spark, self.args.digest)

    @property
    def _schedule(self) -> Schedule:
        return Schedule(
            self.args.checkpoint, None if self.args.once else self.args.interval
        )

    @property
    def _loader(self) -> Loader:
        pages = PageFolder(self.spark, self.args.pages)
        return Loader(
            pages, self._digest.nodes, self._topic, self._warehouse, self.args.project
        )

    @property
    def _enrichment(self) -> Enrichment:
        if self._database:
            read_nodes = self._database.nodes
            read_sensors = self._database.sensors
        else:
            read_nodes = self._warehouse.nodes.read
            read_sensors = self._warehouse.sensors.read
        return Enrichment(
            read_nodes, read_sensors, self.args.paths, self.args.keep_unknown_names
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbwatch", description=__doc__)
    parser.set_defaults(
        **{
            name.replace("-", "_"): spec.get("default")
            for name, spec in SETTINGS.items()
        }
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (method, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for option in options:
            option_name = option.strip("[]")
            subparser.add_argument(
                f"--{option_name}",
                required=option_name == option,
                **SETTINGS[option_name],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. The default session uses the Hive metastore so that tables persist across runs."""
    args = build_parser().parse_args(argv)
    method, _ = _COMMANDS[args.command]
    method(
        Commands(
            spark
            or build_session(settings={"spark.sql.catalogImplementation": "hive"}),
            args,
        )
    )
