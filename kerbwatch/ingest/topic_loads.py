"""Batch jobs that load a topic's retained messages into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbwatch.ingest import messages
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.session import cached
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Table


class InvalidMessage(ValueError):
    """Raised when a message fails validation during a strict load."""


def accepted_messages_table(warehouse: Warehouse) -> Table:
    """Return the table of readings from messages that passed validation."""
    return warehouse.table(
        "accepted_messages",
        "topic_partition int, topic_offset bigint, received_at timestamp, "
        "ts bigint, node_id string, sensor_path string, value_hrf double",
    )


def validate(topic_messages: DataFrame, warehouse: Warehouse, load: Load) -> None:
    """Route each message to either the accepted messages table or the quarantine table."""
    with cached(
        messages.drop_accepted_payloads(messages.parse(topic_messages))
    ) as parsed_df:
        messages.quarantine_table(warehouse).append(
            messages.filter_rejected(parsed_df), load
        )
        accepted_messages_table(warehouse).append(
            messages.filter_accepted(parsed_df), load
        )


def append_unenriched(
    topic_messages: DataFrame, warehouse: Warehouse, load: Load, strict: bool = False
) -> None:
    """Append the readings of all sensors without rounding values or adding location and unit.

    Messages without a timestamp or sensor path are quarantined. With ``strict``, any such message
    raises ``InvalidMessage`` and nothing is written.
    """
    with cached(
        messages.drop_accepted_payloads(messages.parse(topic_messages))
    ) as parsed_df:
        if strict and (bad_row := messages.filter_rejected(parsed_df).first()):
            raise InvalidMessage(
                f"partition {bad_row.topic_partition}, offset {bad_row.topic_offset}: {bad_row.reason}"
            )
        messages.quarantine_table(warehouse).append(
            messages.filter_rejected(parsed_df), load
        )
        null_cols = dict.fromkeys(
            ("hrf_unit", "lat", "lon", "community_area"), lit(None)
        )
        facts = (
            messages.filter_accepted(parsed_df)
            .withColumnRenamed("node_id", "vsn")
            .withColumns(null_cols)
        )
        warehouse.observations.append_bulk(facts, load)


def replay(
    topic_messages: DataFrame, enrichment: Enrichment, warehouse: Warehouse
) -> None:
    """Reprocess the retained messages and overwrite the fact and quarantine tables."""
    with cached(enrichment.select(topic_messages)) as selected_df:
        messages.quarantine_table(warehouse).replace(
            messages.filter_rejected(selected_df)
        )
        warehouse.observations.replace(enrichment.facts(selected_df))
