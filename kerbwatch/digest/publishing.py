"""Building and publishing per-project digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from kerbwatch import schemas
from kerbwatch.digest import records
from kerbwatch.digest.metadata import get_commissioned_periods
from kerbwatch.operators.intervals import period_join, filter_within_periods
from kerbwatch.session import cached
from kerbwatch.sources import digest_files
from kerbwatch.sources.digest_files import DigestFolder


def filter_by_commissioned_periods(
    timestamped_readings: DataFrame, nodes: DataFrame, project: str
) -> DataFrame:
    """Return readings taken by the project's nodes during their installation periods."""
    periods = get_commissioned_periods(nodes.filter(col("project_id") == project))
    return period_join(timestamped_readings, periods, ["node_id"], "left_semi")


def filter_by_publishing_dates(
    timestamped_readings: DataFrame, provenance: DataFrame, project: str
) -> DataFrame:
    """Return readings within the project's publishing date ranges, inclusive of both bounds."""
    date_ranges = records.provenance(provenance.filter(col("project_id") == project))
    return filter_within_periods(
        timestamped_readings, date_ranges.withColumn("end_ts", col("end_ts") + 1)
    )


def publish(
    readings: DataFrame,
    nodes: DataFrame,
    sensors: DataFrame,
    provenance: DataFrame,
    project: str,
    target: DigestFolder,
) -> None:
    """Write the project's digest to ``target``, which must not already contain one.

    Readings are sorted by ascending timestamp within and across part files. The provenance file
    is written last, so it serves as the digest's completion marker.
    """
    readings_in_range = filter_by_publishing_dates(
        records.with_timestamp(readings), provenance, project
    )
    filled_columns = {
        field: when(records.is_blank(field), records.UNAVAILABLE).otherwise(col(field))
        for field in ("value_raw", "value_hrf")
    }
    output = filter_by_commissioned_periods(
        readings_in_range, nodes, project
    ).withColumns(filled_columns)
    # Salt the sort key so that a heavily skewed timestamp can span multiple partitions.
    salt = F.hash(spark_partition_id(), *schemas.DIGEST_READING_FIELDS)
    with cached(output.withColumn("salt", salt)) as output:
        target.write(
            digest_files.READINGS_FILE,
            output.orderBy("ts", "salt").select(*schemas.DIGEST_READING_FIELDS),
        )

    in_project = col("project_id") == project
    target.write(
        digest_files.NODES_FILE,
        nodes.filter(in_project).orderBy("line_no").select(*schemas.DIGEST_NODE_FIELDS),
    )
    target.write(
        digest_files.SENSORS_FILE, sensors.select(*schemas.DIGEST_SENSOR_FIELDS)
    )
    target.write(
        digest_files.PROVENANCE_FILE,
        provenance.filter(in_project).select(*schemas.DIGEST_PROVENANCE_FIELDS),
    )
