"""Multivariate anomaly detection on each node's hourly measures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    stddev_samp,
    try_divide,
    var_samp,
)

from kerbwatch.analytics.conditions import pivot_hourly_node_means
from kerbwatch.analytics.readings import PM25
from kerbwatch.functions.columns import all_of, all_not_null
from kerbwatch.functions.numbers import has_variance, round_for_comparison
from kerbwatch.operators.joins import lookup_join
from kerbwatch.session import checkpoint
from kerbwatch.warehouse.catalog import Warehouse

MEASURES = ("temperature", "humidity", PM25)

_MIN_DETERMINANT = 1e-6


class NodeGaussianModel:
    """Per-node multivariate Gaussian model of hourly temperature, humidity and dust.

    ``correlations`` is ordered as (temperature, humidity), (temperature, dust), (humidity, dust).
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "node_patterns",
            "vsn string, train_hours bigint, means array<double>, deviations array<double>, correlations array<double>",
        )

    def learn(self, hourly_means: DataFrame, min_hours: int = 24) -> None:
        """Fit and store a model for each node with enough hours, unless its measures are constant or collinear."""
        correlations = (
            try_divide(covar_samp(a, b), stddev_samp(a) * stddev_samp(b))
            for a, b in combinations(MEASURES, 2)
        )
        self.table.replace(
            hourly_means.groupBy("vsn")
            .agg(
                count("*").alias("train_hours"),
                array(*map(avg, MEASURES)).alias("means"),
                array(*map(stddev_samp, MEASURES)).alias("deviations"),
                array(*correlations).alias("correlations"),
                all_of(
                    has_variance(var_samp(name), avg(name)) for name in MEASURES
                ).alias("all_vary"),
            )
            .filter(
                (col("train_hours") >= min_hours)
                & col("all_vary")
                & (_determinant() >= _MIN_DETERMINANT)
            )
        )

    def score(self, hourly_means: DataFrame) -> DataFrame:
        """Return the squared Mahalanobis distance for each hour whose node has a model."""
        x, y, z = (
            (col(name) - col("means")[i]) / col("deviations")[i]
            for i, name in enumerate(MEASURES)
        )
        xy, xz, yz = _correlations()
        squared_terms = (
            (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
        )
        cross_terms = (
            (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
        )
        score = (squared_terms + 2 * cross_terms) / _determinant()
        return lookup_join(hourly_means, self.table.read(), ["vsn"], "inner").select(
            "vsn", "hour_ts", "train_hours", score.alias("score")
        )


def detect_anomalous_hours(
    observations: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    train_until: int,
    score_threshold: float = 16.0,
) -> DataFrame:
    """Fit and store node models on hours before ``train_until``; return later hours scoring above the threshold."""
    hourly_means = checkpoint(
        pivot_hourly_node_means(observations, sensors, MEASURES).filter(
            all_not_null(*MEASURES)
        )
    )
    model = NodeGaussianModel(warehouse)
    model.learn(hourly_means.filter(col("hour_ts") < train_until))
    return model.score(hourly_means.filter(col("hour_ts") >= train_until)).filter(
        round_for_comparison("score") > score_threshold
    )


def _correlations() -> list[Column]:
    return [col("correlations")[i] for i in range(3)]


def _determinant() -> Column:
    xy, xz, yz = _correlations()
    return 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
