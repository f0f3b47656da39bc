"""Per-sensor least-squares calibrations, solved from aggregated moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    when,
)

from kerbwatch.analytics.readings import filter_valid_readings
from kerbwatch.digest.records import UNAVAILABLE, parse_measurement
from kerbwatch.functions.columns import all_not_null, with_columns_evaluated_once
from kerbwatch.functions.numbers import has_variance
from kerbwatch.functions.sensors import PATH_PARTS, build_sensor_path
from kerbwatch.functions.times import hour_start
from kerbwatch.operators.joins import lookup_join
from kerbwatch.warehouse.catalog import Warehouse

OPTICAL_DUST_PATH = "alphasense.opc_n2.pm2_5"
LOW_COST_DUST_PATH = "dustbox.lx5.pm2_5"
HUMIDITY_PATH = "weatherkit.th40.humidity"

# Two predictors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


class RawConversions:
    """Per-sensor linear conversions from raw counts to physical values, used to impute missing values."""

    def __init__(self, warehouse: Warehouse):
        key_schema = "node_id string, sensor_path string"
        self.lines = warehouse.table(
            "raw_conversions",
            f"{key_schema}, pairs bigint, gaps bigint, slope double, intercept double, mean_estimate double",
        )
        self.estimates = warehouse.table(
            "estimated_readings",
            f"timestamp string, {key_schema}, value_raw double, value_hrf double, estimated boolean",
        )

    def learn(self, digest_readings: DataFrame, min_pairs: int = 10) -> None:
        """Fit on readings that have both values, and store estimates for those with only a raw count."""
        raw = col("value_raw")
        value = col("value_hrf")
        parsed_readings = with_columns_evaluated_once(
            digest_readings.filter(
                all_not_null("node_id", *PATH_PARTS) & (raw != UNAVAILABLE)
            ).select("*", build_sensor_path()),
            value_raw=parse_measurement("value_raw"),
            value_hrf=parse_measurement("value_hrf"),
        ).filter(all_not_null(raw))

        def convert_raw(raw_count: Column) -> Column:
            return col("intercept") + col("slope") * raw_count

        paired_raw = when(value.isNotNull(), raw)
        self.lines.replace(
            parsed_readings.groupBy("node_id", "sensor_path")
            .agg(
                count(value).alias("pairs"),
                count_if(value.isNull()).alias("gaps"),
                regr_slope(value, raw).alias("slope"),
                regr_intercept(value, raw).alias("intercept"),
                avg(when(value.isNull(), raw)).alias("mean_gap"),
                (F.min(paired_raw) < F.max(paired_raw)).alias("counts_vary"),
            )
            .filter((col("pairs") >= min_pairs) & col("counts_vary"))
            .withColumn("mean_estimate", convert_raw(col("mean_gap")))
        )
        coefficients = self.lines.read().select(
            "node_id", "sensor_path", "slope", "intercept"
        )
        to_impute = lookup_join(
            parsed_readings.filter(value.isNull()),
            coefficients,
            ["node_id", "sensor_path"],
            "inner",
        )
        self.estimates.replace(
            to_impute.withColumns(
                {"value_hrf": convert_raw(raw), "estimated": lit(True)}
            )
        )


def calibrate_dust_sensors(
    observations: DataFrame, sensors: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Per node, regress the optical counter's hourly mean on the low-cost sensor and humidity means.

    The coefficients are null if either predictor is constant or the two are collinear.
    """
    paths = {
        "optical": OPTICAL_DUST_PATH,
        "cheap": LOW_COST_DUST_PATH,
        "humidity": HUMIDITY_PATH,
    }
    value = col("value_hrf")
    means = [
        avg(when(col("sensor_path") == path, value)).alias(name)
        for name, path in paths.items()
    ]
    hourly_means = (
        filter_valid_readings(
            observations, sensors.filter(col("sensor_path").isin(*paths.values()))
        )
        .filter(all_not_null("vsn"))
        .groupBy("vsn", hour_start())
        .agg(*means)
        .filter(all_not_null(*paths))
    )
    node_window = Window.partitionBy("vsn")
    optical, low_cost, humidity = map(col, paths)

    def mean(column: Column) -> Column:
        return avg(column).over(node_window)

    def covariance(first: Column, second: Column) -> Column:
        return covar_pop(first, second).over(node_window)

    low_cost_var = covariance(low_cost, low_cost)
    humidity_var = covariance(humidity, humidity)
    predictor_cov = covariance(low_cost, humidity)
    low_cost_optical_cov = covariance(low_cost, optical)
    humidity_optical_cov = covariance(humidity, optical)
    determinant = low_cost_var * humidity_var - predictor_cov * predictor_cov
    is_full_rank = (
        has_variance(low_cost_var, mean(low_cost))
        & has_variance(humidity_var, mean(humidity))
        & (determinant > _COLLINEARITY_TOLERANCE * low_cost_var * humidity_var)
    )
    weights = {
        "dust_weight": when(
            is_full_rank,
            (low_cost_optical_cov * humidity_var - humidity_optical_cov * predictor_cov)
            / determinant,
        ),
        "humidity_weight": when(
            is_full_rank,
            (humidity_optical_cov * low_cost_var - low_cost_optical_cov * predictor_cov)
            / determinant,
        ),
    }
    residual = (
        optical - col("dust_weight") * low_cost - col("humidity_weight") * humidity
    )
    return (
        hourly_means.withColumns(weights)
        .groupBy("vsn")
        .agg(
            count("*").alias("hours"),
            avg(residual).alias("intercept"),
            *(F.first(name).alias(name) for name in weights),
            sqrt(avg((optical - low_cost) ** 2)).alias("rmse_before"),
            stddev_pop(residual).alias("rmse_after"),
        )
        .filter(col("hours") >= min_hours)
    )
