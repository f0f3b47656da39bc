"""Plans that train models and evaluate them on a time-based holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.functions.times import epoch_seconds
from kerbwatch.models import (
    apportionment,
    calibration,
    forecasting,
    patterns,
    profiles,
    spatial,
)
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.dataset import Dataset
from kerbwatch.warehouse.catalog import Warehouse

TRAIN_UNTIL = "2024-08-03"


def raw_value_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's linear conversion from raw counts, store the imputed values and return the fits."""
    conversions = calibration.RawConversions(Warehouse.scratch(spark))
    conversions.learn(Dataset(spark, data_dir).digest_readings())
    return conversions.lines.read()


def dust_sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each node's low-cost PM2.5 sensor against its optical particle counter, adjusting for humidity."""
    data = Dataset(spark, data_dir)
    return calibration.calibrate_dust_sensors(data.observations(), data.sensors())


def dust_forecast(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each node's PM2.5 concentration three hours ahead."""
    data = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark)
    return forecasting.forecast_dust(
        data.observations(), data.sensors(), epoch_seconds(train_until), model_path
    )


def poor_air_warning(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability that a node's air quality becomes poor within the next hour."""
    data = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark)
    return forecasting.warn_of_poor_air(
        data.observations(), data.sensors(), epoch_seconds(train_until), model_path
    )


def block_air_estimates(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Return leave-one-block-out PM2.5 estimates with prediction intervals and observed values."""
    data = Dataset(spark, data_dir)
    return spatial.estimate_blocks(
        data.observations(), data.sensors(), epoch_seconds(train_until)
    )


def node_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the nodes into four clusters by their daily noise profile."""
    data = Dataset(spark, data_dir)
    return profiles.cluster_nodes(
        data.observations(), data.sensors(), Warehouse.scratch(spark)
    )


def multisensor_anomalies(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Detect multivariate anomalies in each node's hourly temperature, humidity and PM2.5."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return patterns.detect_anomalous_hours(
        data.observations(), data.sensors(), warehouse, epoch_seconds(train_until)
    )


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize the pollutant mix into three source profiles."""
    data = Dataset(spark, data_dir)
    return apportionment.fit_source_factors(
        data.observations(), data.sensors(), Warehouse.scratch(spark)
    )
