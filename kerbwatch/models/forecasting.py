"""Forecasts based on a node's hourly dust level and its rate of change.

The models are deliberately minimal: dust events are rare, so features such as the hour of day
mostly overfit to the timing of the last few events.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, coalesce, col, lead, lit, when

from kerbwatch.analytics.readings import PM25, is_poor_air, filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import HOUR, hour_start, seconds_between
from kerbwatch.session import checkpoint
from kerbwatch.sources.files import Location

FORECAST_HOURS = 3

# Keeps the weights finite when the training data is perfectly separable.
_RIDGE_PENALTY = 1e-4
# Marker file written to the model directory when the training set is empty.
_UNTRAINED_MARKER = "untrained"


def build_examples(
    observations: DataFrame, sensors: DataFrame, hours_ahead: int
) -> DataFrame:
    """Build hourly ``level`` and ``rise`` features per node, labelled with the level at ``later_ts``."""
    node_window = Window.partitionBy("vsn").orderBy("hour_ts")

    def level_at_offset(offset_hours: int) -> Column:
        row_offsets = (
            range(1, offset_hours + 1) if offset_hours > 0 else range(offset_hours, 0)
        )
        return coalesce(
            *(
                when(
                    seconds_between(
                        "hour_ts", lead("hour_ts", row_offset).over(node_window)
                    )
                    == offset_hours * HOUR,
                    lead("level", row_offset).over(node_window),
                )
                for row_offset in row_offsets
            )
        )

    return checkpoint(
        filter_valid_readings(observations, sensors, PM25)
        .filter(all_not_null("vsn"))
        .groupBy("vsn", hour_start())
        .agg(avg("value_hrf").alias("level"))
        .withColumn("rise", coalesce(col("level") - level_at_offset(-1), lit(0.0)))
        .withColumn("later", level_at_offset(hours_ahead))
        .filter(all_not_null("later"))
        .withColumn("later_ts", col("hour_ts") + hours_ahead * HOUR)
    )


def forecast_dust(
    observations: DataFrame,
    sensors: DataFrame,
    train_until: int,
    model_path: str,
    hours_ahead: int = FORECAST_HOURS,
) -> DataFrame:
    """Train on the hours before ``train_until``, save the model, and forecast the remaining hours."""
    examples = build_examples(observations, sensors, hours_ahead)
    train_forecast(examples.filter(col("later_ts") < train_until), model_path)
    return apply_forecast(
        examples.filter(col("later_ts") >= train_until), model_path
    ).select(
        "vsn",
        col("later_ts").alias("hour_ts"),
        col("later").alias("actual"),
        col("level").alias("earlier"),
        "predicted",
    )


def train_forecast(df: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression model. An empty training set falls back to a persistence forecast."""
    if df.isEmpty():
        _untrained_marker_path(df, model_path).create("")
    else:
        LinearRegression(
            labelCol="later", solver="normal", regParam=_RIDGE_PENALTY
        ).fit(_with_features(df)).save(model_path)


def apply_forecast(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted`` using the saved model. Raises if no model was saved."""
    if _untrained_marker_path(df, model_path).exists():
        return df.withColumn("predicted", col("level"))
    model = LinearRegressionModel.load(model_path)
    return model.transform(_with_features(df)).select(
        *df.columns, col("prediction").alias("predicted")
    )


def warn_of_poor_air(
    observations: DataFrame, sensors: DataFrame, train_until: int, model_path: str
) -> DataFrame:
    """Train on the hours before ``train_until``, save the model, and score later hours where the air isn't yet poor."""
    examples = (
        build_examples(observations, sensors, 1)
        .filter(~is_poor_air("level"))
        .withColumn("turned_poor", is_poor_air("later"))
    )
    train_warning(examples.filter(col("later_ts") < train_until), model_path)
    scored = apply_warning(examples.filter(col("hour_ts") >= train_until), model_path)
    return scored.select("vsn", "hour_ts", "level", "turned_poor", "probability")


def train_warning(df: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression for ``turned_poor``. An empty training set falls back to probability 0.5."""
    if df.isEmpty():
        _untrained_marker_path(df, model_path).create("")
    else:
        labelled = _with_features(df).withColumn(
            "label", col("turned_poor").cast("double")
        )
        LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
            labelled
        ).save(model_path)


def apply_warning(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` of poor air in the next hour using the saved model. Raises if no model was saved."""
    if _untrained_marker_path(df, model_path).exists():
        return df.withColumn("probability", lit(0.5))
    scored = LogisticRegressionModel.load(model_path).transform(_with_features(df))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def _untrained_marker_path(df: DataFrame, model_path: str) -> Location:
    return Location(df.sparkSession, model_path) / _UNTRAINED_MARKER


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array("level", "rise")))
