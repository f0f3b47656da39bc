"""Leave-one-out spatial estimates of each block's dust level, with prediction intervals."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
)

from kerbwatch.analytics.readings import compute_hourly_block_pm25
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    MOORE_OFFSETS,
    replicate_to_offsets,
    squared_offset,
)
from kerbwatch.operators.joins import summary_join
from kerbwatch.session import checkpoint

_RIDGE_PENALTY = 1e-3


def build_neighbor_features(levels: DataFrame) -> DataFrame:
    """Compute the neighbour mean and leave-one-out city mean for measured block-hours with measured neighbours."""
    is_center = squared_offset() == 0
    neighbor_stats = (
        replicate_to_offsets(levels, MOORE_OFFSETS)
        .groupBy(*BLOCK_KEYS, "hour_ts")
        .agg(
            F.max(when(is_center, col("level"))).alias("actual"),
            avg(when(~is_center, col("level"))).alias("nearby"),
            count_if(~is_center).alias("neighbors"),
        )
        .filter(all_not_null("actual", "nearby"))
    )
    city_totals = levels.groupBy("hour_ts").agg(
        F.sum("level").alias("total"), count("*").alias("blocks")
    )
    other_blocks_mean = (col("total") - col("actual")) / (col("blocks") - 1)
    return summary_join(neighbor_stats, city_totals, ["hour_ts"]).select(
        *neighbor_stats.columns, other_blocks_mean.alias("elsewhere")
    )


def estimate_blocks(
    observations: DataFrame, sensors: DataFrame, train_until: int, coverage: float = 0.9
) -> DataFrame:
    """Estimate each measured block-hour from ``train_until`` onward, holding out its own readings.

    A linear model combines the neighbour mean with the city mean, weighting the city more where
    there are few neighbours. ``low`` and ``high`` bound a prediction interval with the target
    ``coverage``, based on quantiles of the training residuals scaled to the dust level.
    """
    df = checkpoint(
        build_neighbor_features(
            checkpoint(compute_hourly_block_pm25(observations, sensors))
        )
    )
    neighbor_mean = col("nearby")
    other_blocks_mean = col("elsewhere")
    features = array(
        neighbor_mean,
        other_blocks_mean,
        (other_blocks_mean - neighbor_mean) / col("neighbors"),
    )
    df = df.withColumn("features", array_to_vector(features))
    is_training = col("hour_ts") < train_until
    scale = sqrt(greatest(neighbor_mean, lit(1.0)))

    lower_quantile = upper_quantile = 0.0
    if df.filter(is_training).isEmpty():
        df = df.withColumn("estimate", neighbor_mean)
    else:
        regression = LinearRegression(
            labelCol="actual",
            predictionCol="estimate",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        )
        df = regression.fit(df.filter(is_training)).transform(df)
        residuals = df.filter(is_training).select(
            ((col("actual") - col("estimate")) / scale).alias("error")
        )
        lower_quantile, upper_quantile = residuals.approxQuantile(
            "error", [(1 - coverage) / 2, (1 + coverage) / 2], 0.001
        )

    return df.filter(~is_training).select(
        *BLOCK_KEYS,
        "hour_ts",
        "actual",
        "estimate",
        (col("estimate") + min(lower_quantile, 0.0) * scale).alias("low"),
        (col("estimate") + max(upper_quantile, 0.0) * scale).alias("high"),
    )
