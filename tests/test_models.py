"""Compare models with NumPy reference implementations and with simple baselines on held-out hours."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, expr, when

from kerbwatch.functions.times import HOUR, epoch_seconds
from kerbwatch.models import apportionment, calibration, forecasting, profiles, spatial
from kerbwatch.plans import learning
from kerbwatch.plans.shared_sql import STORED_READINGS
from kerbwatch.sources.dataset import Dataset
from tests.builders import make_df
from tests.comparison import assert_same_rows, connect

TRAIN_SPLIT_TS = epoch_seconds(learning.TRAIN_UNTIL)


def table(sql: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {STORED_READINGS} {sql}").df()


def hourly_means(data_dir: str, *measures: str) -> pd.DataFrame:
    mean_exprs = ", ".join(
        f"avg(value_hrf) FILTER (sensor_measure = '{name}') AS {name}"
        for name in measures
    )
    return table(
        f"SELECT vsn, hour_ts, {mean_exprs} FROM usable GROUP BY ALL", data_dir
    ).dropna()


def dust_pairs(data_dir: str, horizon_hours: int) -> pd.DataFrame:
    levels = hourly_means(data_dir, "pm2_5")
    targets = levels.assign(hour_ts=levels.hour_ts - horizon_hours * HOUR).rename(
        columns={"pm2_5": "later"}
    )
    return levels.merge(targets)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_forecast_rmse_is_within_tolerance_of_linear_baseline(spark, typical_dir):
    pairs = dust_pairs(typical_dir, 3).assign(
        hour_ts=lambda pdf: pdf.hour_ts + 3 * HOUR
    )
    train = pairs[pairs.hour_ts < TRAIN_SPLIT_TS]
    test = pairs[pairs.hour_ts >= TRAIN_SPLIT_TS]
    forecast_df = learning.dust_forecast(spark, typical_dir)
    assert_same_rows(
        forecast_df.drop("predicted"),
        test[["vsn", "hour_ts", "later", "pm2_5"]].itertuples(index=False),
    )
    result = forecast_df.toPandas()
    coefficients = np.polyfit(train.pm2_5, train.later, 1)
    assert rmse(result.predicted - result.actual) <= 1.05 * rmse(
        np.polyval(coefficients, test.pm2_5) - test.later
    )


def test_poor_air_warning_meets_auc_and_brier_score_thresholds(spark, typical_dir):
    pairs = dust_pairs(typical_dir, 1).assign(later=lambda pdf: pdf.later.round(6) > 35)
    warnings_df = learning.poor_air_warning(spark, typical_dir)
    expected = pairs[(pairs.hour_ts >= TRAIN_SPLIT_TS) & (pairs.pm2_5.round(6) <= 35)]
    assert_same_rows(warnings_df.drop("probability"), expected.itertuples(index=False))

    result = warnings_df.toPandas()
    n_positive = result.turned_poor.sum()
    roc_auc = (
        result.probability.rank()[result.turned_poor].mean() - (n_positive + 1) / 2
    ) / (len(result) - n_positive)
    assert roc_auc >= 0.85 and result.probability.between(0, 1).all()
    assert np.mean(
        (result.probability - result.turned_poor) ** 2
    ) < result.turned_poor.var(ddof=0)


@pytest.mark.parametrize(
    ("predict", "known_hours"),
    [(forecasting.forecast_dust, 13), (forecasting.warn_of_poor_air, 10)],
)
def test_future_readings_do_not_leak_into_predictions(
    odd, tmp_path, predict, known_hours
):
    def get_predictions(name, observations_df):
        result_df = predict(
            observations_df, odd.sensors(), TRAIN_SPLIT_TS, str(tmp_path / name)
        )
        assert (tmp_path / name / "metadata").is_dir()
        return result_df.where(
            col("hour_ts") < TRAIN_SPLIT_TS + known_hours * HOUR
        ).select("vsn", "hour_ts", result_df.columns[-1])

    value = col("value_hrf")
    halved = when(
        (col("ts") >= TRAIN_SPLIT_TS + 10 * HOUR) & (value < 100), value / 2
    ).otherwise(value)
    original = get_predictions("original", odd.observations()).collect()
    assert original
    assert_same_rows(
        get_predictions("changed", odd.observations().withColumn("value_hrf", halved)),
        original,
    )


def test_block_estimates_meet_baseline_rmse_and_interval_coverage(spark, typical_dir):
    baselines = table(
        f"""SELECT b.cell_y, b.cell_x, hour_ts, b.level, avg(o.level) AS elsewhere,
               avg(o.level) FILTER (abs(o.cell_y - b.cell_y) <= 1 AND abs(o.cell_x - b.cell_x) <= 1) AS nearby
        FROM block_dust b JOIN block_dust o USING (hour_ts)
        WHERE hour_ts >= {TRAIN_SPLIT_TS} AND (o.cell_y, o.cell_x) <> (b.cell_y, b.cell_x) GROUP BY ALL""",
        typical_dir,
    ).dropna()
    estimates_df = learning.block_air_estimates(spark, typical_dir)
    assert_same_rows(
        estimates_df.select(estimates_df.columns[:4]),
        baselines.iloc[:, :4].itertuples(index=False),
    )

    result = estimates_df.toPandas()
    best_baseline_rmse = min(
        rmse(baselines[name] - baselines.level) for name in ("nearby", "elsewhere")
    )
    assert rmse(result.estimate - result.actual) <= 1.05 * best_baseline_rmse
    assert result.estimate.between(result.low, result.high).all()
    assert (
        len(result) < 1000
        or 0.8 <= result.actual.between(result.low, result.high).mean() <= 0.98
    )


def test_block_estimate_excludes_own_readings(odd):
    def get_estimates(observations_df):
        blocks_df = spatial.estimate_blocks(
            observations_df, odd.sensors(), TRAIN_SPLIT_TS
        )
        return blocks_df.where("cell_y = 0 AND cell_x = 0").drop("actual")

    is_own_reading = expr(
        f"lat = 0 AND lon = 0 AND ts >= {TRAIN_SPLIT_TS} AND value_hrf BETWEEN 0 AND 100"
    )
    modified_df = odd.observations().withColumn(
        "value_hrf", when(is_own_reading, 400.0).otherwise(col("value_hrf"))
    )
    assert_same_rows(get_estimates(modified_df), get_estimates(odd.observations()))


def test_clusters_are_compact_deterministic_and_persisted(
    spark, typical_dir, warehouse
):
    noise_sql = """SELECT vsn, (ts - day_ts) // 3600 AS hour, avg(value_hrf) AS level FROM usable
               WHERE sensor_measure = 'noise' GROUP BY ALL"""
    levels = (
        table(noise_sql, typical_dir)
        .dropna()
        .pivot(index="vsn", columns="hour", values="level")
        .dropna()
    )
    points = levels.to_numpy() - levels.to_numpy().mean(axis=1, keepdims=True)
    data = Dataset(spark, typical_dir)
    clusters_df = profiles.cluster_nodes(data.observations(), data.sensors(), warehouse)
    result = clusters_df.orderBy("vsn").toPandas()

    assert list(result.vsn) == list(levels.index) and list(result.cluster.unique()) == [
        0,
        1,
        2,
        3,
    ]
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(result.distance, distances[result.index, result.cluster])
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.99
    assert np.sum(result.distance**2) <= np.sum((points - points.mean(axis=0)) ** 2) / 3
    assert np.allclose(
        [
            row.profile
            for row in sorted(
                profiles.cluster_profiles_table(warehouse).read().collect()
            )
        ],
        centroids,
    )
    assert_same_rows(learning.node_profile_clusters(spark, typical_dir), clusters_df)


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, odd_dir):
    expected = []
    for vsn, hourly in hourly_means(
        odd_dir, "temperature", "humidity", "pm2_5"
    ).groupby("vsn"):
        train, test = (
            hourly[hourly.hour_ts < TRAIN_SPLIT_TS].iloc[:, 2:],
            hourly[hourly.hour_ts >= TRAIN_SPLIT_TS],
        )
        if (
            len(train) >= 24
            and (train.round(9).nunique() > 1).all()
            and np.linalg.det(train.corr()) >= 1e-6
        ):
            centered = (test.iloc[:, 2:] - train.mean()).to_numpy()
            scores = np.sum(
                centered @ np.linalg.inv(train.cov()) * centered, axis=1
            ).tolist()
            anomalies = [
                (ts, score)
                for ts, score in zip(test.hour_ts, scores)
                if round(score, 6) > 16
            ]
            expected += [(vsn, ts, len(train), score) for ts, score in anomalies]
    assert expected
    assert_same_rows(learning.multisensor_anomalies(spark, odd_dir), expected)


def test_source_factor_error_is_close_to_truncated_svd(spark, typical_dir, warehouse):
    hourly = (
        hourly_means(typical_dir, *apportionment.POLLUTANTS)
        .set_index(["vsn", "hour_ts"])
        .sort_index()
    )
    hourly = hourly[(hourly >= 0).all(axis=1)]
    samples = (hourly / hourly.mean()).to_numpy()
    data = Dataset(spark, typical_dir)
    result = apportionment.fit_source_factors(
        data.observations(), data.sensors(), warehouse
    ).toPandas()
    factors = result.pivot(index="factor", columns="sensor_measure", values="weight")[
        hourly.columns
    ].to_numpy()
    assert set(result.samples) == {len(samples)} and factors.shape == (3, 5)
    assert (factors >= 0).all() and np.allclose(factors.sum(axis=1), 1)

    stored_rows = sorted(
        apportionment.source_contributions_table(warehouse).read().collect()
    )
    contributions = np.array([row.contributions for row in stored_rows])
    squared_errors = np.sum((samples - contributions @ factors) ** 2, axis=1)
    assert (contributions >= 0).all()
    for subset in itertools.chain(
        *(itertools.combinations(factors, size) for size in (1, 2, 3))
    ):
        subset_fit = np.linalg.lstsq(np.transpose(subset), samples.T)[0].clip(
            0
        ).T @ np.array(subset)
        assert (
            squared_errors <= np.sum((samples - subset_fit) ** 2, axis=1) + 1e-9
        ).all()
    svd_error = np.sum(np.linalg.svd(samples, compute_uv=False)[3:] ** 2)
    assert (squared_errors.sum() - svd_error) / np.sum(samples**2) <= 0.005


def test_factorize_fits_exact_mixtures_and_reports_correct_excess_error(spark):
    rng = np.random.default_rng(5)
    matrix = rng.exponential(size=(400, 3)) ** 2 @ rng.dirichlet(np.full(5, 0.4), 3)
    samples_df = make_df(
        spark,
        ", ".join(f"{name} double" for name in apportionment.POLLUTANTS),
        matrix.tolist(),
    )
    factors, excess_error = apportionment.factorize(samples_df.repartition(3), 3)
    contributions = np.array(
        [
            row.contributions
            for row in apportionment.with_contributions(samples_df, factors).collect()
        ]
    )
    assert excess_error <= apportionment.MAX_EXCESS
    assert excess_error == pytest.approx(
        np.sum((matrix - contributions @ factors) ** 2) / np.sum(matrix**2), abs=1e-8
    )


@pytest.mark.parametrize(
    ("train", "apply", "untrained"),
    [
        (forecasting.train_forecast, forecasting.apply_forecast, 7),
        (forecasting.train_warning, forecasting.apply_warning, 0.5),
    ],
)
def test_missing_model_raises_and_untrained_model_uses_fallback(
    spark, tmp_path, train, apply, untrained
):
    features_df = make_df(spark, "level double, rise double", [(7.0, 0.0)])
    with pytest.raises(Exception, match="does not exist"):
        apply(features_df, str(tmp_path / "mistyped"))
    train(features_df.limit(0), str(tmp_path / "model"))
    assert apply(features_df, str(tmp_path / "model")).first()[-1] == untrained


def test_missing_values_are_imputed_and_flagged(odd, warehouse):
    conversions = calibration.RawConversions(warehouse)
    conversions.learn(odd.digest_readings())
    estimates_by_sensor = (
        conversions.estimates.read()
        .where("estimated")
        .groupBy("node_id", "sensor_path")
    )
    expected_df = (
        conversions.lines.read()
        .where("gaps > 0")
        .select("node_id", "sensor_path", "gaps", "mean_estimate")
    )
    assert_same_rows(estimates_by_sensor.agg(count("*"), avg("value_hrf")), expected_df)
