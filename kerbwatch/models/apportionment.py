"""Source apportionment of pollutants using non-negative matrix factorization (NMF).

The model is fitted by alternating least squares over all samples. In each iteration, tasks solve for
every sample's non-negative contributions, Spark sums their products, and the profiles are refitted
from these sufficient statistics. The smallest eigenvalues of the Gram matrix give a lower bound on
the reconstruction error, which bounds the optimality gap at every iteration.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col

from kerbwatch.analytics.conditions import pivot_hourly_node_means
from kerbwatch.functions.columns import all_of
from kerbwatch.session import loop_storage, create_local_dataframe
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.table import Table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
log = logging.getLogger(__name__)

POLLUTANTS = ("co", "no2", "o3", "pm10", "pm2_5")
MAX_EXCESS = 0.005

# The fit has converged when an iteration improves the explained fraction by less than this.
_MIN_IMPROVEMENT = 1e-5


def source_contributions_table(warehouse: Warehouse) -> Table:
    """Return the table of factor contributions per node-hour, stored as arrays in factor order."""
    return warehouse.table(
        "source_contributions",
        "vsn string, hour_ts bigint, contributions array<double>",
    )


def fit_source_factors(
    observations: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    num_factors: int = 3,
) -> DataFrame:
    """Return each factor's pollutant weights and write per-sample contributions to the warehouse."""
    spark = observations.sparkSession
    schema = "factor int, sensor_measure string, samples bigint, weight double"
    is_valid_sample = all_of(col(name) >= 0 for name in POLLUTANTS)
    with loop_storage(spark) as materialize:
        hourly_means = materialize(
            pivot_hourly_node_means(observations, sensors, POLLUTANTS).filter(
                is_valid_sample
            )
        )
        count, *means = hourly_means.agg(F.count("*"), *map(avg, POLLUTANTS)).first()
        if not count:
            return create_local_dataframe(spark, schema)
        samples = hourly_means.withColumns(
            {name: col(name) / (mean or 1.0) for name, mean in zip(POLLUTANTS, means)}
        )
        profiles, excess_error = factorize(samples, num_factors)
        if excess_error > MAX_EXCESS:
            log.warning(
                "%d non-negative factors leave %.4f more unexplained than unconstrained ones",
                num_factors,
                excess_error,
            )
        source_contributions_table(warehouse).replace(
            with_contributions(samples, profiles)
        )
    weights = [
        (factor, POLLUTANTS[i], count, float(weight))
        for (factor, i), weight in np.ndenumerate(profiles)
    ]
    return create_local_dataframe(spark, schema, weights)


def factorize(
    samples: DataFrame, num_factors: int, tolerance: float = MAX_EXCESS / 10
) -> tuple[np.ndarray, float]:
    """Return non-negative profiles that each sum to 1, and their excess relative error over the best unconstrained fit.

    Stops when the excess error is at most ``tolerance`` or no longer decreases. Multiple
    initializations are optimized together, sharing each pass over the samples.
    """
    products = array(
        *(
            F.sum(col(first) * col(second))
            for first in POLLUTANTS
            for second in POLLUTANTS
        )
    )
    gram = np.reshape(samples.agg(products).first()[0], (len(POLLUTANTS), -1))
    max_explained = np.linalg.eigvalsh(gram)[-num_factors:].sum()
    total_sum_squares = gram.trace() or 1.0

    candidates = _build_initial_profiles(gram, num_factors)
    previous_error = np.inf
    while True:
        sums = _sum_contribution_products(samples, candidates)
        contribution_grams, cross_products = (
            sums[:, :, :num_factors],
            sums[:, :, num_factors:],
        )
        excess_error = np.round(
            (max_explained - (cross_products * candidates).sum(axis=(1, 2)))
            / total_sum_squares,
            9,
        )
        if (
            excess_error.min() <= tolerance
            or (previous_error - excess_error).max() < _MIN_IMPROVEMENT
        ):
            return candidates[excess_error.argmin()], float(excess_error.min())
        refitted = np.array(
            [
                _solve_nnls(lhs, rhs.T).T
                for lhs, rhs in zip(contribution_grams, cross_products)
            ]
        )
        # Keep the previous profile for any factor that no sample uses.
        refitted = np.where(refitted.any(axis=2, keepdims=True), refitted, candidates)
        candidates = refitted / refitted.sum(axis=2, keepdims=True)
        previous_error = excess_error


def with_contributions(samples: DataFrame, profiles: np.ndarray) -> DataFrame:
    """Add ``contributions``, each sample's non-negative least squares coefficients for the profiles."""

    @arrow_udf("array<double>")
    def solve_contributions(levels: pa.Array) -> pa.Array:
        matrix = levels.flatten().to_numpy().reshape(-1, len(POLLUTANTS))
        coefficients = _solve_nnls(profiles @ profiles.T, matrix @ profiles.T)
        return pa.ListArray.from_arrays(
            np.arange(len(levels) + 1, dtype=np.int32) * len(profiles),
            coefficients.ravel(),
        )

    return samples.withColumn("contributions", solve_contributions(array(*POLLUTANTS)))


def _build_initial_profiles(gram: np.ndarray, num_factors: int) -> np.ndarray:
    """Build one initialization per combination of pollutants, projecting each onto the top eigenvectors."""
    eigenvectors = np.linalg.eigh(gram)[1][:, -num_factors:]
    projections = np.maximum(eigenvectors @ eigenvectors.T, 1e-3)
    return np.array(
        list(
            combinations(
                projections / projections.sum(axis=1, keepdims=True), num_factors
            )
        )
    )


def _sum_contribution_products(
    samples: DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """Compute ``W.T @ [W, X]`` over all samples per candidate, for contributions W and pollutant levels X."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(batch.columns)
            contributions = (
                _solve_nnls(profiles @ profiles.T, matrix @ profiles.T)
                for profiles in candidates
            )
            sums = np.ravel([w.T @ np.hstack([w, matrix]) for w in contributions])
            yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})

    partial_sums = samples.select(*POLLUTANTS).mapInArrow(
        compute_partial_sums, "cell bigint, part double"
    )
    totals = [
        total
        for _, total in sorted(
            partial_sums.groupBy("cell").agg(F.sum("part")).collect()
        )
    ]
    return np.reshape(totals, (*candidates.shape[:2], -1))


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for each row of ``rhs`` using the normal equations.

    The optimum is the unconstrained fit on some subset of the factors. There are few factors, so
    this tries every subset and keeps the best solution with no negative coefficients.
    """
    best_coefficients = np.zeros_like(rhs)
    best_explained = np.zeros(len(rhs))
    factors = range(len(gram))
    for support in (
        list(subset) for size in factors for subset in combinations(factors, size + 1)
    ):
        coefficients = np.zeros_like(rhs)
        coefficients[:, support] = rhs[:, support] @ np.linalg.pinv(
            gram[np.ix_(support, support)], 1e-12
        )
        explained = (coefficients * rhs).sum(axis=1)
        is_better = (coefficients >= 0).all(axis=1) & (explained > best_explained)
        best_coefficients[is_better], best_explained[is_better] = (
            coefficients[is_better],
            explained[is_better],
        )
    return best_coefficients
