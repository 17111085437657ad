"""Minimum covariance determinant (MCD) estimation for many cohorts, using the DataFrame API.

A cohort's estimate is the mean and covariance of the fraction of its points whose covariance has
the smallest determinant, which makes it robust to outliers. It is computed with the concentration
steps (C-steps) of Rousseeuw and Van Driessen (1999) from two deterministic initial estimates. Each
variance is regularized by adding a floor, as in Boudt et al. (2020), because a feature that is
zero for most points would otherwise have zero variance.

Points are rows ``(cohort, x)``, where ``x`` is an array of finite doubles.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, lit, log1p, struct

from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

# Distances are ranked in log-scale buckets (shells) about 3% wide to avoid sorting a cohort.
SHELLS_PER_LOG_UNIT = 32
# A cohort has converged when a step reduces its determinant by less than this fraction.
MIN_GAIN = 0.02


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(2000)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    """Return the upper-triangle indices of a symmetric matrix in row-major order."""
    return list(combinations_with_replacement(range(dimensions), 2))


def _cell(row: int, column: int) -> str:
    return f"m_{min(row, column)}_{max(row, column)}"


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance from columns ``x``, ``center`` and ``inverse``."""
    terms = (
        f"{1 if i == j else 2} * inverse[{idx}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for idx, (i, j) in enumerate(_upper_triangle_indices(dimensions))
    )
    return F.expr(f"abs({' + '.join(terms)})")


def _invert_covariances(covariances: DataFrame, dimensions: int) -> DataFrame:
    """Replace the matrix columns with ``inverse`` and ``log_det``, using the sweep operator."""
    indices = _upper_triangle_indices(dimensions)
    swept = covariances.withColumn("log_det", lit(0.0))
    for k in range(dimensions):
        pivot = _cell(k, k)
        updates = {"log_det": f"log_det + ln({pivot})", pivot: f"-1 / {pivot}"}
        for i, j in indices:
            if k not in (i, j):
                updates[_cell(i, j)] = (
                    f"{_cell(i, j)} - {_cell(i, k)} * {_cell(k, j)} / {pivot}"
                )
            elif i != j:
                updates[_cell(i, j)] = f"{_cell(i, j)} / {pivot}"
        swept = swept.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )
    cell_cols = [_cell(i, j) for i, j in indices]
    return swept.withColumn("inverse", array(*(-col(name) for name in cell_cols))).drop(
        *cell_cols
    )


def _initial_estimates(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Build two initial estimates per cohort: medians with the floors, and means with variances."""
    # Round to a grid so the median's aggregation state stays a small histogram at any cohort size.
    grid_steps = [floor / 4 for floor in std_floors]
    medians = [
        f"median(rint(x[{i}] / {step}D)) * {step}D" for i, step in enumerate(grid_steps)
    ]
    means = [f"avg(x[{i}])" for i in range(len(std_floors))]
    min_variances = [f"{floor**2}D" for floor in std_floors]
    empirical_variances = [
        f"var_pop(x[{i}]) + {variance}" for i, variance in enumerate(min_variances)
    ]

    def build_estimate(start_id: int, center: list[str], variances: list[str]) -> str:
        inverse = [
            f"1 / ({variances[i]})" if i == j else "0D"
            for i, j in _upper_triangle_indices(len(std_floors))
        ]
        return (
            f"struct({start_id} AS start, array({', '.join(center)}) AS center,"
            f" array({', '.join(inverse)}) AS inverse, double('inf') AS log_det)"
        )

    estimates = F.expr(
        f"array({build_estimate(0, medians, min_variances)}, {build_estimate(1, means, empirical_variances)}) AS guesses"
    )
    return points.groupBy("cohort").agg(estimates).select("cohort", inline("guesses"))


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each estimate on the ``support`` fraction of points nearest to it."""
    dimensions = len(std_floors)
    moments = {f"x_{i}": f"x[{i}]" for i in range(dimensions)}
    moments |= {
        _cell(i, j): f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dimensions)
    }
    bucket = F.floor(
        log1p(squared_mahalanobis_distance(dimensions)) * SHELLS_PER_LOG_UNIT
    )
    bucket_moments = (
        lookup_join(points, estimates, ["cohort"], salt_by=["x"])
        .groupBy("cohort", "start", bucket.alias("shell"))
        .agg(
            count("*").alias("n"),
            F.max("log_det").alias("before"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
    )

    estimate_window = Window.partitionBy("cohort", "start")
    preceding_count = F.sum("n").over(estimate_window.orderBy("shell")) - col("n")
    included_fraction = (
        support * F.sum("n").over(estimate_window) - preceding_count
    ) / col("n")
    means = (
        bucket_moments.withColumn("share", least(included_fraction, lit(1.0)))
        .filter("share > 0")
        .groupBy("cohort", "start")
        .agg(
            F.max("before").alias("before"),
            *(
                F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
                for name in moments
            ),
        )
    )

    # The central subset of a normal distribution underestimates the covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    covariances = means.selectExpr(
        "cohort",
        "start",
        "before",
        f"array({', '.join(f'x_{i}' for i in range(dimensions))}) AS center",
        *(
            f"{consistency_factor}D * ({_cell(i, j)} - x_{i} * x_{j}) + {std_floors[i] ** 2 * (i == j)}D"
            f" AS {_cell(i, j)}"
            for i, j in _upper_triangle_indices(dimensions)
        ),
    )
    return _invert_covariances(covariances, dimensions).selectExpr(
        "cohort",
        "start",
        "center",
        "inverse",
        "log_det",
        f"before - log_det < {MIN_GAIN} AS done",
    )


def fit_mcd(
    points: DataFrame, std_floors: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit each cohort of materialized ``points``, returning ``(cohort, center, inverse, log_det)``.

    ``inverse`` is the upper triangle of the inverse covariance, and ``std_floors`` holds the
    minimum standard deviation of each dimension. Each step is one scan that pre-aggregates moments
    per cohort and distance bucket before the shuffle, so skewed cohort sizes are safe. Iteration
    continues for cohorts whose determinant is still decreasing; the floors bound it from below.
    """
    if not 0.5 <= support < 1 or min(std_floors) <= 0:
        raise ValueError(
            "support must be from 0.5 to below 1, and floors must be positive"
        )
    active = materialize(_initial_estimates(points, std_floors))
    converged = []
    while not converged or not active.isEmpty():
        estimates = materialize(
            _run_concentration_step(points, active, std_floors, support)
        )
        converged.append(estimates.filter("done"))
        active = estimates.filter("NOT done")
    best_fit = F.min(struct("log_det", "start", "center", "inverse")).alias("best")
    fits = reduce(DataFrame.unionByName, converged).groupBy("cohort").agg(best_fit)
    return fits.select("cohort", "best.center", "best.inverse", "best.log_det")
