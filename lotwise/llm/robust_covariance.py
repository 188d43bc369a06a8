"""Minimum covariance determinant (MCD) estimates for any number of cohorts of any size, using DataFrame operations.

The estimate is the mean and covariance of the majority subset of a cohort with the smallest covariance determinant.
It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select the points nearest to the current
estimate and refit on them. Each covariance is regularised by adding the identity matrix (Boudt et al., 2020), since
a coordinate that is constant for most points would otherwise give any deviation an infinite distance. Coordinates
should therefore be scaled so that one unit is the smallest meaningful difference.
"""

from itertools import count
from math import exp, lgamma, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    struct,
)

from lotwise.operators.rows import join_null_safe, union_all
from lotwise.runtime.scratch import Scratch

# To avoid a sort, points are grouped into buckets of this width by the logarithm of their squared distance.
_SHELL_WIDTH = 1 / 128
# A search has converged when a step reduces the log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.005


def chi_square_probability(value: float, dimensions: int) -> float:
    """Return the chi-square CDF: the probability that a normally distributed point has at most this squared distance."""
    shape = dimensions / 2
    half = value / 2
    total = 0.0
    for index in count():
        term = exp((shape + index) * log(half) - half - lgamma(shape + index + 1))
        total += term
        if index > half and term < 1e-17:
            return total


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the squared distance that contains the given fraction of normally distributed points."""
    low, high = 0.0, 10.0 * dimensions + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_probability(middle, dimensions) < probability
            else (low, middle)
        )
    return high


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(dimensions) for column in range(row + 1)]


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions whose sums are the sufficient statistics for the mean and covariance."""
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return (
        {"n": "1d"}
        | first_moments
        | {
            f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in _lower_triangle_indices(dimensions)
        }
    )


def _cholesky_decompose(
    df: DataFrame,
    passthrough_cols: list[str],
    centre: list[str],
    covariance: dict[tuple, str],
) -> DataFrame:
    """Compute `centre`, the row-major Cholesky `factor` and `log_determinant` from mean and covariance SQL expressions."""
    entries = []
    for (i, j), value in covariance.items():
        residual = " - ".join([value, *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))])
        entries.append(
            f"sqrt({residual}) AS l_{i}_{j}"
            if i == j
            else f"({residual}) / l_{j}_{j} AS l_{i}_{j}"
        )
    return df.selectExpr("*", *entries).selectExpr(
        *passthrough_cols,
        f"array({', '.join(centre)}) AS centre",
        f"array({', '.join(f'l_{i}_{j}' for i, j in covariance)}) AS factor",
        f"2 * ({' + '.join(f'ln(l_{i}_{i})' for i in range(len(centre)))}) AS log_determinant",
    )


def _estimates_from_moments(
    moments: DataFrame, dimensions: int, inflation: float
) -> DataFrame:
    """Convert moment sums into mean and regularised covariance estimates."""
    covariance = {
        (
            i,
            j,
        ): f"{int(i == j)} + {inflation!r}d * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n"
        for i, j in _lower_triangle_indices(dimensions)
    }
    passthrough_cols = [
        name for name in moments.columns if name not in _moment_expressions(dimensions)
    ]
    return _cholesky_decompose(
        moments,
        passthrough_cols,
        [f"sum_{i} / n" for i in range(dimensions)],
        covariance,
    )


def average_estimates(estimates: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Return the weighted average centre and covariance for each key. Each key's `weight` values must sum to one."""
    flat_index = _lower_triangle_indices(dimensions).index
    terms = {f"mean_{i}": f"centre[{i}]" for i in range(dimensions)} | {
        f"mean_{i}_{j}": " + ".join(
            f"factor[{flat_index((i, k))}] * factor[{flat_index((j, k))}]"
            for k in range(j + 1)
        )
        for i, j in _lower_triangle_indices(dimensions)
    }
    means = estimates.groupBy(key).agg(
        *(expr(f"sum(weight * ({term})) AS {name}") for name, term in terms.items())
    )
    covariance = {
        (i, j): f"mean_{i}_{j}" for i, j in _lower_triangle_indices(dimensions)
    }
    return _cholesky_decompose(means, [key], list(terms)[:dimensions], covariance).drop(
        "log_determinant"
    )


def with_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add `distance`: the squared Mahalanobis distance of each `point` from the estimate in its row."""
    flat_index = _lower_triangle_indices(dimensions).index
    whitened = []
    for i in range(dimensions):
        residual = " - ".join(
            [
                f"point[{i}] - centre[{i}]",
                *(f"factor[{flat_index((i, j))}] * z_{j}" for j in range(i)),
            ]
        )
        whitened.append(f"({residual}) / factor[{flat_index((i, i))}] AS z_{i}")
    distance = " + ".join(f"z_{i} * z_{i}" for i in range(dimensions))
    return df.selectExpr("*", *whitened).selectExpr(
        *df.columns, f"{distance} AS distance"
    )


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return two initial estimates per cohort: the sample mean and covariance, and the median with identity covariance."""
    sums = (
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(dimensions).items()
    )
    # Rounding bounds the number of distinct values that the exact median has to count.
    median = array(
        *(expr(f"median(round(point[{i}], 1))") for i in range(dimensions))
    ).alias("median")
    sample_estimates = _estimates_from_moments(
        points.groupBy("cohort").agg(median, *sums), dimensions, inflation=1.0
    )
    identity_factor = lit(
        [float(i == j) for i, j in _lower_triangle_indices(dimensions)]
    )
    candidates = array(
        struct(lit("mean").alias("start"), "centre", "factor"),
        struct(
            lit("median").alias("start"),
            col("median").alias("centre"),
            identity_factor.alias("factor"),
        ),
    )
    return sample_estimates.select(
        "cohort", inline(candidates), lit(float("inf")).alias("log_determinant")
    )


def _concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, coverage: float
) -> DataFrame:
    """Run one concentration step for all estimates. The bucket at the coverage cutoff gets a fractional weight.

    Each task pre-aggregates its points by distance bucket. If the estimates are too large to broadcast, the join is
    eligible for skew handling, so Spark can split a large cohort across tasks.
    """
    moments = _moment_expressions(dimensions)
    search_keys = ("cohort", "start", "previous")
    current = estimates.withColumnRenamed("log_determinant", "previous")
    distances = with_distance(join_null_safe(points, current, ["cohort"]), dimensions)
    bucket = floor(log1p("distance") / _SHELL_WIDTH).alias("shell")
    buckets = distances.groupBy(*search_keys, bucket).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items())
    )

    window = Window.partitionBy(*search_keys)
    remaining = ceil(coverage * F.sum("n").over(window)) - (
        F.sum("n").over(window.orderBy("shell")) - col("n")
    )
    inlier_buckets = buckets.withColumn(
        "part", least(remaining / col("n"), lit(1.0))
    ).filter("part > 0")
    sums = inlier_buckets.groupBy(*search_keys).agg(
        *(expr(f"sum(part * {name}) AS {name}") for name in moments)
    )
    # Consistency correction: truncating a normal distribution reduces its covariance by this factor.
    inflation = coverage / chi_square_probability(
        chi_square_quantile(coverage, dimensions), dimensions + 2
    )
    return _estimates_from_moments(sums, dimensions, inflation)


def fit(
    points: DataFrame, dimensions: int, coverage: float, scratch: Scratch
) -> DataFrame:
    """Estimate the `centre` and Cholesky `factor` of each `cohort` from the `coverage` fraction of its `point` values.

    Each step scans all points. A search continues while its determinant keeps decreasing. Each cohort is searched
    from two initial estimates, and the result with the lower determinant is returned.
    """
    if not 0.5 <= coverage < 1:
        raise ValueError(
            f"coverage must be at least a half and less than 1, not {coverage}"
        )
    is_improving = col("log_determinant") < col("previous") - _CONVERGENCE_TOLERANCE
    active = scratch.keep(_initial_estimates(points, dimensions))
    converged = []
    while True:
        updated = scratch.keep(
            _concentration_step(points, active, dimensions, coverage)
        )
        converged.append(updated.filter(~is_improving))
        active = updated.filter(is_improving).drop("previous")
        if active.isEmpty():
            break
    best = F.min(struct("log_determinant", "start", "centre", "factor")).alias("best")
    return (
        union_all(converged)
        .groupBy("cohort")
        .agg(best)
        .select("cohort", "best.centre", "best.factor")
    )
