"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is computed by concentration steps (Rousseeuw and Van Driessen, 1999) from
deterministic initializations. Every covariance is regularized by adding the identity matrix, so
features must be scaled such that a deviation of one is within normal variation. This keeps the
model usable when a feature is constant within a group or a group is mostly duplicates.

A model is a row with a ``centre`` and the Cholesky ``factor`` of its covariance. Models stay in a
table and are joined to the data, so the number of groups is unbounded. Each step aggregates moments
map-side before the shuffle, so a group's rows never have to be shuffled to a single partition.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log1p,
    median,
    posexplode,
    struct,
)

from comanda.session import materialize_as_table

# Rows are ranked by binning log(1 + squared distance) into this many bands per unit.
BANDS_PER_UNIT = 16

# The fit has converged when no group's log determinant decreases by more than this.
TOLERANCE = 0.02
MAX_STEPS = 20


def fit_models(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit ``(cohort, centre, factor)`` models to ``points (cohort, x: array<double>)``.

    Each model is fitted to the ``support`` fraction of its cohort with the smallest covariance
    determinant found across all initializations.
    """
    models = materialize_as_table(_initial_models(points, dimensions))
    for _ in range(MAX_STEPS):
        models = materialize_as_table(
            _concentration_step(points, models, dimensions, support)
        )
        if models.filter(col("last_log_det") - col("log_det") > TOLERANCE).isEmpty():
            break
    best = F.min(struct("log_det", "start", "centre", "factor")).alias("best")
    best_models = (
        models.groupBy("cohort")
        .agg(best)
        .select("cohort", "best.centre", "best.factor")
    )
    return materialize_as_table(best_models)


def with_squared_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance of ``x`` under the row's model."""
    for i in range(dimensions):
        solved_terms = "".join(
            f" - factor[{_packed_index(i, j)}] * z{j}" for j in range(i)
        )
        z_expr = f"(x[{i}] - centre[{i}]{solved_terms}) / factor[{_packed_index(i, i)}]"
        df = df.withColumn(f"z{i}", expr(z_expr))
    whitened_cols = [f"z{i}" for i in range(dimensions)]
    sum_of_squares = expr(" + ".join(f"{z} * {z}" for z in whitened_cols))
    return df.withColumn("squared_distance", sum_of_squares).drop(*whitened_cols)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom (Wilson-Hilferty)."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the covariance correction for normal data trimmed to its central ``support`` share."""
    dof = dimensions + 2
    variance = 2 / (9 * dof)
    cube_root = (chi_square_quantile(support, dimensions) / dof) ** (1 / 3)
    return support / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _initial_models(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialize identity-covariance models at each cohort's median and mean.

    Values are rounded to keep the median's aggregation buffer small.
    """
    medians = [median(floor(col("x")[i] * 4 + 0.5)) / 4 for i in range(dimensions)]
    means = [avg(col("x")[i]) for i in range(dimensions)]
    return (
        points.groupBy("cohort")
        .agg(array(array(*medians), array(*means)).alias("centres"))
        .select(
            "cohort",
            posexplode("centres").alias("start", "centre"),
            lit([float(i == j) for i, j in _lower_triangle_indexes(dimensions)]).alias(
                "factor"
            ),
            lit(math.inf).alias("log_det"),
        )
    )


def _concentration_step(
    points: DataFrame, models: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each model to its nearest rows, partially weighting the cutoff band and any ties."""
    moments = {f"m{i}": f"x[{i}]" for i in range(dimensions)}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _lower_triangle_indexes(dimensions)
    }
    model_keys = ["cohort", "start", "log_det"]
    bands_df = (
        with_squared_distance(points.join(models, "cohort"), dimensions)
        .groupBy(
            *model_keys, floor(log1p("squared_distance") * BANDS_PER_UNIT).alias("band")
        )
        .agg(
            count("*").alias("n"),
            *(expr(f"sum({x}) AS {m}") for m, x in moments.items()),
        )
    )
    model_window = Window.partitionBy(*model_keys)
    n_preceding = F.sum("n").over(model_window.orderBy("band")) - col("n")
    n_remaining = ceil(F.sum("n").over(model_window) * support) - n_preceding
    moments_df = (
        bands_df.withColumn("share", least(n_remaining / col("n"), lit(1.0)))
        .filter(col("share") > 0)
        .groupBy(*model_keys)
        .agg(*(expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments))
    )
    return _cholesky_factorise(
        moments_df, dimensions, _consistency_factor(support, dimensions)
    )


def _cholesky_factorise(
    moments_df: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    """Build models from mean moments, unrolling the Cholesky decomposition column by column."""

    def residual_expr(i: int, j: int) -> str:
        covariance = f"{scale}D * (m{i}_{j} - m{i} * m{j}) + {int(i == j)}"
        return covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

    for j in range(dimensions):
        pivot = f"sqrt({residual_expr(j, j)})"
        exprs = [
            f"({residual_expr(i, j)}) / {pivot} AS l{i}_{j}"
            for i in range(j, dimensions)
        ]
        moments_df = moments_df.selectExpr("*", *exprs)
    return moments_df.select(
        "cohort",
        "start",
        array(*(f"m{i}" for i in range(dimensions))).alias("centre"),
        array(*(f"l{i}_{j}" for i, j in _lower_triangle_indexes(dimensions))).alias(
            "factor"
        ),
        expr(" + ".join(f"2 * ln(l{i}_{i})" for i in range(dimensions))).alias(
            "log_det"
        ),
        col("log_det").alias("last_log_det"),
    )


def _lower_triangle_indexes(dimensions: int) -> list[tuple[int, int]]:
    """Return the ``(row, column)`` indexes of a lower triangular matrix in row-major order."""
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _packed_index(i: int, j: int) -> int:
    return i * (i + 1) // 2 + j
