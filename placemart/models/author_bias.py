"""Adjust facility ratings for author bias, estimated from how each author rates other facilities.

Each rating is modelled as the global mean plus a facility effect plus an author effect. The effects
minimise the squared error with an L2 penalty weighted by ``shrinkage``. Given the facility effects, the
optimal author effects have a closed form. This leaves a positive definite system over the facilities,
solved by the preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), which needs one
matrix-vector product and one small aggregation per iteration. Each vector is a column with a row per facility.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from placemart.operators.marts import star_rating
from placemart.operators.relational import skew_safe_join
from placemart.session import materialize, materialize_as_table

MAX_ITERATIONS = 500


def compute_adjusted_ratings(
    ranks: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return each facility's raw and bias-adjusted rating; the latter is within ``tolerance`` of the exact optimum."""
    if shrinkage <= 0 or tolerance <= 0:
        raise ValueError("shrinkage and tolerance must be positive")
    valid_ratings = ranks.filter(star_rating().isNotNull() & (col("author_name") != ""))
    ratings = materialize_as_table(
        valid_ratings.groupBy("facility_id", "author_name").agg(
            avg("rating").alias("rating")
        )
    )
    global_mean = ratings.agg(avg("rating")).first()[0] or 0.0
    solution = _solve_conjugate_gradient(
        _initialize_state(ratings, global_mean, shrinkage),
        ratings,
        shrinkage,
        tolerance,
    )
    adjusted_rating = (col("effect") + global_mean).alias("adjusted_rating")
    return solution.select(
        "facility_id", "author_count", "plain_rating", adjusted_rating
    )


def _initialize_state(
    ratings: DataFrame, global_mean: float, shrinkage: float
) -> DataFrame:
    """Build the initial solver state: zero facility effects and the ``residual`` under optimal author effects.

    The inverse of the system matrix is non-negative, so the error in each effect is bounded by
    the largest ratio of an absolute residual to the matrix's ``row_sum``.
    """
    deviation = col("rating") - global_mean
    regularized_count = count("*") + shrinkage
    author_biases = ratings.groupBy("author_name").agg(
        (F.sum(deviation) / regularized_count).alias("bias"),
        (shrinkage / regularized_count).alias("doubt"),
    )
    grouped_by_facility = skew_safe_join(
        ratings, author_biases, ["author_name"]
    ).groupBy("facility_id")
    initial_state = grouped_by_facility.agg(
        count("*").alias("author_count"),
        avg("rating").alias("plain_rating"),
        F.sum(deviation - col("bias")).alias("residual"),
        (F.sum("doubt") + shrinkage).alias("row_sum"),
    )
    return materialize(
        initial_state.selectExpr(
            "*", "0D AS effect", "0D AS direction", "0D AS direction_image"
        )
    )


def _solve_conjugate_gradient(
    state: DataFrame, ratings: DataFrame, shrinkage: float, tolerance: float
) -> DataFrame:
    prev_residual_dot, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        preconditioned_state = state.withColumn(
            "guess", expr(f"residual / (author_count + {shrinkage}D)")
        )
        state = materialize(
            _with_matrix_vector_product(preconditioned_state, ratings, shrinkage)
        )
        aggregates = state.selectExpr(
            "sum(residual * guess)",
            "sum(image * guess)",
            "max(abs(residual) / row_sum)",
        )
        residual_dot, curvature, error_bound = aggregates.first()
        if error_bound is None or error_bound <= tolerance:
            return state
        beta = residual_dot / prev_residual_dot
        prev_residual_dot = residual_dot
        step_size = residual_dot / (curvature - beta * residual_dot / step_size)
        state_with_direction = _update_state(
            state,
            direction=f"guess + {beta}D * direction",
            direction_image=f"image + {beta}D * direction_image",
        )
        state = _update_state(
            state_with_direction,
            effect=f"effect + {step_size}D * direction",
            residual=f"residual - {step_size}D * direction_image",
        )
    raise RuntimeError(f"facility effects did not converge in {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    state: DataFrame, ratings: DataFrame, shrinkage: float
) -> DataFrame:
    """Add ``image``, the system matrix times ``guess``: the diagonal term (the residual) minus the author bias term."""
    ratings_with_guess = skew_safe_join(
        ratings, state.select("facility_id", "guess"), ["facility_id"]
    )
    author_biases = ratings_with_guess.groupBy("author_name").agg(
        expr(f"sum(guess) / (count(*) + {shrinkage}D) AS bias")
    )
    bias_totals = (
        skew_safe_join(ratings, author_biases, ["author_name"])
        .groupBy("facility_id")
        .agg(expr("sum(bias) AS absorbed"))
    )
    return _update_state(
        state.join(bias_totals, "facility_id"), image="residual - absorbed"
    ).drop("absorbed")


def _update_state(state: DataFrame, **columns: str) -> DataFrame:
    return state.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )
