"""Ridge regression on two categorical factors with any number of levels.

MLlib keeps a linear model's coefficients on the driver and broadcasts them to every task. Here they
stay in a DataFrame, one row per level, and the normal equations are solved by preconditioned
conjugate gradients. The Chronopoulos and Gear (1989) variant computes both inner products for the
next iteration in one pass, so each iteration is a single Spark write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.storage.scratch import materialize, materialize_with_metrics

_SOLVER_STATE_COLUMNS = ("diagonal", "effect", "residual", "direction", "image")


def fit_crossed_effects(
    df: DataFrame,
    factors: tuple[str, str],
    target_column: str,
    penalty: float,
    tolerance: float = 1e-5,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit the model and return the ``effect`` of each ``factor`` and ``level``.

    The effects minimise the squared error of ``target_column`` against the sum of a row's two
    effects, plus ``penalty`` times the sum of all squared effects. Every effect is within
    ``tolerance`` of its optimum: the equations are diagonally dominant by ``penalty``, so the error
    is bounded by the largest residual divided by ``penalty``.
    """
    first_factor, second_factor = factors
    cells_df = df.groupBy(*factors).agg(
        F.count("*").alias("weight"), F.sum(target_column).alias("total")
    )
    stack_sql = f"stack(2, true, `{first_factor}`, `{second_factor}`, false, `{second_factor}`, `{first_factor}`)"
    level_pairs_df = cells_df.selectExpr(
        f"{stack_sql} as (is_first, level, other)", "weight", "total"
    )
    level_pairs_df = materialize(level_pairs_df)
    state_df = level_pairs_df.groupBy("is_first", "level").agg(
        (F.sum("weight") + float(penalty)).alias("diagonal"),
        F.sum("total").cast("double").alias("residual"),
    )
    state_df = materialize(
        state_df.selectExpr("*", "0d as effect", "0d as direction", "0d as image")
    )

    alpha = previous_norm = None
    for _ in range(max_iterations):
        state_df, metrics = materialize_with_metrics(
            _apply_normal_matrix(state_df, level_pairs_df),
            norm=F.expr("sum(residual * residual / diagonal)"),
            curvature=F.expr("sum(product * residual / diagonal)"),
            largest=F.expr("coalesce(max(abs(residual)), 0d)"),
        )
        if metrics["largest"] <= tolerance * penalty:
            factor = F.when(F.col("is_first"), first_factor).otherwise(second_factor)
            return state_df.select(factor.alias("factor"), "level", "effect")
        beta = metrics["norm"] / previous_norm if alpha else 0.0
        alpha = metrics["norm"] / (
            metrics["curvature"] - (beta * metrics["norm"] / alpha if alpha else 0.0)
        )
        previous_norm = metrics["norm"]
        state_df = _update_solver_state(state_df, beta, alpha)
    raise RuntimeError(f"The effects did not settle within {max_iterations} steps.")


def _apply_normal_matrix(state_df: DataFrame, level_pairs_df: DataFrame) -> DataFrame:
    """Add ``product``: the normal equations' matrix times the preconditioned residual."""
    preconditioned_df = state_df.selectExpr(
        "is_first", "level", "residual / diagonal as move"
    )
    off_diagonal_df = level_pairs_df.join(
        preconditioned_df, ["is_first", "level"]
    ).selectExpr(
        "not is_first as is_first", "other as level", "weight * move as product"
    )
    diagonal_df = state_df.selectExpr(
        "is_first", "level", *_SOLVER_STATE_COLUMNS, "residual as product"
    )
    grouped_terms = diagonal_df.unionByName(
        off_diagonal_df, allowMissingColumns=True
    ).groupBy("is_first", "level")
    return grouped_terms.agg(
        *[
            F.expr(f"sum({name}) as {name}")
            for name in (*_SOLVER_STATE_COLUMNS, "product")
        ]
    )


def _update_solver_state(state_df: DataFrame, beta: float, alpha: float) -> DataFrame:
    new_direction_df = state_df.withColumns(
        {
            "direction": F.expr("residual / diagonal") + beta * F.col("direction"),
            "image": F.col("product") + beta * F.col("image"),
        }
    )
    return new_direction_df.withColumns(
        {
            "effect": F.col("effect") + alpha * F.col("direction"),
            "residual": F.col("residual") - alpha * F.col("image"),
        }
    )
