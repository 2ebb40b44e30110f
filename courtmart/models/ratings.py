"""Team ratings based on margin of victory, adjusted for opponent strength.

In each season, rating = (100 + the sum over a team's games of (margin + opponent's rating)) / (games + 1). With
x = rating - 100, this is the linear system (I + L) x = margins, where L is the Laplacian of the game graph.
All seasons and leagues are solved together, regardless of size, using a distributed conjugate gradient method.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.functions.dates import season_of
from courtmart.reports.games import final_margins
from courtmart.reports.measures import sum_columns
from courtmart.scratch import Scratch, checkpoint_eagerly

AVERAGE_RATING = 100
_TEAM_KEY = ["season", "team"]
# Each row of the inverse matrix sums to at most 1, so the largest residual bounds the error of every rating.
_TOLERANCE = 1e-9
# The solver aborts after this many consecutive iterations without improving on the best residual.
_MAX_STALLED_ITERATIONS = 100


def compute_adjusted_ratings(
    plays: DataFrame, tolerance: float = _TOLERANCE
) -> DataFrame:
    """Compute `games`, `mean_margin` and `rating` per season and team.

    Raises ArithmeticError if the solver does not converge to within `tolerance`.
    """
    with Scratch(plays.sparkSession) as scratch:
        solution = _solve_conjugate_gradient(
            scratch.save(_aggregate_matchups(plays)), tolerance, scratch
        )
        mean_margin = (F.col("margin") / F.col("games")).alias("mean_margin")
        rating = (F.col("strength") + AVERAGE_RATING).alias("rating")
        return checkpoint_eagerly(
            solution.select(*_TEAM_KEY, "games", mean_margin, rating)
        )


def _aggregate_matchups(plays: DataFrame) -> DataFrame:
    """Count `games` and sum `margin` per `season`, `team` and `opponent`."""
    margin = F.col("final_margin")
    team_results = F.stack(
        F.lit(2), "home_team", "away_team", margin, "away_team", "home_team", -margin
    )
    return (
        final_margins(plays)
        .filter("home_team != away_team")
        .select(
            season_of(F.col("game_date")).alias("season"),
            team_results.alias("team", "opponent", "margin"),
        )
        .groupBy(*_TEAM_KEY, "opponent")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    )


def _solve_conjugate_gradient(
    matchups: DataFrame, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Solve for team strengths using conjugate gradient with a Jacobi (diagonal) preconditioner.

    Each iteration joins against the matchups once and collects only five scalars to the driver.
    """
    residual, direction, matvec, diagonal = (
        *map(F.col, ("residual", "direction", "effect")),
        F.col("games") + 1,
    )
    state = (
        matchups.groupBy(*_TEAM_KEY)
        .agg(*sum_columns("games", "margin"))
        .withColumn("residual", F.col("margin") / 1)
    )
    state = scratch.save(
        state.withColumns({"strength": F.lit(0.0), "direction": residual / diagonal})
    )
    best_residual, stalled_iterations = math.inf, 0
    while stalled_iterations < _MAX_STALLED_ITERATIONS:
        opponent_sums = (
            matchups.join(
                state.selectExpr("season", "team AS opponent", "direction"),
                ["season", "opponent"],
            )
            .groupBy(*_TEAM_KEY)
            .agg(F.sum(direction * F.col("games")).alias("pull"))
        )
        state = state.join(opponent_sums, _TEAM_KEY).withColumn(
            "effect", diagonal * direction - F.col("pull")
        )
        state = scratch.save(state.drop("pull"))
        inner_products = (
            F.sum(a * b / diagonal)
            for a, b in ((residual, residual), (residual, matvec), (matvec, matvec))
        )
        max_residual, curvature, residual_norm_sq, cross_term, matvec_norm_sq = (
            state.agg(
                F.max(F.abs(residual)), F.sum(direction * matvec), *inner_products
            ).first()
        )
        if max_residual is None or max_residual <= tolerance:
            return state
        if not curvature > 0:
            break
        best_residual, stalled_iterations = (
            (max_residual, 0)
            if max_residual < best_residual
            else (best_residual, stalled_iterations + 1)
        )
        alpha = residual_norm_sq / curvature
        # Derive the next residual's preconditioned squared norm from the same sums to avoid another pass.
        beta = 1 + alpha * (alpha * matvec_norm_sq - 2 * cross_term) / residual_norm_sq
        updates = {
            "strength": F.col("strength") + direction * alpha,
            "residual": residual - matvec * alpha,
        }
        state = state.withColumns(updates).withColumn(
            "direction", residual / diagonal + direction * beta
        )
    raise ArithmeticError(
        f"the ratings stopped converging at a residual of {best_residual:.3g}"
    )
