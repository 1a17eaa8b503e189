"""Strength of all teams of a season on one scale, from results and the strength of opponents.

A team of strength s is expected to win s / (s + o) of a match against one of strength o (the Bradley-Terry model).
Everybody also has one win and one loss against an imaginary team of strength 1, which ties groups that never met to
one scale and keeps teams that always won finite. The strengths sought are those at which each team's wins equal its
expected wins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.operators.results import finished, latest_copies

#: Strengths are improved until none can be further off than this share.
TOLERANCE = 0.003

#: Each step builds on this many earlier ones (Anderson's method). Alone, steps may take thousands where a team won nearly
#: all its matches; together they take some twenty.
REMEMBERED = 5


def pairings(fixtures: DataFrame) -> DataFrame:
    """One row per season, team and opponent: their finished matches and the team's wins, a draw being half a win."""
    matches = latest_copies(
        finished(fixtures).where(F.col("match_date").isNotNull()), "season", "match_date", "home_team_id", "away_team_id", "goals_home", "goals_away"
    ).where("home_team_id <> away_team_id")
    won = (F.signum(F.col("goals_home") - F.col("goals_away")) + 1) / 2
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"), won.alias("won")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), (1 - won).alias("won")),
    )
    rows = matches.where(F.col("season").isNotNull()).select("season", F.inline(sides))
    return rows.groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("matches"), F.sum("won").alias("wins"))


def teams_met(pairs: DataFrame) -> DataFrame:
    """Each team's matches and wins."""
    return pairs.groupBy("season", "team_id").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))


def with_tried(teams: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """``teams`` with the list ``tried`` of their levels and moves in ``steps``, oldest first."""
    for i, step in enumerate(steps):
        teams = teams.join(step.select("season", "team_id", F.struct("level", "move").alias(f"tried_{i}")), ["season", "team_id"])
    tried = F.array(*[f"tried_{i}" for i in range(len(steps))]).cast("array<struct<level: double, move: double>>")
    return teams.select("season", "team_id", "matches", "wins", tried.alias("tried"))


def mixed_level(weights: list[float]) -> Column:
    """The level to try next, from the steps tried so far and their weights. A level is the logarithm of a strength."""
    return sum((weight * (F.col("tried")[i]["level"] + F.col("tried")[i]["move"]) for i, weight in enumerate(weights)), F.lit(0.0))


def try_level(pairs: DataFrame, teams: DataFrame, level: Column, seen: Observation) -> DataFrame:
    """One more step for ``teams``, which have their last steps in ``tried``: the ``level`` to try, and the ``move`` that it
    calls for: by how much the logarithm of wins by losses differs from the expected one. That is the whole way if all
    opponents are equally strong, and never too far for the team alone.

    Every team tells its level to its opponents. Where ``pairs`` and ``teams`` are dealt by season and team, nothing else
    is shuffled.

    ``seen`` gets ``error``, the most by which any level can be off, and ``products``, the sums over all teams of the new
    move by each one remembered. The matches against the imaginary team give the error: a level that is off by x leaves at
    least x times their slope between wins and expected wins.
    """
    teams = teams.withColumn("level", level)
    own = teams.select("season", "team_id", "level")
    told = pairs.join(own, ["season", "team_id"]).select(
        "season", F.col("opponent_id").alias("team_id"), F.col("level").alias("opponent_level"), "matches"
    )
    ahead = F.col("level") - F.col("opponent_level")
    expected = told.join(own, ["season", "team_id"]).groupBy("season", "team_id").agg(
        F.sum(F.col("matches") / (1 + F.exp(-ahead))).alias("expected_wins"),
        F.sum(F.col("matches") / (1 + F.exp(ahead))).alias("expected_losses"),
    )
    rated = teams.join(expected, ["season", "team_id"])

    # With the matches against the imaginary team.
    win, loss = 1 / (1 + F.exp(-F.col("level"))), 1 / (1 + F.exp("level"))
    wins, losses = F.col("wins") + 1, F.col("matches") - F.col("wins") + 1
    expected_wins, expected_losses = F.col("expected_wins") + 2 * win, F.col("expected_losses") + 2 * loss
    move = F.log(wins / losses) - F.log(expected_wins / expected_losses)
    error = F.abs(wins - expected_wins) / (2 * win * loss)
    moved = rated.select("season", "team_id", "level", move.alias("move"), "tried", error.alias("error"))
    earlier = F.when(F.size("tried") > REMEMBERED, F.slice("tried", 2, REMEMBERED)).otherwise(F.col("tried"))
    products = [F.sum(F.col("move") * F.get(earlier, F.lit(i))["move"]) for i in range(REMEMBERED)]
    products.append(F.sum(F.col("move") * F.col("move")))
    return moved.observe(seen, F.max("error").alias("error"), F.array(*products).alias("products")).drop("tried", "error")


class Mixture:
    """Weights for the steps remembered: those that would leave the smallest move, were moves linear in the levels."""

    def __init__(self) -> None:
        self.products = np.zeros((0, 0))

    def weights(self, products: list[float | None]) -> list[float]:
        """``products`` are those of the newest move, oldest first."""
        new = np.array([p for p in products if p is not None])
        kept = self.products[-(len(new) - 1) :, -(len(new) - 1) :] if len(new) > 1 else np.zeros((0, 0))
        self.products = np.block([[kept, new[:-1, None]], [new[None, :]]])
        if len(new) > 1 and new[-1] > 4 * kept[-1, -1]:  # the last mixture led away: go on from its plain step
            return [0.0] * (len(new) - 2) + [1.0, 0.0]
        steady = self.products + 1e-10 * np.trace(self.products) * np.eye(len(new))
        weights = np.linalg.solve(steady, np.ones(len(new)))
        return (weights / weights.sum()).tolist()


def strengths(teams: DataFrame, step: DataFrame) -> DataFrame:
    return teams.join(step, ["season", "team_id"]).select("season", "team_id", "matches", "wins", F.exp("level").alias("strength"))
