"""Reconcile the loaded fixtures with the newest landed feed.

Loads never update a row, so a match loaded before kick-off keeps its pre-match status and score. The feed view
picks, per fixture id, the item of the greatest run listing it (ties inside that run go to the status that sorts
last), with one ``max`` over a struct: an aggregate that combines map-side, so a fixture listed by many runs or
pages never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import parse_instant
from touchline.operators.flatten import flatten_fixtures

FEED_VALUES = ["status_short", "goals_home", "goals_away", "match_date", "league_id", "season"]


def feed_view(payloads: DataFrame) -> DataFrame:
    """One row per non-null fixture id listed by an ok fixtures payload: the newest run's values."""
    flat = flatten_fixtures(payloads).where(F.col("fixture_id").isNotNull())
    item = F.struct(
        "run_id", "status_short", "goals_home", "goals_away",
        parse_instant(F.col("match_date")).alias("match_date"), "league_id", "season",
    )
    best = flat.groupBy("fixture_id").agg(F.max(item).alias("f"))
    return best.select("fixture_id", F.col("f.run_id").alias("run_id"), *[F.col(f"f.{c}").alias(c) for c in FEED_VALUES])


def stale_fixture_results(payloads: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Loaded rows whose status or score differs from the feed view (nulls equal), one row per distinct
    combination."""
    feed = feed_view(payloads).select(
        F.col("fixture_id").alias("_fid"),
        F.col("run_id").alias("feed_run_id"),
        F.col("status_short").alias("feed_status"),
        F.col("goals_home").alias("feed_goals_home"),
        F.col("goals_away").alias("feed_goals_away"),
    )
    loaded = fixtures.where(F.col("fixture_id").isNotNull()).select(
        "fixture_id", "league_id",
        F.col("status_short").alias("loaded_status"),
        F.col("goals_home").alias("loaded_goals_home"),
        F.col("goals_away").alias("loaded_goals_away"),
    )
    j = loaded.join(feed, F.col("fixture_id") == F.col("_fid"), "inner")
    differs = (
        ~F.col("loaded_status").eqNullSafe(F.col("feed_status"))
        | ~F.col("loaded_goals_home").eqNullSafe(F.col("feed_goals_home"))
        | ~F.col("loaded_goals_away").eqNullSafe(F.col("feed_goals_away"))
    )
    return j.where(differs).select(
        "fixture_id", "league_id", "loaded_status", "feed_status", "loaded_goals_home", "loaded_goals_away",
        "feed_goals_home", "feed_goals_away", "feed_run_id",
    ).distinct()


def upsert_fixture_results(payloads: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Current state of every match: the feed view where the feed lists the id, else the latest loaded row."""
    feed = feed_view(payloads)
    latest = fixtures.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id").agg(
        F.max(F.struct("ingestion_timestamp", *FEED_VALUES)).alias("l")
    )
    loaded = latest.select(F.col("fixture_id").alias("_lid"), *[F.col(f"l.{c}").alias(f"_l_{c}") for c in FEED_VALUES])
    j = feed.join(loaded, F.col("fixture_id") == F.col("_lid"), "full_outer")
    from_feed = F.col("fixture_id").isNotNull()
    cols = [F.when(from_feed, F.col(c)).otherwise(F.col(f"_l_{c}")).alias(c) for c in FEED_VALUES]
    return j.select(
        F.coalesce(F.col("fixture_id"), F.col("_lid")).alias("fixture_id"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("loaded")).alias("source"),
        F.when(from_feed, F.col("run_id")).alias("run_id"),
        *cols,
    )
