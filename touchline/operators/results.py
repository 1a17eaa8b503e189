"""What finished matches tell: group tables, runs of form, matches too close together, and each match's history.

The loaded fixtures table can list a match several times. ``latest_copies`` picks one row per match with an aggregate,
so repeated rows are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import MICROS_PER_DAY

FINISHED = ("FT", "AET", "PEN")
NOT_HELD = ("PST", "CANC")
TABLE_FIGURES = ("played", "win", "draw", "lose", "goals_for", "goals_against", "points")
MATCH_STATE = ("status_short", "match_date", "venue_id", "goals_home", "goals_away")


def latest_copies(fixtures: DataFrame, *columns: str) -> DataFrame:
    """``fixture_id`` and ``columns`` of each match's last loaded row. Rows loaded at the same time are compared by
    ``columns`` in their order, nulls lowest, and the greatest is taken. Rows without an id are left out."""
    rows = fixtures.where(F.col("fixture_id").isNotNull())
    latest = rows.groupBy("fixture_id").agg(F.max(F.struct("ingestion_timestamp", *columns)).alias("latest"))
    return latest.select("fixture_id", *[F.col("latest")[c].alias(c) for c in columns])


def finished(fixtures: DataFrame) -> DataFrame:
    scored = F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()
    return fixtures.where(F.col("status_short").isin(*FINISHED) & scored)


def team_results(matches: DataFrame, *columns: str) -> DataFrame:
    """One row per match and team with ``columns``, ``team_id``, ``goals_for`` and ``goals_against``."""

    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"), F.col(f"goals_{own}").alias("goals_for"), F.col(f"goals_{other}").alias("goals_against")
        )

    teams = matches.select(*columns, F.inline(F.array(side("home", "away"), side("away", "home"))))
    return teams.where(F.col("team_id").isNotNull())


def standings_from_results(fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """Group tables recomputed from finished group and regular-season matches, beside the feed's own figures.

    Shoot-outs count as draws. Teams that the standings don't list have null ``feed_`` figures; listed teams without
    a finished match have zeros. ``differs`` is true if any figure isn't the feed's.
    """
    name = F.lower("round")
    league = finished(fixtures).where(name.contains("group") | name.contains("regular season"))
    matches = latest_copies(league, "league_id", "season", "home_team_id", "away_team_id", "goals_home", "goals_away")
    team = ["league_id", "season", "team_id"]
    margin = F.col("goals_for") - F.col("goals_against")
    played = team_results(matches, "league_id", "season").groupBy(*team).agg(
        F.count("*").alias("played"), F.count_if(margin > 0).alias("win"), F.count_if(margin == 0).alias("draw"),
        F.count_if(margin < 0).alias("lose"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
    ).withColumn("points", 3 * F.col("win") + F.col("draw"))
    feed = standings.select(*team, "group_name", *[F.col(c).cast("bigint").alias(f"feed_{c}") for c in TABLE_FIGURES]).distinct()
    both = feed.join(played, team, "full").withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in TABLE_FIGURES})
    differs = ~F.forall(F.array(*[F.col(c).eqNullSafe(F.col(f"feed_{c}")) for c in TABLE_FIGURES]), lambda same: same)
    return both.select(
        "league_id", "season", "group_name", "team_id", *TABLE_FIGURES, *[f"feed_{c}" for c in TABLE_FIGURES], differs.alias("differs")
    )


def team_form_streaks(fixtures: DataFrame) -> DataFrame:
    """Each team's longest winning and unbeaten runs of a season, and when they began (the earliest of equals).

    A window holds one team's matches of one season, a few narrow columns each.
    """
    dated = finished(fixtures).where(F.col("match_date").isNotNull())
    matches = latest_copies(dated, "season", "match_date", "home_team_id", "away_team_id", "goals_home", "goals_away")
    margin = F.col("goals_for") - F.col("goals_against")
    kinds = F.array(
        F.struct(F.lit("winning").alias("kind"), (margin > 0).alias("goes_on")), F.struct(F.lit("unbeaten").alias("kind"), (margin >= 0).alias("goes_on"))
    )
    rows = team_results(matches, "fixture_id", "season", "match_date").select("season", "team_id", "match_date", "fixture_id", F.inline(kinds))
    order = Window.partitionBy("season", "team_id", "kind").orderBy("match_date", "fixture_id", "goes_on")
    # All matches of a run follow the same number of matches that ended one.
    runs = rows.withColumn("ended", F.count_if(~F.col("goes_on")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("season", "team_id", "kind", "ended").agg(
        F.count("*").alias("matches"), F.count_if("goes_on").alias("length"), F.min(F.when(F.col("goes_on"), F.col("match_date"))).alias("start")
    )

    def longest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("length")).alias("minus_length"), "start")))

    best = runs.groupBy("season", "team_id").agg(
        F.sum(F.when(F.col("kind") == "winning", F.col("matches"))).alias("matches"), longest("winning").alias("w"), longest("unbeaten").alias("u")
    )
    return best.select(
        "season", "team_id", "matches", (-F.col("w.minus_length")).alias("longest_winning_run"), F.col("w.start").alias("winning_run_start"),
        (-F.col("u.minus_length")).alias("longest_unbeaten_run"), F.col("u.start").alias("unbeaten_run_start"),
    )


def venue_rest_conflicts(fixtures: DataFrame) -> DataFrame:
    """Matches that kick off less than 24 hours after the match before them at the same venue.

    The match before lies on the same day or the day before, so each match is looked at among those of two days: no
    window holds all matches of a venue.
    """
    matches = latest_copies(fixtures, "match_date", "venue_id", "status_short", "venue_name")
    held = matches.where(F.col("match_date").isNotNull() & F.col("venue_id").isNotNull() & ~F.coalesce(F.col("status_short").isin(*NOT_HELD), F.lit(False)))
    day = F.floor(F.unix_micros("match_date") / F.lit(MICROS_PER_DAY))
    days = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct((day + 1).alias("day"), F.lit(False).alias("own")))
    order = Window.partitionBy("venue_id", "day").orderBy("match_date", "fixture_id")
    pairs = held.select("venue_id", "venue_name", "fixture_id", "match_date", F.inline(days)).withColumns({
        "previous_fixture_id": F.lag("fixture_id").over(order), "previous_match_date": F.lag("match_date").over(order)})
    gap = F.unix_micros("match_date") - F.unix_micros("previous_match_date")
    return pairs.where(F.col("own") & (gap < MICROS_PER_DAY)).select(
        "venue_id", "venue_name", "fixture_id", "match_date", "previous_fixture_id", "previous_match_date", F.floor(gap / 60_000_000).alias("gap_minutes")
    )


def fixture_history(items: DataFrame) -> DataFrame:
    """Versions of each match from typed feed items that carry their ``run_id``.

    A run that lists a match with another kick-off, venue, status or score than the run before opens a version. If a
    run lists a match twice, the greatest state counts. A window holds one match's runs.
    """
    states = items.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id", "run_id").agg(F.max(F.struct(*MATCH_STATE)).alias("state"))
    runs = Window.partitionBy("fixture_id").orderBy("run_id")
    changed = states.withColumn("before", F.lag("state").over(runs)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "fixture_id", F.row_number().over(runs).cast("bigint").alias("version"), "state.*", F.col("run_id").alias("valid_from"), F.lead("run_id").over(runs).alias("valid_to")
    )


def repair(table: DataFrame, keys: list[str]) -> DataFrame:
    """All rows with their ``fate``: ``kept``, ``missing_key`` (a key or part of it is null) or ``repeated_key``.

    Of the rows with one key the last loaded is kept, finished matches before others. Equal rows are counted before
    the shuffle, so a key that is repeated many times stays small.
    """
    columns = table.columns
    done = [F.col("status_short").isin(*FINISHED).alias("finished")] if "status_short" in columns else []
    counted = table.groupBy(*columns).agg(F.count("*").alias("copies"))
    last = F.max(F.struct("ingestion_timestamp", *done, F.struct(*columns).alias("row")))["row"]
    best = table.dropna(subset=keys).groupBy(*keys).agg(last.alias("best"))
    marked = counted.join(best, keys, "left").withColumn("first", F.struct(*columns).eqNullSafe(F.col("best")))
    repeated = F.when(F.col("best").isNull(), "missing_key").otherwise("repeated_key")
    copies = F.posexplode(F.sequence(F.lit(1), F.col("copies"))).alias("at", "copy")
    return marked.select(*columns, "first", repeated.alias("reason"), copies).select(
        *columns, F.when(F.col("first") & (F.col("at") == 0), "kept").otherwise(F.col("reason")).alias("fate")
    )


# Reference SQL (DuckDB, over tables named ``fixtures`` and ``standings``).
_LATEST = """
WITH latest AS (
  SELECT * FROM fixtures WHERE fixture_id IS NOT NULL AND {which}
  QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY ingestion_timestamp DESC NULLS LAST, {ties}) = 1
)"""
_FINISHED = "goals_home IS NOT NULL AND goals_away IS NOT NULL AND status_short IN ('FT', 'AET', 'PEN')"
_TEAMS = """, teams AS (
  SELECT *, home_team_id AS team, goals_home AS f, goals_away AS a FROM latest WHERE home_team_id IS NOT NULL
  UNION ALL SELECT *, away_team_id, goals_away, goals_home FROM latest WHERE away_team_id IS NOT NULL
)"""


def _descending(*columns: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


STANDINGS_FROM_RESULTS_SQL = _LATEST.format(
    which=_FINISHED + " AND (round ILIKE '%group%' OR round ILIKE '%regular season%')",
    ties=_descending("league_id", "season", "home_team_id", "away_team_id", "goals_home", "goals_away"),
) + _TEAMS + """, own AS (
  SELECT league_id, season, team AS team_id, count(*) AS played, count_if(f > a) AS win, count_if(f = a) AS draw,
         count_if(f < a) AS lose, sum(f) AS goals_for, sum(a) AS goals_against, 3 * count_if(f > a) + count_if(f = a) AS points
  FROM teams GROUP BY ALL
), feed AS (
  SELECT DISTINCT league_id, season, group_name, team_id, played, win, draw, lose, goals_for, goals_against, points FROM standings
)
SELECT league_id, season, group_name, team_id, coalesce(o.played, 0), coalesce(o.win, 0), coalesce(o.draw, 0), coalesce(o.lose, 0),
       coalesce(o.goals_for, 0), coalesce(o.goals_against, 0), coalesce(o.points, 0),
       s.played, s.win, s.draw, s.lose, s.goals_for, s.goals_against, s.points,
       (coalesce(o.played, 0), coalesce(o.win, 0), coalesce(o.draw, 0), coalesce(o.lose, 0), coalesce(o.goals_for, 0),
        coalesce(o.goals_against, 0), coalesce(o.points, 0))
       IS DISTINCT FROM (s.played, s.win, s.draw, s.lose, s.goals_for, s.goals_against, s.points)
FROM feed s FULL JOIN own o USING (league_id, season, team_id)
"""

VENUE_REST_CONFLICTS_SQL = _LATEST.format(
    which="true", ties=_descending("match_date", "venue_id", "status_short", "venue_name")
) + """, pairs AS (
  SELECT venue_id, venue_name, fixture_id, match_date, lag(fixture_id) OVER w AS previous_id, lag(match_date) OVER w AS previous
  FROM latest WHERE match_date IS NOT NULL AND venue_id IS NOT NULL AND coalesce(status_short, '') NOT IN ('PST', 'CANC')
  WINDOW w AS (PARTITION BY venue_id ORDER BY match_date, fixture_id)
)
SELECT *, (epoch_us(match_date) - epoch_us(previous)) // 60000000 FROM pairs
WHERE epoch_us(match_date) - epoch_us(previous) < 86400000000
"""
