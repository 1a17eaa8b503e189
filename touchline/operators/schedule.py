"""Team-match rows and rest days between a team's matches.

``team_matches`` turns each match into a home row and an away row with one ``inline`` generator, so the fixtures
table is scanned once.

Rest days need each team's matches in kick-off order. A plain ``lag`` window partitioned by team would put a
whole group into one task, and a group can be huge (all rows whose team id is null form one group). The
operators here avoid that:

* rows sharing a kick-off time with the previous row have rest 0 by definition, so only the *first* row of each
  (group, kick-off) tie needs the previous distinct kick-off;
* rows are first collapsed to distinct (group, kick-off, fixture, name) keys with a copy count, an aggregate
  that combines map-side, so repeated rows never reach the window;
* windows over those keys, one per (group, UTC day) and one over a group's days, find each kick-off's first key
  and the previous distinct kick-off, so no window holds a whole group.

Rows with a null kick-off sort first in their group and always have null rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import whole_days_between
from touchline.functions.columns import MICROS_PER_DAY

SEASON_TEAM = ("season", "team_id")
SHORT_REST_DAYS = 4


def team_matches(fixtures: DataFrame) -> DataFrame:
    """Two rows per fixtures row: side ``home`` with the home team, side ``away`` with the away team."""
    home = F.struct(
        F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name"), F.lit("home").alias("side")
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name"), F.lit("away").alias("side")
    )
    return fixtures.select(
        "season", "fixture_id", "match_date", "round", "venue_name", "venue_city", F.inline(F.array(home, away))
    )


def _prefixed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Rename ``cols`` with a prefix, so a join between two frames derived from one source is unambiguous."""
    for c in cols:
        df = df.withColumnRenamed(c, prefix + c)
    return df


def _null_safe_on(cols: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of each column with its prefixed twin (null keys form a group, as in ``groupBy``)."""
    cond = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = part if cond is None else cond & part
    return cond


# Order of rows inside a group: kick-off, then fixture id (nulls first), then team name (nulls last). Per-row
# output also orders by the remaining listed columns, so that which copy of a tied row carries the gap is fixed.
TIE_ORDER = ("match_date", "fixture_id", "team_name")
ROW_ORDER = TIE_ORDER + ("round", "venue_name", "venue_city", "side")


def _sort_key(col: str):
    if col == "match_date":
        return F.asc(col)
    if col == "fixture_id":
        return F.asc_nulls_first(col)
    if col == "side":
        return F.desc(col)
    return F.asc_nulls_last(col)


def _plain_keys(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a null flag and a null-free copy of each group column, so null keys form a group under plain
    equality; windows and joins on these columns can reuse one hash partitioning."""
    cols = []
    for g in group:
        zero = F.lit("") if isinstance(df.schema[g].dataType, T.StringType) else F.lit(0).cast(df.schema[g].dataType)
        df = df.withColumn(f"_{g}_null", F.col(g).isNull()).withColumn(f"_{g}_key", F.coalesce(F.col(g), zero))
        cols += [f"_{g}_null", f"_{g}_key"]
    return df, cols


def _tie_keys(
    rows: DataFrame, group: Sequence[str], extra: dict[str, Column], order: Sequence[str] = TIE_ORDER
) -> DataFrame:
    """Collapse dated rows to one row per (group, kick-off, fixture id, team name) with ``n`` copies, then mark
    the first key of each kick-off (``_first``) and, for it, the group's previous distinct kick-off (``_before``).

    No window ever holds a whole group. Rows collapse map-side to keys; one window runs per (group, UTC day) and
    finds the first key of each kick-off and the previous kick-off within the day; a second window runs over one
    row per (group, day) and carries the last kick-off of the previous non-empty day. The first is bounded by one
    day's matches of a team, the second by the calendar days of a group.
    """
    keys = rows.where(F.col("match_date").isNotNull()).groupBy(*group, *order).agg(
        F.count(F.lit(1)).alias("n"), *[e.alias(name) for name, e in extra.items()]
    )
    keys, gk = _plain_keys(keys, group)
    keys = keys.withColumn("_day", F.floor(F.unix_micros("match_date") / F.lit(MICROS_PER_DAY)))
    in_day = Window.partitionBy(*gk, "_day").orderBy(*[_sort_key(c) for c in order])
    before_in_day = F.lag("match_date").over(in_day)
    keys = keys.withColumn("_first", before_in_day.isNull() | (before_in_day != F.col("match_date")))
    keys = keys.withColumn("_before_in_day", before_in_day)
    days = keys.groupBy(*gk, "_day").agg(F.max("match_date").alias("_last"))
    days = days.withColumn("_previous_day", F.lag("_last").over(Window.partitionBy(*gk).orderBy("_day")))
    joined = keys.join(days.select(*gk, "_day", "_previous_day"), [*gk, "_day"], "inner")
    before = F.when(F.col("_first"), F.coalesce(F.col("_before_in_day"), F.col("_previous_day")))
    return joined.withColumn("_before", before).drop(*gk, "_day", "_before_in_day", "_previous_day")


def rest_days(team_rows: DataFrame, group: Sequence[str] = SEASON_TEAM) -> DataFrame:
    """Add ``previous_match_date`` and ``rest_days`` to team-match rows.

    Within ``group`` (nulls forming a group), rows are ordered by ``match_date`` then ``fixture_id``, nulls first;
    remaining ties go by ``team_name``, ``round``, ``venue_name``, ``venue_city`` (nulls last) and ``side`` (home
    first), then arbitrarily between identical copies.
    The previous row's kick-off is ``previous_match_date``; ``rest_days`` is the whole 24-hour periods since it.
    Rows tied on kick-off get rest 0 except the first, which gets the gap to the previous distinct kick-off.

    A row id from ``monotonically_increasing_id`` picks one copy of the first key; it is taken right after the
    scan, whose splits are deterministic, so both uses of ``rows`` see the same ids.
    """
    rows = team_rows.withColumn("_row", F.monotonically_increasing_id())
    keys = _tie_keys(rows, group, {"_first_row": F.min("_row")}, ROW_ORDER)
    key_cols = [*group, *ROW_ORDER]
    keys = _prefixed(keys.select(*key_cols, "_first", "_before", "_first_row"), key_cols, "_s_")
    joined = rows.join(keys, _null_safe_on(key_cols, "_s_"), "left")
    is_first = F.col("_first") & (F.col("_row") == F.col("_first_row"))
    previous = F.when(is_first, F.col("_before")).otherwise(F.col("_s_match_date"))
    return joined.select(
        *team_rows.columns,
        previous.alias("previous_match_date"),
        whole_days_between(F.col("match_date"), previous).alias("rest_days"),
    )


def rest_stats(team_rows: DataFrame, group: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Rest statistics per ``by`` (``group`` plus ``team_name``), with the kick-off order taken within ``group``.

    Returns ``by`` columns plus ``min_rest_days``, ``sum_rest``, ``n_rest`` and ``short_rest``; only groups with a
    dated row appear. The first copy of a kick-off's first key carries the gap; every other row has rest 0.
    """
    keys = _tie_keys(team_rows, group, {})
    gap = F.when(F.col("_first"), whole_days_between(F.col("match_date"), F.col("_before")))
    zeros = F.col("n") - F.when(F.col("_first"), F.lit(1)).otherwise(F.lit(0))
    per = keys.select(*by, gap.alias("gap"), zeros.alias("zeros"))
    return per.groupBy(*by).agg(
        F.least(F.min("gap"), F.min(F.when(F.col("zeros") > 0, F.lit(0).cast("bigint")))).alias("min_rest_days"),
        F.sum("gap").alias("sum_rest"),
        (F.count("gap") + F.sum("zeros")).alias("n_rest"),
        (F.count_if(F.col("gap") < SHORT_REST_DAYS) + F.sum("zeros")).alias("short_rest"),
    )


def attach_rest(groups: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine a full group table with rest statistics and finish the average and short-rest count.

    The two sides are unioned and folded by one ``groupBy`` on ``by`` (where null keys match, as grouping keys
    do), which needs no null-safe join.
    """
    stat_cols = ["min_rest_days", "sum_rest", "n_rest", "short_rest"]
    group_cols = [c for c in groups.columns if c not in by]
    left = groups.select(*by, *group_cols, *[F.lit(None).cast("bigint").alias(c) for c in stat_cols], F.lit(True).alias("_g"))
    right = stats.select(
        *by, *[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in group_cols],
        *[F.col(c).cast("bigint").alias(c) for c in stat_cols], F.lit(False).alias("_g"),
    )
    folded = left.unionByName(right).groupBy(*by).agg(
        *[F.max(c).alias(c) for c in group_cols], *[F.max(c).alias(c) for c in stat_cols], F.max("_g").alias("_g")
    ).where(F.col("_g"))
    avg = F.when(F.col("n_rest") > 0, F.coalesce(F.col("sum_rest"), F.lit(0)) / F.col("n_rest"))
    return folded.select(
        *groups.columns,
        F.col("min_rest_days").cast("bigint").alias("min_rest_days"),
        avg.cast("double").alias("avg_rest_days"),
        F.coalesce(F.col("short_rest"), F.lit(0)).cast("bigint").alias("short_rest_matches"),
    )


# Reference SQL (DuckDB, over a table named ``fixtures``).
TEAM_MATCHES_SQL = """
SELECT season, fixture_id, match_date, round, venue_name, venue_city,
       home_team_id AS team_id, home_team_name AS team_name, 'home' AS side FROM fixtures
UNION ALL
SELECT season, fixture_id, match_date, round, venue_name, venue_city,
       away_team_id, away_team_name, 'away' FROM fixtures
"""

REST_DAYS_SQL = """
WITH tm AS (""" + TEAM_MATCHES_SQL + """),
r AS (
  SELECT *, LAG(match_date) OVER (PARTITION BY season, team_id
                                  ORDER BY match_date NULLS FIRST, fixture_id NULLS FIRST,
                                           team_name COLLATE "C" NULLS LAST, round COLLATE "C" NULLS LAST,
                                           venue_name COLLATE "C" NULLS LAST, venue_city COLLATE "C" NULLS LAST,
                                           side DESC) AS previous_match_date
  FROM tm
)
SELECT *, CASE WHEN match_date IS NOT NULL AND previous_match_date IS NOT NULL
               THEN (epoch_us(match_date) - epoch_us(previous_match_date)) // 86400000000 END AS rest_days
FROM r
"""
