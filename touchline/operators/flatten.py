"""Flatten ok payloads into flat rows, and type flat rows into the loaded-table schemas.

Flattening is ``explode`` over the envelope's ``response`` list (and, for standings, over its groups and rows)
followed by one projection of nested fields, so it runs inside one stage with no shuffle. Typing is one more
projection of lenient casts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import lenient_bool, lenient_long, parse_instant
from touchline.schemas import (
    BOOL,
    ENTITY_COLUMNS,
    INGESTION,
    INSTANT,
    LONG,
    STANDING_LEAGUE_COLUMNS,
    STANDING_ROW_COLUMNS,
    Column as Spec,
)
from touchline.sources.payloads import ENVELOPE, entity_payloads, lists_items


def _leaf(base: Column, spec: Spec) -> Column:
    col = base
    for part in spec.path:
        col = col[part]
    return col


def _flat_value(base: Column, spec: Spec) -> Column:
    raw = _leaf(base, spec)
    if spec.kind == LONG:
        return lenient_long(raw)
    if spec.kind == BOOL:
        return lenient_bool(raw)
    return raw


def _ok_items(parsed: DataFrame, *path: str) -> Column:
    """The list at ``envelope.<path>`` for ok payloads that announce items (``results`` above 0), null otherwise.

    Exploding this, rather than filtering on the status first, keeps the status test inside the generator: a
    filter on a parsed body would be pushed below any repartition into the scan and parse every body twice.
    """
    items = F.col(ENVELOPE)
    for part in path:
        items = items[part]
    return F.when(lists_items(), items)


def flatten_items(parsed: DataFrame, entity: str) -> DataFrame:
    """Flat rows of parsed payloads (see ``entity_payloads``): one per item of each ok payload, with payload_id,
    run_id, then the flat columns. Payloads that are not ok contribute nothing."""
    items = parsed.select("payload_id", "run_id", F.explode(_ok_items(parsed, "response")).alias("item"))
    if entity == "standings":
        groups = items.select(
            "payload_id",
            "run_id",
            F.col("item")["league"].alias("league"),
            F.explode(F.col("item")["league"]["standings"]).alias("group_rows"),
        )
        rows = groups.select("payload_id", "run_id", "league", F.explode("group_rows").alias("row"))
        cols = [_flat_value(F.col("league"), c).alias(c.flat) for c in STANDING_LEAGUE_COLUMNS]
        cols += [_flat_value(F.col("row"), c).alias(c.flat) for c in STANDING_ROW_COLUMNS]
        return rows.select("payload_id", "run_id", *cols)
    return items.select(
        "payload_id", "run_id", *[_flat_value(F.col("item"), c).alias(c.flat) for c in ENTITY_COLUMNS[entity]]
    )


def flatten(payloads: DataFrame, entity: str) -> DataFrame:
    """One flat row per listed item of every ok payload of ``entity``, repeats kept."""
    return flatten_items(entity_payloads(payloads, entity), entity)


def flatten_fixtures(payloads: DataFrame) -> DataFrame:
    return flatten(payloads, "fixtures")


def flatten_teams(payloads: DataFrame) -> DataFrame:
    return flatten(payloads, "teams")


def flatten_standings(payloads: DataFrame) -> DataFrame:
    return flatten(payloads, "standings")


def load_time(now: datetime | None) -> Column:
    """One load time for every row of a job: the given instant, or the query's current timestamp."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def type_flat(flat: DataFrame, entity: str, now: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows in the loaded-table column order: instants parsed, columns renamed, dropped columns removed,
    and the load time appended. ``keep`` names extra leading columns (such as ``run_id``) to carry along."""
    cols: list[Column] = [F.col(k) for k in keep]
    for spec in ENTITY_COLUMNS[entity]:
        if not spec.silver:
            continue
        value = F.col(f"`{spec.flat}`")
        if spec.kind == INSTANT:
            value = parse_instant(value)
        cols.append(value.alias(spec.silver))
    cols.append(load_time(now).alias(INGESTION))
    return flat.select(*cols)


def type_fixtures(payloads: DataFrame, now: datetime | None = None) -> DataFrame:
    return type_flat(flatten_fixtures(payloads), "fixtures", now)


def type_teams(payloads: DataFrame, now: datetime | None = None) -> DataFrame:
    return type_flat(flatten_teams(payloads), "teams", now)


def type_standings(payloads: DataFrame, now: datetime | None = None) -> DataFrame:
    return type_flat(flatten_standings(payloads), "standings", now)


# Reference SQL (DuckDB, over a table named ``payloads``): the ok payloads of an entity, one row per item.
_OK_ITEMS = """
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM payloads WHERE entity = '{entity}'),
s AS (SELECT *, json_extract(j, '$.errors') AS e FROM v WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
ok AS (
  SELECT payload_id, run_id, j FROM s
  WHERE (e IS NULL OR json_type(e) = 'NULL'
         OR (json_type(e) = 'VARCHAR' AND trim(json_extract_string(e, '$')) = '')
         OR (json_type(e) = 'ARRAY' AND json_array_length(e) = 0)
         OR (json_type(e) = 'OBJECT' AND len(json_keys(e)) = 0))
    AND TRY_CAST(json_extract(j, '$.results') AS BIGINT) > 0
),
items AS (SELECT payload_id, run_id, unnest(from_json(json_extract(j, '$.response'), '["json"]')) AS it FROM ok)
"""

FLATTEN_FIXTURES_SQL = _OK_ITEMS.format(entity="fixtures") + """
SELECT payload_id, run_id,
  TRY_CAST(it->'$.fixture.id' AS BIGINT) AS fixture_id,
  it->>'$.fixture.referee' AS referee,
  it->>'$.fixture.timezone' AS timezone,
  it->>'$.fixture.date' AS match_date,
  TRY_CAST(it->'$.fixture.timestamp' AS BIGINT) AS "timestamp",
  TRY_CAST(it->'$.fixture.periods.first' AS BIGINT) AS period_first,
  TRY_CAST(it->'$.fixture.periods.second' AS BIGINT) AS period_second,
  TRY_CAST(it->'$.fixture.venue.id' AS BIGINT) AS venue_id,
  it->>'$.fixture.venue.name' AS venue_name,
  it->>'$.fixture.venue.city' AS venue_city,
  it->>'$.fixture.status.long' AS status_long,
  it->>'$.fixture.status.short' AS status_short,
  TRY_CAST(it->'$.fixture.status.elapsed' AS BIGINT) AS elapsed,
  TRY_CAST(it->'$.league.id' AS BIGINT) AS league_id,
  it->>'$.league.name' AS league_name,
  it->>'$.league.country' AS country,
  TRY_CAST(it->'$.league.season' AS BIGINT) AS season,
  it->>'$.league.round' AS round,
  TRY_CAST(it->'$.teams.home.id' AS BIGINT) AS home_team_id,
  it->>'$.teams.home.name' AS home_team_name,
  TRY_CAST(it->'$.teams.home.winner' AS BOOLEAN) AS home_team_winner,
  TRY_CAST(it->'$.teams.away.id' AS BIGINT) AS away_team_id,
  it->>'$.teams.away.name' AS away_team_name,
  TRY_CAST(it->'$.teams.away.winner' AS BOOLEAN) AS away_team_winner,
  TRY_CAST(it->'$.goals.home' AS BIGINT) AS goals_home,
  TRY_CAST(it->'$.goals.away' AS BIGINT) AS goals_away,
  TRY_CAST(it->'$.score.halftime.home' AS BIGINT) AS halftime_home,
  TRY_CAST(it->'$.score.halftime.away' AS BIGINT) AS halftime_away,
  TRY_CAST(it->'$.score.fulltime.home' AS BIGINT) AS fulltime_home,
  TRY_CAST(it->'$.score.fulltime.away' AS BIGINT) AS fulltime_away,
  TRY_CAST(it->'$.score.extratime.home' AS BIGINT) AS extratime_home,
  TRY_CAST(it->'$.score.extratime.away' AS BIGINT) AS extratime_away,
  TRY_CAST(it->'$.score.penalty.home' AS BIGINT) AS penalty_home,
  TRY_CAST(it->'$.score.penalty.away' AS BIGINT) AS penalty_away
FROM items
"""

FLATTEN_TEAMS_SQL = _OK_ITEMS.format(entity="teams") + """
SELECT payload_id, run_id,
  TRY_CAST(it->'$.team.id' AS BIGINT) AS team_id,
  it->>'$.team.name' AS team_name,
  it->>'$.team.code' AS team_code,
  it->>'$.team.country' AS team_country,
  TRY_CAST(it->'$.team.founded' AS BIGINT) AS team_founded,
  TRY_CAST(it->'$.team.national' AS BOOLEAN) AS team_national,
  it->>'$.team.logo' AS team_logo,
  TRY_CAST(it->'$.venue.id' AS BIGINT) AS venue_id,
  it->>'$.venue.name' AS venue_name,
  it->>'$.venue.address' AS venue_address,
  it->>'$.venue.city' AS venue_city,
  TRY_CAST(it->'$.venue.capacity' AS BIGINT) AS venue_capacity,
  it->>'$.venue.surface' AS venue_surface,
  it->>'$.venue.image' AS venue_image
FROM items
"""

FLATTEN_STANDINGS_SQL = _OK_ITEMS.format(entity="standings") + """,
grp AS (SELECT payload_id, run_id, it, unnest(from_json(it->'$.league.standings', '["json"]')) AS g FROM items),
r AS (SELECT payload_id, run_id, it, unnest(from_json(g, '["json"]')) AS row FROM grp)
SELECT payload_id, run_id,
  TRY_CAST(it->'$.league.id' AS BIGINT) AS league_id,
  it->>'$.league.name' AS league_name,
  it->>'$.league.country' AS country,
  TRY_CAST(it->'$.league.season' AS BIGINT) AS season,
  row->>'$.group' AS "group",
  TRY_CAST(row->'$.rank' AS BIGINT) AS rank,
  TRY_CAST(row->'$.team.id' AS BIGINT) AS team_id,
  row->>'$.team.name' AS team_name,
  TRY_CAST(row->'$.points' AS BIGINT) AS points,
  TRY_CAST(row->'$.goalsDiff' AS BIGINT) AS goals_diff,
  row->>'$.form' AS form,
  row->>'$.status' AS status,
  row->>'$.description' AS description,
  TRY_CAST(row->'$.all.played' AS BIGINT) AS played,
  TRY_CAST(row->'$.all.win' AS BIGINT) AS win,
  TRY_CAST(row->'$.all.draw' AS BIGINT) AS draw,
  TRY_CAST(row->'$.all.lose' AS BIGINT) AS lose,
  TRY_CAST(row->'$.all.goals.for' AS BIGINT) AS goals_for,
  TRY_CAST(row->'$.all.goals.against' AS BIGINT) AS goals_against,
  row->>'$.update' AS "update"
FROM r
"""
