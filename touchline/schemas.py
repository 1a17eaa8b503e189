"""Column specifications of the three feed entities.

Each entity is described once, as an ordered list of ``Column`` entries: the flat column name, the JSON path
of its leaf inside one ``response`` item, its typed (Silver) type, and its Silver name (``None`` when the
column is dropped on the way to Silver). The raw JSON schema used to parse payloads, the flat column list and
the Silver table schema are all derived from these lists, so a path is written down exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = "bigint"
TEXT = "string"
BOOL = "boolean"
INSTANT = "timestamp"

_SPARK_TYPES = {
    LONG: T.LongType(),
    TEXT: T.StringType(),
    BOOL: T.BooleanType(),
    INSTANT: T.TimestampType(),
}


@dataclass(frozen=True)
class Column:
    flat: str
    path: tuple[str, ...]
    kind: str
    silver: str | None

    @property
    def flat_kind(self) -> str:
        """Type in the flat snapshot: instants stay the text the feed sent."""
        return TEXT if self.kind == INSTANT else self.kind


def _c(flat: str, path: str, kind: str, silver: str | None | bool = True) -> Column:
    if silver is True:
        silver_name = flat
    elif silver is False:
        silver_name = None
    else:
        silver_name = silver
    return Column(flat, tuple(path.split(".")), kind, silver_name)


# Fixtures: paths relative to one item of the fixtures ``response`` list.
FIXTURE_COLUMNS: list[Column] = [
    _c("fixture_id", "fixture.id", LONG),
    _c("referee", "fixture.referee", TEXT),
    _c("timezone", "fixture.timezone", TEXT),
    _c("match_date", "fixture.date", INSTANT),
    _c("timestamp", "fixture.timestamp", LONG, "match_timestamp"),
    _c("period_first", "fixture.periods.first", LONG, False),
    _c("period_second", "fixture.periods.second", LONG, False),
    _c("venue_id", "fixture.venue.id", LONG),
    _c("venue_name", "fixture.venue.name", TEXT),
    _c("venue_city", "fixture.venue.city", TEXT),
    _c("status_long", "fixture.status.long", TEXT),
    _c("status_short", "fixture.status.short", TEXT),
    _c("elapsed", "fixture.status.elapsed", LONG),
    _c("league_id", "league.id", LONG),
    _c("league_name", "league.name", TEXT),
    _c("country", "league.country", TEXT),
    _c("season", "league.season", LONG),
    _c("round", "league.round", TEXT),
    _c("home_team_id", "teams.home.id", LONG),
    _c("home_team_name", "teams.home.name", TEXT),
    _c("home_team_winner", "teams.home.winner", BOOL),
    _c("away_team_id", "teams.away.id", LONG),
    _c("away_team_name", "teams.away.name", TEXT),
    _c("away_team_winner", "teams.away.winner", BOOL),
    _c("goals_home", "goals.home", LONG),
    _c("goals_away", "goals.away", LONG),
    _c("halftime_home", "score.halftime.home", LONG, False),
    _c("halftime_away", "score.halftime.away", LONG, False),
    _c("fulltime_home", "score.fulltime.home", LONG),
    _c("fulltime_away", "score.fulltime.away", LONG),
    _c("extratime_home", "score.extratime.home", LONG, False),
    _c("extratime_away", "score.extratime.away", LONG, False),
    _c("penalty_home", "score.penalty.home", LONG, False),
    _c("penalty_away", "score.penalty.away", LONG, False),
]

# Teams: paths relative to one item of the teams ``response`` list.
TEAM_COLUMNS: list[Column] = [
    _c("team_id", "team.id", LONG),
    _c("team_name", "team.name", TEXT),
    _c("team_code", "team.code", TEXT),
    _c("team_country", "team.country", TEXT),
    _c("team_founded", "team.founded", LONG),
    _c("team_national", "team.national", BOOL),
    _c("team_logo", "team.logo", TEXT),
    _c("venue_id", "venue.id", LONG),
    _c("venue_name", "venue.name", TEXT),
    _c("venue_address", "venue.address", TEXT),
    _c("venue_city", "venue.city", TEXT),
    _c("venue_capacity", "venue.capacity", LONG),
    _c("venue_surface", "venue.surface", TEXT),
    _c("venue_image", "venue.image", TEXT),
]

# Standings: ``league.*`` paths are relative to a response item; the others to one row of
# ``league.standings[group][row]``.
STANDING_LEAGUE_COLUMNS: list[Column] = [
    _c("league_id", "id", LONG),
    _c("league_name", "name", TEXT),
    _c("country", "country", TEXT),
    _c("season", "season", LONG),
]
STANDING_ROW_COLUMNS: list[Column] = [
    _c("group", "group", TEXT, "group_name"),
    _c("rank", "rank", LONG),
    _c("team_id", "team.id", LONG),
    _c("team_name", "team.name", TEXT),
    _c("points", "points", LONG),
    _c("goals_diff", "goalsDiff", LONG),
    _c("form", "form", TEXT),
    _c("status", "status", TEXT),
    _c("description", "description", TEXT),
    _c("played", "all.played", LONG),
    _c("win", "all.win", LONG),
    _c("draw", "all.draw", LONG),
    _c("lose", "all.lose", LONG),
    _c("goals_for", "all.goals.for", LONG),
    _c("goals_against", "all.goals.against", LONG),
    _c("update", "update", INSTANT, "update_timestamp"),
]
STANDING_COLUMNS: list[Column] = STANDING_LEAGUE_COLUMNS + STANDING_ROW_COLUMNS

ENTITY_COLUMNS: dict[str, list[Column]] = {
    "fixtures": FIXTURE_COLUMNS,
    "teams": TEAM_COLUMNS,
    "standings": STANDING_COLUMNS,
}

# Logical keys of the loaded tables (not enforced by the tables themselves).
KEYS: dict[str, list[str]] = {
    "fixtures": ["fixture_id"],
    "teams": ["team_id"],
    "standings": ["season", "group_name", "team_id"],
}

INGESTION = "ingestion_timestamp"


def silver_columns(entity: str) -> list[tuple[str, str]]:
    """(name, type) of the loaded table, in table order, ending with the load time."""
    cols = [(c.silver, c.kind) for c in ENTITY_COLUMNS[entity] if c.silver]
    return cols + [(INGESTION, INSTANT)]


def silver_schema(entity: str) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in silver_columns(entity)])


def flat_columns(entity: str) -> list[tuple[str, str]]:
    """(name, type) of the flat snapshot, in flat order."""
    return [(c.flat, c.flat_kind) for c in ENTITY_COLUMNS[entity]]


def flat_schema(entity: str) -> T.StructType:
    """Schema of the flat snapshot of ``entity``."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in flat_columns(entity)])


def _leaf_tree(columns: list[Column]) -> T.StructType:
    """Nested struct with a string leaf at every path; the JSON reader keeps numbers as their text."""
    tree: dict = {}
    for c in columns:
        node = tree
        for part in c.path[:-1]:
            node = node.setdefault(part, {})
        node[c.path[-1]] = None

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType() if v is None else build(v), True) for k, v in node.items()]
        )

    return build(tree)


def _envelope(item: T.DataType) -> T.StructType:
    return T.StructType(
        [
            # A variant keeps the member's kind: the text "[]" is not an empty list.
            T.StructField("errors", T.VariantType(), True),
            T.StructField("results", T.StringType(), True),
            T.StructField(
                "paging",
                T.StructType([T.StructField("current", T.StringType()), T.StructField("total", T.StringType())]),
                True,
            ),
            T.StructField(
                "parameters",
                T.StructType([T.StructField("league", T.StringType()), T.StructField("season", T.StringType())]),
                True,
            ),
            T.StructField("response", T.ArrayType(item, True), True),
        ]
    )



_standings_row = _leaf_tree(STANDING_ROW_COLUMNS)
_standings_league = _leaf_tree(STANDING_LEAGUE_COLUMNS)
_standings_item = T.StructType(
    [
        T.StructField(
            "league",
            T.StructType(
                list(_standings_league.fields)
                + [T.StructField("standings", T.ArrayType(T.ArrayType(_standings_row, True), True), True)]
            ),
            True,
        )
    ]
)

# Envelope schemas used to parse a payload body of each entity.
ENVELOPE_SCHEMAS: dict[str, T.StructType] = {
    "fixtures": _envelope(_leaf_tree(FIXTURE_COLUMNS)),
    "teams": _envelope(_leaf_tree(TEAM_COLUMNS)),
    "standings": _envelope(_standings_item),
}

# Envelope without the response list, for status and manifest work that needs no items.
HEADER_SCHEMA: T.StructType = T.StructType([f for f in _envelope(T.StringType()).fields if f.name != "response"])
