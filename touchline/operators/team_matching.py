"""Teams that matches or standings name but the teams table lacks, matched to registered teams by name.

Comparing every name with every other would take quadratic time. Two names at most two edits apart become equal instead
once up to two characters are left out of each. So names meet under all texts that this leaves, and only those that do
are compared. A long name has too many such texts. It is cut into three, and two edits leave one of the pieces whole, moved
by two places at most: other names are looked up by all stretches that could be such a piece. Pieces of short names would be
shared by very many teams. No pair within the limit is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
PIECES = MAX_EDITS + 1

#: Registered names of more characters are looked up by their pieces.
LONG_NAME = 40


def comparable_name(name: Column) -> Column:
    """Lower case, no outer white space, single spaces inside. Accents stay."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\p{Z}\x{85}]+", " "))


def orphan_teams(fixtures: DataFrame, standings: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct ``team_id`` and ``team_name`` of both sides of ``fixtures`` and of ``standings`` whose id is null or not
    in ``teams``. Blank names can't be matched and are left out."""
    sides = [F.struct(F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_team_name").alias("team_name")) for side in ("home", "away")]
    named = fixtures.select(F.inline(F.array(*sides))).unionByName(standings.select("team_id", "team_name"))
    named = named.where(F.coalesce(comparable_name(F.col("team_name")) != "", F.lit(False))).distinct()
    known = teams.select("team_id").where(F.col("team_id").isNotNull()).distinct()
    return named.join(known, "team_id", "left_anti")


def _start(length: Column, piece: Column | int) -> Column:
    """Where a piece of a name of this length begins, counted from 0."""
    return F.floor(length * piece / PIECES).cast("int")


def _pieces(names: DataFrame) -> DataFrame:
    """Each registered name under its three pieces: its length, the piece's number and text."""
    length = F.length("registered")
    keys = [
        F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(F.col("registered"), _start(length, i) + 1, _start(length, i + 1) - _start(length, i)).alias("text"))
        for i in range(PIECES)
    ]
    return names.select("registered", F.inline(F.array(*keys)))


def _stretches(names: DataFrame) -> DataFrame:
    """Each name under every stretch that may be a piece of a registered name at most two edits away."""
    keys = []
    for difference in range(-MAX_EDITS, MAX_EDITS + 1):
        length = F.length("name") + difference
        for i in range(PIECES):
            start = _start(length, i)
            size = _start(length, i + 1) - start
            for shift in range(-MAX_EDITS, MAX_EDITS + 1):
                fits = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.length("name"))
                keys.append(F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(F.col("name"), start + shift + 1, size).alias("text"))))
    return names.select("name", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key")).select("name", "key.*")


def _shortened(names: DataFrame, column: str) -> DataFrame:
    """Each name under the hashes of all texts that it leaves without up to two of its characters."""
    # The two places behind the name stand for characters that stay.
    left = f"""array_distinct(flatten(transform(sequence(1, length({column}) + 1), i ->
        transform(sequence(i + 1, length({column}) + 2), j ->
            xxhash64(concat(substring({column}, 1, i - 1), substring({column}, i + 1, j - i - 1), substring({column}, j + 1)))))))"""
    return names.select(column, F.explode(F.expr(left)).alias("left"))


def near_names(names: DataFrame, registered: DataFrame) -> DataFrame:
    """``name``, ``registered`` and ``distance`` of all pairs that at most two inserted, deleted or replaced characters
    part. Both inputs hold distinct names, in columns of these names."""
    # Names are few bytes but much work, so tables that would fit one task are dealt over many.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names, registered = names.repartition(tasks), registered.repartition(tasks)
    size, registered_size = F.length("name"), F.length("registered")
    short = _shortened(names.where(size <= LONG_NAME + MAX_EDITS), "name").join(
        _shortened(registered.where(registered_size <= LONG_NAME), "registered").hint("merge"), "left"  # some hundred rows a name: never broadcast
    )
    long = _stretches(names.where(size > LONG_NAME - MAX_EDITS)).join(_pieces(registered.where(registered_size > LONG_NAME)), ["length", "piece", "text"])
    met = short.select("name", "registered").union(long.select("name", "registered")).distinct()
    distance = F.levenshtein("name", "registered", MAX_EDITS)  # -1 beyond the limit
    return met.withColumn("distance", distance).where("distance >= 0")


def match_orphan_teams(fixtures: DataFrame, standings: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per orphan: ``distance`` to the nearest registered names if that is at most 2, how many teams have such a
    name (``candidates``), and ``matched_team_id`` if only one has."""
    orphans = orphan_teams(fixtures, standings, teams).withColumn("name", comparable_name(F.col("team_name")))
    registered = teams.where("team_id IS NOT NULL AND team_name IS NOT NULL").select("team_id", comparable_name(F.col("team_name")).alias("registered")).distinct()
    near = near_names(orphans.select("name").distinct(), registered.select("registered").distinct())
    per_distance = near.join(registered, "registered").groupBy("name", "distance").agg(F.count_distinct("team_id").alias("candidates"), F.min("team_id").alias("only"))
    best = per_distance.groupBy("name").agg(F.min(F.struct("distance", "candidates", "only")).alias("best")).select("name", "best.*")
    return orphans.join(best, "name", "left").select(
        "team_id", "team_name", "distance", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("matched_team_id"),
    )
