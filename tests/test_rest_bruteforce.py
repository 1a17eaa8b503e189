"""Rest days against a brute-force computation on generated matches with a hot null-team group, exact copies,
several kick-offs a day, shared kick-offs and missing dates."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_schedule_golden import fixture_row, fixtures_df
from touchline.operators.schedule import rest_days, team_matches

UTC = dt.timezone.utc
BASE = dt.datetime(2030, 1, 1, tzinfo=UTC)


def generated_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kickoff = None if rng.random() < 0.05 else BASE + dt.timedelta(hours=rng.randrange(0, 24 * 40, 3))
        home = rng.choice([1, 2, 3, None])
        away = None if rng.random() < 0.4 else rng.choice([1, 2, 3, 4])
        fid = None if rng.random() < 0.05 else rng.randrange(1, n // 2)
        season = rng.choice([2030, 2030, 2031, None])
        row = fixture_row(fid, kickoff, "R", f"V{i % 5}", "C", home, away, season=season,
                          home_name=rng.choice(["A", "B", None]), away_name=rng.choice(["X", "Y", None]))
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(dict(row))
    return rows


def brute_rests(rows, by_season: bool):
    """(group key, team_name, fixture_id, match_date, rest) for every team row, ordered as the library states."""
    sides = []
    for r in rows:
        for tid, name in ((r["home_team_id"], r["home_team_name"]), (r["away_team_id"], r["away_team_name"])):
            sides.append((r["season"] if by_season else 0, tid, name, r["fixture_id"], r["match_date"]))
    groups = defaultdict(list)
    for s in sides:
        groups[(s[0], s[1])].append(s)
    out = []
    for (season, tid), items in groups.items():
        items.sort(key=lambda s: (s[4] is not None, s[4] or BASE, s[3] is not None, s[3] or 0, s[2] is None, s[2] or ""))
        prev = None
        for k, s in enumerate(items):
            date = s[4]
            rest = None
            if k > 0 and date is not None and prev is not None:
                rest = int((date - prev).total_seconds() // 86400)
            out.append((season, tid, s[2], s[3], date, rest))
            prev = date
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rest_days_match_brute_force(spark, seed):
    rows = generated_rows(seed)
    df = fixtures_df(spark, rows)
    got = rest_days(team_matches(df)).select(
        "season", "team_id", "team_name", "fixture_id", F.unix_micros("match_date").alias("m"), "rest_days"
    ).collect()
    want = brute_rests(rows, by_season=True)

    got_bag = sorted(((r.season, r.team_id, r.team_name, r.fixture_id, r.m, r.rest_days) for r in got), key=repr)
    want_bag = sorted(
        ((s, t, n, f, None if d is None else int(d.timestamp()) * 1_000_000, rest) for s, t, n, f, d, rest in want),
        key=repr,
    )
    assert got_bag == want_bag
