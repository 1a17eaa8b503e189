"""Properties: lenient casts against a plain-Python rule, results independent of how input rows are partitioned,
the reload law of insert-only loads, and plan shapes (no Python evaluation, no nested-loop joins)."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import  tables_dir
from touchline.functions import half_up_pct, lenient_long
from touchline.operators.schedule import rest_days, team_matches
from touchline.operators.silver import insert_only
from touchline.plans import reports
from touchline.sources import tables
from touchline.sources.payloads import latest_run_payloads
from touchline.sources.tables import read_fixtures, read_payloads, spread


def python_lenient_long(text):
    """Reference rule: a whole number (optionally with a zero fraction or an exponent) within 64 bits."""
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        value = int(t.split(".")[0])
    elif re.fullmatch(r"[+-]?[0-9]*\.?[0-9]+[eE][+-]?[0-9]+", t):
        try:
            d = Decimal(t)
        except InvalidOperation:
            return None
        if d != d.to_integral_value() or abs(d) > Decimal(10) ** 30:
            return None
        value = int(d)
    else:
        return None
    return value if -(2**63) <= value < 2**63 else None


texts = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers(min_value=-(10**6), max_value=10**6).map(lambda i: f"{i}.0"),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.sampled_from(["", " ", "x", "1.5", "12.", "+7", "-0", "1e3", "2.5e1", "1.25e1", "NaN", "0x10", " 42 "]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_long_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", lenient_long(F.col("v")).alias("n")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_lenient_long(v), v


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_half_up_percentage_is_exact(spark, pairs):
    pairs = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r.pct for r in df.select(half_up_pct(F.col("p"), F.col("w")).alias("pct")).collect()]
    for (p, w), value in zip(pairs, got):
        assert value == ((20000 * p + w) // (2 * w)) / 100


def test_team_matches_doubles_rows(spark):
    f = read_fixtures(spark, tables_dir("odd"))
    assert team_matches(f).count() == 2 * f.count()


def test_reloading_loaded_rows_adds_only_null_keys(spark):
    f = read_fixtures(spark, tables_dir("odd"))
    again = insert_only(f, f, ["fixture_id"])
    assert again.count() == f.where(F.col("fixture_id").isNull()).count()


REPORTS = [
    "gold_tournament_overview", "gold_matches_by_round", "gold_venue_load", "gold_team_schedule",
    "gold_group_summary", "gold_load_quality", "matches_by_city", "rest_days", "eda_overview",
    "eda_venue_load", "eda_team_schedule", "eda_rest_summary", "eda_group_summary", "quality_summary",
    "top_venues", "check_overview", "check_quality_ranking", "standings_without_fixtures",
    "fixtures_without_team", "load_health", "approx_column_profile", "approx_tournament_overview",
]


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, name):
    plan = getattr(reports, name)(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "NestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_spread_never_runs_a_job(spark):
    tracker = spark.sparkContext.statusTracker()
    folder = tables_dir("sf0.01")
    before = len(tracker.getJobIdsForGroup())
    payloads = read_payloads(spark, folder)
    latest = spread(latest_run_payloads(payloads))
    fixtures = spread(read_fixtures(spark, folder))
    assert len(tracker.getJobIdsForGroup()) == before
    assert latest.rdd.getNumPartitions() >= 1 and fixtures.columns[0] == "fixture_id"


def test_large_scans_are_spread_by_their_size(spark, monkeypatch):
    fixtures = read_fixtures(spark, tables_dir("sf0.01"))
    size = int(fixtures._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    monkeypatch.setattr(tables, "SPREAD_BYTES", size // 40)
    assert spread(fixtures).rdd.getNumPartitions() >= 40
