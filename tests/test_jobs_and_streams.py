"""Jobs that write tables, exchange formats and streaming runs, checked by round trips and against the batch
operators on the same input."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, spark_rows, tables_dir
from touchline.operators.flatten import flatten_fixtures
from touchline.operators.silver import LoadedTable
from touchline.plans import ingest, jobs, reports, silver
from touchline.schemas import silver_schema
from touchline.sources import payloads as pl
from touchline.sources.files import (
    read_current,
    land_raw,
    read_csv,
    read_csv_inferred,
    read_raw,
    register_external_tables,
    scan_raw_files,
    write_csv,
)
from touchline.sources.tables import read_fixtures, read_loaded, read_payloads, read_teams, table_path
from touchline.streaming import payload_streams
from touchline.streaming.common import payload_stream

ODD = tables_dir("odd")


def test_teams_csv_round_trip(spark):
    got = jobs.teams_csv_round_trip(spark, ODD)
    want = read_teams(spark, ODD)
    assert got.schema == want.schema
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up names with a comma, quotes, an accent, padding, a line break and the code NA.
    rows = [(1, 'Club, "The" Ñandú', "NA"), (2, "  padded  ", None), (3, "two\nlines", "")]
    df = spark.createDataFrame(rows, "id bigint, name string, code string")
    write_csv(df, str(tmp_path / "t"))
    back = {r.id: (r.name, r.code) for r in read_csv(spark, str(tmp_path / "t"), df.schema).collect()}
    assert back[1] == ('Club, "The" Ñandú', "NA")
    assert back[2] == ("  padded  ", None)
    assert back[3] == ("two\nlines", "")


def test_land_raw_round_trip_and_retry(spark, tmp_path):
    payloads = read_payloads(spark, ODD)
    root = str(tmp_path / "raw")
    land_raw(payloads, root)
    land_raw(payloads.where(F.col("league_id") == 5), root)
    got = read_raw(spark, root)
    want = payloads.select(
        "entity", "run_id", "league_id", "season",
        F.get_json_object("body", "$.paging.current").cast("bigint").alias("page"), "body",
    )
    assert got.count() == payloads.count()
    assert as_bag(spark_rows(got.drop("page"))) == as_bag(spark_rows(want.drop("page")))
    assert not [p for p in os.listdir(root) if p.endswith(".json")]


def test_eda_reports_publish_readable_csv(spark):
    out = jobs.eda_reports_run(spark, ODD)
    counts = {r.report_name: r.rows for r in out.collect()}
    assert counts["overview"] == 11 and counts["quality_summary"] == 3
    assert counts["venue_load"] == reports.eda_venue_load(spark, ODD).count()


def test_gold_refresh_counts(spark):
    counts = {r.table_name: r.rows for r in jobs.gold_refresh(spark, ODD).collect()}
    assert counts["gold_load_quality"] == 3
    assert counts["gold_team_schedule"] == reports.gold_team_schedule(spark, ODD).count()
    assert counts["gold_tournament_overview"] == read_fixtures(spark, ODD).select("season").distinct().count()


def test_validation_suite_counts(spark):
    counts = {r.check_name: r.result_rows for r in jobs.validation_suite_run(spark, ODD).collect()}
    assert len(counts) == 12
    assert counts["check_freshness"] == 2 and counts["load_health"] == 1
    assert counts["fixtures_without_team"] == reports.fixtures_without_team(spark, ODD).count()


def test_silver_load_run_and_rerun(spark, tmp_path):
    payloads = read_payloads(spark, ODD)
    tables = silver.seeded_tables(spark, ODD, str(tmp_path / "silver"))
    first = {r.table_name: r for r in silver.silver_load(spark, payloads, tables, str(tmp_path / "a")).collect()}
    for name, r in first.items():
        assert r.rows_after == r.rows_before + r.rows_inserted
    second = {r.table_name: r for r in silver.silver_load(spark, payloads, tables, str(tmp_path / "b")).collect()}
    # A rerun only adds rows whose key is null again.
    latest = pl.latest_run_payloads(payloads)
    for entity in ("fixtures", "teams"):
        key = "fixture_id" if entity == "fixtures" else "team_id"
        batch = silver.latest_batch(latest, entity, None)
        assert second[entity].rows_inserted == batch.where(F.col(key).isNull()).count()


def test_replay_restart_gives_same_rows(spark, tmp_path):
    payloads = read_payloads(spark, tables_dir("sf0.1"))
    seed = (table_path(tables_dir("sf0.1"), "fixtures"),)
    full = silver.replay_fixtures(spark, payloads, LoadedTable(spark, "fixtures", str(tmp_path / "t1"), seed), str(tmp_path / "r1"))
    runs = sorted(r.run_id for r in payloads.select("run_id").distinct().collect())
    part = str(tmp_path / "r2")
    silver.replay_fixtures(spark, payloads.where(F.col("run_id") == runs[0]), LoadedTable(spark, "fixtures", str(tmp_path / "t2"), seed), part)
    resumed = silver.replay_fixtures(spark, payloads, LoadedTable(spark, "fixtures", str(tmp_path / "t2"), seed), part)
    key = ["run_id", "fixture_id", "status_short", "goals_home"]
    assert as_bag(spark_rows(full.select(*key))) == as_bag(spark_rows(resumed.select(*key)))
    ids = full.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id").agg(F.countDistinct("run_id").alias("n"))
    assert ids.where(F.col("n") > 1).count() == 0


def test_replay_fills_the_table_once(spark, tmp_path):
    payloads = read_payloads(spark, ODD)
    runs = sorted(r.run_id for r in payloads.where("entity = 'fixtures'").select("run_id").distinct().collect())
    table = LoadedTable(spark, "fixtures", str(tmp_path / "table"))
    late = payloads.where(F.col("run_id") != runs[0])
    first = silver.replay_fixtures(spark, late, table, str(tmp_path / "replay")).count()
    assert first == table.read().count() > 0
    total = silver.replay_fixtures(spark, payloads, table, str(tmp_path / "replay")).count()  # an older run lands late
    assert total == table.read().count() >= first
    assert silver.replay_fixtures(spark, payloads, table, str(tmp_path / "replay")).count() == total
    times = table.read().where("fixture_id is not null").groupBy("fixture_id").agg(F.count_distinct("ingestion_timestamp").alias("n"))
    assert times.where("n > 1").isEmpty()


def test_daily_job_runs_twice_on_one_warehouse(spark, tmp_path):
    out = str(tmp_path / "warehouse")
    first = jobs.raw_to_gold(spark, ODD, out).first()
    before = LoadedTable(spark, "fixtures", f"{out}/silver/fixtures").read()
    added_first, null_keys = before.count(), before.where("fixture_id is null").count()
    second = jobs.raw_to_gold(spark, ODD, out).first()
    assert added_first > 0 and second.fixtures_loaded - first.fixtures_loaded == null_keys
    overview = read_current(spark, f"{out}/gold", "gold_tournament_overview")
    assert overview.count() == second.gold_overview_ok and overview.select("generated_at").distinct().count() == 1
    assert read_current(spark, out, "flat_fixtures").count() > 0


def _split_parquet(src: str, folder, parts: int, name: str) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    folder.mkdir()
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(folder / f"{name}-{i}.parquet"))


def test_stream_payload_status_resumes(spark, tmp_path):
    src = table_path(ODD, "payloads")
    _split_parquet(src, tmp_path / "in", 4, "payloads")
    out = str(tmp_path / "st")
    moved = tmp_path / "later"
    moved.mkdir()
    # Hold back one file, run, then land it and resume from the checkpoint.
    (tmp_path / "in" / "payloads-3.parquet").rename(moved / "payloads-3.parquet")
    payload_streams.classify_stream(payload_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), out)
    (moved / "payloads-3.parquet").rename(tmp_path / "in" / "payloads-3.parquet")
    payload_streams.classify_stream(payload_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), out)
    got = spark.read.parquet(f"{out}/status").select(*payload_streams.STATUS_COLUMNS)
    want = pl.payload_status(read_payloads(spark, ODD))
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


def test_stream_fixture_load_appends_new_ids_once(spark, tmp_path):
    d = tables_dir("sf0.1")
    _split_parquet(table_path(d, "payloads"), tmp_path / "in", 5, "payloads")
    out = str(tmp_path / "load")
    seed = [table_path(d, "fixtures")]
    payload_streams.load_fixture_stream(spark, payload_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), seed, out)
    appended = spark.read.schema(silver_schema("fixtures").add("batch_id", "long")).parquet(f"{out}/table")
    got = appended.where(F.col("fixture_id").isNotNull())
    assert got.groupBy("fixture_id").agg(F.countDistinct("batch_id").alias("n")).where(F.col("n") > 1).count() == 0
    feed_ids = flatten_fixtures(read_payloads(spark, d)).select("fixture_id").where(F.col("fixture_id").isNotNull()).distinct()
    expected = feed_ids.join(read_fixtures(spark, d).select("fixture_id").distinct(), "fixture_id", "left_anti")
    assert sorted(r.fixture_id for r in got.select("fixture_id").distinct().collect()) == sorted(
        r.fixture_id for r in expected.collect()
    )


@pytest.mark.parametrize("name", ["ingest_latest_run", "daily_raw_to_gold_run"])
def test_daily_jobs_run(spark, name):
    fn = {"ingest_latest_run": ingest.ingest_latest_run, "daily_raw_to_gold_run": jobs.daily_raw_to_gold_run}[name]
    rows = fn(spark, ODD).collect()
    assert rows
    if name == "daily_raw_to_gold_run":
        r = rows[0]
        assert r.fixtures_loaded >= read_fixtures(spark, ODD).count()
        assert r.gold_overview_ok >= 1


def test_land_raw_page_is_null_for_unparsable_body(spark, tmp_path):
    # A made-up truncated envelope whose paging block comes before the cut.
    body = '{"errors": [], "results": 2, "paging": {"current": 3, "total": 4}, "response": [{"fixture": {"id": 1'
    df = spark.createDataFrame(
        [(1, "20301015T060000Z", "fixtures", 1, 2030, "x", None, body), (2, "20301015T060000Z", "fixtures", 2, 2030, "y", None, '{"paging": {"current": 2}}')],
        "payload_id bigint, run_id string, entity string, league_id bigint, season bigint, file_path string, modified_at timestamp, body string",
    )
    land_raw(df, str(tmp_path / "raw"))
    pages = {r.league_id: (r.page, r.body) for r in read_raw(spark, str(tmp_path / "raw")).collect()}
    assert pages[1] == (None, body)
    assert pages[2][0] == 2


def test_scan_raw_files_reads_landed_documents(spark, tmp_path):
    # Lay a few payloads out as landed files, one indented document each, plus a sidecar that must be skipped.
    payloads = read_payloads(spark, ODD).where(F.col("run_id") == "20301014T060000Z").collect()
    for p in payloads:
        name = os.path.basename(p.file_path)
        folder = tmp_path / "raw" / p.entity / f"run_id={p.run_id}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(p.body, encoding="utf-8")
        (folder / "_metadata.json").write_text('{"entity": "x"}', encoding="utf-8")
    got = scan_raw_files(spark, str(tmp_path / "raw"))
    rows = {(r.entity, r.league_id): r for r in got.collect()}
    assert len(rows) == len(payloads)
    for p in payloads:
        r = rows[(p.entity, p.league_id)]
        assert (r.run_id, r.season, r.body, r.file_path) == (p.run_id, p.season, p.body, p.file_path)
    only_teams = scan_raw_files(spark, str(tmp_path / "raw"), "teams")
    assert {r.entity for r in only_teams.collect()} == {"teams"}
    statuses = {r.status for r in pl.payload_status(got).collect()}
    assert statuses <= {"ok", "empty", "error", "corrupt"}


def test_external_tables_from_published_reports(spark, tmp_path):
    out = str(tmp_path / "ingest")
    ingest.ingest(spark, read_payloads(spark, ODD), out)
    eda = str(tmp_path / "eda")
    for name, df in jobs.eda_reports(read_fixtures(spark, ODD), read_teams(spark, ODD), read_loaded(spark, ODD, "standings")).items():
        write_csv(df, f"{eda}/{name}")
    views = register_external_tables(spark, f"{out}/flat", eda)
    assert len(views) == 5
    assert spark.sql("SELECT COUNT(*) AS n FROM ext_overview").collect()[0].n == 11
    flat = spark.read.parquet(f"{out}/flat/fixtures_flat.parquet")
    assert spark.table("ext_fixtures_flat").count() == flat.count()
    inferred = read_csv_inferred(spark, f"{eda}/quality_summary")
    assert dict(inferred.dtypes)["rows"] in ("int", "bigint")


def test_ingest_keeps_schema_of_empty_snapshot(spark, tmp_path):
    # Made-up run where the only standings payload reports an error, so its flat snapshot is empty.
    rows = [
        (1, "20301015T060000Z", "standings", 1, 2030, "s", None, '{"errors": {"token": "bad"}, "results": 0, "response": []}'),
        (2, "20301015T060000Z", "teams", 1, 2030, "t", None, '{"errors": [], "results": 1, "response": [{"team": {"id": 5, "name": "Ash"}, "venue": null}]}'),
        (3, "20301015T060000Z", "fixtures", 1, 2030, "f", None, '{"errors": [], "results": 0, "response": []}'),
    ]
    payloads = spark.createDataFrame(
        rows, "payload_id bigint, run_id string, entity string, league_id bigint, season bigint, file_path string, "
        "modified_at timestamp, body string",
    )
    summary = {r.entity: r for r in ingest.ingest(spark, payloads, str(tmp_path / "out")).collect()}
    assert (summary["standings"].payloads_rejected, summary["standings"].flat_rows) == (1, 0)
    assert (summary["teams"].payloads_ok, summary["teams"].flat_rows) == (1, 1)
    assert (summary["fixtures"].payloads_empty, summary["fixtures"].flat_rows) == (0 + 1, 0)
    snapshot = spark.read.parquet(ingest.flat_snapshot_path(str(tmp_path / "out"), "standings"))
    assert len(snapshot.columns) == 20 and snapshot.count() == 0


def test_stream_batch_retry_does_not_append_twice(spark, tmp_path):
    d = tables_dir("sf0.1")
    _split_parquet(table_path(d, "payloads"), tmp_path / "in", 2, "payloads")
    out = str(tmp_path / "load")
    seed = [table_path(d, "fixtures")]
    payload_streams.load_fixture_stream(spark, payload_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), seed, out)
    table = silver_schema("fixtures").add("batch_id", "long")
    first = spark.read.schema(table).parquet(f"{out}/table").count()
    # Forget that the last batch was committed, as if the process died after writing it; the restart replays it.
    commits = sorted(os.listdir(f"{out}/_checkpoint/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    os.remove(f"{out}/_checkpoint/commits/{last}")
    crc = f"{out}/_checkpoint/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    payload_streams.load_fixture_stream(spark, payload_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), seed, out)
    assert spark.read.schema(table).parquet(f"{out}/table").count() == first


def test_published_reports_read_back_unchanged(spark, tmp_path):
    f, t, s = read_fixtures(spark, ODD), read_teams(spark, ODD), read_loaded(spark, ODD, "standings")
    for name, report in jobs.eda_reports(f, t, s).items():
        path = str(tmp_path / name)
        write_csv(report, path)
        back = read_csv(spark, path, report.schema)
        assert as_bag(spark_rows(back)) == as_bag(spark_rows(report)), name
