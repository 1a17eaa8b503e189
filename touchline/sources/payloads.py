"""Landed payloads: parsing, status, run selection and the extraction manifest.

A payload is one landed JSON document (an envelope with ``errors``, ``results``, ``paging``, ``parameters`` and
``response``). Parsing is one ``from_json`` per body with an explicit schema whose leaves are text; a body that
is not one JSON object is caught through the reader's corrupt-record column, so a bad file is classified instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import is_blank_errors, lenient_long
from touchline.schemas import ENVELOPE_SCHEMAS, HEADER_SCHEMA

ENVELOPE = "envelope"

CORRUPT_STATUS = "corrupt"
ERROR_STATUS = "error"
EMPTY_STATUS = "empty"
OK_STATUS = "ok"
REJECTED = (CORRUPT_STATUS, ERROR_STATUS)


def parsed_body(schema: T.StructType, body: Column | None = None) -> Column:
    """The body as one JSON object, or null if it is anything else.

    The text is read as the content of a list, because Spark checks a list to its end: text behind the object, or a
    second one, then counts as a fault. A member of an unexpected kind becomes null and leaves the rest as it is.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    objects = F.from_json(F.concat(F.lit("["), F.col("body") if body is None else body, F.lit("]")), T.ArrayType(schema), options)
    # The one-element array binds the parsed list to a name, so that the body is parsed once.
    return F.transform(F.array(objects), lambda found: F.when(F.size(found) == 1, found[0]))[0]


# A JSON text (with its quotes), or a number; and the mark that numbers wear while they pass as texts.
_TEXT_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
_NUMBER_MARK = "\ue000"
_ERRORS_SCHEMA = T.StructType([T.StructField("errors", T.StringType())])


def _errors_text(errors: Column) -> Column:
    """The ``errors`` member as compact JSON text, with its members and numbers as the feed wrote them.

    A variant tells texts from lists and objects, but it sorts members, shortens numbers, and is null where a name
    repeats. So whatever isn't plainly blank or a text is taken from the body again, with its numbers as texts.
    """
    known = F.to_json(errors)
    marked = F.regexp_replace("body", _TEXT_OR_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    marked = F.replace(marked, F.lit(f'"{_NUMBER_MARK}"'), F.lit(""))
    written = F.regexp_replace(parsed_body(_ERRORS_SCHEMA, marked)["errors"], f'"?{_NUMBER_MARK}(-?[0-9][-+.0-9eE]*)"?', "$1")
    return F.when(known.startswith('"') | known.isin("null", "[]", "{}"), known).otherwise(written)


def parsed_payload(schema: T.StructType) -> Column:
    """The body as ``parsed_body`` gives it, with ``errors`` as compact JSON text."""
    whole = F.transform(F.array(parsed_body(schema)), lambda env: F.when(env.isNotNull(), env.withField("errors", _errors_text(env["errors"]))))
    return whole[0]


def parse_envelope(payloads: DataFrame, schema: T.StructType = HEADER_SCHEMA) -> DataFrame:
    """Add the parsed body as struct column ``envelope``; the body text itself is kept."""
    return payloads.withColumn(ENVELOPE, parsed_payload(schema))


def envelope_is_corrupt(env: Column | None = None) -> Column:
    """True when the body parsed into ``envelope`` is not one JSON object."""
    return (F.col(ENVELOPE) if env is None else env).isNull()


def envelope_results(env: Column | None = None) -> Column:
    """The envelope's ``results`` as an integer; null when corrupt, absent or not a whole number."""
    return lenient_long((F.col(ENVELOPE) if env is None else env)["results"])


def envelope_errors(env: Column) -> Column:
    """The ``errors`` member as compact JSON text; null when absent or null."""
    return F.nullif(env["errors"], F.lit("null"))


def envelope_status(env: Column | None = None) -> Column:
    """``corrupt``, ``error``, ``empty`` or ``ok`` for a parsed envelope (see ``parse_envelope``)."""
    env = F.col(ENVELOPE) if env is None else env
    return (
        F.when(envelope_is_corrupt(env), F.lit(CORRUPT_STATUS))
        .when(~is_blank_errors(envelope_errors(env)), F.lit(ERROR_STATUS))
        .when(env["results"].isNull() | F.coalesce(env["results"].try_cast("double") == 0, F.lit(False)), F.lit(EMPTY_STATUS))
        .otherwise(F.lit(OK_STATUS))
    )


def with_status(payloads: DataFrame, schema: T.StructType = HEADER_SCHEMA) -> DataFrame:
    """Parse each body and add ``status`` and ``results``."""
    return parse_envelope(payloads, schema).withColumn("status", envelope_status()).withColumn(
        "results", envelope_results()
    )


def lists_items() -> Column:
    """True for payloads that can be loaded (see ``with_status``): ok, and announcing at least one item."""
    return (F.col("status") == OK_STATUS) & (F.col(ENVELOPE)["results"].try_cast("double") > 0)


def entity_envelope(entity: str) -> str:
    return f"{ENVELOPE}_{entity}"


def parse_all_entities(payloads: DataFrame) -> DataFrame:
    """Parse every body once with the schema of its own entity, adding ``status``, ``results`` and one envelope
    column per entity (``envelope_fixtures`` and so on; null on rows of the other entities). Payloads of an
    unknown entity are classified from their envelope header alone."""
    known = list(ENVELOPE_SCHEMAS)
    out = payloads
    envs = []
    for entity in known:
        name = entity_envelope(entity)
        parsed = parsed_payload(ENVELOPE_SCHEMAS[entity])
        out = out.withColumn(name, F.when(F.col("entity") == entity, parsed))
        envs.append((entity, F.col(name)))
    header = parsed_payload(HEADER_SCHEMA)
    out = out.withColumn("_header", F.when(~F.col("entity").isin(*known) | F.col("entity").isNull(), header))
    envs.append((None, F.col("_header")))

    def pick(fn) -> Column:
        expr = None
        for entity, env in envs:
            cond = (F.col("entity") == entity) if entity else (~F.col("entity").isin(*known) | F.col("entity").isNull())
            expr = F.when(cond, fn(env)) if expr is None else expr.when(cond, fn(env))
        return expr

    return out.withColumn("status", pick(envelope_status)).withColumn("results", pick(envelope_results)).drop("_header")


def entity_items(parsed_all: DataFrame, entity: str) -> DataFrame:
    """Rows of one entity from ``parse_all_entities``, with its envelope under the name ``envelope``."""
    return parsed_all.where(F.col("entity") == entity).withColumn(ENVELOPE, F.col(entity_envelope(entity)))


def drop_envelopes(parsed_all: DataFrame) -> DataFrame:
    return parsed_all.drop(*[entity_envelope(e) for e in ENVELOPE_SCHEMAS], ENVELOPE)


def payload_status(payloads: DataFrame) -> DataFrame:
    """One row per payload: its identity columns, ``status`` and the integer ``results``.

    Each row is classified on its own, so the plan is a single narrow projection with no shuffle.
    """
    return with_status(payloads.select("payload_id", "run_id", "entity", "league_id", "body")).select(
        "payload_id", "run_id", "entity", "league_id", "status", "results"
    )


def entity_payloads(payloads: DataFrame, entity: str) -> DataFrame:
    """Payloads of one entity parsed with the full entity schema (``envelope.response`` holds the items), with
    ``status`` and ``results``. Only ``ok`` rows carry items worth flattening; ``flatten_items`` skips the rest."""
    return with_status(payloads.where(F.col("entity") == entity), ENVELOPE_SCHEMAS[entity])


def run_manifest(payloads: DataFrame) -> DataFrame:
    """Envelope metadata of every payload that parses: results, paging, request parameters and errors.

    Unparsable payloads are dropped by generating zero rows for them (``inline`` of a null array) rather than
    by a filter, which Catalyst would push below any repartition and evaluate with a second parse.
    """
    env = F.col(ENVELOPE)
    parsed = parse_envelope(
        payloads.select("payload_id", "entity", "run_id", "league_id", "season", "modified_at", "body")
    )
    row = F.struct(
        F.col("payload_id").alias("payload_id"),
        F.col("entity").alias("entity"),
        F.col("run_id").alias("run_id"),
        F.col("league_id").alias("league_id"),
        F.col("season").alias("season"),
        F.col("modified_at").alias("extracted_at"),
        lenient_long(env["results"]).alias("results"),
        lenient_long(env["paging"]["current"]).alias("paging_current"),
        lenient_long(env["paging"]["total"]).alias("paging_total"),
        env["parameters"]["league"].alias("param_league"),
        env["parameters"]["season"].alias("param_season"),
        envelope_errors(env).alias("errors"),
    )
    return parsed.select(F.inline(F.when(~envelope_is_corrupt(), F.array(row))))


def latest_runs(payloads: DataFrame) -> DataFrame:
    """The greatest ``run_id`` of each entity."""
    return payloads.groupBy("entity").agg(F.max("run_id").alias("run_id"))


def latest_run_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload of each entity's latest run, whatever its file time or status.

    The run per entity comes from an aggregate that is joined back, so no window puts a whole entity into one task. It has
    one row per entity and is broadcast: joined by key, all bodies of a run would meet in one task.
    """
    return payloads.join(F.broadcast(latest_runs(payloads.select("entity", "run_id"))), ["entity", "run_id"], "left_semi")


def select_competition(payloads: DataFrame, league: int, season: int) -> DataFrame:
    """Payloads of one league and season, all entities and runs, without the body."""
    return payloads.where((F.col("league_id") == F.lit(league)) & (F.col("season") == F.lit(season))).select(
        "payload_id", "run_id", "entity", "league_id", "season", "file_path", "modified_at"
    )


def run_completeness(payloads: DataFrame) -> DataFrame:
    """Per run and league: files of each entity, ok files, and whether every entity landed an ok file."""
    st = with_status(payloads.select("run_id", "league_id", "entity", "body"))
    ok = F.col("status") == OK_STATUS

    def count_entity(name: str, extra: Column | None = None) -> Column:
        cond = F.col("entity") == name
        return F.count_if(cond if extra is None else cond & extra)

    agg = st.groupBy("run_id", "league_id").agg(
        count_entity("fixtures").alias("fixtures_files"),
        count_entity("teams").alias("teams_files"),
        count_entity("standings").alias("standings_files"),
        F.count_if(ok).alias("ok_files"),
        count_entity("fixtures", ok).alias("_ok_f"),
        count_entity("teams", ok).alias("_ok_t"),
        count_entity("standings", ok).alias("_ok_s"),
    )
    complete = (F.col("_ok_f") > 0) & (F.col("_ok_t") > 0) & (F.col("_ok_s") > 0)
    return agg.select(
        "run_id", "league_id", "fixtures_files", "teams_files", "standings_files", "ok_files",
        complete.alias("complete"),
    )


# Reference SQL (DuckDB, over a table named ``payloads``). ``v.j`` is the body when it is valid JSON, so the JSON
# functions never see invalid text; ``e`` is the ``errors`` member.
_STATUS_CTE = """
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM payloads),
s AS (
  SELECT *, json_extract(j, '$.errors') AS e,
         CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN NULL
              ELSE TRY_CAST(json_extract(j, '$.results') AS BIGINT) END AS res
  FROM v
),
c AS (
  SELECT *,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'corrupt'
         WHEN NOT (e IS NULL OR json_type(e) = 'NULL'
                   OR (json_type(e) = 'VARCHAR' AND trim(json_extract_string(e, '$')) = '')
                   OR (json_type(e) = 'ARRAY' AND json_array_length(e) = 0)
                   OR (json_type(e) = 'OBJECT' AND len(json_keys(e)) = 0)) THEN 'error'
         WHEN coalesce(res, 0) > 0 THEN 'ok'
         ELSE 'empty' END AS status
  FROM s
)
"""

PAYLOAD_STATUS_SQL = _STATUS_CTE + """
SELECT payload_id, run_id, entity, league_id, status, res AS results FROM c
"""

RUN_COMPLETENESS_SQL = _STATUS_CTE + """
SELECT run_id, league_id,
       COUNT(*) FILTER (WHERE entity = 'fixtures') AS fixtures_files,
       COUNT(*) FILTER (WHERE entity = 'teams') AS teams_files,
       COUNT(*) FILTER (WHERE entity = 'standings') AS standings_files,
       COUNT(*) FILTER (WHERE status = 'ok') AS ok_files,
       COUNT(*) FILTER (WHERE status = 'ok' AND entity = 'fixtures') > 0
         AND COUNT(*) FILTER (WHERE status = 'ok' AND entity = 'teams') > 0
         AND COUNT(*) FILTER (WHERE status = 'ok' AND entity = 'standings') > 0 AS complete
FROM c GROUP BY run_id, league_id
"""

LATEST_RUN_PAYLOADS_SQL = """
SELECT p.payload_id, p.entity, p.run_id, p.league_id, p.season, p.file_path
FROM payloads p
JOIN (SELECT entity, MAX(run_id) AS run_id FROM payloads GROUP BY entity) l
  ON p.entity = l.entity AND p.run_id = l.run_id
"""

SELECT_COMPETITION_SQL = """
SELECT payload_id, run_id, entity, league_id, season, file_path, modified_at
FROM payloads WHERE league_id = 5 AND season = 2030
"""
