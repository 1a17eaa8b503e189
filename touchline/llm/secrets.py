"""Secret scans: known credential formats, and strings that look random.

Assignments to password-like names, access keys and long hexadecimal strings are found by their format. Other long
runs of key characters are judged by two character Markov models, one of random strings and one of ordinary
identifiers: a run is reported when the first explains it better by a clear margin. Everything is built from SQL
functions.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored, work_folder

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: What the Markov models judge: runs of at least this many key characters.
MIN_RUN = 16
KEY_RUN = rf"[A-Za-z0-9+/_=-]{{{MIN_RUN},}}"
MIN_VALUE = 8

#: Log-likelihood ratio, in nats, from which a run counts as random: in all, and for each of its characters. The first
#: asks for enough evidence, the second keeps long names out, in which a few odd pairs add up.
MARGIN, MARGIN_EACH = 12.0, 1.0

#: Random-looking by design, but a name and not a key.
UUID = "(?i)[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}"

KINDS = ("assign", "access", "hex", "random")
CODES = 128

#: Keys are drawn evenly from one of these alphabets: hexadecimal, letters and digits, base64.
KEY_ALPHABETS = ("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/")
#: Words that names, paths and compounds are made of (English, French, German, Spanish, Polish,
#: Hungarian, Finnish, Czech, Turkish, Dutch, and computing).
COMMON_WORDS = """
the and that with this from have which their would about there other because people number first water system value
count total order user index name file data list time type state result request response message config default
service table column string object function class return import error update create delete que les des une est pour
dans plus avec sont cette comme tout nous mais fait aussi leur entre temps pays question gouvernement und die der das
nicht eine sich auch werden nach einer durch haben wurde zwischen gesellschaft entwicklung schon verwaltung los las
del para como pero sus este cuando muy sobre tiene desde todo nacional desarrollo informacion tambien
przez wszystko ktory szczegolnie rzeczywiscie krzywy kwiat zwyczajny skutecznosc jezyk hogyan gyermek szervezet egyseg
nyelv magyar varos yhteiskunta kaupunki hyvin tyottomyys zpravy prilis ktery buyuk cumhuriyet ogretmen verschillende
overheid schrijven http xml json html sql api gpu cpu usr home local lib src test docs notebook jupyter proxy upload
kafka hadoop redis nginx linux windows android phone github docker python java numpy flow session max pro
""".split()


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Matches in order, each with its kind's number, its place in code points (end exclusive) and its text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def located(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), empty.alias("out"))

        def add(done: Column, pair: Column) -> Column:
            begin = done["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

        pairs = F.zip_with(matches, gaps, lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))
        return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, add, lambda done: done["out"])

    # The one-element array binds the matches to a name, so that they are extracted once.
    return F.transform(F.array(found), lambda m: F.when(F.size(m) == 0, empty).otherwise(located(m)))[0]


def _value(assignment: Column) -> Column:
    return F.regexp_extract(assignment, ASSIGN, 2)


def _outside(run: Column, known: Column) -> Column:
    """What is left of a run without the known spans, which are in order: pieces long enough to be judged."""
    start = F.struct(run["start"].alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("out"))

    def piece(at: Column, end: Column) -> Column:
        value = F.substr(run["value"], at - run["start"] + 1, F.greatest(end - at, F.lit(0)))
        return F.array(F.struct(at.alias("start"), run["kind"].alias("kind"), end.alias("end"), value.alias("value")))

    def cut(done: Column, span: Column) -> Column:
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], piece(done["at"], span["start"])).alias("out"))

    touching = F.filter(known, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    pieces = F.aggregate(touching, start, cut, lambda done: F.concat(done["out"], piece(done["at"], run["end"])))
    return F.filter(pieces, lambda p: p["end"] - p["start"] >= MIN_RUN)


def candidates(docs: DataFrame, *, text: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with ``into``: a struct of ``base`` (spans of known formats) and ``runs`` (runs of key characters
    outside of them). A null text is empty. A column of that name is replaced."""
    raw = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(_spans(raw, ASSIGN, 0), lambda s: F.length(_value(s["value"])) >= MIN_VALUE)
    base = F.concat(assign, _spans(raw, ACCESS, 1), _spans(raw, HEX, 2))
    both = docs.withColumn(into, F.struct(F.array_sort(base).alias("base"), _spans(raw, KEY_RUN, 3).alias("runs")))
    apart = F.flatten(F.transform(F.col(into)["runs"], lambda r: _outside(r, F.col(into)["base"])))
    return both.withColumn(into, F.struct(F.col(into)["base"].alias("base"), apart.alias("runs")))


def _pairs(value: Column) -> Column:
    """The codes of neighbouring characters, as one number for each pair."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), F.ascii)
    return F.transform(F.array(codes), lambda c: F.zip_with(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda a, b: a * CODES + b))[0]


def train(samples: DataFrame, *, value: str = "value", random: str = "random") -> list[float]:
    """Log-likelihood ratios (random against ordinary) for each pair of characters, from labelled samples.

    Samples with a null value or label are left out. A pair that was rarely seen is judged by how common its second
    character is, so without samples all ratios are 0. Only pair counts reach the driver: at most 2 x 65 x 65.
    """
    labelled = samples.select(F.col(value).alias("value"), F.col(random).cast("boolean").alias("random")).dropna()
    labelled = labelled.where(F.col("value").rlike("^[\\x00-\\x7F]+$"))
    counts = labelled.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    return _ratios(*({r["pair"]: r["count"] for r in counts if r["random"] == label} for label in (True, False)))


def _key_pairs() -> dict[int, float]:
    """How often each pair of characters is expected in keys, with 10,000 pairs for each alphabet."""
    seen: dict[int, float] = defaultdict(float)
    for alphabet in KEY_ALPHABETS:
        for a, b in product(map(ord, alphabet), repeat=2):
            seen[a * CODES + b] += 10_000 / len(alphabet) ** 2
    return seen


def _name_pairs() -> Counter[int]:
    """Pairs of characters in common words joined as names and paths are, in long numbers and in ruled lines."""
    seen: Counter[int] = Counter()
    for i, a in enumerate(COMMON_WORDS):
        for step in (1, 7, 11):
            b = COMMON_WORDS[(i * step + 1) % len(COMMON_WORDS)]
            for name in (a + b, f"{a}_{b}", f"{a}-{b}", f"{a}/{b}", a + b.title(), a.title() + b, f"{a}_{b}".upper()):
                seen.update(ord(x) * CODES + ord(y) for x, y in zip(name, name[1:], strict=False))
    for a, b in product(map(ord, string.digits), repeat=2):
        seen[a * CODES + b] += 20
    for digit, mark in product(map(ord, string.digits), map(ord, "-_/")):
        seen.update({digit * CODES + mark: 10, mark * CODES + digit: 10})
    seen.update({ord(mark) * CODES + ord(mark): 100 for mark in "-_=/+"})
    return seen


def train_on_runs(runs: DataFrame, *, value: str = "value") -> list[float]:
    """The same ratios from unlabelled runs of key characters.

    What keys and names look like is known beforehand; the runs add the names of these documents. Runs that look more
    like keys teach nothing, and equal runs count once, so neither many keys nor many copies of one pass as ordinary.
    """
    keys, names = _key_pairs(), _name_pairs()
    known = _ratios(keys, names)
    ordinary = runs.select(F.col(value).alias("value")).distinct().where(log_ratio(F.col("value"), known) <= 0)
    names.update({r["pair"]: r["count"] for r in ordinary.select(F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("pair").count().collect()})
    return _ratios(keys, names)


def _ratios(random: dict[int, float], ordinary: dict[int, float]) -> list[float]:
    return [a - b for a, b in zip(_log_probabilities(random), _log_probabilities(ordinary), strict=True)]


def _log_probabilities(seen: dict[int, float]) -> list[float]:
    """Of each character after each other one, smoothed by the characters' own frequencies."""
    before, after = [0] * CODES, [0] * CODES
    for pair, n in seen.items():
        before[pair // CODES] += n
        after[pair % CODES] += n
    own = [(n + 0.5) / (sum(after) + 0.5 * CODES) for n in after]
    return [math.log((seen.get(pair, 0) + 5 * own[pair % CODES]) / (before[pair // CODES] + 5)) for pair in range(CODES * CODES)]


def log_ratio(value: Column, model: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def looks_random(value: Column, model: list[float]) -> Column:
    """Whether the models take a run for random, leaving aside the UUIDs in it."""
    rest = F.regexp_replace(value, UUID, "")

    def judged(score: Column) -> Column:
        return (score >= MARGIN) & (score >= MARGIN_EACH * F.length(rest))

    # The one-element array binds the score to a name, so that it is computed once.
    return F.transform(F.array(log_ratio(rest, model)), judged)[0]


def scan(docs: DataFrame, *, text: str = "text", samples: DataFrame | None = None, into: str = "secrets") -> DataFrame:
    """``docs`` with ``into``: all spans found, by start and kind (0 assignment, 1 access key, 2 hexadecimal,
    3 random-looking), with their texts. A column of that name is replaced.

    ``samples`` (``value``, ``random``) trains the models. By default they know common key alphabets and words, and
    learn the documents' own names from their runs. A null or empty text has no secrets.
    """
    folder = work_folder(docs.sparkSession, "secrets")
    found = stored(candidates(docs, text=text, into=into), folder, "candidates")
    model = train_on_runs(found.select(F.inline(F.col(into)["runs"]))) if samples is None else train(samples)
    random = F.filter(F.col(into)["runs"], lambda s: looks_random(s["value"], model))
    return found.withColumn(into, F.array_sort(F.concat(F.col(into)["base"], random)))


def redact(docs: DataFrame, *, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``. Documents without secrets stay as they are."""
    spans, text = F.col("__secrets"), F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]  # else the span overlaps one that is masked already
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.concat(done["out"], F.array(gap, F.lit(mark)))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(spans, start, cut, lambda done: F.concat(F.array_join(done["out"], ""), F.substr(text, done["at"] + 1)))
    found = scan(docs, into="__secrets")
    return found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text)).select(*(F.col(f"`{c}`") for c in docs.columns))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: how many secrets of each known format it holds, and where all secrets are."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long") for kind in range(3)]
    return found.select(
        "doc_id", *(count.alias(f"n_{kind}") for count, kind in zip(counts, KINDS, strict=False)),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )
