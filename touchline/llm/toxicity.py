"""Toxicity scores from a weighted finite-state grammar over clauses.

Every word becomes a symbol: insult, threat, target, negation, reported speech, or other. Insult terms are learned:
an acceptor of word beginnings (and whole words) that occur almost only in documents labelled toxic, so that
inflected forms match too. Patterns over the symbols then name what each clause does: insult or threaten, with or
without a target, negated or not, reported or not. Each pattern's weight is how often labelled documents with such a
clause are toxic, and a document's score combines the weights of its clauses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import KEPT_WORDS, in_slices, read_table

THRESHOLD = 0.3
#: Labelled documents that the grammar is fitted on, chosen by hash. All are used if there are fewer.
TRAINING_DOCS = 20_000
#: Bits that mark in which places a word of clean documents occurs.
SLOTS = 64
#: A term must occur in this many places of this many toxic documents, and these must be this share of all its places.
MIN_TOXIC, MIN_DOCS, MIN_SHARE = 5, 4, 0.95
PREFIXES = (4, 5, 6)

WORDS = re.compile(r"[^\W\d_]+|[.!?;\n]")
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, STOP = b".ITYNR|"

#: Closed word classes in the corpus's languages (English, French, German, Spanish).
SYMBOLS = {
    THREAT: "kill hurt destroy beat punch stab shoot tuer frapper détruire töten schlagen umbringen matar golpear",
    TARGET: "you your yourself he she they him her them tu toi vous ton du dich dir ihr euch tú te usted ustedes",
    NEGATION: "not never no isn aren don doesn pas jamais aucun nicht nie kein keine nunca jamás ningún",
    REPORT: "said says wrote writes called quoted claimed dit écrit sagte schrieb nannte dijo escribió llamó",
}

CLAUSE = re.compile(rb"[^|]*[IT][^|]*")
NEGATED = re.compile(rb"N[^|]{0,3}[IT]")
REPORTED = re.compile(rb"R[^|]*[IT]")


class Alphabet(dict):
    """The symbol of each word seen so far."""

    def __init__(self, terms: set[str]):
        super().__init__({word: symbol for symbol, words in SYMBOLS.items() for word in words.split()})
        self.update(dict.fromkeys(".!?;\n", STOP))
        self.terms = terms

    def __missing__(self, word: str) -> int:
        insult = f"{word}$" in self.terms or any(len(word) >= n and word[:n] in self.terms for n in PREFIXES)
        if len(self) < KEPT_WORDS:
            self[word] = INSULT if insult else OTHER
        return INSULT if insult else OTHER

    def patterns(self, text: str) -> list[str]:
        """The pattern of each clause that insults or threatens, in order."""
        symbols = bytes(map(self.__getitem__, WORDS.findall(text.lower())))
        found = []
        for clause in CLAUSE.findall(symbols):
            kind = "insult" if INSULT in clause else "threat"
            marks = (" targeted" if TARGET in clause else "") + (" negated" if NEGATED.search(clause) else "")
            found.append(kind + marks + (" reported" if REPORTED.search(clause) else ""))
        return found


@dataclass(frozen=True)
class Grammar:
    terms: frozenset[str]
    #: Toxic share of the documents without any pattern, and of those with each pattern.
    base: float
    weights: dict[str, float]

    def score(self, patterns: list[str]) -> float:
        """One minus the chance that neither the base nor any clause makes the document toxic."""
        clean = 1 - self.base
        for pattern in patterns:
            kind = pattern.split(" ")[0]
            clean *= 1 - self.weights.get(pattern, self.weights.get(kind, self.base))
        return 1 - clean


def _patterns_of(docs: DataFrame, terms: frozenset[str], text: str) -> DataFrame:
    @F.pandas_udf("array<string>")
    def patterns(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        alphabet = Alphabet(set(terms))
        for texts in in_slices(batches):
            yield pd.Series([alphabet.patterns(t) if t else [] for t in texts], dtype=object)

    return docs.withColumn("__patterns", patterns.asNondeterministic()(F.col(text)))


def _two_before(words: Column) -> Column:
    """For each word, the two words before it."""
    nothing = F.array(F.lit(""))
    return F.zip_with(F.concat(nothing, nothing, words), F.concat(nothing, words), lambda a, b: F.concat_ws(" ", a, b))


def _clean_places(slots: Column, times: Column) -> Column:
    """About how many different places set these bits, or all occurrences once every bit is set."""
    free = SLOTS - F.bit_count(slots)
    return F.when(free > 0, F.least(times, F.round(-SLOTS * F.log(free / SLOTS)))).otherwise(times)


def fit(labelled: DataFrame, *, text: str = "text", label: str = "toxic") -> Grammar:
    """A grammar learned from documents labelled 1 (toxic) or 0. Rows without a text or label are left out. With too
    few labelled documents there are no terms, and every score is near the share of toxic ones."""
    rows = labelled.select(F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("toxic")).dropna()
    # Copies of a toxic document would tie all its words to toxicity, and copies of a clean one that quotes an insult
    # would clear it. So a term's occurrences count once for each two words before it: copies share these, while an
    # insult stands in many places.
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.transform(F.array(words), lambda w: F.zip_with(w, _two_before(w), lambda word, before: F.struct(word.alias("word"), before.alias("before"))))[0]
    words_at = rows.select("toxic", F.xxhash64("text").alias("doc"), F.inline(pairs)).where(F.length("word") >= min(PREFIXES))  # drops the padding too
    # Places in clean documents are only marked as bits, which are combined before the shuffle.
    words_at = words_at.withColumn("slot", F.expr(f"shiftleft(1L, cast(pmod(xxhash64(before), {SLOTS}) as int))"))
    words_at = words_at.withColumn("before", F.when(F.col("toxic") == 1, F.col("before")).otherwise(""))
    places = words_at.groupBy("toxic", "word", "before").agg(F.min("doc").alias("doc"), F.count("*").alias("times"), F.bit_or("slot").alias("slots"))
    starts = F.array(F.concat("word", F.lit("$")), *(F.substring("word", 1, n) for n in PREFIXES))
    places = places.select("toxic", "doc", "times", "slots", "before", F.explode(F.array_distinct(starts)).alias("term"))
    places = places.groupBy("toxic", "term", "before").agg(F.min("doc").alias("doc"), F.sum("times").alias("times"), F.bit_or("slots").alias("slots"))
    docs = F.count_distinct(F.when(F.col("toxic") == 1, F.col("doc")))
    n = F.sum(F.when(F.col("toxic") == 1, 1).otherwise(_clean_places(F.col("slots"), F.col("times"))))
    counts = places.groupBy("term").agg(F.sum("toxic").alias("toxic"), n.alias("n"), docs.alias("docs")).where(F.col("docs") >= MIN_DOCS)
    # A term is tied to toxic documents of the fitted sample, so there are few, whatever the corpus's size.
    found = counts.where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= MIN_SHARE * F.col("n"))).select("term")
    terms = frozenset(r["term"] for r in found.toLocalIterator())
    seen = _patterns_of(rows, terms, "text").select("toxic", F.xxhash64("text").alias("doc"), F.explode_outer(F.array_distinct("__patterns")).alias("pattern"))
    seen = seen.distinct()  # equal texts weigh as one
    shares: dict[str | None, list[int]] = {}
    for r in seen.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect():
        for key in {r["pattern"], r["pattern"] and r["pattern"].split(" ")[0]}:
            old = shares.get(key, [0, 0])
            shares[key] = [old[0] + r["toxic"], old[1] + r["n"]]
    toxic, n = shares.pop(None, [0, 0])
    return Grammar(terms, (toxic + 0.5) / (n + 10), {p: (t + 0.5) / (m + 1) for p, (t, m) in shares.items()})


def score(docs: DataFrame, grammar: Grammar, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with ``into``: the score (0 to 1) and the clause patterns behind it. A null or empty text scores the
    share of toxic documents among those without such clauses. A column of that name is replaced."""

    @F.pandas_udf("struct<score:double, patterns:array<string>>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        alphabet = Alphabet(set(grammar.terms))
        for texts in in_slices(batches):
            patterns = [alphabet.patterns(t) if t else [] for t in texts]
            yield pd.DataFrame({"score": [grammar.score(p) for p in patterns], "patterns": patterns})

    return docs.withColumn(into, scores.asNondeterministic()(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """The quarter of the rows, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, *, training_docs: int = TRAINING_DOCS) -> Grammar:
    """A grammar from the labels outside the held-out quarter, on at most ``training_docs`` documents."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    usable = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_docs)
    return fit(docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic. Columns stay the same."""
    scored = score(docs, fit_on_labels(docs, labels), into="__toxicity")
    return scored.where(F.col("__toxicity")["score"] < THRESHOLD).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, and whether its label was kept out of the fit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_on_labels(docs, read_table(spark, tables_dir, "labels")))
    value = F.col("toxicity")["score"]
    return scored.select("doc_id", held_out().alias("held_out"), value.alias("score"), (value >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity")["patterns"].alias("patterns"))
