"""Benchmark decontamination: find and remove test items that leaked into training documents.

The words of all test items form one generalised suffix automaton. Each document's words stream through it, and
the automaton tracks the longest run of words that also occurs in some item. Where the run reaches the window
(13 words, or a whole item of fewer), those words are hit. A document with too large a share of hit words is
contaminated; from the others the hit spans can be cut.

The automaton is the only thing sent to the tasks. Test suites are small next to a corpus, but nothing depends on
it: items are taken in blocks of at most ``block_words`` words (an item longer than that is a block of its own),
one pass over the documents for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.llm.common import read_table, stored, work_folder

WINDOW = 13
COVERAGE = 0.05
BLOCK_WORDS = 300_000

#: Runs of digits, letters and anything beyond ASCII, over lower-cased UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

MATCH_TYPE = "struct<n_words:int, hits:array<struct<start:int,end:int>>, items:array<string>>"


class ItemAutomaton:
    """Generalised suffix automaton over word sequences, with the items that own each window."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        sequences = [(item, WORD.findall(text.encode().lower())) for item, text in items]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.owners: dict[int, set[str]] = {}
        short: dict[int, dict[int, set[str]]] = {}
        for item, words in sequences:
            state = matched = 0
            for word in words:
                state, matched = self._step(state, matched, word)
                if matched == window:
                    self.owners.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                short.setdefault(self._shortest_holding(state, len(words)), {}).setdefault(len(words), set()).add(item)
        # A short item ends at a state if it ends at the state itself or at one of its suffixes.
        self.short: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__) if short else ():
            own = tuple((size, frozenset(names)) for size, names in short.get(state, {}).items())
            self.short[state] = own + self.short[self.link[state]]

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``state``'s longest string and ``word``, split off ``target`` if that holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _shortest_holding(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _step(self, state: int, matched: int, word: bytes) -> tuple[int, int]:
        """Read one word: the new state and the longest match that ends here, counted up to the window."""
        following = self.next[state].get(word)
        while following is None and state:
            state = self.link[state]
            matched = self.length[state]
            following = self.next[state].get(word)
        if following is None:
            return 0, 0
        if matched < self.window:
            matched += 1
        return (self._shortest_holding(following, matched) if matched == self.window else following), matched

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word spans (end exclusive, disjoint, in order) and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        root, step, short, window = self.next[0], self._step, self.short, self.window
        for end, word in enumerate(words, 1):
            if not state:
                state = root.get(word, 0)
                matched = 1 if state else 0
                if not state or (window > 1 and not short[state]):
                    continue
            else:
                state, matched = step(state, matched, word)
            size = 0
            for length, names in short[state]:
                if length <= matched:
                    size = max(size, length)
                    found |= names
            if matched == window:
                size = window
                found |= self.owners[state]
            if size:
                start = end - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of bounded size, taken from Spark one after another."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        words = text.count(" ") + text.count("\n") + 1
        if block and size + words > block_words:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += words
    yield block


def match_items(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS, into: str = "leak",
) -> DataFrame:
    """``docs`` with the struct column ``into``: ``n_words``, ``hits`` (word spans, end exclusive) and ``items``
    (ids as text, sorted). A column of that name is replaced; all others stay.

    A null or empty text has no words. Items without words, or with a null id or text, match nothing; repeated
    item ids count once. With no items, nothing is hit.
    """
    spark = docs.sparkSession
    usable = items.select(F.col(item_id).cast("string"), F.col(item_text)).dropna()
    out = docs.withColumn(into, F.lit(None).cast(MATCH_TYPE))
    folder = None
    for number, block in enumerate(_item_blocks(usable, block_words)):
        if number:  # end the earlier pass, so that each task holds one automaton at a time
            folder = folder or work_folder(spark, "decontaminate")
            out = stored(out, folder, f"pass_{number}")
        out = out.withColumn(into, _matcher(spark, block, window)(F.col(text), F.col(into)))
    return out


def _matcher(spark: SparkSession, block: list[tuple[str, str]], window: int):
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf(MATCH_TYPE)
    def matches(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = ItemAutomaton(shared.value, window)
        for texts, before in batches:
            rows = []
            for text, hits, items in zip(texts, before["hits"], before["items"], strict=True):
                words = WORD.findall(text.encode().lower()) if text else []
                spans, found = automaton.match(words)
                if hits is not None and len(hits):
                    spans = _merged(spans + [(h["start"], h["end"]) for h in hits])
                    found = found | set(items)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return matches.asNondeterministic()  # so that a filter on the result doesn't run the scan twice


def hit_words(leak: str = "leak") -> Column:
    return F.aggregate(F.col(leak)["hits"], F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(leak: str = "leak", coverage: float = COVERAGE) -> Column:
    """At least one word is hit, and hit words make up ``coverage`` of the document or more."""
    return (hit_words(leak) > 0) & (hit_words(leak) >= F.col(leak)["n_words"] * F.lit(coverage))


@F.pandas_udf(StringType())
def cut_spans(texts: pd.Series, hits: pd.Series) -> pd.Series:
    """Texts without the words of the given spans and what stands between them."""
    out = []
    for text, spans in zip(texts, hits, strict=True):
        if text and spans is not None and len(spans):
            raw = text.encode()
            words = [m.span() for m in WORD.finditer(raw.lower())]
            kept, at = [], 0
            for span in spans:
                kept.append(raw[at : words[span["start"]][0]])
                at = words[span["end"] - 1][1]
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def decontaminate(docs: DataFrame, items: DataFrame, *, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without contaminated documents; from the rest, hit spans are cut out of the text. Documents
    without hits stay as they are. Columns stay the same."""
    leak = "__leak"
    matched = match_items(docs, items, window=window, into=leak)
    kept = matched.where(~is_contaminated(leak, coverage))
    clean = F.when(F.size(F.col(leak)["hits"]) > 0, cut_spans(F.col("text"), F.col(leak)["hits"])).otherwise(F.col("text"))
    return kept.withColumn("text", clean).select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its words, how many of them a benchmark item also has in the same order, and whether
    that makes it contaminated (5 % of the words or more)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = match_items(docs, read_table(spark, tables_dir, "benchmark"))
    n_words, n_hit = F.col("leak")["n_words"].cast("long"), hit_words()
    return leaks.select(
        "doc_id",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(F.col("leak")["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col("leak")["items"], ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
    )
