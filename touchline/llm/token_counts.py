"""Token counts by a compiled tokenizer: a deterministic transducer whose transitions carry emitted-token counts.

The transducer reads a pre-token byte by byte. Its states and transitions are compiled from the tokenizer's merges when
they are first needed, and a transition carries by how much its byte changes the number of tokens, so counting is
following transitions and adding. Long texts are cut into chunks that different tasks read. What a chunk does to the count depends on where in a pre-token the text before
it stopped, so a chunk is summarised as a map: the text up to its first sure boundary, the count up to its last
one, and the text after that. Such maps compose associatively, so a tree of compositions over a text's chunks gives its
count, whatever the chunk size. A white-space character after another character is always a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_bpe import SPLIT
from touchline.llm.common import KEPT_WORDS, in_slices, read_table, tokenizer_file
from touchline.llm.word_bpe import NO_RANK, Vocabulary, byte_letters, merge_short

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
CHUNK_CHARS = 1 << 20

#: Neighbouring chunk maps that one task composes, and the most characters that a text can have.
FAN_IN = 64
LONGEST_TEXT = 2**31
MAP_TYPE = "head string, count long, tail string"

UNMERGED = -1, "", ""

BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
LAST_BOUNDARY = regex.compile(r"(?r)(?<=\S)(?=\s)")


class ChunkMap(NamedTuple):
    """What a chunk adds to a count. Without a sure boundary, all of it is ``head`` and ``tail`` is None."""

    head: str
    count: int = 0
    tail: str | None = None


class State(dict):
    """A state of the transducer: its transitions by byte, each with the next state and the tokens it adds to the count.

    What follows can only change the end of an encoding, so a state is that end: for each place from which a token may
    still grow, the token's text so far, the token before it, and how many tokens the count has had since. The vocabulary
    bounds all three. Transitions are compiled when they are first taken.
    """

    __slots__ = ("compiler", "growing")

    def __init__(self, compiler: Compiler, growing: tuple[tuple[str, str, int], ...]):
        super().__init__()
        self.compiler, self.growing = compiler, growing

    def __missing__(self, letter: str) -> tuple[State, int]:
        self[letter] = found = self.compiler.transition(self.growing, letter)
        return found


class Compiler:
    """Builds the transducer for one pre-token from the tokenizer's merges.

    An encoding is right if each token is right beside the one before it, so exactly one token can end at each byte: the
    one that may follow the token before its own start.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        #: The merge that makes each token. Single bytes have none.
        self.merges = {left + right: (rank, left, right) for (left, right), rank in self.ranks.items()}
        self.beginnings = {token[:end] for token in vocabulary.ids for end in range(len(token))}
        self.tokens = {token: len(token) == 1 or None for token in vocabulary.ids}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple[tuple[str, str, int], ...], State] = {}
        self.start = self.state((("", "", 0),))

    def state(self, growing: tuple[tuple[str, str, int], ...]) -> State:
        state = self.states.get(growing)
        if state is None:
            state = self.states[growing] = State(self, growing)
        return state

    def is_token(self, text: str) -> bool:
        """Whether the text's own bytes encode to it alone."""
        known = self.tokens.get(text, False)
        if known is None:
            known = self.tokens[text] = merge_short(text, [*range(1, len(text) + 1)], self.ranks) == [text]
        return known

    def may_follow(self, before: str, token: str) -> bool:
        """Whether no merge takes a piece of ``before`` together with a piece of ``token``.

        The two are taken apart again, last merge first. Pieces that met at the border stay apart if the merge that ended
        their meeting came before one of the two. Equal merges happen from left to right.
        """
        ranks, merges, ended = self.ranks, self.merges, NO_RANK
        while before:
            if ranks.get((before, token), NO_RANK) < ended:
                return False
            left, right = merges.get(before, UNMERGED), merges.get(token, UNMERGED)
            if left[0] > right[0]:
                ended, before = left[0], left[2]
            elif right is UNMERGED:
                break
            else:
                ended, token = right[0] + 1, right[1]
        return True

    def transition(self, growing: tuple[tuple[str, str, int], ...], letter: str) -> tuple[State, int]:
        grown = [(text + letter, before, since) for text, before, since in growing]
        for token, before, since in grown:
            if token in self.tokens and self.is_token(token) and self.may_follow(before, token):
                break
        emitted = 1 - since
        still = [(text, before, since + emitted) for text, before, since in grown if text in self.beginnings]
        still.append(("", token, 0))
        return self.state(tuple(still)), emitted

    def count(self, letters: str) -> int:
        if len(self.states) >= KEPT_WORDS:
            self.forget()
        state, total = self.start, 0
        for letter in letters:
            state, emitted = state[letter]
            total += emitted
        return total


class Transducer(dict):
    """Counts the tokens of texts. Its items are the counts of pre-tokens seen lately, which saves their paths."""

    def __init__(self, tokenizer: str):
        super().__init__()
        vocabulary = Vocabulary.read(tokenizer.encode())
        self.compiler = Compiler(vocabulary)
        self.letters = dict(enumerate(byte_letters()))
        self.split = regex.compile(SPLIT).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        #: Added tokens are taken out of a text before anything else and count as one token each.
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, pre_token: str) -> int:
        count = self.compiler.count(pre_token.encode().decode("latin-1").translate(self.letters))
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(pre_token) <= 64:
            self[pre_token] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text that starts and ends at boundaries."""
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, self.split(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(part))) for part in parts)

    def chunk(self, text: str) -> ChunkMap:
        first = BOUNDARY.search(text)
        if first is None:
            return ChunkMap(text)
        a, b = first.start(), LAST_BOUNDARY.search(text).start()
        return ChunkMap(text[:a], self.count(text[a:b]), text[b:])

    def then(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """Compose two neighbouring chunks. What lies between two boundaries is counted, the rest is carried on."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.count, left.tail + right.head)
        return ChunkMap(left.head, left.count + self.count(left.tail + right.head) + right.count, right.tail)

    def finish(self, whole: ChunkMap) -> int:
        return self.count(whole.head) + whole.count + self.count(whole.tail or "")


@lru_cache(maxsize=1)
def compiled(tokenizer: str) -> Transducer:
    """A worker compiles a tokenizer once for all its tasks."""
    return Transducer(tokenizer)


def _count_long(texts: DataFrame, shared: Broadcast, chunk_chars: int) -> DataFrame:
    """``digest`` and ``counted`` for each distinct text in ``digest`` and ``text``, with its chunks dealt to all tasks.

    Chunk maps are composed in a tree, ``FAN_IN`` neighbours at a time, so no task gets all chunks of a text.
    """

    @F.pandas_udf(MAP_TYPE)
    def chunk_maps(chunks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(compiled(shared.value).chunk, chunks), columns=ChunkMap._fields)

    @F.pandas_udf(MAP_TYPE)
    def composed(groups: pd.Series) -> pd.DataFrame:
        then = compiled(shared.value).then
        return pd.DataFrame([reduce(then, (ChunkMap(m["head"], m["count"], m["tail"]) for m in group)) for group in groups], columns=ChunkMap._fields)

    @F.pandas_udf("long")
    def finished(maps: pd.DataFrame) -> pd.Series:
        finish = compiled(shared.value).finish
        return pd.Series([finish(ChunkMap(*m)) for m in maps[list(ChunkMap._fields)].itertuples(index=False)], dtype="int64")

    places = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars).cast("int"))
    cut = F.transform(places, lambda at: F.struct(at.alias("at"), F.substring("text", at * chunk_chars + 1, F.lit(chunk_chars)).alias("chunk")))
    # Dropping repeated texts chunk by chunk also deals the chunks of a text to different tasks.
    maps = texts.select("digest", F.inline(cut)).dropDuplicates(["digest", "at"]).select("digest", "at", chunk_maps("chunk").alias("map"))
    most = LONGEST_TEXT // chunk_chars + 1
    while most > 1:
        neighbours = maps.groupBy("digest", F.floor(F.col("at") / FAN_IN).cast("int").alias("at")).agg(F.array_sort(F.collect_list(F.struct("at", "map"))).alias("maps"))
        maps = neighbours.select("digest", "at", composed(F.col("maps.map")).alias("map"))
        most = -(-most // FAN_IN)
    return maps.select("digest", finished("map").alias("counted"))


def count_tokens(
    docs: DataFrame, tokenizer: str, *, text: str = "text", into: str = "n_tokens", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """``docs`` with the token count of each whole text in ``into`` (long), which replaces a column of that name.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. The count is the one its library gives: added tokens
    in a text are recognised, none are put around it. A null or empty text has 0 tokens. Texts of more than
    ``chunk_chars`` characters are counted by several tasks; only a word longer than that is finished by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = compiled(shared.value).count
        for texts in in_slices(batches):
            yield pd.Series([count(text) if text else 0 for text in texts], dtype="int64")

    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(into, counts.asNondeterministic()(F.col(text)))
    rows = docs.where(is_long).select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"))
    totals = _count_long(rows.select("digest", F.col("row")[text].alias("text")), shared, chunk_chars)
    return short.unionByName(rows.join(totals, "digest").select("row.*", "counted").withColumn(into, F.col("counted")).select(short.columns))


def document_lengths(spark: SparkSession, tables_dir: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """For each document: its size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file(vocabulary).decode())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
