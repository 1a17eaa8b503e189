"""BPE encoding and decoding of words, with merges found by scanning a short array of ranks.

Texts are put in lower case and cut into words; white space is dropped. A word starts as one part per byte, the last
one carrying the end-of-word mark. Two arrays hold the boundaries of its parts and the merge rank of each pair of
neighbours. The lowest rank is looked up by a plain scan, the boundary inside that pair goes, and the ranks beside it
are renewed, until no pair has a rank. Words are a few bytes long, so this beats any cleverer structure; only words of
hundreds of bytes go through a heap instead. Both give the ids of the tokenizer file's own library.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from touchline.llm.common import in_slices, read_table, tokenizer_file

VOCABULARY = "word_bpe_49k.json"

#: Contractions, runs of letters, single digits, and runs of other signs. White space is in none of them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: From this character on, cases and classes of characters differ between versions of Unicode.
FIRST_UNSETTLED = "\u0300"

#: Words with more bytes than this are merged through a heap, as scans would take quadratic time.
LONG_WORD = 200
NO_RANK = 2**31

#: Words whose ids a task remembers, some 80 MB.
KEPT_WORDS = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves, the others
    for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Vocabulary(NamedTuple):
    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    end_of_word: str
    special: dict[str, int]

    @classmethod
    def read(cls, content: bytes) -> Vocabulary:
        file = json.loads(content)
        model = file["model"]
        merges = (tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        return cls(model["vocab"], {pair: rank for rank, pair in enumerate(merges)}, model["end_of_word_suffix"] or "", special)


def merge_short(word: str, ends: list[int], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The parts of ``word`` after all merges. ``ends`` holds where its first parts end."""
    bounds, rank = [0, *ends], ranks.get
    spans = zip(bounds, ends, ends[1:], strict=False)
    pairs = [rank((word[start:middle], word[middle:end]), NO_RANK) for start, middle, end in spans]
    while pairs and (lowest := min(pairs)) != NO_RANK:
        at = pairs.index(lowest)
        del bounds[at + 1], pairs[at]
        start, end = bounds[at], bounds[at + 1]
        merged = word[start:end]
        if at < len(pairs):
            pairs[at] = rank((merged, word[end : bounds[at + 2]]), NO_RANK)
        if at:
            pairs[at - 1] = rank((word[bounds[at - 1] : start], merged), NO_RANK)
    return [word[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]


def merge_long(word: str, ends: list[int], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The same as ``merge_short`` in about linear time. Parts are chained, and a heap holds the pairs' ranks."""
    parts: list[str | None] = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

    def rank(at: int) -> int:
        following = after[at]
        return ranks.get((parts[at], parts[following]), NO_RANK) if following < len(parts) else NO_RANK

    waiting = [(rank(at), at) for at in range(len(parts))]
    heapify(waiting)
    while waiting:
        lowest, at = heappop(waiting)
        if lowest == NO_RANK:
            break
        if parts[at] is None or rank(at) != lowest:
            continue
        gone = after[at]
        parts[at], parts[gone], after[at] = parts[at] + parts[gone], None, after[gone]
        if after[at] < len(parts):
            before[after[at]] = at
        heappush(waiting, (rank(at), at))
        if before[at] >= 0:
            heappush(waiting, (rank(before[at]), before[at]))
    return [part for part in parts if part is not None]


class WordIds(dict):
    """The ids of words seen lately, as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: str) -> bytes:
        ids, ranks, end_of_word, _ = self.vocabulary
        marked = word.encode().decode("latin-1").translate(self.letters) + end_of_word
        length = len(marked) - len(end_of_word)
        merge = merge_short if length <= LONG_WORD else merge_long
        parts = merge(marked, [*range(1, length), len(marked)], ranks)
        packed = struct.pack(f"<{len(parts)}I", *map(ids.__getitem__, parts))
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Encoder:
    """Whole texts to packed ids. Special tokens inside a text are found first and have their own ids."""

    def __init__(self, content: bytes):
        vocabulary = Vocabulary.read(content)
        self.known = WordIds(vocabulary)
        self.special = {token: struct.pack("<I", i) for token, i in vocabulary.special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.split = regex.compile(SPLIT).findall
        self.unsettled = regex.compile(f"[{FIRST_UNSETTLED}-\U0010ffff]").search
        # The library's own rules, for texts whose characters Python may class otherwise.
        self.normalized = Tokenizer.from_buffer(content).normalizer.normalize_str
        self.cut = pre_tokenizers.Split(Regex(SPLIT), "removed", invert=True).pre_tokenize_str

    def words(self, text: str) -> list[str]:
        if self.unsettled(text):
            return [word for word, _ in self.cut(self.normalized(text))]
        return self.split(text.lower())

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        pieces = self.marks.split(text) if self.special else [text]
        packed = (self.special[p] if i % 2 else b"".join(map(self.known.__getitem__, self.words(p))) for i, p in enumerate(pieces))
        return b"".join(packed)


def encode(docs: DataFrame, tokenizer: bytes, *, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``into``, which replaces a column of that name: a binary of four
    bytes per id, little-endian, as training readers map it. A null or empty text has no ids. ``tokenizer`` is the
    content of a tokenizer file."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for texts in in_slices(batches):
            yield pd.Series(list(map(encoder, texts)), dtype=object)

    return docs.withColumn(into, ids_of.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, tokenizer: bytes, *, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the tokens that the ids in ``ids`` stand for in ``into``, joined by single spaces. This vocabulary
    has no decoder that would turn them back into plain text. Ids outside of it are left out; null gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary.read(shared.value)
        tokens = {i: token for token, i in (vocabulary.ids | vocabulary.special).items()}
        for packed in in_slices(batches):
            found = (None if p is None else map(tokens.get, np.frombuffer(p, "<u4").tolist()) for p in packed)
            yield pd.Series([None if f is None else " ".join(filter(None, f)) for f in found], dtype=object)

    return docs.withColumn(into, text_of(F.col(ids)))


def encoded_words(spark: SparkSession, tables_dir: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """For each document: the number of its tokens, and digests of its packed ids and of the text they decode to."""
    content = tokenizer_file(vocabulary)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, content).drop("text"), content)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
