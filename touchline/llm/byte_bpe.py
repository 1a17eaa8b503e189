"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks. ``piece_model`` writes the same vocabulary as a
sentencepiece BPE model: each byte becomes one character, each piece's score is its negative rank, and
normalisation is the identity. Merging the best-scored pair first is then merging the lowest rank first, so the ids
are those of the rank file. Texts are cut by the split pattern, each pre-token is encoded by itself, and decoding
maps the ids' pieces back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import KEPT_WORDS, in_slices, read_table, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"

#: Contractions, then words, numbers and other signs with at most one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The characters that stand for the bytes 0 to 255: letters that no normalisation rule touches.
FIRST_BYTE_CHAR = 0x100


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines()) if piece}


def byte_chars(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_TO_CHARS)


_TO_CHARS = {byte: FIRST_BYTE_CHAR + byte for byte in range(256)}


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: an integer, a float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks, which must run from 0 without gaps. One
    more piece, the unknown one that the format asks for, follows them; no text produces it."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [b""] * len(ranks)
    for raw, rank in ranks.items():
        pieces[rank] = _field(1, byte_chars(raw).encode()) + _field(2, float(-rank)) + _field(3, normal)
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(ranks))
    trainer += b"".join(_field(number, 2**64 - 1) for number in (41, 42, 43))  # no begin, end or padding piece
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, identity)


class PreTokenIds(dict):
    """The ids of pre-tokens seen lately, as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))

    def __missing__(self, pre_token: str) -> bytes:
        raw = pre_token.encode()
        whole = self.ranks.get(raw)  # a pre-token that is in the vocabulary is one token, whatever merges say
        ids = self.model.encode(byte_chars(raw)) if whole is None else [whole]
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(pre_token) > 64:
            return np.array(ids, np.int32).tobytes()
        self[pre_token] = packed = np.array(ids, np.int32).tobytes()
        return packed


def encode(docs: DataFrame, vocabulary: bytes, *, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``into`` (array of int), which replaces a column of that name.
    A null or empty text has no ids. ``vocabulary`` is a rank file's content; control strings are plain text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, split = PreTokenIds(read_ranks(shared.value)), regex.compile(SPLIT).findall
        for texts in in_slices(batches):
            ids = [np.frombuffer(b"".join(map(known.__getitem__, split(text))), np.int32) if text else [] for text in texts]
            yield pd.Series(ids, dtype=object)

    return docs.withColumn(into, ids_of.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, vocabulary: bytes, *, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for in ``into`` (binary: ids may end inside a character), which
    replaces a column of that name. Null ids give null, no ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = read_ranks(shared.value)
        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))
        from_chars = {char: byte for byte, char in _TO_CHARS.items()}
        raw = [model.id_to_piece(i).translate(from_chars).encode("latin-1") for i in range(len(ranks))]
        for lists in in_slices(batches):
            yield pd.Series([None if x is None else b"".join(map(raw.__getitem__, x.tolist())) for x in lists], dtype=object)

    return docs.withColumn(into, bytes_of(F.col(ids)))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """For each document: the number of its tokens, and digests of its ids and of the bytes they decode to."""
    content = tokenizer_file(vocabulary)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, content).drop("text"), content)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
