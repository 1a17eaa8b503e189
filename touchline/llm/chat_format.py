"""Chat formatting that reads back exactly.

A conversation becomes one training text: ``[INST]role[/INST]text</s>`` for each turn. A deterministic parser reads
the turns back. Where a turn doesn't come back as it was, because its text holds a control string or looks like an
escaped one, the turn's content is escaped; then the whole conversation is parsed and compared once more, and a
difference stops the job. Escaping puts a ``~`` behind the first sign of each control string, reading takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"

BARE_CONTROL = r"\[/?INST\]|</s>"
CONTROL = r"([<\[])(~*(?:/s>|/?INST\]))"
ESCAPED_CONTROL = r"([<\[])~(~*(?:/s>|/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "$1~$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_CONTROL, "$1$2")


def _reads_back(text: Column) -> Column:
    """Whether the parser returns this text as it is when it stands in a turn unescaped."""
    return ~text.rlike(BARE_CONTROL) & (unescape(text) == text)


def _rendered(text: Column) -> Column:
    return F.when(_reads_back(text), text).otherwise(escape(text))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, END), lambda turn: turn != "")

    def turn_of(turn: Column) -> Column:
        role = F.substring_index(turn, CLOSE, 1)
        text = F.substr(turn, F.length(role) + len(CLOSE) + 1)
        return F.struct(unescape(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn_of)


def loss_texts(segments: Column) -> Column:
    """The texts under the loss mask, in order, as the conversation has them."""
    return F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"]))


def format_chats(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` (the training text) and ``segments`` (the same text in
    pieces, each with ``in_loss``, which is true for what an assistant says and for nothing else).

    Turns are ordered by number, ties by role, then text; repeated rows stay repeated turns. Null roles and texts
    count as empty, rows without a conversation id form one conversation, other columns are ignored. One
    conversation is one text, so it has to fit into a task.
    """
    filled = turns.select(
        F.col(conversation),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("__turn"),
    )
    chats = filled.groupBy(conversation).agg(F.sort_array(F.collect_list("__turn")).alias("turns"))

    def pieces(t: Column) -> Column:
        def piece(value: Column, in_loss: Column) -> Column:
            return F.struct(value.alias("text"), in_loss.alias("in_loss"))

        no = F.lit(False)
        return F.array(piece(F.concat(F.lit(OPEN), _rendered(t["role"]), F.lit(CLOSE)), no), piece(_rendered(t["text"]), t["role"] == "assistant"), piece(F.lit(END), no))

    chats = chats.withColumn("segments", F.flatten(F.transform("turns", pieces)))
    chats = chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(parse(F.col("formatted")) == source, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation doesn't read back as it was")))
    return chats.select(conversation, checked.alias("formatted"), "segments")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text that is trained on."""
    chats = format_chats(turns).withColumn("turns", parse(F.col("formatted"))).withColumn("loss", F.array_join(loss_texts(F.col("segments")), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
