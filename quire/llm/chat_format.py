"""Conversations as training text that a parser can take apart again.

A turn is written as `[INST]role[/INST]text</s>`.  A text may itself contain
these control strings, so each conversation is parsed back after it is written;
if the turns don't come back as they were, their control strings are escaped and
the conversation is written again.  Escaping puts a backslash after the string's
first character, and one more if there are backslashes already, so it can always
be undone.  Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"INST\]|/INST\]|/s>"
_TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"
_HEAD, _BODY, _END = "[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    """The text with every control string made harmless."""
    return F.regexp_replace(text, rf"([\[<])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_CONTROL})", "$1$2$3")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as `array<struct<role, text>>`."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.zip_with(
        roles, texts, lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    )


def _write(turns: Column) -> Column:
    parts = F.transform(turns, lambda t: F.concat(F.lit(_HEAD), t["role"], F.lit(_BODY), t["text"], F.lit(_END)))
    return F.array_join(parts, "")


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """`array<struct<start, length>>`: the characters of `formatted`, from 0, that a model learns to write.

    They are the texts of the given role, without markers.
    """
    heads = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    sizes = F.zip_with(
        heads, texts, lambda head, text: F.struct(head.alias("head"), F.char_length(head).alias("h"), F.char_length(text).alias("t"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        text_at = state["at"] + len(_HEAD) + turn["h"] + len(_BODY)
        span = F.array(F.struct(text_at.alias("start"), turn["t"].alias("length")))
        spans = F.when(turn["head"] == role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((text_at + turn["t"] + len(_END)).alias("at"), spans.alias("spans"))

    return F.aggregate(sizes, start, add, lambda state: state["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, one after the other."""
    return F.array_join(
        F.transform(spans, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["length"]))), ""
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """`(conv_id, formatted, loss_spans, intact)`: one row for each conversation.

    `turns` has `conv_id`, `turn`, `role` and `text`, one row a turn.  Turns are
    put in order of `turn`, then role and text, those without a number first; repeated
    rows stay.  A null role or
    text counts as empty.  Rows with a null `conv_id` form one conversation.
    `intact` says that parsing `formatted` gives the turns back.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("sorted"))
    source = grouped.select(
        "conv_id",
        F.transform("sorted", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
    )
    plain = source.withColumn("plain", _write(F.col("turns")))
    escaped = F.transform(
        "turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"))
    )
    formatted = plain.withColumn(
        "formatted", F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain")).otherwise(_write(escaped))
    )
    return formatted.select(
        "conv_id",
        "formatted",
        loss_spans(F.col("formatted")).alias("loss_spans"),
        (parse(F.col("formatted")) == F.col("turns")).alias("intact"),
    )


def format_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and SHA-256 digests.

    `turns_sha256` covers role, newline, text and newline of every turn;
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask.
    """
    rows = format_conversations(turns).select(
        "conv_id",
        "formatted",
        "intact",
        parse(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("masked"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "intact",
    )
