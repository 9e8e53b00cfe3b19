"""Quality rules for documents: repetition inside a text, and lines that a host repeats everywhere.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.line_runs import line_key

_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return."""
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice among `words`."""

    def windows(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - 3)
        return F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def numbered(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda window, i: F.struct(window.alias("window"), i.alias("i"))))

    def covered(found: Column) -> Column:
        def again(window: Column, i: Column) -> Column:
            before, after = F.get(found, i - 1)["window"], F.get(found, i + 1)["window"]
            return F.coalesce(before == window["window"], F.lit(False)) | F.coalesce(after == window["window"], F.lit(False))

        twice = F.filter(found, again)
        return F.size(
            F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
        )

    def count(hashes: Column) -> Column:
        different = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(different, F.lit(0)).otherwise(bind(numbered(hashes), covered))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(bind(bind(words, windows), count)).cast("long")


def text_measures(text: Column) -> Column:
    """Counts over a whole text, as a struct; a null text has no words.

    `n_words`; `word_chars`, the characters in words; `n_symbols`, characters
    of `SYMBOLS`; `n_dup_lines`, lines with a word that equal an earlier line;
    `n_repeat_words`, see `repeated_words`.
    """

    def lines(text: Column) -> Column:
        filled = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != "")
        return bind(filled, lambda rows: (F.size(rows) - F.size(F.array_distinct(rows))).cast("long"))

    text = F.coalesce(text, F.lit(""))
    bare = F.char_length(F.translate(text, " \t\n\v\f\r", "")).cast("long")
    symbols = (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")
    return bind(
        text_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            bare.alias("word_chars"),
            symbols.alias("n_symbols"),
            lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def common_lines(
    documents: DataFrame, host: str = "source", max_share: float = 0.02, min_documents: int = 5
) -> DataFrame:
    """`(doc_id, text_hash, common, common_words, common_chars)`: what each document holds of its host's common lines.

    A line is common when more than the share `max_share` of the host's different
    texts have it, and more than `min_documents` of them, so that a few pages alone
    make no rule; exact copies of one text count once.  The document with the
    smallest id keeps the line, so that nothing disappears from the collection.
    `common` lists the numbers of the lines to remove, and `common_words` and
    `common_chars` count their words and the characters in them.  Only documents with such lines have a row.  A null host is a host.
    """
    text = F.coalesce("text", F.lit(""))
    site = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    # Only hosts where the share is the higher limit are listed.
    limits = (
        documents.select(site, F.xxhash64(text).alias("text_hash"))
        .distinct()
        .groupBy("host")
        .agg((max_share * F.count(F.lit(1))).alias("limit"))
        .where(F.col("limit") > min_documents)
    )
    # Texts are hashed before they are cut: Spark works out what stands beside `posexplode` once for each line.
    lines = (
        documents.select("doc_id", site, F.xxhash64(text).alias("text_hash"), text.alias("text"))
        .select(
            "doc_id",
            "host",
            "text_hash",
            F.posexplode(F.transform(F.split("text", "\n", -1), line_key)).alias("number", "line"),
        )
        .where(F.col("line") != "")
        .select(
            "doc_id",
            "host",
            "text_hash",
            "number",
            F.xxhash64("line").alias("line_hash"),
            F.char_length(F.translate("line", " \t\n\v\f\r", "")).alias("chars"),
            F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        )
    )
    counted = (
        lines.groupBy("host", "line_hash", "text_hash")
        .agg(F.min("doc_id").alias("first_doc"))
        .groupBy("host", "line_hash")
        .agg(F.count(F.lit(1)).alias("texts"), F.min("first_doc").alias("first_doc"))
        .where(F.col("texts") > min_documents)
        .join(limits, "host", "left")
        .where(F.col("limit").isNull() | (F.col("texts") > F.col("limit")))
        .select("host", "line_hash", "first_doc")
    )
    return (
        lines.join(counted, ["host", "line_hash"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("number", "words", "chars")).alias("lines"))
        .select(
            "doc_id",
            "text_hash",
            F.col("lines.number").alias("common"),
            *[F.aggregate(f"lines.{x}", F.lit(0), lambda total, size: total + size).alias(f"common_{x}") for x in ("words", "chars")],
        )
    )


def judge_documents(
    documents: DataFrame,
    host: str = "source",
    max_share: float = 0.02,
    min_documents: int = 5,
    min_words: int = 50,
    max_repeated: int = 50,
    min_left: float = 0.2,
) -> DataFrame:
    """Every document with its measures, `base_failed`, `common` and `kept`.

    The base rule fails a text of fewer than `min_words` words, or with more
    than `max_repeated` per cent of them in repeated three-word windows.  Of
    the others, those are rejected that are depleted once common lines are gone
    (see `common_lines`): they keep fewer than `min_words` words, or less than the share
    `min_left` of their characters.  All input columns stay;
    a column that has the name of a result is replaced.  `common` has the
    numbers of lines to remove, null if there are none.
    """
    found = common_lines(documents, host, max_share, min_documents).select(
        F.col("doc_id").alias("_doc_id"),
        F.col("text_hash").alias("_text_hash"),
        *[F.col(name).alias(f"_{name}") for name in ("common", "common_words", "common_chars")],
    )
    measured = documents.withColumns(
        {"_measures": text_measures(F.col("text")), "_hash": F.xxhash64(F.coalesce("text", F.lit("")))}
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash"))
    words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    failed = (words < min_words) | (100 * repeated > max_repeated * words)
    chars_left = F.col("_measures.word_chars") - F.coalesce("_common_chars", F.lit(0))
    depleted = (words - F.coalesce("_common_words", F.lit(0)) < min_words) | (chars_left < min_left * F.col("_measures.word_chars"))
    # One condition, not two: Spark would move the first below the join and measure each text again for it.
    kept = F.when(failed, F.lit(False)).otherwise(~depleted)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        measured.join(found, same, "left")
        .withColumns(
            {name: F.col(f"_measures.{name}") for name in names}
            | {
                "base_failed": failed,
                "common": F.col("_common"),
                "kept": kept,
            }
        )
        .drop("_measures", "_hash", "_doc_id", "_text_hash", "_common", "_common_words", "_common_chars")
    )


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers, counted from 0; unchanged if they are null."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(left, lambda number: F.get(lines, number)), "\n")

    return F.when(numbers.isNull(), text).otherwise(bind(F.split(text, "\n", -1), rest))
