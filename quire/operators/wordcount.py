"""Word counting over line files under the word-count rules.

Counting is a `groupBy(...).count()`: Spark aggregates partially inside each
map task before the shuffle, so a word as frequent as `the` becomes one row per
task before it travels, and hot words cannot skew the reduce side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import word_count_tokens


def raw_words(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence of `column`, with any `keep` columns carried along."""
    return lines.select(*keep, F.explode(word_count_tokens(F.col(column))).alias("word"))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """`(word, count)` over all lines; case and digits are kept, repeats count."""
    return raw_words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_file(lines: DataFrame, column: str = "line") -> DataFrame:
    """`(path, word, count)`: word counts kept apart for each source file."""
    return (
        raw_words(lines, column, keep=("path",))
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most frequent words, ties broken by word in byte order."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(n)


def corpus_vocabulary(counts: DataFrame) -> DataFrame:
    """One row: the number of distinct words and the total number of words."""
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"),
    )
