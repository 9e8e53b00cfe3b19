"""The word-count job and the queries built on its word rules.

Run as a program it counts the words of a folder of text files and writes
sorted `word<TAB>count` lines to a new folder:

    python -m quire.plans.wordcount INPUT_FOLDER OUTPUT_FOLDER

An input path ending in `.parquet` is read as a `text_lines` table instead.
The program prints the elapsed time and exits with 0 on success, 1 on failure.
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import DataFrame, SparkSession

from quire.operators import phrases
from quire.operators import sketches as sk
from quire.operators import wordcount as wc
from quire.plans.inputs import line_rows
from quire.session import build_session, fresh_location
from quire.sources.lines import lines_from_table, read_line_folder
from quire.sources.sinks import read_word_counts, write_word_counts
from quire.sources.tables import SCHEMAS, TEXT_LINES


def run_word_count(lines: DataFrame, output: str) -> None:
    """Count the words of `lines` and write them to the new folder `output`."""
    write_word_counts(wc.word_count(lines), output)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the folder's line table, written as sorted text and read back."""
    output = fresh_location(spark, "word-counts")
    run_word_count(line_rows(spark, folder), output)
    return read_word_counts(spark, output)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """`(word, count)` over every line of the folder's line table."""
    return wc.word_count(line_rows(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent words."""
    return wc.top_words(word_counts(spark, folder), 20)


def word_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """`(path, word, count)` kept apart per line file."""
    return wc.word_counts_per_file(line_rows(spark, folder))


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact vocabulary size and word total."""
    return wc.corpus_vocabulary(word_counts(spark, folder))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that stand side by side at least five times and more often than chance."""
    return phrases.collocations(phrases.word_pairs(line_rows(spark, folder)), 5)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return sk.approx_vocabulary_size(wc.raw_words(line_rows(spark, folder)))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent words from fixed-size per-task summaries."""
    return sk.approx_top_words(wc.raw_words(line_rows(spark, folder)), 20, 0.001)


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return lines_from_table(spark.read.schema(SCHEMAS[TEXT_LINES]).parquet(path))
    return read_line_folder(spark, path)


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m quire.plans.wordcount INPUT_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = build_session(app_name="word count")
    started = time.monotonic()
    try:
        run_word_count(_read_input(spark, argv[0]), argv[1])
        status = 0
    except Exception as error:  # the job reports any failure through its exit status
        print(f"word count failed: {error}", file=sys.stderr)
        status = 1
    print(f"Job took {int((time.monotonic() - started) * 1000)} ms")
    return status


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
