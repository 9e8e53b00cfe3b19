"""Shared inputs of the named queries, read from a folder of corpus tables.

The setting `quire.input.partitions` deals small tables over that many tasks.
Leave it unset for tables of many files, which are read in parallel anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.sources.books import load_books, read_book_folder
from quire.sources.lines import lines_from_table
from quire.sources.tables import BOOK_FILES, TEXT_LINES, is_folder, read_table, spread, table_path

PARTITIONS_SETTING = "quire.input.partitions"


def _partitions(spark: SparkSession) -> int | None:
    return int(spark.conf.get(PARTITIONS_SETTING, "0")) or None


def loaded_books(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded books `(file_name, text)` of the folder's `book_files` table."""
    return spread(load_books(read_table(spark, folder, BOOK_FILES)), _partitions(spark))


def books_in(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded books of a folder that holds either a `book_files` table or plain-text books."""
    if is_folder(spark, table_path(folder, BOOK_FILES)) is not None:
        return loaded_books(spark, folder)
    return spread(read_book_folder(spark, folder), _partitions(spark))


def line_rows(spark: SparkSession, folder: str) -> DataFrame:
    """`(path, line)` rows of the folder's `text_lines` table."""
    return spread(lines_from_table(read_table(spark, folder, TEXT_LINES)), _partitions(spark))
