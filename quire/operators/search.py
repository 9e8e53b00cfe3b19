"""Word search over books, through a stored inverted index laid out by word.

The index has one row for each word of each book, in folders by a hash of the
word and sorted by word inside each file.  A search knows its words, and so
their folders: Spark lists only these, and skips the parts of their files that
hold other words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import is_content_word, term_candidates

SCORE_DECIMALS = 9
_INDEX = "word string, file_name string, tfidf double, folder int"


def _folder_of(word, folders: int):
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def write_index(weights: DataFrame, path: str, folders: int = 64) -> None:
    """Write `(file_name, word, tfidf)` rows as a new index.

    Rows are dealt to tasks by ranges of folder, word and book, so a word that
    most books have is written by several tasks.  `folders` is kept in the index.
    """
    placed = weights.select("word", "file_name", "tfidf", _folder_of("word", folders).alias("folder"))
    order = ["folder", "word", "file_name"]
    dealt = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.write.partitionBy("folder").parquet(f"{path}/words")
    weights.sparkSession.range(1).select(F.lit(folders).alias("folders")).write.parquet(f"{path}/layout")


def search_terms(spark: SparkSession, search: str) -> list[str]:
    """The distinct terms of a typed search, cut like a book's text."""
    typed = spark.range(1).select(F.explode(term_candidates(F.lit(search))).alias("word"))
    return sorted(row.word for row in typed.where(is_content_word(F.col("word"))).distinct().collect())


def search_index(spark: SparkSession, path: str, search: str, n: int = 10) -> DataFrame:
    """`(rank, file_name, score)`: the `n` books that fit a search best.

    A book's score adds up its weights for the search's distinct terms.  Scores
    compare after rounding to 9 decimals; equal ones go by name.  No rows if the
    search has no terms or no book has any of them.
    """
    folders = spark.read.parquet(f"{path}/layout").first().folders
    terms = search_terms(spark, search)
    places = spark.createDataFrame([(term,) for term in terms], "word string").select(_folder_of("word", folders)).distinct()
    wanted = [row[0] for row in places.collect()]
    postings = spark.read.schema(_INDEX).parquet(f"{path}/words")
    found = postings.where(F.col("folder").isin(wanted) & F.col("word").isin(terms))
    scores = found.groupBy("file_name").agg(F.sum("tfidf").alias("score"))
    order = [F.round("score", SCORE_DECIMALS).desc(), F.asc("file_name")]
    # Only the best n rows are numbered.
    return scores.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "file_name", "score")
