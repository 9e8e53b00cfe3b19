"""Named queries that explore the collection: word search, quotations, how words are used, and who wrote or influenced what.

The search index can be kept.  Run as a program it builds one, or searches it:

    python -m quire.plans.discovery index BOOK_FOLDER INDEX_FOLDER
    python -m quire.plans.discovery search INDEX_FOLDER "WORDS"
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quire.operators import attribution, phrases, search, usage
from quire.operators import authors as au
from quire.operators import tfidf as tf
from quire.plans.folder import current_books
from quire.plans.inputs import books_in, loaded_books
from quire.plans.similarity import postings
from quire.session import build_session, fresh_location

SEARCH = "The well-known clock"


def index_books(books: DataFrame, path: str) -> None:
    """Write a search index of all terms of the loaded books to a new folder."""
    counts = tf.term_counts(tf.book_terms(books))
    weights = tf.idf(tf.doc_frequency(counts), tf.book_count(books))
    search.write_index(tf.tfidf(tf.term_frequency(counts), weights), path)


def search_books(spark: SparkSession, folder: str) -> DataFrame:
    """The ten books that the search `The well-known clock` fits best."""
    path = fresh_location(spark, "search-index")
    index_books(loaded_books(spark, folder), path)
    return search.search_index(spark, path, SEARCH, 10)


def quotations(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of eight words that books by different authors share, and who published them first."""
    return phrases.shared_passages(loaded_books(spark, folder), 8)


def related_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's five nearest words by the terms that stand around them."""
    return phrases.related_words(loaded_books(spark, folder))


def author_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of persons who wrote books together."""
    return au.author_collaborations(au.book_authors(loaded_books(spark, folder)))


def author_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A likely author for each book that names none."""
    return attribution.author_suggestions(au.book_authors(loaded_books(spark, folder)), postings(spark, folder))


def likely_influences(spark: SparkSession, folder: str) -> DataFrame:
    """For each author, the author of the five years before whose books are most like theirs."""
    return attribution.likely_influences(au.book_authors(loaded_books(spark, folder)), postings(spark, folder))


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's share of the text of each release year."""
    return usage.word_trends(loaded_books(spark, folder))


def author_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each author uses significantly more often than the corpus does."""
    return usage.author_keywords(loaded_books(spark, folder))


def authorship_test(spark: SparkSession, folder: str) -> DataFrame:
    """How close each author's use of the 150 commonest words is to that of `10.txt`."""
    return usage.authorship_test(loaded_books(spark, folder), "10.txt")


def concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where `well-known` stands in the current books, with the text around it."""
    return usage.concordance(current_books(spark, folder), "well-known")


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in ("index", "search"):
        print("usage: python -m quire.plans.discovery index BOOK_FOLDER INDEX_FOLDER | search INDEX_FOLDER WORDS", file=sys.stderr)
        return 2
    spark = build_session(app_name="book search")
    if argv[0] == "index":
        index_books(books_in(spark, argv[1]), argv[2])
    else:
        for row in search.search_index(spark, argv[1], argv[2]).orderBy("rank").collect():
            print(f"{row.rank}\t{row.file_name}\t{row.score:.6f}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
