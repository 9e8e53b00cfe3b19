"""Authors and release years of loaded books, the input of the author network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import header


def book_authors(books: DataFrame) -> DataFrame:
    """`(file_name, author_raw, author, release_year)` per loaded book.

    `author` blanks placeholders such as `Anonymous`; the year uses the lenient
    date label, which also accepts `Release date : 2001`.
    """
    text = F.col("text")
    raw = books.select(
        "file_name",
        header.author_raw(text).alias("author_raw"),
        header.release_date(text, lenient=True).alias("lenient_date"),
    )
    return raw.select(
        "file_name",
        "author_raw",
        header.known_author(F.col("author_raw")).alias("author"),
        header.release_year(F.col("lenient_date")).alias("release_year"),
    )


def authored_books(authors: DataFrame) -> DataFrame:
    """Distinct `(file_name, author, release_year)` with both author and year known."""
    return (
        authors.where(F.col("author").isNotNull() & F.col("release_year").isNotNull())
        .select("file_name", "author", "release_year")
        .distinct()
    )


def author_coverage(authors: DataFrame) -> DataFrame:
    """One row of counts: loaded, usable and excluded books.

    `valid_books` counts the distinct usable rows, as `authored_books` keeps them.
    """
    has_author = F.col("author").isNotNull()
    has_year = F.col("release_year").isNotNull()
    usable = F.when(has_author & has_year, F.struct("file_name", "author", "release_year"))
    return authors.agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count_distinct(usable).alias("valid_books"),
        F.count_if(~has_author).alias("missing_author"),
        F.count_if(~has_year).alias("missing_year"),
        F.count_if(~has_author | ~has_year).alias("missing_either"),
    )


def author_first_year(authored: DataFrame) -> DataFrame:
    """`(author, first_year)`: each author's earliest release year, names compared exactly."""
    return authored.groupBy("author").agg(F.min("release_year").alias("first_year"))


def books_per_author(authored: DataFrame) -> DataFrame:
    """`(author, book_count, first_year, last_year)` for every known author."""
    return authored.groupBy("author").agg(
        F.count_distinct("file_name").alias("book_count"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )


def named_persons(author: Column) -> Column:
    """The different names in an author line, sorted: cut at each `and`, without placeholders."""
    pieces = F.transform(F.split(author, r"(?i)(?<=\s)and(?=\s)"), lambda name: F.btrim(name, F.lit(" \t\n\v\f\r")))
    return F.sort_array(F.array_distinct(F.filter(pieces, lambda name: header.known_author(name).isNotNull())))


def author_collaborations(authors: DataFrame) -> DataFrame:
    """`(author_a, author_b, books)`: pairs of persons named in one author line, with their distinct file names."""
    named = authors.select("file_name", named_persons(F.col("author")).alias("names")).where(F.size("names") > 1)

    def pairs(name: Column, place: Column) -> Column:
        later = F.slice("names", place + 2, F.size("names"))
        return F.transform(later, lambda other: F.struct(name.alias("author_a"), other.alias("author_b")))

    found = named.select("file_name", F.explode(F.flatten(F.transform("names", pairs))).alias("pair")).select("file_name", "pair.*")
    return found.distinct().groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("books"))
