"""Named queries over loaded books: corpus size, header metadata and authors.

`metadata_analysis_job` is the batch job that extracts header metadata and
reports on it.  Run as a program it writes the metadata and every report to a new folder:

    python -m quire.plans.corpus BOOK_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quire.operators import authors as au
from quire.operators import metadata as md
from quire.plans.inputs import books_in, loaded_books
from quire.session import build_session
from quire.sources.sinks import write_reports


def load_books(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded books `(file_name, text)`: non-empty, non-hidden files, repeats kept."""
    return loaded_books(spark, folder)


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of loaded books."""
    return md.corpus_size(loaded_books(spark, folder))


def book_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Title, release date, language, encoding and release year of each loaded book."""
    return md.book_metadata(loaded_books(spark, folder))


def missing_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percentage for each header field."""
    return md.missing_metadata(book_metadata(spark, folder))


def books_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Books per release year, ascending."""
    return md.books_per_year(book_metadata(spark, folder))


def top_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """The ten release years with the most books."""
    return md.top_release_years(books_per_year(spark, folder), 10)


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Books per declared language, most first."""
    return md.language_distribution(book_metadata(spark, folder))


def most_common_language(spark: SparkSession, folder: str) -> DataFrame:
    """The most common declared language and its book count."""
    return md.most_common_language(language_distribution(spark, folder))


def avg_title_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean title length in characters, two decimals."""
    return md.avg_title_length(book_metadata(spark, folder))


def books_per_language_year(spark: SparkSession, folder: str) -> DataFrame:
    """Books per (language, release year)."""
    return md.books_per_language_year(book_metadata(spark, folder))


def encoding_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Books per declared character encoding."""
    return md.encoding_distribution(book_metadata(spark, folder))


def book_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Author as written, known author and lenient release year of each loaded book."""
    return au.book_authors(loaded_books(spark, folder))


def authored_books(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct books with both a known author and a release year."""
    return au.authored_books(book_authors(spark, folder))


def author_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded, usable and excluded book counts of the author network."""
    return au.author_coverage(book_authors(spark, folder))


def author_first_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each known author's earliest release year."""
    return au.author_first_year(authored_books(spark, folder))


def books_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Book count and release-year span of each known author."""
    return au.books_per_author(authored_books(spark, folder))


@dataclass
class MetadataReport:
    """Everything the metadata analysis job delivers, as lazy DataFrames."""

    metadata: DataFrame
    corpus_size: DataFrame
    missing_metadata: DataFrame
    books_per_year: DataFrame
    top_release_years: DataFrame
    language_distribution: DataFrame
    most_common_language: DataFrame
    avg_title_length: DataFrame


def analyse_metadata(books: DataFrame, top_years: int = 10) -> MetadataReport:
    """Extract metadata once and derive every report from the same rows.

    The extracted rows are persisted, because seven reports read them; the
    book texts themselves are scanned a single time.
    """
    return metadata_reports(md.book_metadata(books).persist(StorageLevel.MEMORY_AND_DISK), top_years)


def metadata_reports(metadata: DataFrame, top_years: int = 10) -> MetadataReport:
    """All reports on extracted metadata, which they read several times."""
    per_year = md.books_per_year(metadata)
    languages = md.language_distribution(metadata)
    return MetadataReport(
        metadata=metadata,
        corpus_size=md.corpus_size(metadata),
        missing_metadata=md.missing_metadata(metadata),
        books_per_year=per_year,
        top_release_years=md.top_release_years(per_year, top_years),
        language_distribution=languages,
        most_common_language=md.most_common_language(languages),
        avg_title_length=md.avg_title_length(metadata),
    )


def metadata_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata rows the analysis job reports on (one per loaded book)."""
    return md.book_metadata(loaded_books(spark, folder))


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m quire.plans.corpus BOOK_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = build_session(app_name="metadata analysis")
    write_reports(analyse_metadata(books_in(spark, argv[0])), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

