"""Named queries of the author influence network.

`author_network_job` links authors whose first release years are one to five
years apart.  Run as a program it writes the edges and every report to a new folder:

    python -m quire.plans.network BOOK_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quire.operators import authors as au
from quire.operators import graphs as gr
from quire.operators import network as nw
from quire.plans.inputs import books_in, loaded_books
from quire.session import build_session
from quire.sources.sinks import write_reports

YEARS = nw.DEFAULT_YEARS


def _first_years(spark: SparkSession, folder: str) -> DataFrame:
    return au.author_first_year(au.authored_books(au.book_authors(loaded_books(spark, folder))))


def influence_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every influence edge at five years."""
    return nw.influence_edges(_first_years(spark, folder), YEARS)


def author_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """The edge list the author network job delivers."""
    return influence_edges(spark, folder)


def author_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-, in- and total degree of every author."""
    return nw.author_degrees(_first_years(spark, folder), YEARS)


def edge_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of influence edges."""
    return nw.edge_count(_first_years(spark, folder), YEARS)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing edges of each author that has any."""
    return nw.out_degree(author_degrees(spark, folder))


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming edges of each author that has any."""
    return nw.in_degree(author_degrees(spark, folder))


def degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum degrees over all authors."""
    return nw.degree_summary(author_degrees(spark, folder))


def influence_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Edge count and mean degree for windows of 1, 2, 5, 10 and 20 years."""
    return nw.influence_sweep(_first_years(spark, folder), nw.DEFAULT_SWEEP, YEARS)


def earliest_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen earliest edges."""
    return nw.earliest_edges(_first_years(spark, folder), YEARS, 15)


def top_total_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most connected authors."""
    return nw.top_total_degree(author_degrees(spark, folder), 20)


def top_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The five most influenced authors."""
    return nw.top_in_degree(author_degrees(spark, folder), 5)


def top_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The five most influential authors."""
    return nw.top_out_degree(author_degrees(spark, folder), 5)


def author_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every author in the five-year influence network."""
    return gr.influence_rank(_first_years(spark, folder), YEARS, 0.85)


def influence_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Number of later authors reachable from each author, and the longest chain."""
    return gr.influence_descendants(_first_years(spark, folder), YEARS)


@dataclass
class NetworkReport:
    """Everything the author network job delivers, as lazy DataFrames."""

    edges: DataFrame
    author_coverage: DataFrame
    author_degrees: DataFrame
    degree_summary: DataFrame
    top_in_degree: DataFrame
    top_out_degree: DataFrame
    earliest_edges: DataFrame
    influence_sweep: DataFrame


def analyse_network(books: DataFrame, years: int = YEARS) -> NetworkReport:
    """Extract authors once and derive the edges and every report from them."""
    return network_reports(au.book_authors(books).persist(StorageLevel.MEMORY_AND_DISK), years)


def network_reports(authors: DataFrame, years: int = YEARS) -> NetworkReport:
    """The edges and every report on extracted authors, which they read several times."""
    first_years = au.author_first_year(au.authored_books(authors)).persist(StorageLevel.MEMORY_AND_DISK)
    degrees = nw.author_degrees(first_years, years)
    return NetworkReport(
        edges=nw.influence_edges(first_years, years),
        author_coverage=au.author_coverage(authors),
        author_degrees=degrees,
        degree_summary=nw.degree_summary(degrees),
        top_in_degree=nw.top_in_degree(degrees, 5),
        top_out_degree=nw.top_out_degree(degrees, 5),
        earliest_edges=nw.earliest_edges(first_years, years, 15),
        influence_sweep=nw.influence_sweep(first_years, nw.DEFAULT_SWEEP, years),
    )


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m quire.plans.network BOOK_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = build_session(app_name="author network")
    write_reports(analyse_network(books_in(spark, argv[0])), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
