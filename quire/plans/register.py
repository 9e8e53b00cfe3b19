"""The author register job: persons, their spellings and the influence links between them.

Run as a program it reads a folder of text books and writes the three tables to a
new folder:

    python -m quire.plans.register BOOK_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import register
from quire.operators.authors import book_authors
from quire.operators.network import influence_edges
from quire.plans.inputs import books_in, loaded_books
from quire.session import build_session, fresh_location, saved


def write_register(books: DataFrame, output: str) -> None:
    """Write `spellings`, `persons` and the influence `edges` between persons to a new folder."""
    spark = books.sparkSession
    mentions = saved(register.name_mentions(book_authors(books)))
    register.spellings(mentions).write.parquet(f"{output}/spellings")
    register.persons(mentions, spark.read.parquet(f"{output}/spellings")).write.parquet(f"{output}/persons")
    dated = spark.read.parquet(f"{output}/persons").where(F.col("first_year").isNotNull())
    influence_edges(dated.select(F.col("name").alias("author"), "first_year")).write.parquet(f"{output}/edges")


def author_register_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each person who wrote books, as the job writes it."""
    output = fresh_location(spark, "register")
    write_register(loaded_books(spark, folder), output)
    return spark.read.parquet(f"{output}/persons")


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m quire.plans.register BOOK_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = build_session(app_name="author register")
    write_register(books_in(spark, argv[0]), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
