"""The author register: spellings merged into persons, co-authors taken apart, and links between persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.authors import named_persons
from quire.operators.network import DEFAULT_YEARS, year_degrees


def person_key(name: Column) -> Column:
    """What all spellings of one person have in common: the name in lower case, with single spaces."""
    return F.lower(F.regexp_replace(name, r"\s+", " "))


def name_mentions(authors: DataFrame) -> DataFrame:
    """`(file_name, release_year, author, spelling, person)`: each name in each book's author line."""
    signed = authors.where(F.col("author").isNotNull())
    return signed.select(
        "file_name", "release_year", "author", F.explode(named_persons(F.col("author"))).alias("spelling")
    ).withColumn("person", person_key(F.col("spelling")))


def spellings(mentions: DataFrame) -> DataFrame:
    """`(spelling, name, books)`: each spelling with its person's name, the spelling that most of their books use."""
    used = mentions.groupBy("person", "spelling").agg(F.count_distinct("file_name").alias("books"))
    commonest = used.groupBy("person").agg(F.min(F.struct(-F.col("books"), "spelling")).getField("spelling").alias("name"))
    return used.join(commonest, "person").select("spelling", "name", "books")


def persons(mentions: DataFrame, names: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """`(name, spellings, books, first_year, coauthors, out_degree, in_degree)` of each person.

    `names` is the result of `spellings`.  Co-authors are the other persons named
    in one author line.  The degrees come from the number of persons in each year.
    """
    named = mentions.join(names.select("spelling", "name"), "spelling")
    known = named.groupBy("name").agg(
        F.count_distinct("spelling").alias("spellings"),
        F.count_distinct("file_name").alias("books"),
        F.min("release_year").alias("first_year"),
    )
    # One author line names few persons, so its pairs are few.
    lines = named.groupBy("author").agg(F.collect_set("name").alias("together")).where(F.size("together") > 1)
    pairs = lines.select(F.explode("together").alias("name"), "together").select("name", F.explode("together").alias("other"))
    together = pairs.where(F.col("name") != F.col("other")).distinct().groupBy("name").agg(F.count(F.lit(1)).alias("coauthors"))
    degrees = year_degrees(known.where(F.col("first_year").isNotNull()), years).withColumnRenamed("year", "first_year")
    return (
        known.join(together, "name", "left")
        .join(degrees, "first_year", "left")
        .select("name", "spellings", "books", "first_year", F.coalesce("coauthors", F.lit(0)).alias("coauthors"), "out_degree", "in_degree")
    )
