"""The text pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder).  `run` writes each stage's
rows to the shared folder and gives them to the next stage.  All stages but the
last return the columns of `documents`, each document with what is left of its text.
Other columns pass through, whatever their names.  A null text counts as empty, and
such documents go in the first stage.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import line_quality, line_runs, packing, shingle_join, string_tiling
from quire.llm.encoding import tokenizer_file
from quire.llm.queries import END_ID
from quire.session import fresh_location, release_shuffles, stored

MIN_WORDS = 50


def _parcelled(documents: DataFrame, *needed: str) -> DataFrame:
    """`doc_id`, `text` and other needed columns to work on, and the whole row as `row`, out of reach of result columns."""
    return documents.select("doc_id", "text", *needed, F.struct(*documents.columns).alias("row"))


def _unparcelled(rows: DataFrame, names: list[str], text: Column) -> DataFrame:
    """The documents' own columns, with the new text and its length in `n_chars`."""
    rows = rows.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new.get(name, F.col("row")[name]).alias(name) for name in names])


def apply_quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and the common lines of the others.

    Repeated rows are judged alike and all stay.
    """
    judged = line_quality.judge_documents(_parcelled(documents, "source"), min_words=MIN_WORDS).where("kept")
    return _unparcelled(judged, documents.columns, line_quality.without_lines(F.col("text"), F.col("common")))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have no words left.

    Rows that share a `doc_id` count as one document, so none of them loses a line to another.
    """
    reduced = line_runs.drop_known_lines(_parcelled(documents))
    left = reduced.where(F.size(line_quality.text_words(F.col("text"))) > 0)
    return _unparcelled(left, documents.columns, F.col("text"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat a `doc_id` and a text, one stays.  Rows of one id with
    different texts stay or go together.
    """
    # This stage has many steps, so the files of the stages before it, and its own, are let go early.
    release_shuffles(spark)
    found = shingle_join.join_groups(documents, width=5, percent=80, with_links=False)
    groups = stored(found.where(F.col("doc_id").isNotNull()), fresh_location(spark, "groups"))
    release_shuffles(spark)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    first = documents.join(others.union(repeated), "doc_id", "left_anti")
    again = documents.join(repeated, "doc_id", "left_semi").join(others, "doc_id", "left_anti")
    return first.unionByName(again.dropDuplicates(["doc_id", "text"])).select(*documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with all rows of their `doc_id`."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = string_tiling.leaked_items(documents, items).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in training sequences; repeated rows each have their own."""
    return packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents in `<folder>/documents.parquet`."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_location(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, folder).write.parquet(f"{path}/{number}")
        rows = spark.read.parquet(f"{path}/{number}")
    return rows
