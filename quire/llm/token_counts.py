"""Exact token counts of a collection for every context limit, from one length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.encoding import encoder
from quire.session import saved

_BLOCK = 1024


def encoded_lengths(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """`n_tokens` of every row's `text`; a null or empty text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer_path) as encode:
            for batch in batches:
                for _, _, counts in encode(batch.column("text")):
                    yield pa.RecordBatch.from_pydict({"n_tokens": counts})

    return documents.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each encoded length that occurs, with sums over it and all longer ones.

    `n_documents` have exactly `n_tokens`.  `documents_from` and `tokens_from`
    count the documents with at least as many and their tokens;
    `truncated_tokens` is what the whole collection holds if every document is
    cut to `n_tokens`.  Suffix sums run inside blocks of lengths, on top of the
    sums of all later blocks.
    """
    # Read twice below: without saving the counts, every text would be encoded twice.
    counts = saved(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents")))
    rows = counts.select(
        "n_tokens",
        "n_documents",
        (F.col("n_tokens") * F.col("n_documents")).alias("tokens"),
        F.floor(F.col("n_tokens") / _BLOCK).alias("block"),
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t"))
    above = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        rows.join(above, "block")
        .withColumn("documents_from", F.sum("n_documents").over(within) + F.col("documents_above"))
        .withColumn("tokens_from", F.sum("tokens").over(within) + F.col("tokens_above"))
        .select(
            "n_tokens",
            "n_documents",
            "documents_from",
            "tokens_from",
            (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias(
                "truncated_tokens"
            ),
        )
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: the tokens left if every document is cut there, and the documents cut."""
    limit = F.explode(F.array(*(F.lit(x).cast("long") for x in limits))).alias("context_limit")
    longer = F.col("n_tokens") > F.col("context_limit")
    kept = F.least("n_tokens", "context_limit") * F.col("n_documents")
    return (
        histogram.select("n_tokens", "n_documents", limit)
        .groupBy("context_limit")
        .agg(
            F.sum(kept).alias("tokens"),
            F.coalesce(F.sum(F.when(longer, F.col("n_documents"))), F.lit(0)).alias("documents_cut"),
        )
    )


def length_quantile(histogram: DataFrame, share: float) -> Column:
    """The smallest length that at least `share` of the documents don't exceed, as a scalar subquery."""
    documents = F.sum("n_documents").over(Window.partitionBy())
    up_to = documents - F.col("documents_from") + F.col("n_documents")
    reached = histogram.select("n_tokens", (up_to >= F.lit(share) * documents).alias("reached"))
    return reached.where("reached").select(F.min("n_tokens")).scalar()
