"""Approximate summaries that use fixed memory per task, for corpora too large to count exactly.

* distinct words: HyperLogLog++ (`approx_count_distinct`);
* frequent words: a frequent-items sketch (`approx_top_k`);
* quantiles of book length: Spark's Greenwald-Khanna style `percentile_approx`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vocabulary_size(words: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """One row, `approx_distinct_words`: HyperLogLog++ estimate of the distinct words.

    The sketch size depends only on `relative_error` (the standard error), not
    on the vocabulary; 0.005 keeps the estimate well within 2%.
    """
    return words.agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("approx_distinct_words")
    )


def approx_top_words(words: DataFrame, n: int = 20, error: float = 0.001) -> DataFrame:
    """Up to `n` rows `(word, approx_count)` with `|approx_count - count| <= error * total`.

    Spark's frequent-items sketch misses a count by at most 3.5 / m of all words,
    where m is the number of words that it has room for.
    """
    room = F.lit(math.ceil(3.5 / error))
    found = words.agg(F.call_function("approx_top_k", F.col("word"), F.lit(n), room).alias("found"))
    return found.select(F.inline("found")).toDF("word", "approx_count")


def approx_length_quantiles(
    lengths: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """`(quantile, total_words)`: values of the input at the requested ranks.

    `percentile_approx` returns input values with rank error at most
    `1 / accuracy`; no rows when there are no lengths.
    """
    estimate = lengths.agg(
        F.percentile_approx("total_words", list(quantiles), accuracy).alias("values")
    )
    paired = estimate.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("values").alias("total_words"))
        ).alias("q")
    )
    return paired.select(
        F.col("q.quantile").alias("quantile"), F.col("q.total_words").cast("bigint").alias("total_words")
    ).where(F.col("total_words").isNotNull())
