"""Graph computations on the similarity graph and the influence network.

* `similar_pairs_above` finds every pair of books with cosine at least a
  threshold by prefix filtering: it scores only pairs that share one of the rare
  terms that a vector can't reach the threshold without, and misses none.
* `connected_components` labels the components of any edge list in few rounds,
  checkpointing each one to cut the lineage; `connected_groups` applies it to books.
* `influence_rank` and `influence_descendants` use the fact that in the
  influence network all authors of one first year are interchangeable, so both
  reduce to the year histogram (at most 10,000 rows).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import tiles
from quire.operators.network import year_degrees, year_histogram
from quire.operators.similarity import SCORE_DECIMALS, unit_vectors
from quire.session import saved


def similar_pairs_above(postings: DataFrame, threshold: float) -> DataFrame:
    """`(book_a, book_b, cosine_similarity)` for every pair with cosine `>= threshold`.

    Vectors are scaled to unit length and their terms put in one order, rarest
    first.  A term stays in a vector's prefix while the terms from it to the end
    still have norm `>= threshold`; the remaining suffix has norm below the
    threshold.  Two vectors that reach the threshold share a term of the prefix
    (otherwise the shared weight, all in a suffix, would stay below it by
    Cauchy-Schwarz).  So looking up prefixes finds every such pair, and only
    those that can reach the threshold get an exact score.
    """
    return tiles.close_pairs(unit_vectors(postings), threshold, "cosine_similarity")


def pairs_from_rounded(postings: DataFrame, threshold: float) -> DataFrame:
    """All pairs whose cosine, rounded as for ranking, is at least `threshold`."""
    close = similar_pairs_above(postings, threshold - 10.0**-SCORE_DECIMALS)
    return close.where(F.round("cosine_similarity", SCORE_DECIMALS) >= F.lit(threshold))


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of an undirected edge list `(a, b)`.

    `component` is the component's smallest node.  Each round links every node's
    larger neighbours, then its smaller ones, to the smallest node in its reach.
    That shortens paths as well as it merges stars, so the rounds grow with the
    logarithm of a component's size, also for long chains.  The edges are
    saved once in each round, and each step only needs a minimum for each node,
    which is found before the shuffle.  Both columns must have the same type.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where(F.col("b") > F.col("a")).join(smallest, "a")
        linked = larger.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = linked.groupBy("a").agg(F.min("b").alias("root"))
        to_root = F.explode(F.array("a", "b")).alias("a")
        edges = linked.join(roots, "a").select(to_root, F.col("root").alias("b"))
        edges = saved(edges.where(F.col("a") != F.col("b")).distinct())
        last, state = state, edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    own = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)


def connected_groups(edges: DataFrame) -> DataFrame:
    """`(file_name, group_id, group_size)` for every book of a list of similar pairs.

    `edges` has `(book_a, book_b)`; a group's id is its smallest book name.
    """
    labels = connected_components(edges.select(F.col("book_a").alias("a"), F.col("book_b").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("file_name"), F.col("component").alias("group_id"), "group_size"
    )


def _year_rank(damping: float, years: int):
    def solve(hist: pd.DataFrame) -> pd.DataFrame:
        hist = hist.sort_values("year")
        year, count = hist["year"].to_numpy(), hist["authors"].to_numpy(dtype="float64")
        first, end = np.searchsorted(year, year - years), np.searchsorted(year, year + years, side="right")
        authors = np.concatenate([[0.0], np.cumsum(count)])
        out = authors[end] - authors[np.arange(len(year)) + 1]
        rank, sent = np.ones(len(year)), np.zeros(len(year) + 1)
        for i in range(len(year)):
            rank[i] += damping * (sent[i] - sent[first[i]])
            sent[i + 1] = sent[i] + (count[i] * rank[i] / out[i] if out[i] else 0.0)
        return pd.DataFrame({"year": year.astype("int32"), "rank": rank / (rank * count).sum()})

    return solve


def influence_rank(first_years: DataFrame, years: int = 5, damping: float = 0.85) -> DataFrame:
    """`(author, rank)`: PageRank of the influence network, dangling mass spread evenly.

    All authors of a first year have the same in- and out-links, so they share
    one rank, found on the year histogram (at most 10,000 rows, one task).
    Links only lead to later years, so one pass over ascending years gives
    every rank up to a constant factor, and the ranks are scaled to sum to 1.
    They are then broadcast back to the authors by year.
    """
    hist = year_histogram(first_years).withColumn("all_years", F.lit(1))
    solved = hist.groupBy("all_years").applyInPandas(
        lambda pdf: _year_rank(damping, max(years, 0))(pdf[["year", "authors"]]), "year int, rank double"
    )
    return first_years.join(F.broadcast(solved), first_years["first_year"] == solved["year"]).select(
        "author", "rank"
    )


def influence_descendants(first_years: DataFrame, years: int = 5) -> DataFrame:
    """`(author, descendants, depth)`: authors reachable by chains of influence edges.

    Each step moves to a later year at most `years` ahead, so from year y the
    reachable years are the later populated years up to the first gap between
    populated years wider than `years`.  The longest chain visits each of them.
    Both counts come from windows over the year histogram, split into runs at
    the wide gaps.
    """
    degrees = year_degrees(first_years, years)
    ordered = Window.orderBy("year")
    gaps = degrees.withColumn("gap", F.col("year") - F.lag("year").over(ordered))
    runs = gaps.withColumn(
        "run", F.sum(F.when(F.col("gap") > years, 1).otherwise(0)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    later = Window.partitionBy("run").orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    reach = runs.select(
        "year",
        F.coalesce(F.sum("authors").over(later), F.lit(0)).cast("bigint").alias("descendants"),
        F.coalesce(F.count(F.lit(1)).over(later), F.lit(0)).cast("int").alias("depth"),
    )
    if years < 1:
        reach = reach.select("year", F.lit(0).cast("bigint").alias("descendants"), F.lit(0).alias("depth"))
    return first_years.join(F.broadcast(reach), first_years["first_year"] == reach["year"]).select(
        "author", "descendants", "depth"
    )
