"""Cosine similarity of truncated TF-IDF vectors.

Whatever compares many books with many others works on tiles: each task adds up
the products of two blocks of books and passes on only the pairs that are asked for,
so no product and no unwanted pair is ever shuffled (see `quire.operators.tiles`).

Weights are scaled to unit length before pairing, so the cosine needs no join
to a norm table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import tiles
from quire.operators.tiles import SCORE_DECIMALS
from quire.session import saved

DEFAULT_BLOCK_SIZE = 2048


def _ranking_score(score: Column) -> Column:
    """Scores compare after rounding to 9 decimals, so copies that differ only by
    summation noise tie and fall back to the name order."""
    return F.round(score, SCORE_DECIMALS)


def _unit_weight() -> Column:
    return F.col("tfidf") / F.col("norm")


def unit_vectors(postings: DataFrame) -> DataFrame:
    """`(file_name, words, weights)`: each book's vector scaled to length 1."""
    return tiles.sparse_vectors(postings, _unit_weight())


def pair_dot_products(postings: DataFrame, block_size: int = tiles.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """`(book_a, book_b, dot_product)` of the truncated vectors of books that share a kept term.

    `book_a < book_b` in binary order, and a book never pairs with itself.
    """
    return tiles.all_pairs(tiles.sparse_vectors(postings, F.col("tfidf")), "dot_product", block_size)


def cosine_similarity(postings: DataFrame, block_size: int = tiles.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """`(book_a, book_b, cosine_similarity)`: dot product over the product of norms.

    Weights are divided by their book's norm before pairing, so the pair sum is
    the cosine itself and no norm table is joined to the pairs.
    """
    return tiles.all_pairs(unit_vectors(postings), "cosine_similarity", block_size)


def top_similar_pairs(postings: DataFrame, n: int = 20, block_size: int = tiles.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The `n` most similar pairs, by rounded score, then names.  Other pairs stay in the tasks that score them."""
    return tiles.best_pairs(unit_vectors(postings), n, "cosine_similarity", block_size).orderBy(
        _ranking_score(F.col("cosine_similarity")).desc(), F.asc("book_a"), F.asc("book_b")
    ).limit(n)


def _block_counts(rows: DataFrame, name: str, block_size: int) -> DataFrame:
    """`(word, name)`: how many blocks of `block_size` rows each word's rows fill."""
    return rows.groupBy("word").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias(name))


def neighbour_scores(
    postings: DataFrame, queries: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, sources: DataFrame | None = None
) -> DataFrame:
    """`(query_book, other_book, cosine_similarity)` for a set of query books.

    `queries` has one column, `query_book`.  Only the query books' postings are
    multiplied with the index, so the work is the sum of their posting lengths,
    not the all-pairs product.  `sources`, a table with a `file_name` column, limits
    the books that are compared with them.  A query book never scores against itself.

    Where many books have a word, its postings are split into blocks.  Each side is
    copied once for each block of the other, so the index is copied only for
    words that more than `block_size` query books have.
    """
    unit = postings.select("file_name", "word", _unit_weight().alias("w"))
    index = unit if sources is None else unit.join(sources.select("file_name").distinct(), "file_name", "left_semi")
    wanted = queries.select(F.col("query_book").alias("file_name")).distinct()
    asked = unit.join(wanted, "file_name").select(F.col("file_name").alias("query_book"), "word", F.col("w").alias("wq"))
    split = _block_counts(asked, "n_asked", block_size).join(_block_counts(index, "n_index", block_size), "word")
    split = saved(split.where((F.col("n_asked") > 1) | (F.col("n_index") > 1)))

    def dealt(rows: DataFrame, book: str, own: str, other: str) -> DataFrame:
        counts = rows.join(split, "word", "left").select(
            *rows.columns, *[F.coalesce(f"n_{x}", F.lit(1)).alias(f"n_{x}") for x in (own, other)]
        )
        return counts.select(
            *rows.columns,
            F.pmod(F.xxhash64(book), F.col(f"n_{own}")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(f"{other}_block"),
        )

    left, right = dealt(asked, "query_book", "asked", "index"), dealt(index, "file_name", "index", "asked")
    matched = left.join(right, ["word", "asked_block", "index_block"]).where(F.col("file_name") != F.col("query_book"))
    return matched.groupBy("query_book", F.col("file_name").alias("other_book")).agg(
        F.sum(F.col("wq") * F.col("w")).alias("cosine_similarity")
    )


def similar_books(postings: DataFrame, book: str = "10.txt", n: int = 5) -> DataFrame:
    """`(other_book, cosine_similarity)`: the `n` books nearest to one named book.

    The book keeps at most `k` terms, so its postings are a bounded side that is
    broadcast to the index; the index is scanned once and never shuffled.
    """
    unit = postings.select("file_name", "word", _unit_weight().alias("w"))
    query_terms = F.broadcast(
        unit.where(F.col("file_name") == F.lit(book)).select("word", F.col("w").alias("wq"))
    )
    matched = unit.where(F.col("file_name") != F.lit(book)).join(query_terms, "word")
    scores = matched.groupBy(F.col("file_name").alias("other_book")).agg(
        F.sum(F.col("wq") * F.col("w")).alias("cosine_similarity")
    )
    return scores.orderBy(
        _ranking_score(F.col("cosine_similarity")).desc(), F.asc("other_book")
    ).limit(n)


def rank_neighbours(scores: DataFrame, key: str, n: Column | int | None = None) -> DataFrame:
    """Add `rank` (1 = nearest) within each `key`, by rounded score then other book.

    With `n` given, rows past rank `n` are dropped.
    """
    order = Window.partitionBy(key).orderBy(
        _ranking_score(F.col("cosine_similarity")).desc(), F.asc("other_book")
    )
    ranked = scores.withColumn("rank", F.row_number().over(order))
    if n is None:
        return ranked
    limit = n if isinstance(n, Column) else F.lit(n)
    return ranked.where(F.col("rank") <= limit)


def _ranked_nearest(asked: DataFrame, index: DataFrame, block_size: int) -> DataFrame:
    """`(query_book, rank, other_book, cosine_similarity)`: each asked book's `depth` nearest of the index."""
    any_year, label = F.lit(0), F.col("file_name").alias("label")
    found = tiles.nearest(
        asked.select("*", label, any_year.alias("first_year"), any_year.alias("last_year")),
        index.select("*", label, any_year.alias("year")),
        block_size,
    )
    found = found.join(asked.select(F.col("file_name").alias("query"), "depth"), "query")
    ranked = rank_neighbours(found.toDF("query_book", "other_book", "cosine_similarity", "depth"), "query_book", F.col("depth"))
    return ranked.select("query_book", "rank", "other_book", "cosine_similarity")


def nearest_books(
    postings: DataFrame, queries: DataFrame, sources: DataFrame | None = None, block_size: int = tiles.DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """`(query_book, rank, other_book, cosine_similarity)`: the `depth` nearest books of each query book.

    `queries` has `(query_book, depth)`, one row for each book.  `sources`, a table with a
    `file_name` column, limits the books that are compared with them.  A query book
    is never its own neighbour.
    """
    vectors = unit_vectors(postings)
    asked = saved(vectors.join(queries.withColumnRenamed("query_book", "file_name"), "file_name"))
    index = vectors if sources is None else vectors.join(sources.select("file_name").distinct(), "file_name", "left_semi")
    return _ranked_nearest(asked, index, block_size)


def all_nearest_books(postings: DataFrame, n: int = 5, block_size: int = tiles.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """`(file_name, rank, other_book, cosine_similarity)`: each book's `n` nearest books."""
    vectors = unit_vectors(postings)
    return _ranked_nearest(vectors.withColumn("depth", F.lit(n)), vectors, block_size).withColumnRenamed("query_book", "file_name")
