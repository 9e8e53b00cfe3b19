"""TF-IDF weighting of book terms and the per-book truncated vectors.

Shuffle plan of `weighted_terms`, the core of every similarity job:

1. `term_counts` aggregates partially in each task, then shuffles on
   `(file_name, word)`; repeated reads of one file name merge here.  The counts are
   stored, so no text is tokenized twice.
2. The document frequency is counted on the same rows, with a partial count
   in each task, stored, and joined back on `word`.  Spark knows its size by then and
   sends it to all tasks if it is small, so the counts aren't shuffled by word.
   Otherwise the join can be split, so a word that most books have doesn't end up in one task.
3. One shuffle on `file_name` serves the book total, the top-k rank and the
   vector norm, which are all windows over the same partitioning.

N, the number of loaded books, enters as a scalar subquery: it is computed once
and never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import END_MARKER, START_MARKER, is_content_word, term_candidates
from quire.session import fresh_location, release_shuffles, stored

DEFAULT_TERMS_PER_BOOK = 200


def book_bodies(books: DataFrame) -> DataFrame:
    """`(file_name, body)`: each loaded book without front matter and footer.

    The marker positions are computed in their own projections, so each text
    is searched once for each marker.
    """
    rest = F.lit(2147483647)
    text = F.col("text")
    located = books.select(
        "file_name", "text", F.instr(text, START_MARKER).alias("start_at")
    ).select(
        "file_name",
        "text",
        "start_at",
        F.instr(text.substr(F.col("start_at"), rest), "\n").alias("line_end"),
    )
    cut = F.col("start_at") + F.col("line_end")
    headless = located.select(
        "file_name",
        F.when((F.col("start_at") > 0) & (F.col("line_end") > 0), text.substr(cut, rest))
        .otherwise(text)
        .alias("head_cut"),
    ).select("file_name", "head_cut", F.instr(F.col("head_cut"), END_MARKER).alias("end_at"))
    body = F.when(
        F.col("end_at") > 0, F.col("head_cut").substr(F.lit(1), F.col("end_at") - 1)
    ).otherwise(F.col("head_cut"))
    return headless.select("file_name", body.alias("body"))


def book_terms(books: DataFrame) -> DataFrame:
    """`(file_name, word)`: one row per content-word occurrence of each body."""
    words = book_bodies(books).select(
        "file_name", F.explode(term_candidates(F.col("body"))).alias("word")
    )
    return words.where(is_content_word(F.col("word")))


def term_counts(terms: DataFrame) -> DataFrame:
    """`(file_name, word, word_freq)`: occurrences per book and term."""
    return terms.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("word_freq"))


def book_lengths(counts: DataFrame) -> DataFrame:
    """`(file_name, total_words)`: terms per book after cleaning and filtering."""
    return counts.groupBy("file_name").agg(F.sum("word_freq").alias("total_words"))


def doc_frequency(counts: DataFrame) -> DataFrame:
    """`(word, doc_freq)`: number of distinct file names containing each term."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))


def book_count(books: DataFrame) -> Column:
    """N, the number of loaded books, as a scalar subquery expression."""
    return books.select(F.count(F.lit(1))).scalar()


def idf(doc_freq: DataFrame, n_books: Column) -> DataFrame:
    """`(word, idf)` with `idf = ln((N + 1) / (doc_freq + 1)) + 1`; always at least 1."""
    return doc_freq.select(
        "word",
        (F.log((n_books + F.lit(1)) / (F.col("doc_freq") + F.lit(1))) + F.lit(1.0)).alias("idf"),
    )


def term_frequency(counts: DataFrame) -> DataFrame:
    """`(file_name, word, tf)` with `tf = word_freq / total_words`; sums to 1 per book."""
    total = F.sum("word_freq").over(Window.partitionBy("file_name"))
    return counts.select("file_name", "word", (F.col("word_freq") / total).alias("tf"))


def tfidf(tf: DataFrame, weights: DataFrame) -> DataFrame:
    """`(file_name, word, tfidf)` with `tfidf = tf * idf`; no terms are cut."""
    return tf.join(weights, "word").select(
        "file_name", "word", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def _heaviest_first() -> Window:
    return Window.partitionBy("file_name").orderBy(F.desc("tfidf"), F.asc("word"))


def top_terms(weights: DataFrame, k: int = DEFAULT_TERMS_PER_BOOK) -> DataFrame:
    """Each book's `k` heaviest terms, ties broken by word in byte order.

    `row_number` filtered to `<= k` plans as a per-group limit, so each task
    trims its groups to `k` rows before the final sort.
    """
    ranked = weights.withColumn("term_rank", F.row_number().over(_heaviest_first()))
    return ranked.where(F.col("term_rank") <= k).drop("term_rank")


def weighted_terms(books: DataFrame, k: int = DEFAULT_TERMS_PER_BOOK) -> DataFrame:
    """Kept terms with their norms: `(file_name, word, tfidf, norm)`.

    Equals `top_terms(tfidf(term_frequency(...), idf(...)), k)` with `norm`, the
    Euclidean length of the book's kept weights, attached to every row.  See
    `kept_terms_from_counts` for the shuffle plan.
    """
    counts = stored(term_counts(book_terms(books)), fresh_location(books.sparkSession, "term-counts"))
    return kept_terms_from_counts(counts, book_count(books), k)


def kept_terms_from_counts(
    counts: DataFrame, n_books: Column, k: int = DEFAULT_TERMS_PER_BOOK
) -> DataFrame:
    """Kept terms with norms from term counts and the number of loaded books.

    The counts are read twice, first for the document frequencies, so they are best
    stored.  The book total, the rank and the norm share one shuffle on `file_name`.
    """
    spark = counts.sparkSession
    frequency = stored(doc_frequency(counts), fresh_location(spark, "document-frequency"))
    release_shuffles(spark)
    weighted = counts.join(idf(frequency, n_books), "word")
    per_book = Window.partitionBy("file_name")
    with_tf = weighted.select(
        "file_name",
        "word",
        ((F.col("word_freq") / F.sum("word_freq").over(per_book)) * F.col("idf")).alias("tfidf"),
    )
    kept = top_terms(with_tf, k)
    return kept.withColumn("norm", F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(per_book)))


def vector_norms(kept: DataFrame) -> DataFrame:
    """`(file_name, norm)`: length of each truncated vector, from kept terms only."""
    return kept.groupBy("file_name").agg(
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm")
    )


def book_vectors(kept: DataFrame) -> DataFrame:
    """`(file_name, tfidf_vector)` with the kept `(tfidf, word)` pairs, heaviest first.

    A vector holds at most `k` elements, so collecting one per book is bounded.
    Sorting on `(-tfidf, word)` orders by weight descending, then word.
    """
    packed = kept.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("tfidf")).alias("key"), "word", "tfidf"))).alias(
            "entries"
        )
    )
    vector = F.transform(
        F.col("entries"), lambda e: F.struct(e["tfidf"].alias("tfidf"), e["word"].alias("word"))
    )
    return packed.select("file_name", vector.alias("tfidf_vector")).orderBy("file_name")


def kept_terms(vectors: DataFrame) -> DataFrame:
    """`(file_name, word, tfidf, norm)`: the rows that `book_vectors` packed."""
    squares = F.aggregate("tfidf_vector", F.lit(0.0), lambda total, term: total + term["tfidf"] * term["tfidf"])
    return vectors.select("file_name", F.sqrt(squares).alias("norm"), F.inline("tfidf_vector"))


def book_vector_lookup(vectors: DataFrame, book: str = "10.txt") -> DataFrame:
    """The vector of one named book, matched exactly; no rows when it is absent."""
    return vectors.where(F.col("file_name") == F.lit(book))


def top_tf(tf: DataFrame, n: int = 10) -> DataFrame:
    """The `n` highest term frequencies of the corpus."""
    return tf.orderBy(F.desc("tf"), F.asc("file_name"), F.asc("word")).limit(n)


def top_idf(weights: DataFrame, n: int = 10) -> DataFrame:
    """The `n` rarest terms by inverse document frequency."""
    return weights.orderBy(F.desc("idf"), F.asc("word")).limit(n)


def top_tfidf(weights: DataFrame, n: int = 20) -> DataFrame:
    """The `n` heaviest TF-IDF weights of the corpus, before the per-book cut."""
    return weights.orderBy(F.desc("tfidf"), F.asc("file_name"), F.asc("word")).limit(n)
