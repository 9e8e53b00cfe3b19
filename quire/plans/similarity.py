"""Named queries of the TF-IDF book similarity work.

`book_similarity_job` weights every book's terms, keeps the 200 heaviest per
book and scores every pair of books sharing a kept term.  Run as a program it
writes the pairs, the vectors and every side report to a new folder:

    python -m quire.plans.similarity BOOK_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import graphs as gr
from quire.operators import metadata as md
from quire.operators import sketches as sk
from quire.operators import similarity as sim
from quire.operators import tfidf as tf
from quire.plans.inputs import books_in, loaded_books
from quire.session import build_session, shared_folder
from quire.sources.sinks import write_reports
from quire.sources.tables import SIMILARITY_REQUESTS, read_table

QUERY_BOOK = "10.txt"
NEIGHBOURS = 5
TERMS_PER_BOOK = tf.DEFAULT_TERMS_PER_BOOK


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return tf.term_counts(tf.book_terms(loaded_books(spark, folder)))


def _idf(spark: SparkSession, folder: str) -> DataFrame:
    books = loaded_books(spark, folder)
    counts = tf.term_counts(tf.book_terms(books))
    return tf.idf(tf.doc_frequency(counts), tf.book_count(books))


def _tfidf(spark: SparkSession, folder: str) -> DataFrame:
    books = loaded_books(spark, folder)
    counts = tf.term_counts(tf.book_terms(books))
    weights = tf.idf(tf.doc_frequency(counts), tf.book_count(books))
    return tf.tfidf(tf.term_frequency(counts), weights)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept terms with norms `(file_name, word, tfidf, norm)`, the similarity index."""
    return tf.weighted_terms(loaded_books(spark, folder), TERMS_PER_BOOK)


def book_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded book cut down to its body."""
    return tf.book_bodies(loaded_books(spark, folder))


def book_terms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per content-word occurrence of each body."""
    return tf.book_terms(loaded_books(spark, folder))


def book_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Terms per book after cleaning and filtering."""
    return tf.book_lengths(_counts(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per book and term."""
    return _counts(spark, folder)


def doc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of books containing each term."""
    return tf.doc_frequency(_counts(spark, folder))


def idf(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of each term."""
    return _idf(spark, folder)


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each term's share of its book's terms."""
    return tf.term_frequency(_counts(spark, folder))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of every term of every book."""
    return _tfidf(spark, folder)


def top_tf(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest term frequencies."""
    return tf.top_tf(term_frequency(spark, folder), 10)


def top_idf(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rarest terms."""
    return tf.top_idf(_idf(spark, folder), 10)


def top_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty heaviest weights before the per-book cut."""
    return tf.top_tfidf(_tfidf(spark, folder), 20)


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's 200 heaviest terms."""
    return postings(spark, folder).select("file_name", "word", "tfidf")


def book_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's kept terms packed as one sparse vector."""
    return tf.book_vectors(postings(spark, folder))


def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each book's truncated vector."""
    return postings(spark, folder).select("file_name", "norm").dropDuplicates(["file_name"])


def book_vector_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The vector of `10.txt`."""
    kept = postings(spark, folder).where(F.col("file_name") == F.lit(QUERY_BOOK))
    return tf.book_vectors(kept)


def pair_dot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Dot products of every pair of books sharing a kept term."""
    return sim.pair_dot_products(postings(spark, folder))


def cosine_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of every pair of books sharing a kept term."""
    return sim.cosine_similarity(postings(spark, folder))


def book_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pair scores the similarity job delivers."""
    return cosine_similarity(spark, folder)


def top_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most similar pairs."""
    return sim.top_similar_pairs(postings(spark, folder), 20)


def similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """The five books nearest to `10.txt`."""
    return sim.similar_books(postings(spark, folder), QUERY_BOOK, NEIGHBOURS)


def all_nearest_books(spark: SparkSession, folder: str) -> DataFrame:
    """Every book's five nearest books."""
    return sim.all_nearest_books(postings(spark, folder), NEIGHBOURS)


def near_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of differently named books scoring at least 0.95."""
    return gr.pairs_from_rounded(postings(spark, folder), 0.95)


def similarity_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to the logged nearest-book requests."""
    from quire.operators.requests import answer_requests, screen_requests

    requests = screen_requests(read_table(spark, folder, SIMILARITY_REQUESTS))
    return answer_requests(postings(spark, folder), requests.accepted)


def approx_book_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of book length in terms."""
    return sk.approx_length_quantiles(book_lengths(spark, folder))


def approx_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs scoring at least 0.8, found by prefix filtering instead of all pairs."""
    return gr.similar_pairs_above(postings(spark, folder), 0.8)


def similar_book_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of books linked by rounded cosine of at least 0.9."""
    return gr.connected_groups(gr.pairs_from_rounded(postings(spark, folder), 0.9))


@dataclass
class SimilarityReport:
    """Everything the similarity job delivers, as lazy DataFrames."""

    similarity: DataFrame
    corpus_size: DataFrame
    book_lengths: DataFrame
    top_tf: DataFrame
    top_idf: DataFrame
    top_tfidf: DataFrame
    book_vectors: DataFrame
    vector_count: DataFrame
    top_similar_pairs: DataFrame
    similar_books: DataFrame


def analyse_similarity(
    books: DataFrame, k: int = TERMS_PER_BOOK, book: str = QUERY_BOOK, n: int = NEIGHBOURS
) -> SimilarityReport:
    """Tokenize once and derive every output of the similarity job.

    Term counts and the kept postings are persisted: the side outputs and the
    pair join all read them, and recomputing would tokenize every book again.
    Scored pairs are only written as the report of all pairs; the others find theirs
    without them.
    """
    counts = tf.term_counts(tf.book_terms(books)).persist(StorageLevel.MEMORY_AND_DISK)
    weights = tf.idf(tf.doc_frequency(counts), tf.book_count(books))
    freq = tf.term_frequency(counts)
    all_weights = tf.tfidf(freq, weights)
    kept = tf.top_terms(all_weights, k)
    per_book = kept.groupBy("file_name").agg(
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm")
    )
    index = kept.join(per_book, "file_name").persist(StorageLevel.MEMORY_AND_DISK)
    vectors = tf.book_vectors(index)
    return SimilarityReport(
        similarity=sim.cosine_similarity(index),
        corpus_size=md.corpus_size(books),
        book_lengths=tf.book_lengths(counts),
        top_tf=tf.top_tf(freq, 10),
        top_idf=tf.top_idf(weights, 10),
        top_tfidf=tf.top_tfidf(all_weights, 20),
        book_vectors=vectors,
        vector_count=vectors.agg(F.count(F.lit(1)).alias("vector_count")),
        top_similar_pairs=sim.top_similar_pairs(index, 20),
        similar_books=sim.similar_books(index, book, n),
    )


def language_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Declared language learned from body text and predicted for every book."""
    from quire.operators.language import language_classifier as classify

    return classify(loaded_books(spark, folder))


def book_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's topic among eight k-means clusters of the truncated vectors."""
    from quire.operators.topics import book_topic_clusters as clusters

    shared_folder(spark)
    return clusters(postings(spark, folder))


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m quire.plans.similarity BOOK_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = build_session(app_name="book similarity")
    write_reports(analyse_similarity(books_in(spark, argv[0])), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
