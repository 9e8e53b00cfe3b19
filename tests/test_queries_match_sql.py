"""Every named query with a SQL statement returns exactly what that statement returns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quire.plans import  similarity, similarity_sql
from tests.oracle import assert_matches


def _folders(root):
    names = ["sf0.01", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


def test_book_vectors_flatten_to_top_terms(spark, medium):
    vectors = similarity.book_vectors(spark, medium)
    flat = vectors.select("file_name", F.posexplode("tfidf_vector").alias("pos", "entry")).select(
        "file_name", F.col("entry.word").alias("word"), F.col("entry.tfidf").alias("tfidf")
    )
    assert_matches(flat, medium, similarity_sql.BOOK_VECTORS_FLAT)
