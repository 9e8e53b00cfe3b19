"""Comparing vectors tile by tile gives what comparing every two of them gives, and shuffles no pairs."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quire.operators import graphs, similarity, tfidf


@pytest.fixture(scope="module")
def books():
    """Vectors of 60 invented books: common and rare words, near copies, and three exact copies."""
    draw = random.Random(5)
    vectors = {}
    for i in range(57):
        words = {f"common{draw.randrange(6)}" for _ in range(4)} | {f"rare{draw.randrange(80)}" for _ in range(6)}
        vectors[f"{i}.txt"] = {word: draw.uniform(0.1, 2.0) for word in sorted(words)}
        if i % 5 == 4:
            vectors[f"{i}.txt"] = {word: w * draw.uniform(0.8, 1.2) for word, w in vectors[f"{i - 1}.txt"].items()}
    return vectors | {f"copy{i}.txt": dict(vectors["7.txt"]) for i in range(3)}


@pytest.fixture(scope="module")
def postings(spark, books):
    rows = [(name, word, w, math.hypot(*terms.values())) for name, terms in books.items() for word, w in terms.items()]
    return spark.createDataFrame(rows, "file_name string, word string, tfidf double, norm double").localCheckpoint()


@pytest.fixture(scope="module")
def scores(books):
    found = {}
    for a, b in combinations(sorted(books), 2):
        x, y = books[a], books[b]
        if x.keys() & y.keys():
            found[a, b] = sum(x[w] * y[w] for w in x.keys() & y.keys()) / math.hypot(*x.values()) / math.hypot(*y.values())
    return found


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_all_pairs_leave_their_task_only_as_results(postings, scores):
    pairs = similarity.cosine_similarity(postings, block_size=20)
    assert _exchanges(pairs) == 1
    assert {(r.book_a, r.book_b): r.cosine_similarity for r in pairs.collect()} == pytest.approx(scores)


def test_close_pairs_are_scored_where_they_are_found(postings, scores):
    pairs = graphs.similar_pairs_above(postings, 0.8)
    assert _exchanges(pairs) == 1
    expected = {pair: score for pair, score in scores.items() if score >= 0.8}
    assert len(expected) > 6
    assert {(r.book_a, r.book_b): r.cosine_similarity for r in pairs.collect()} == pytest.approx(expected)


def test_best_pairs_and_nearest_books_break_ties_by_name(postings, books, scores):
    order = lambda item: (-round(item[1], 9), item[0])
    best = similarity.top_similar_pairs(postings, 9, block_size=20).collect()
    assert [(r.book_a, r.book_b) for r in best] == [pair for pair, _ in sorted(scores.items(), key=order)[:9]]
    nearest = {(r.file_name, r["rank"]): r.other_book for r in similarity.all_nearest_books(postings, 3, block_size=20).collect()}
    expected = {}
    for book in books:
        others = {(b if a == book else a): score for (a, b), score in scores.items() if book in (a, b)}
        expected |= {(book, i): other for i, (other, _) in enumerate(sorted(others.items(), key=order)[:3], 1)}
    assert nearest == expected


def test_terms_are_only_shuffled_by_book_if_words_are_few(spark):
    books = spark.createDataFrame([("a.txt", "old clock, old tower"), ("b.txt", "the clock")], "file_name string, text string")
    plan = tfidf.weighted_terms(books)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(file_name" in plan and "Exchange hashpartitioning(word" not in plan
