"""Search, phrases, related words, authorship and history on small invented books."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from quire.operators import authors, phrases, search, similarity, tfidf
from quire.plans import discovery


def test_search_reads_only_its_words_folders(spark, small, scratch_dir):
    path = f"{scratch_dir}/index"
    books = discovery.loaded_books(spark, small)
    discovery.index_books(books, path)
    found = search.search_index(spark, path, "The WELL-known, known clock!")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan or "PartitionFilters: [folder" in plan
    assert "In(word" in plan
    same = search.search_index(spark, path, "clock known well")
    assert found.collect() == same.collect() and found.count() > 0
    assert search.search_index(spark, path, "the of x").count() == 0
    assert search.search_index(spark, path, "").count() == 0
    assert [r["rank"] for r in found.orderBy("rank").collect()] == list(range(1, found.count() + 1))


def test_collocations_spread_a_common_first_word(spark):
    rows = [(f"the w{i % 900}",) for i in range(9000)] + [("sea the",)] * 6 + [("x y",)] * 7 + [("",), ("alone",)]
    pairs = phrases.word_pairs(spark.createDataFrame(rows, "line string"))
    totals = phrases._word_totals(pairs, "first_word", "second_word", "n_first", 64)
    parts = totals.where("first_word = 'the'").collect()
    assert len(parts) == 64 and {r.n_first for r in parts} == {9000}
    found = {(r.first_word, r.second_word): (r["count"], r.lift) for r in phrases.collocations(pairs).collect()}
    n = 9013
    assert found[("x", "y")] == (7, pytest.approx(7 * n / 49))
    assert found[("the", "w5")] == (10, pytest.approx(10 * n / (9000 * 10)))
    assert found[("sea", "the")] == (6, pytest.approx(6 * n / 36))
    assert phrases.collocations(phrases.word_pairs(spark.createDataFrame([], "line string"))).count() == 0


def _book(author: str, year: int, body: str) -> str:
    return f"Author: {author}\nRelease Date: {year}\n*** START OF THE OPEN SHELF EBOOK ***\n{body}"


def test_quotations_compare_words_not_only_hashes(spark, monkeypatch):
    shared = "the old clock struck nine in the hall"
    rows = [
        ("1.txt", _book("Ann", 2001, f"one {shared} two")),
        ("2.txt", _book("Bo", 1999, shared.upper().replace(" ", "\r\n- "))),
        ("2.txt", _book("Bo", 1999, shared.upper().replace(" ", "\r\n- "))),
        ("3.txt", _book("Ann", 1990, "a b c d e f g h i")),
        ("4.txt", _book("Ann", 1991, "a b c d e f g h i")),
        ("5.txt", _book("Unknown", 1980, shared)),
    ]
    books = spark.createDataFrame(rows, "file_name string, text string")
    expected = [(shared, 2, 2, 1999, "Bo")]
    assert [tuple(r) for r in phrases.shared_passages(books).collect()] == expected
    # With one hash for all windows, every window is a candidate and only the words decide.
    monkeypatch.setattr(phrases.F, "xxhash64", lambda *columns: F.lit(7).cast("long") if len(columns) == 8 else F.hash(*columns).cast("long"))
    assert [tuple(r) for r in phrases.shared_passages(books).collect()] == expected


def test_context_pairs_are_counted_once_for_both_orders(spark):
    pairs = phrases.context_pairs(spark.createDataFrame([(["b", "a", "a"],), (["a", "b"],), ([],)], "terms array<string>"), 2)
    found = {(r.first_word, r.second_word): r["count"] for r in pairs.collect()}
    assert found == {("a", "b"): 3, ("b", "a"): 3, ("a", "a"): 2}
    assert pairs._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_synonyms_find_each_other(spark):
    """Half of the mentions of five invented words are replaced by a second word for the same thing."""
    draw = random.Random(3)
    topics = {t: [f"{t}{c}{d}" for c in "abcde" for d in "klm"] for t in ("sea", "hill", "inn", "farm", "mine")}
    rows = []
    for number in range(60):
        words = []
        for _ in range(150):
            topic = draw.choice(list(topics))
            words += [*draw.sample(topics[topic], 2), draw.choice([f"first{topic}", f"second{topic}"]), *draw.sample(topics[topic], 2), "the"]
        rows.append((f"{number}.txt", " ".join(words)))
    found = phrases.related_words(spark.createDataFrame(rows, "file_name string, text string"), 3)
    nearest = {r.word: r.related_word for r in found.where("rank = 1").collect()}
    pairs = [(f"first{t}", f"second{t}") for t in topics] + [(f"second{t}", f"first{t}") for t in topics]
    assert sum(nearest[a] == b for a, b in pairs) >= 8


def test_three_names_give_three_pairs(spark):
    rows = [
        ("1.txt", "Kel Varo and  Bo Sande\tAND Ferdinand Orm"),
        ("2.txt", "Bo Sande and Kel Varo"),
        ("2.txt", "Bo Sande and Kel Varo"),
        ("3.txt", "Bo Sande and and Bo Sande and unknown"),
        ("4.txt", "Ferdinand Orm"),
        ("5.txt", None),
    ]
    found = authors.author_collaborations(spark.createDataFrame(rows, "file_name string, author string")).collect()
    assert sorted(map(tuple, found)) == [("Bo Sande", "Ferdinand Orm", 1), ("Bo Sande", "Kel Varo", 2), ("Ferdinand Orm", "Kel Varo", 1)]


def test_neighbour_search_copies_the_small_side(spark):
    """Three requested books and 400 others that share one word: the index is not copied."""
    rows = [(f"{i}.txt", "word", 1.0, 1.0) for i in range(403)]
    index = spark.createDataFrame(rows, "file_name string, word string, tfidf double, norm double")
    asked = spark.createDataFrame([("0.txt",), ("1.txt",), ("2.txt",)], "query_book string")
    scores = similarity.neighbour_scores(index, asked, block_size=50)
    assert scores.count() == 3 * 402
    blocks = similarity._block_counts(index.join(asked, F.col("file_name") == F.col("query_book")), "n", 50).collect()
    assert [r.n for r in blocks] == [1]
