"""Hand-worked cases for the extraction, tokenizing, weighting and network rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators import authors as au
from quire.operators import network as nw
from quire.operators import similarity as sim
from quire.operators import tfidf as tf
from quire.operators import wordcount as wc


def _books(spark, rows):
    return spark.createDataFrame(rows, "file_name string, text string")


def test_word_count_rules(spark):
    lines = spark.createDataFrame(
        [("a", "The cat, the CAT."), ("a", "Don't re-run 2x -- the end!"), ("a", ""), ("b", "naïve cat"),
         ("b", "tab\tand\x0bvtab\u00a0nbsp")],
        "path string, line string",
    )
    got = {r.word: r["count"] for r in wc.word_count(lines).collect()}
    assert got == {
        "2x": 1, "CAT": 1, "Dont": 1, "The": 1, "cat": 2, "end": 1, "nave": 1, "rerun": 1, "the": 2,
        "tab": 1, "and\x0bvtabnbsp": 1,
    }


HEADER_CASES = [
    ("TITLE:  Salt Roads \r\n", "title", "Salt Roads"),
    ("Title: Salt\n  Roads\n", "title", "Salt"),
    ("Title:\nAuthor: Ada\n", "title", "Author: Ada"),
    ("Subtitle: Two\nTitle: One\n", "title", "Two"),
    ("Title : Salt\n", "title", None),
    ("Title:\tTabbed\t\n", "title", "Tabbed\t"),
    ("Release Date: May 2, 2004 [EBook #1234]\n", "release_date", "May 2, 2004"),
    ("Release Date: undated [EBook #1234]\n", "release_date", "undated"),
    ("Release Date: [EBook #1234]\n", "release_date", "[EBook #1234]"),
    ("Release date : 2001\n", "release_date", None),
    ("Language: Middle English\n", "language", "Middle"),
    ("Language: Français\n", "language", "Fran"),
    ("Character set encoding: ISO-8859-1\n", "encoding", "ISO-8859-1"),
    ("Charset : ISO Latin-1\n", "encoding", "ISO"),
    ("plain prose", "title", None),
]


@pytest.mark.parametrize(
    "text,author",
    [
        ("Authors : Ada and Ben\n", "Ada and Ben"),
        ("Author: VARIOUS\n", None),
        ("Author: Anonymous Monk\n", "Anonymous Monk"),
        ("Coauthor: Cy\n", "Cy"),
        ("Author: n/a\n", None),
        ("no author line", None),
    ],
)
def test_authors(spark, text, author):
    row = au.book_authors(_books(spark, [("x.txt", text + "Release date : 2001\n")])).collect()[0]
    assert row.author == author
    assert row.release_year == 2001


START = "*** START OF THE OPEN SHELF EBOOK X ***"
END = "*** END OF THE OPEN SHELF EBOOK X ***"


@pytest.mark.parametrize(
    "text,terms",
    [
        (f"front\n{START}\nbody\n{END}\nback", ["body"]),
        (f"front\n{START}\nbody", ["body"]),
        (f"front body\n{END}\nback", ["front", "body"]),
        ("front\n*** START OF THIS OPEN SHELF EBOOK ***\nbody", ["front", "start", "open", "shelf", "ebook", "body"]),
        ("Don't re-run 2x naïve", ["don", "run"]),
        ("The theme, an ox, one bone", ["theme", "bone"]),
        (f"no line end {START}", ["line", "end", "start", "open", "shelf", "ebook"]),
    ],
)
def test_body_terms(spark, text, terms):
    got = [r.word for r in tf.book_terms(_books(spark, [("x.txt", text)])).collect()]
    assert got == terms


@pytest.fixture
def small_corpus(spark):
    return _books(
        spark,
        [
            ("10.txt", "The whale, the WHALE and a ship!"),
            ("2.txt", "Whale; storm at sea."),
            ("9.txt", "Ship ship ship. Storm"),
            ("30.txt", "Garden roses"),
            ("40.txt", "It is so 42."),
        ],
    )


def test_tfidf_weights_and_cosines(spark, small_corpus):
    kept = {(r.file_name, r.word): (r.tfidf, r.norm) for r in tf.weighted_terms(small_corpus).collect()}
    assert kept[("10.txt", "whale")][0] == pytest.approx(1.128765, abs=1e-6)
    assert kept[("2.txt", "sea")][0] == pytest.approx(0.699537, abs=1e-6)
    assert kept[("9.txt", "ship")][0] == pytest.approx(1.269860, abs=1e-6)
    assert kept[("30.txt", "garden")][1] == pytest.approx(1.483943, abs=1e-6)
    assert not any(name == "40.txt" for name, _ in kept)
    postings = tf.weighted_terms(small_corpus)
    cos = {(r.book_a, r.book_b): r.cosine_similarity for r in sim.cosine_similarity(postings).collect()}
    assert cos == pytest.approx({("10.txt", "2.txt"): 0.475632, ("10.txt", "9.txt"): 0.424264, ("2.txt", "9.txt"): 0.168161}, abs=1e-6)
    dots = {(r.book_a, r.book_b): r.dot_product for r in sim.pair_dot_products(postings).collect()}
    assert dots[("10.txt", "2.txt")] == pytest.approx(0.637055, abs=1e-6)
    two = {(r.book_a, r.book_b): r.cosine_similarity for r in sim.cosine_similarity(tf.weighted_terms(small_corpus, 2)).collect()}
    assert two == pytest.approx({("10.txt", "9.txt"): 0.424264, ("2.txt", "9.txt"): 0.198564}, abs=1e-6)
    assert sim.cosine_similarity(tf.weighted_terms(small_corpus, 1)).count() == 0
    assert [r.other_book for r in sim.similar_books(postings, "10.txt").collect()] == ["2.txt", "9.txt"]
    assert [r.other_book for r in sim.similar_books(postings, "9.txt").collect()] == ["10.txt", "2.txt"]
    for name in ("30.txt", "40.txt", "unknown.txt"):
        assert sim.similar_books(postings, name).count() == 0


def test_blocked_pair_join_equals_plain_join(spark, small_corpus):
    postings = tf.weighted_terms(small_corpus)
    plain = {(r.book_a, r.book_b): r.cosine_similarity for r in sim.cosine_similarity(postings).collect()}
    blocked = {(r.book_a, r.book_b): r.cosine_similarity for r in sim.cosine_similarity(postings, block_size=1).collect()}
    assert blocked == pytest.approx(plain, rel=1e-12)


@pytest.fixture
def authors(spark):
    rows = [("Ada", 2000), ("Ada", 2004), ("Ben", 2000), ("Cy", 2001), ("Di", 2005), ("Eve", 2006), ("Flo", 2020)]
    books = spark.createDataFrame(
        [(f"{i}.txt", a, y) for i, (a, y) in enumerate(rows)], "file_name string, author string, release_year int"
    )
    return au.author_first_year(books)


def test_network_example(spark, authors):
    edges = {(r.influencer, r.influenced, r.year_gap) for r in nw.influence_edges(authors, 5).collect()}
    assert edges == {("Ada", "Cy", 1), ("Ada", "Di", 5), ("Ben", "Cy", 1), ("Ben", "Di", 5), ("Cy", "Di", 4),
                     ("Cy", "Eve", 5), ("Di", "Eve", 1)}
    blocked = {(r.influencer, r.influenced, r.year_gap) for r in nw.influence_edges(authors, 5, block_size=1).collect()}
    assert blocked == edges
    degrees = [tuple(r) for r in nw.author_degrees(authors, 5).collect()]
    assert degrees == [("Cy", 2, 2, 4), ("Di", 1, 3, 4), ("Ada", 2, 0, 2), ("Ben", 2, 0, 2), ("Eve", 0, 2, 2),
                       ("Flo", 0, 0, 0)]
    summary = nw.degree_summary(nw.author_degrees(authors, 5)).collect()[0]
    assert summary.avg_in_degree == pytest.approx(7 / 6) and summary.max_in_degree == 3
    sweep = [(r.years, r.edge_count, r.avg_in_degree, r.is_selected) for r in nw.influence_sweep(authors).collect()]
    assert sweep == [(1, 3, 0.5, False), (2, 3, 0.5, False), (5, 7, 1.17, True), (10, 9, 1.5, False),
                     (20, 14, 2.33, False)]
    assert nw.edge_count(authors, 5).collect()[0][0] == 7
    assert nw.influence_edges(authors, 0).count() == 0
    first = [(r.influencer, r.influenced) for r in nw.earliest_edges(authors, 5, 3).collect()]
    assert first == [("Ada", "Cy"), ("Ada", "Di"), ("Ben", "Cy")]
