"""Word use, revisions and the author register on small invented books."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from quire.operators import register, revisions, usage
from quire.operators.authors import book_authors
from quire.operators.tfidf import book_bodies
from quire.plans import register as register_job
from quire.plans.discovery import concordance, word_trends

BOOKS = "file_name string, text string"


def _book(author: str, body: str, year: str = "2001") -> str:
    return f"Author: {author}\nRelease Date: {year}\n*** START OF THE OPEN SHELF EBOOK ***\n{body}"


def _places(body: str, words: list[str], width: int) -> list[tuple]:
    """Every occurrence of the words, found by walking over the runs of letters."""
    runs, start = [], None
    for i, letter in enumerate(body + " "):
        if unicodedata.category(letter).startswith("L"):
            start = i if start is None else start
        elif start is not None:
            runs.append((start, i))
            start = None
    plain = lambda word: re.sub("[A-Z]", lambda m: m.group().lower(), word)
    even = lambda text: re.sub("[ \t\n\v\f\r]+", " ", text)
    found = []
    for i in range(len(runs) - len(words) + 1):
        if [plain(body[a:b]) for a, b in runs[i : i + len(words)]] == words:
            a, b = runs[i][0], runs[i + len(words) - 1][1]
            found.append((a, even(body[max(a - width, 0) : a]), even(body[a:b]), even(body[b : b + width])))
    return found


def test_concordance_of_odd_phrases(spark):
    body = "a A\r\na,unwell-known 😀 Well \n\n known\tÉté été. wellknown well9known"
    current = spark.createDataFrame([("/x/1.txt", body), ("/x/_2.txt", body), ("/x/3.txt", "")], "path string, text string")
    for search, words in (("a a", ["a", "a"]), ("WELL known", ["well", "known"]), ("été", ["été"]), ("known", ["known"])):
        found = [tuple(r)[1:] for r in usage.concordance(current, search, 5).orderBy("position").collect()]
        assert found == _places(body, words, 5) and found
    assert usage.concordance(current, "9 -").count() == 0


def test_keywords_and_authorship_ignore_repeated_reads(spark):
    rows = [
        ("1.txt", _book("Ann", "whale " * 30 + "the sea")),
        ("2.txt", _book("Ann", "whale ship the the")),
        ("3.txt", _book("Bo", "meadow " * 30 + "the ship a")),
        ("4.txt", _book("Unknown", "ship the sea " * 9)),
        ("5.txt", _book("Cy", "1234")),
        ("10.txt", _book("Di", "whale whale the sea")),
    ]
    once = spark.createDataFrame(rows, BOOKS)
    twice = spark.createDataFrame(rows + rows[:3] + rows[-1:], BOOKS)
    for find in (usage.author_keywords, lambda books: usage.authorship_test(books, "10.txt")):
        assert sorted(find(once).collect()) == sorted(find(twice).collect())
    keywords = {(r.author, r.word): (r.word_freq, r.books) for r in usage.author_keywords(twice).collect()}
    assert keywords == {("Ann", "whale"): (31, 2), ("Bo", "meadow"): (30, 1)}
    deltas = {r.author: (r.books, r.delta) for r in usage.authorship_test(twice, "10.txt").collect()}
    assert set(deltas) == {"Ann", "Bo"} and deltas["Ann"][0] == 2 and deltas["Ann"][1] < deltas["Bo"][1]
    assert usage.authorship_test(once, "absent.txt").count() == 0
    assert usage.authorship_test(once, "5.txt").count() == 0
    assert usage.author_keywords(once.limit(0)).count() == 0


def test_word_counts_shuffle_each_text_once(spark):
    rows = [("1.txt", _book("Ann", "sea the sea")), ("1.txt", _book("Ann", "sea the sea")), ("1.txt", _book("Ann", "sea"))]
    counts = usage.signed_word_counts(spark.createDataFrame(rows, BOOKS), lambda word: word != "")
    assert {r.word: r.n for r in counts.collect()} == {"sea": 3, "the": 1, None: 2}
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Window") == 0
    assert counts._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_shares_sum_to_one_in_each_year(spark, small):
    for row in word_trends(spark, small).groupBy("release_year").agg(F.sum("share").alias("whole")).collect():
        assert row.whole == pytest.approx(1)


def test_revisions_report_changed_lines_only(spark):
    texts = ["a\nb\nb\n", "b\r\na\r\nb\r\n", "b\n\nc\r\r\nb", "", "x"]
    rows = [("/1", day, text) for day, text in enumerate(texts, 1)] + [("/1", 3, texts[2]), ("/2", 1, "alone")]
    files = spark.createDataFrame(rows, "path string, day int, text string").select(
        "path", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("modified_at"), "text"
    )
    found = revisions.revision_changes(files)
    changes = {(r.modified_at.day, r.previous_at.day, r.line): r.change for r in found.collect()}
    assert changes == {
        (3, 2, "a"): -1, (3, 2, ""): 1, (3, 2, "c\r"): 1,
        (4, 3, "b"): -2, (4, 3, ""): -1, (4, 3, "c\r"): -1, (5, 4, "x"): 1,
    }


def test_register_merges_spellings_and_links_persons(spark, scratch_dir):
    rows = [
        ("1.txt", _book("KEL VARO and Bo  Sande", "x", "2000")),
        ("2.txt", _book("Bo Sande AND Kel Varo", "x", "2003")),
        ("3.txt", _book("Kel Varo", "x", "undated")),
        ("4.txt", _book("Orm and anonymous", "x", "2004")),
        ("5.txt", _book("Ida", "x", "undated")),
    ]
    books = spark.createDataFrame(rows + rows[:1], BOOKS)
    register_job.write_register(books, f"{scratch_dir}/register")
    persons = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/register/persons").collect()))
    assert persons == [
        ("Bo  Sande", 2, 2, 2000, 1, 1, 0),
        ("Ida", 1, 1, None, 0, None, None),
        ("Kel Varo", 2, 3, 2000, 1, 1, 0),
        ("Orm", 1, 1, 2004, 0, 0, 2),
    ]
    edges = spark.read.parquet(f"{scratch_dir}/register/edges").select("influencer", "influenced").collect()
    assert sorted(map(tuple, edges)) == [("Bo  Sande", "Orm"), ("Kel Varo", "Orm")]
    names = {r.spelling: r.name for r in register.spellings(register.name_mentions(book_authors(books))).collect()}
    assert names["KEL VARO"] == "Kel Varo" and names["Bo Sande"] == "Bo  Sande"
