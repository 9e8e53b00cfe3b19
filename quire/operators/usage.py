"""How words are used: over the years, by each author, and in their surroundings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import header
from quire.functions.text import is_content_word, strip_boilerplate, term_candidates
from quire.session import saved
from quire.sources.books import is_loadable

WHITE_SPACE = r"[ \t\n\v\f\r]+"


def word_trends(books: DataFrame) -> DataFrame:
    """`(word, release_year, word_freq, books, share)`: each term's part of all text released in a year."""
    text = F.col("text")
    year = header.release_year(header.release_date(text))
    dated = books.select("file_name", year.alias("release_year"), strip_boilerplate(text).alias("body")).where(F.col("release_year").isNotNull())
    terms = dated.select("file_name", "release_year", F.explode(term_candidates(F.col("body"))).alias("word")).where(is_content_word(F.col("word")))
    by_book = terms.groupBy("word", "release_year", "file_name").agg(F.count(F.lit(1)).alias("n"))
    by_year = saved(by_book.groupBy("word", "release_year").agg(F.sum("n").alias("word_freq"), F.count(F.lit(1)).alias("books")))
    totals = by_year.groupBy("release_year").agg(F.sum("word_freq").alias("total"))
    share = F.col("word_freq") / F.col("total")
    return by_year.join(totals, "release_year").select("word", "release_year", "word_freq", "books", share.alias("share"))


def signed_word_counts(books: DataFrame, counts_word: Callable[[Column], Column]) -> DataFrame:
    """`(file_name, author, word, n)`: how often each word stands in the different texts of a file name and author.

    `counts_word` says which words count.  Rows that repeat a file name, author and
    body count once.  Each file name and author also has a row without a word.

    Words are counted inside each row, so one row for each text is shuffled, and
    neither the text nor its name for each of its words.
    """
    text = F.col("text")
    signed = books.select(
        "file_name", header.known_author(header.author_raw(text)).alias("author"), strip_boilerplate(text).alias("body")
    )
    words = signed.select(
        "file_name",
        "author",
        F.sha2("body", 256).alias("body_hash"),
        F.array_sort(F.filter(term_candidates(F.col("body")), counts_word)).alias("words"),
    )
    # Each word's first place in the sorted words; the next word's tells how many there are.
    first = F.transform("words", lambda word, place: F.when(~word.eqNullSafe(F.get("words", place - 1)), place))
    placed = words.withColumn("places", F.filter(first, lambda place: place.isNotNull()))
    counts = F.transform(
        "places",
        lambda place, number: F.struct(
            F.get("words", place).alias("word"),
            (F.coalesce(F.get("places", number + 1), F.size("words")) - place).cast("long").alias("n"),
        ),
    )
    counted = placed.select("file_name", "author", "body_hash", counts.alias("counts"))
    # Dealt by these two, a file's texts are also together when their counts are added up.
    once = counted.repartition("file_name", "author").dropDuplicates(["file_name", "author", "body_hash"])
    no_word = F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).cast("long").alias("n"))
    rows = once.select("file_name", "author", F.inline(F.array_append("counts", no_word)))
    return rows.groupBy("file_name", "author", "word").agg(F.sum("n").alias("n"))


def author_keywords(books: DataFrame, min_score: float = 15.13) -> DataFrame:
    """`(author, word, word_freq, books, score)`: terms that an author uses significantly more than the corpus does.

    `score` is the log-likelihood ratio of the author's use of the word against
    everyone else's.  The default, 15.13, is passed by chance once in 10,000 times.
    """
    counts = signed_word_counts(books, is_content_word).where(F.col("word").isNotNull())
    uses = saved(counts.groupBy("author", "word").agg(F.sum("n").alias("word_freq"), F.count(F.lit(1)).alias("books")))
    of_word = uses.groupBy("word").agg(F.sum("word_freq").alias("in_corpus"))
    by_author = uses.where(F.col("author").isNotNull())
    of_author = by_author.groupBy("author").agg(F.sum("word_freq").alias("author_total"))
    joined = by_author.join(of_author, "author").join(of_word, "word").withColumn("total", uses.agg(F.sum("word_freq")).scalar())

    whole = "decimal(19,0)"
    a, author_total, c, total = (F.col(name) for name in ("word_freq", "author_total", "in_corpus", "total"))
    over_used = a.cast(whole) * total.cast(whole) > c.cast(whole) * author_total.cast(whole)
    expected = author_total.cast("double") * c / total
    expected_elsewhere = (total - author_total).cast("double") * c / total
    elsewhere = F.when(c > a, (c - a) * F.log((c - a) / expected_elsewhere)).otherwise(0.0)
    score = 2 * (a * F.log(a / expected) + elsewhere)
    scored = joined.where(over_used).select("author", "word", "word_freq", "books", score.alias("score"))
    return scored.where(F.round("score", 9) >= min_score)


def authorship_test(books: DataFrame, book: str, markers: int = 150) -> DataFrame:
    """`(author, books, delta)`: how far each author's use of the commonest words is from a disputed book's.

    `delta` is Burrows's measure: the mean difference between the shares that the
    `markers` commonest words have in the two texts, each in units of its
    standard deviation over the authors.  The smallest delta names the likeliest
    author.  The disputed book itself counts for no author.

    Most authors lack some of the words.  Sums run over the words that an author
    has, and start from what an author without any would get.
    """
    counts = signed_word_counts(books, lambda word: word != "")
    in_book = (F.col("file_name") == book).alias("in_book")
    uses = saved(counts.groupBy(in_book, "author", "word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")))
    is_word = F.col("word").isNotNull()
    disputed = saved(uses.where(F.col("in_book") & is_word).groupBy("word").agg(F.sum("n").alias("n")))
    others = uses.where(~F.col("in_book") & F.col("author").isNotNull())
    texts = others.groupBy("author").agg(
        F.max(F.when(~is_word, F.col("files"))).alias("books"), F.sum(F.when(is_word, F.col("n"))).alias("total")
    )
    texts = saved(texts.where(F.col("total") > 0))
    by_author = others.where(is_word).select("author", "word", "n")
    commonest = by_author.groupBy("word").agg(F.sum("n").alias("uses")).orderBy(F.desc("uses"), "word").limit(markers)
    shares = saved(by_author.join(commonest, "word").join(texts, "author").select("author", "word", (F.col("n") / F.col("total")).alias("share")))

    n_authors = texts.select(F.count(F.lit(1))).scalar()
    means = shares.groupBy("word").agg((F.sum("share") / n_authors).alias("mean"))
    off = F.col("share") - F.col("mean")
    squares = F.sum(off * off) + (n_authors - F.count(F.lit(1))) * F.max("mean") * F.max("mean")
    spread = shares.join(means, "word").groupBy("word").agg(F.sqrt(squares / n_authors).alias("sd"))
    in_book = F.coalesce(F.col("n"), F.lit(0)) / disputed.agg(F.sum("n")).scalar()
    words = saved(spread.where(F.col("sd") >= 1e-12).join(disputed, "word", "left").select("word", "sd", in_book.alias("in_book")))

    without_any = words.agg(F.sum(F.col("in_book") / F.col("sd"))).scalar()
    n_words = words.select(F.count(F.lit(1))).scalar()
    closer = (F.abs(F.col("in_book") - F.col("share")) - F.col("in_book")) / F.col("sd")
    gained = shares.join(words, "word").groupBy("author").agg(F.sum(closer).alias("gained"))
    delta = (without_any + F.coalesce("gained", F.lit(0.0))) / F.nullif(n_words, F.lit(0))
    return texts.join(gained, "author", "left").select("author", "books", delta.alias("delta")).where(F.col("delta").isNotNull())


def _phrase_pattern(search: str) -> str | None:
    """A pattern for the words of `search` in order, or None if it has none; `a` to `z` match in any case."""

    def either_case(letter: str) -> str:
        return f"[{letter.lower()}{letter.upper()}]" if letter.isascii() else letter

    words = ["".join(map(either_case, word)) for word in regex.findall(r"\p{L}+", search)]
    return rf"(?<!\p{{L}}){r'\P{L}+'.join(words)}(?!\p{{L}})" if words else None


def concordance(current: DataFrame, search: str, width: int = 40) -> DataFrame:
    """`(path, position, before, match, after)`: every place where a word or phrase stands in the current books.

    Words are runs of letters, and anything may stand between two words of a
    phrase.  `position` counts the code points before the match in the body.
    `before` and `after` hold up to `width` code points, with white space
    evened out.  Spark's own pattern search finds the books; only these
    go to Python, which Spark's functions can't replace as they give no positions.
    """
    pattern = _phrase_pattern(search)
    schema = "path string, position long, before string, match string, after string"
    if pattern is None:
        return current.sparkSession.createDataFrame([], schema)

    def places(path: str, body: str) -> Iterator[tuple]:
        for found in regex.finditer(pattern, body, overlapped=True):
            start, end = found.span()
            cuts = body[max(start - width, 0) : start], body[start:end], body[end : end + width]
            yield path, start, *[regex.sub(WHITE_SPACE, " ", cut) for cut in cuts]

    def search_batch(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, body in zip(frame["path"], frame["body"]):
                yield pd.DataFrame(places(path, body), columns=["path", "position", "before", "match", "after"])

    bodies = current.where(is_loadable(F.col("path"), F.col("text"))).select("path", strip_boilerplate(F.col("text")).alias("body"))
    return bodies.where(F.col("body").rlike(pattern)).mapInPandas(search_batch, schema)
