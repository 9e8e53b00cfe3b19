"""Words and their neighbours: frequent pairs, passages that authors share, and words used in similar surroundings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import header
from quire.functions.text import is_content_word, strip_boilerplate, term_candidates, word_count_tokens
from quire.operators.similarity import all_nearest_books
from quire.operators.tfidf import top_terms
from quire.session import fresh_location, saved, stored

DEFAULT_SPREAD = 64


def word_pairs(lines: DataFrame) -> DataFrame:
    """`(first_word, second_word, count)`: every two words that follow each other in a line."""
    words = lines.select(word_count_tokens(F.col("line")).alias("words")).where(F.size("words") > 1)
    neighbours = F.transform(
        F.slice("words", F.lit(1), F.size("words") - 1),
        lambda word, place: F.struct(word.alias("first_word"), F.get("words", place + 1).alias("second_word")),
    )
    pairs = words.select(F.explode(neighbours).alias("pair")).select("pair.*")
    return pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))


def _word_totals(pairs: DataFrame, word: str, other: str, total: str, spread: int) -> DataFrame:
    """`(word, part, total)`: how many pairs have the word in this place, once for each part of its pairs.

    The parts come from a hash of the other word.  A word with very many partners
    thus meets them in up to `spread` tasks.
    """
    parts = pairs.groupBy(word, F.pmod(F.xxhash64(other), F.lit(spread)).alias(f"{word}_part")).agg(F.sum("count").alias("n"))
    return parts.withColumn(total, F.sum("n").over(Window.partitionBy(word))).drop("n")


def collocations(pairs: DataFrame, min_count: int = 5, spread: int = DEFAULT_SPREAD) -> DataFrame:
    """`(first_word, second_word, count, lift)` of pairs seen more often than their words' frequencies suggest.

    `lift` is `count * T / (F * S)`, where T counts all pairs, F those with the same
    first word and S those with the same second word.  Pairs with a lift
    above 1 and at least `min_count` occurrences are kept; the comparison uses
    whole numbers.  All totals come from the aggregated pairs.
    """
    pairs = saved(pairs)
    whole = "decimal(19,0)"
    n_pairs = pairs.agg(F.sum("count")).scalar()
    frequent = pairs.where(F.col("count") >= min_count)
    for word, other, total in (("first_word", "second_word", "n_first"), ("second_word", "first_word", "n_second")):
        part = F.pmod(F.xxhash64(other), F.lit(spread))
        totals = _word_totals(pairs, word, other, total, spread).where(F.col(total) >= min_count)
        frequent = frequent.withColumn(f"{word}_part", part).join(totals, [word, f"{word}_part"])
    seen = F.col("count").cast(whole) * n_pairs.cast(whole)
    expected = F.col("n_first").cast(whole) * F.col("n_second").cast(whole)
    lift = F.col("count").cast("double") * n_pairs / (F.col("n_first").cast("double") * F.col("n_second"))
    return frequent.where(seen > expected).select("first_word", "second_word", "count", lift.alias("lift"))


def shared_passages(books: DataFrame, n: int = 8) -> DataFrame:
    """`(passage, authors, books, first_year, first_author)`: runs of `n` words in books by different authors.

    Reads loaded books `(file_name, text)` and uses those with a known author and
    a release year.  Words are runs of `a` to `z` in the lower-cased body.  Only a
    64-bit hash of each window is compared between books; the words themselves
    are fetched for windows that two authors share, and are then compared again, so
    two passages with one hash don't mix.
    """
    text = F.col("text")
    words = F.filter(term_candidates(strip_boilerplate(text)), lambda word: word != "")
    signed = books.select(
        F.monotonically_increasing_id().alias("book"),
        "file_name",
        header.known_author(header.author_raw(text)).alias("author"),
        header.release_year(header.release_date(text, lenient=True)).alias("release_year"),
        words.alias("words"),
    ).where(F.col("author").isNotNull() & F.col("release_year").isNotNull() & (F.size("words") >= n))
    texts = stored(signed, fresh_location(books.sparkSession, "passages"))

    def window_hash(place: Column) -> Column:
        return F.xxhash64(*[F.get("words", place + i) for i in range(n)])

    windows = texts.select(
        "book",
        F.xxhash64("author").alias("writer"),
        F.hash("author").alias("writer_check"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.size("words") - n), window_hash)).alias("place", "window"),
    )
    # Two hashes of the author stand for the name: numbers, unlike strings, are compared without sorting all windows.
    one_author = (F.min("writer") == F.max("writer")) & (F.min("writer_check") == F.max("writer_check"))
    shared = windows.groupBy("window").agg(one_author.alias("one_author")).where(~F.col("one_author")).select("window")
    places = windows.join(shared, "window").groupBy("book").agg(F.collect_list("place").alias("places"))
    passages = F.transform("places", lambda place: F.array_join(F.slice("words", place + 1, F.lit(n)), " "))
    found = texts.join(places, "book").select(
        "file_name", "author", "release_year", F.explode(F.array_distinct(passages)).alias("passage")
    )
    return (
        found.groupBy("passage", "author", "file_name")
        .agg(F.min("release_year").alias("year"))
        .groupBy("passage")
        .agg(
            F.count_distinct("author").alias("authors"),
            F.count_distinct("file_name").alias("books"),
            F.min(F.struct("year", "author")).alias("first"),
        )
        .where(F.col("authors") > 1)
        .select("passage", "authors", "books", F.col("first.year").alias("first_year"), F.col("first.author").alias("first_author"))
    )


def context_pairs(terms: DataFrame, reach: int = 3) -> DataFrame:
    """`(first_word, second_word, count)`: each term with every term up to `reach` places before or after it.

    `terms` has one text's terms in order in each row, as the array `terms`.
    """
    later = F.flatten(
        F.transform(
            "terms",
            lambda word, place: F.transform(
                F.slice("terms", place + 2, F.lit(reach)),
                lambda other: F.struct(F.least(word, other).alias("one"), F.greatest(word, other).alias("other")),
            ),
        )
    )
    pairs = terms.select(F.explode(later).alias("pair")).groupBy("pair.one", "pair.other").agg(F.count(F.lit(1)).alias("n"))

    def counted(first: str, second: str, count: Column) -> Column:
        return F.struct(F.col(first).alias("first_word"), F.col(second).alias("second_word"), count.alias("count"))

    # Both orders of two words have the same count, so only one of them is counted.
    n = F.col("n")
    both = F.array(counted("one", "other", n), counted("other", "one", n))
    return pairs.select(F.inline(F.when(F.col("one") == F.col("other"), F.array(counted("one", "other", 2 * n))).otherwise(both)))


def related_words(books: DataFrame, n: int = 5, min_count: int = 3, contexts: int = 100) -> DataFrame:
    """`(word, rank, related_word, similarity)`: the `n` words used in the most similar surroundings.

    A word's vector holds the logarithm of how many times as often as chance each
    other term stands near it, for its `contexts` strongest neighbours that it has at
    least `min_count` times.  Words are compared by the cosine of their vectors, so
    synonyms and spelling variants find each other without ever standing together.
    """
    terms = F.filter(term_candidates(strip_boilerplate(F.col("text"))), is_content_word)
    near = collocations(context_pairs(books.select(terms.alias("terms"))), min_count)
    # The vectors have the columns of books' vectors: a word in place of the book, its neighbours as terms.
    vectors = near.select(F.col("first_word").alias("file_name"), F.col("second_word").alias("word"), F.log("lift").alias("tfidf"))
    kept = top_terms(vectors, contexts)
    length = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(Window.partitionBy("file_name")))
    nearest = all_nearest_books(kept.withColumn("norm", length), n)
    return nearest.toDF("word", "rank", "related_word", "similarity")
