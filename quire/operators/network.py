"""The author influence network: authors linked by closeness of first release years.

An edge a -> b exists when `0 < b.first_year - a.first_year <= years`.  The
edge list is quadratic in the authors of neighbouring years, so everything that
only needs counts works from the year histogram `h(y)`, the number of authors
whose first year is `y`:

* out-degree of an author of year y: the sum of h over `[y + 1, y + years]`;
* in-degree: the sum of h over `[y - years, y - 1]`;
* edge count: the sum over years of `h(y) * out(y)`.

Years are four-digit values, so the histogram holds at most 10,000 rows
whatever the corpus size.  That bound is what makes it safe to process the
histogram in one partition and to broadcast it back to the authors.  Only
`influence_edges` materialises edges, as a hash equi-join on the target year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.numeric import ratio_half_up

DEFAULT_YEARS = 5
DEFAULT_SWEEP = (1, 2, 5, 10, 20)
DEFAULT_EDGE_BLOCK = 4096


def year_histogram(first_years: DataFrame) -> DataFrame:
    """`(year, authors)`: number of authors per first year (at most 10,000 rows)."""
    return first_years.groupBy(F.col("first_year").alias("year")).agg(
        F.count(F.lit(1)).alias("authors")
    )


def year_degrees(first_years: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """`(year, authors, out_degree, in_degree)` shared by every author of a year."""
    hist = year_histogram(first_years)
    by_year = Window.orderBy("year")
    if years < 1:
        return hist.select(
            "year", "authors", F.lit(0).cast("bigint").alias("out_degree"),
            F.lit(0).cast("bigint").alias("in_degree"),
        )
    later = F.sum("authors").over(by_year.rangeBetween(1, years))
    earlier = F.sum("authors").over(by_year.rangeBetween(-years, -1))
    return hist.select(
        "year",
        "authors",
        F.coalesce(later, F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce(earlier, F.lit(0)).cast("bigint").alias("in_degree"),
    )


def author_degrees(first_years: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """`(author, out_degree, in_degree, total_degree)` for every author, isolated ones at 0.

    Degrees are computed on the year histogram and broadcast back by year; no
    edge is materialised.  Listed by total degree descending, then author.
    """
    degrees = F.broadcast(year_degrees(first_years, years))
    joined = first_years.join(degrees, first_years["first_year"] == degrees["year"])
    return joined.select(
        "author",
        "out_degree",
        "in_degree",
        (F.col("out_degree") + F.col("in_degree")).alias("total_degree"),
    ).orderBy(F.desc("total_degree"), F.asc("author"))


def edge_count(first_years: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """One row, `edge_count`: the number of influence edges; 0 without authors."""
    degrees = year_degrees(first_years, years)
    return degrees.agg(
        F.coalesce(F.sum(F.col("authors") * F.col("out_degree")), F.lit(0)).cast("bigint").alias(
            "edge_count"
        )
    )


def degree_summary(degrees: DataFrame) -> DataFrame:
    """Means and maxima of in- and out-degree over all authors, unrounded."""
    return degrees.agg(
        F.avg("in_degree").alias("avg_in_degree"),
        F.avg("out_degree").alias("avg_out_degree"),
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )


def influence_sweep(
    first_years: DataFrame, windows: tuple[int, ...] = DEFAULT_SWEEP, selected: int = DEFAULT_YEARS
) -> DataFrame:
    """Edge count and mean degree for each window size, in one pass.

    For each gap g the number of author pairs g years apart is
    `sum_y h(y) * h(y + g)`, found by joining the histogram with itself on the
    shifted year.  A window of W years counts the pairs with gap `<= W`.  The
    mean degree is edges / authors, rounded half up to two decimals, or 0.
    """
    spark = first_years.sparkSession
    hist = year_histogram(first_years)
    widest = max([w for w in windows if w >= 1], default=0)
    shifted = hist.select(
        F.col("year").alias("from_year"),
        F.col("authors").alias("from_authors"),
        F.explode(F.sequence(F.lit(1), F.lit(max(widest, 1)))).alias("gap"),
    ).where(F.col("gap") <= widest)
    pairs = shifted.join(
        F.broadcast(hist), F.col("year") == F.col("from_year") + F.col("gap")
    ).groupBy("gap").agg(F.sum(F.col("from_authors") * F.col("authors")).alias("pairs"))
    window_list = spark.createDataFrame([(int(w),) for w in windows], "years int")
    window_gaps = window_list.select(
        "years",
        F.explode_outer(
            F.when(F.col("years") >= 1, F.sequence(F.lit(1), F.col("years")))
        ).alias("gap"),
    )
    counted = (
        window_gaps.join(F.broadcast(pairs), "gap", "left")
        .groupBy("years")
        .agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("edge_count"))
    )
    authors = first_years.select(F.count(F.lit(1))).scalar()
    mean = F.coalesce(ratio_half_up(F.col("edge_count"), authors), F.lit(0.0))
    return counted.select(
        "years",
        "edge_count",
        mean.alias("avg_in_degree"),
        mean.alias("avg_out_degree"),
        (F.col("years") == F.lit(selected)).alias("is_selected"),
    ).orderBy("years")


def influence_edges(
    first_years: DataFrame,
    years: int = DEFAULT_YEARS,
    block_size: int = DEFAULT_EDGE_BLOCK,
    sources: DataFrame | None = None,
) -> DataFrame:
    """`(influencer, influenced, influencer_year, influenced_year, year_gap)`.

    The band condition becomes an equi-join: each influencer is repeated for
    each target year `y + 1 .. y + years` and joined on the influenced author's
    year.  Where a year has more than `block_size` authors, or their influencers are
    more, each side is split into blocks by a hash of the author and every pair
    of blocks is a task's share, so no year's edges come from one task.
    `sources`, when given, are the influencers, in place of all of `first_years`.
    """
    sources = first_years if sources is None else sources
    span = F.sequence(F.col("first_year") + 1, F.col("first_year") + max(years, 1))
    reaching = sources.where(F.lit(years >= 1)).select(
        F.col("author").alias("influencer"),
        F.col("first_year").alias("influencer_year"),
        F.explode(span).alias("target_year"),
    )
    targets = first_years.select(F.col("author").alias("influenced"), F.col("first_year").alias("target_year"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        size = F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int")
        return rows.groupBy("target_year").agg(size.alias(name))

    split = F.broadcast(blocks(reaching, "from_blocks").join(blocks(targets, "to_blocks"), "target_year"))

    def dealt(rows: DataFrame, author: str, own: str, other: str) -> DataFrame:
        return rows.join(split, "target_year").select(
            *rows.columns,
            F.pmod(F.xxhash64(author), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
        )

    left, right = dealt(reaching, "influencer", "from", "to"), dealt(targets, "influenced", "to", "from")
    return _edge_columns(left.join(right, ["target_year", "from_block", "to_block"]))


def _edge_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "influencer",
        "influenced",
        "influencer_year",
        F.col("target_year").alias("influenced_year"),
        (F.col("target_year") - F.col("influencer_year")).alias("year_gap"),
    )


def out_degree(degrees: DataFrame) -> DataFrame:
    """`(author, out_degree)` for authors with at least one outgoing edge."""
    return degrees.where(F.col("out_degree") > 0).select("author", "out_degree")


def in_degree(degrees: DataFrame) -> DataFrame:
    """`(author, in_degree)` for authors with at least one incoming edge."""
    return degrees.where(F.col("in_degree") > 0).select("author", "in_degree")


def earliest_edges(first_years: DataFrame, years: int = DEFAULT_YEARS, n: int = 15) -> DataFrame:
    """The first `n` edges by influencer year, then influencer and influenced.

    Only the first `n` influencers with edges can appear, and of each year's
    authors only the first `n` by name as influenced, so no other edge is made.
    """
    reach = F.broadcast(year_degrees(first_years, years).where(F.col("out_degree") > 0).select("year"))
    sources = first_years.join(reach, F.col("first_year") == F.col("year")).drop("year")
    by_name = Window.partitionBy("first_year").orderBy("author")
    targets = first_years.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= n).drop("place")
    edges = influence_edges(targets, years, sources=sources.orderBy("first_year", "author").limit(n))
    return edges.orderBy("influencer_year", "influencer", "influenced").limit(n)


def top_total_degree(degrees: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most connected authors."""
    return degrees.orderBy(F.desc("total_degree"), F.asc("author")).limit(n)


def top_in_degree(degrees: DataFrame, n: int = 5) -> DataFrame:
    """`(author, in_degree, out_degree)` for the `n` most influenced authors."""
    return degrees.orderBy(F.desc("in_degree"), F.asc("author")).limit(n).select(
        "author", "in_degree", "out_degree"
    )


def top_out_degree(degrees: DataFrame, n: int = 5) -> DataFrame:
    """`(author, out_degree, in_degree)` for the `n` most influential authors."""
    return degrees.orderBy(F.desc("out_degree"), F.asc("author")).limit(n).select(
        "author", "out_degree", "in_degree"
    )
