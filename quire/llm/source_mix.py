"""Mixing documents of several sources to target weights by weighted fair queueing.

Each source's documents queue up in a shuffled order, again from the start
when the source has to repeat.  A document copy's virtual finish time is what
its source has sent by then, itself included, divided by the source's weight.
Reading all queues by finish time and stopping at the budget gives every source
its share, and an order in which every stretch of the mix has about the target
weights.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import fresh_location, stored


def running_totals(rows: DataFrame, order: list[Column], values: list[str], path: str) -> DataFrame:
    """The rows with `<value>_before` for each value: its sum over all rows that come earlier in the order.

    Rows are dealt into ranges of the order, so each task adds up one range, and the
    ranges' totals, one row for each, give the starts.  `path` takes the dealt rows.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_range").agg(*[F.sum(value).alias(value) for value in values])
    starts = totals.select("_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    return dealt.join(F.broadcast(starts), "_range").select(
        *rows.columns, *[(F.col(f"_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}_before") for v in values]
    )


def rotating_weights(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """`(source, weight)`: the weights dealt in turn to the sources by name, a null source last."""
    path = fresh_location(documents.sparkSession, "weights")
    sources = documents.select(F.col("source").cast("string")).distinct().withColumn("one", F.lit(1))
    numbered = running_totals(sources, [F.col("source").asc_nulls_last()], ["one"], path)
    turn = (F.col("one_before") % len(weights)).cast("int")
    return numbered.select("source", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"))


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget: int | None = None, max_copies: int = 3, seed: int = 1
) -> DataFrame:
    """`(doc_id, source, size, source_size, target, finish_times)` of every document.

    `size` counts words, runs of characters other than space and tab to
    carriage return.  The mix has up to `budget` words, as many as all documents have if none is given.
    `target` is the source's share of it by weight, at most `max_copies` times
    its size; what is cut there goes to the others by weight.  `finish_times`
    has an entry for each copy that the mix takes: sort all copies by it to read
    the mix in order.  Whole documents are taken, so a source can miss its target
    by the one in which the target falls.

    `weights` has one row `(source, weight)` for each source; sources that it lacks get nothing.  Null
    is a source as well.  A null or wordless text has size 0 and is never
    taken.  Repeated rows each count.  Reruns give the same mix.
    """
    path = fresh_location(documents.sparkSession, "mix")
    sized = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    shuffled = [F.col("source").asc_nulls_last(), F.col("draw"), F.col("doc_id"), F.col("size")]
    queued = running_totals(stored(sized, f"{path}/sizes"), shuffled, ["size"], f"{path}/shuffled")
    queued = stored(queued.drop("draw").withColumnRenamed("size_before", "place"), f"{path}/queued")

    sources = queued.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("source_place"))
    weights = weights.select(F.col("source").cast("string").alias("_source"), F.col("weight").cast("double"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "source_place", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (max_copies * F.col("source_size")).alias("most"),
    )
    sources = stored(sources, f"{path}/sources")
    total, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = (total or 0) if budget is None else budget
    # Sources that reach their limit first leave the rest to the others; the highest level is where this ends.
    fill = running_totals(
        sources.where(F.col("weight") > 0), [F.col("most") / F.col("weight"), F.col("_source")], ["most", "weight"], f"{path}/levels"
    )
    level = fill.agg(F.max((budget - F.col("most_before")) / (F.lit(all_weights) - F.col("weight_before")))).first()[0]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level or 0.0))
    queued = queued.join(sources.withColumn("target", target), F.col("source").eqNullSafe(F.col("_source")))

    def copy(number: Column) -> Column:
        """A document's copy as it is ordered in the mix."""
        end = number * F.col("source_size") + F.col("place") - F.col("source_place") + F.col("size")
        return F.struct((end / F.col("weight")).alias("finish"), F.col("place").alias("place"), number.alias("copy"))

    def wanted(number: Column) -> Column:
        """Whether the copy begins before its source has reached the target."""
        start = number * F.col("source_size") + F.col("place") - F.col("source_place")
        return (F.col("size") > 0) & (start < F.col("target"))

    numbers = F.filter(F.sequence(F.lit(0), F.lit(max_copies - 1)), wanted)
    copies = queued.select("size", F.explode(F.transform(numbers, copy)).alias("copy"))
    line = running_totals(copies, [F.col("copy")], ["size"], f"{path}/line")
    last = line.where(F.col("size_before") + F.col("size") <= budget).agg(F.max("copy")).first()[0]

    def finish_times(numbers: Column) -> Column:
        if last is None:
            return F.array().cast("array<double>")
        end = F.struct(F.lit(last.finish).alias("finish"), F.lit(last.place).alias("place"), F.lit(last["copy"]).alias("copy"))
        return F.transform(F.filter(F.transform(numbers, copy), lambda c: c <= end), lambda c: c["finish"])

    return queued.select("doc_id", "source", "size", "source_size", "target", finish_times(numbers).alias("finish_times"))
