"""Removal of lines that an earlier document already holds, with levelled runs of line hashes.

The store of known lines is a set of runs, each a Parquet table of line hashes
sorted by hash, with the document that owns the line.  A new batch is checked
against the runs with an anti-join and what is new in it becomes a run of its
own on the lowest level.  When a level has `fanout` runs, they are merged into
one run of the next level, so the number of runs grows with the logarithm of
the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import fresh_location

_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without surrounding white space, with A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


class LineRuns:
    """The lines seen so far: `(line_hash, doc_id)`, one row for each hash, over all runs.

    `folder` is where this object writes its runs.  A run is only added to the
    levels after its table is complete.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self._written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self._written}"
        rows.repartitionByRange("line_hash").sortWithinPartitions("line_hash").write.parquet(path)
        self._written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def known(self) -> DataFrame:
        """All owned lines."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("line_hash long, doc_id long").parquet(*paths)

    def add(self, batch: DataFrame) -> None:
        """Give each line of the batch that no run holds to the smallest `doc_id` with it."""
        owners = batch.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        if self._written:
            owners = owners.join(self.known().hint("merge"), "line_hash", "left_anti")
        self._write(owners, 0)
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = self.spark.read.schema("line_hash long, doc_id long").parquet(*runs)
                self._write(merged, level + 1)
                self.levels[level] = []


def drop_known_lines(documents: DataFrame, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """The documents without the lines that a document with a smaller `doc_id` holds.

    Texts are split at `\\n`.  Lines count as equal if their `line_key` is; keys
    under `min_chars` characters are never dropped, nor are repeats within the
    document that owns a line.  The documents pass the line store in ascending
    `doc_id` order, in `batches` parts of about equal size.

    All columns stay, with `text` reduced; `n_lines` (before dropping) and
    `n_dropped` are added, or replaced if they exist.  A null text counts as one
    empty line and becomes empty.  Rows without a `doc_id` stay as they are, and
    rows that share one are taken as one document.  Hashes have 64 bits.
    """
    spark = documents.sparkSession
    folder = fresh_location(spark, "line-runs")
    text = F.coalesce("text", F.lit(""))
    bounds = documents.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [part / batches for part in range(1, batches)], 0.01
    )
    batch = reduce(lambda total, bound: total + (F.col("doc_id") > bound).cast("int"), bounds, F.lit(0))
    # Texts are hashed before they are cut: Spark works out what stands beside `posexplode` once for each line.
    hashed = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    lines = hashed.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.transform(F.split("text", "\n", -1), line_key)).alias("line_number", "line"),
    )
    lines.where(F.char_length("line") >= min_chars).select(
        "doc_id", "text_hash", "line_number", F.xxhash64("line").alias("line_hash"), batch.alias("batch")
    ).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(
        "doc_id long, text_hash long, line_number int, line_hash long, batch int"
    ).parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    owners = runs.known().withColumnRenamed("doc_id", "owner")
    repeated = (
        lines.join(owners, "line_hash")
        .where(F.col("doc_id") != F.col("owner"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_number").alias("_repeated"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "_repeated")
    )
    matched = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64(text) == F.col("_text_hash"))

    def kept(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        left = F.array_except(numbers, F.coalesce("_repeated", F.array().cast("array<int>")))
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.array_join(F.transform(left, lambda number: F.get(lines, number)), "\n").alias("text"),
        )

    # Binding the split text to a variable keeps it from being split again for each line.
    result = F.transform(F.array(F.split(text, "\n", -1)), kept)[0]
    joined = documents.join(repeated, matched, "left").withColumn("_kept", result)
    return joined.withColumns(
        {
            "text": F.col("_kept.text"),
            "n_lines": F.col("_kept.n_lines"),
            "n_dropped": F.coalesce(F.size("_repeated"), F.lit(0)).cast("long"),
        }
    ).drop("_doc_id", "_text_hash", "_repeated", "_kept")
