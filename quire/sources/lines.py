"""Line sources for the word-count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files line by line as `(path, line)`.

    Line scans split large files; `spark.sql.files.maxPartitionBytes` caps a split
    at 128 MiB by default.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def lines_from_table(text_lines: DataFrame) -> DataFrame:
    """Rows of the `text_lines` table as `(path, line)`; every row counts, repeats included."""
    return text_lines.select("path", "line")
