"""Book sources: the book folder as one row per file, keyed by base name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import base_name


def is_loadable(path, text):
    """True for a file that the book jobs load: non-empty and not hidden.

    Names starting with `_` or `.` are listings and hidden files, which Spark's
    own file readers skip as well.
    """
    name = base_name(path)
    return (text != "") & ~name.startswith("_") & ~name.startswith(".")


def load_books(book_files: DataFrame) -> DataFrame:
    """Loaded books `(file_name, text)` from rows of the `book_files` table.

    One row per non-empty, non-hidden file read; repeated reads and revisions
    each give their own row.  The text is passed through unchanged, byte-order
    mark, CRs and replacement characters included.
    """
    return book_files.where(is_loadable(F.col("path"), F.col("text"))).select(
        base_name(F.col("path")).alias("file_name"), F.col("text")
    )


def read_book_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of plain-text books as `(file_name, text)`, one row per file.

    Each file is read whole, those in subfolders too.  Spark's file index skips
    names starting with `_` or `.`, and a zero-byte file gives no row, matching
    `load_books`.  Spark gives names as in a URL; here they are as on disk.
    """
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("file_name"), F.col("value").alias("text")).where(F.col("text") != "")


def read_book_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree of plain-text books as `(path, text)`, one row per file.

    Paths start at the tree's root with `/` and are as on disk.  Files are found
    and read as in `read_book_folder`.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(root)
    top = location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toUri().getRawPath()
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    # Spark gives a file's address as in a URL, with the store's name in front.
    address = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")
    below = F.substring(address, F.lit(len(top.rstrip("/")) + 1), F.char_length(address))
    path = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    return raw.select(path.alias("path"), F.col("value").alias("text")).where(F.col("text") != "")
