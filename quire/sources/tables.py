"""Access to the corpus tables stored as Parquet in one folder.

The raw corpus arrives as four tables, each stored as `<folder>/<name>.parquet`:

* `book_files` — one row per whole-file read of the book folder
  (path, text, file_size, modified_at);
* `text_lines` — one row per line of the word-count input (path, byte_offset, line);
* `similarity_requests` — logged nearest-book requests (request_id, book_name, top_n, requested_at);
* `file_events` — change notices for the book folder (event_id, path, action, event_time, file_size).

Reading through `spark.read.parquet` keeps column pruning and predicate pushdown
available to every job: the scans only read the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_FILES = "book_files"
TEXT_LINES = "text_lines"
SIMILARITY_REQUESTS = "similarity_requests"
FILE_EVENTS = "file_events"

SCHEMAS = {
    BOOK_FILES: "path string, text string, file_size bigint, modified_at timestamp",
    TEXT_LINES: "path string, byte_offset bigint, line string",
    SIMILARITY_REQUESTS: "request_id bigint, book_name string, top_n int, requested_at timestamp",
    FILE_EVENTS: "event_id bigint, path string, action string, event_time timestamp, file_size bigint",
}


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a corpus folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether a path is a folder, in any store that Spark reads; None if nothing is there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(location).isDirectory() if store.exists(location) else None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread(rows: DataFrame, partitions: int | None) -> DataFrame:
    """The rows dealt over a number of partitions, or as they are if none is given.

    Worth it for a small table stored as one row group, which one task reads.
    """
    return rows.repartition(partitions) if partitions else rows
