"""How the book folder changes: lines that revisions change, monthly growth, and files to fetch or remove."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.numeric import utc_day

NOTICES = ("created", "modified", "deleted")


def text_lines(text: Column) -> Column:
    """The lines of a text: cut at each LF, with one CR dropped from the end of each.

    What follows the last LF is a line only if it isn't empty.
    """
    lines = F.split(text, "\n")
    whole = F.when(F.element_at(lines, -1) == "", F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    return F.transform(whole, lambda line: F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(line))


def revision_changes(book_files: DataFrame) -> DataFrame:
    """`(path, modified_at, previous_at, line, change)`: lines that a version has more or less often than the one before.

    A version is a `(path, modified_at)` pair; its rows are copies of each other.
    Each version's lines count for itself and against the next version, so
    two whole texts never meet in one task.  Lines that only moved give no row.
    """
    by_time = Window.partitionBy("path").orderBy("modified_at")
    versions = (
        book_files.groupBy("path", "modified_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("path", "modified_at", "copies", F.lag("modified_at").over(by_time).alias("before"), F.lead("modified_at").over(by_time).alias("after"))
    )

    def comparison(now: str, previous: str, is_new: bool) -> Column:
        return F.struct(F.col(now).alias("now"), F.col(previous).alias("previous_at"), F.lit(is_new).alias("is_new"))

    roles = F.array(comparison("modified_at", "before", True), comparison("after", "modified_at", False))
    compared = versions.select("path", "modified_at", "copies", F.explode(roles).alias("role")).where(
        F.col("role.now").isNotNull() & F.col("role.previous_at").isNotNull()
    )
    lines = (
        book_files.select("path", "modified_at", "text")
        .join(compared, ["path", "modified_at"])
        .select("path", "role.*", "copies", F.explode(text_lines(F.col("text"))).alias("line"))
    )

    def times(is_new: bool) -> Column:
        side = F.col("is_new") == is_new
        return F.coalesce(F.call_function("div", F.count_if(side), F.max(F.when(side, F.col("copies")))), F.lit(0))

    changes = lines.groupBy("path", "now", "previous_at", "line").agg((times(True) - times(False)).alias("change"))
    return changes.where(F.col("change") != 0).select("path", F.col("now").alias("modified_at"), "previous_at", "line", "change")


def folder_growth(periods: DataFrame) -> DataFrame:
    """`(month, added, revised, removed, files, bytes)` for each UTC month from the first change to the last.

    `periods` has the columns `path`, `valid_from`, `valid_to` and `file_size` of the
    book history.  A version that follows another without a gap is a revision.
    `files` and `bytes` are what the folder holds at the end of the month.
    """
    by_time = Window.partitionBy("path").orderBy("valid_from")
    placed = periods.select(
        "valid_from",
        "valid_to",
        "file_size",
        F.coalesce(F.lag("valid_to").over(by_time) == F.col("valid_from"), F.lit(False)).alias("follows"),
        F.coalesce(F.lead("valid_from").over(by_time) == F.col("valid_to"), F.lit(False)).alias("followed"),
    )

    def change(moment: str, added: Column, revised: Column, removed: Column, files: int) -> Column:
        return F.struct(
            F.trunc(utc_day(F.col(moment)), "month").alias("month"),
            added.cast("long").alias("added"),
            revised.cast("long").alias("revised"),
            removed.cast("long").alias("removed"),
            F.lit(files).cast("long").alias("files"),
            (F.col("file_size") * files).alias("bytes"),
        )

    nothing = F.lit(0)
    start = change("valid_from", ~F.col("follows"), F.col("follows"), nothing, 1)
    end = change("valid_to", nothing, nothing, ~F.col("followed"), -1)
    names = ("added", "revised", "removed", "files", "bytes")
    monthly = (
        placed.select(F.explode(F.array(start, end)).alias("change"))
        .select("change.*")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(*[F.sum(name).alias(name) for name in names])
    )
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = months.join(monthly, "month", "left").fillna(0)
    # One row a month, so one task can add them up.
    so_far = Window.orderBy("month")
    return filled.withColumns({name: F.sum(name).over(so_far) for name in ("files", "bytes")})


def sync_actions(book_files: DataFrame, file_events: DataFrame) -> DataFrame:
    """`(path, action, held_at, noticed_at)`: files to `fetch`, `refetch` or `remove` to bring the folder up to date.

    Compares the newest stored version of each path with its last change notice.
    Files whose stored text is shorter than listed were cut short and are
    fetched again.  Texts are measured where they are read and never shuffled.
    """
    cut_short = F.octet_length("text") < F.col("file_size")
    held = book_files.groupBy("path").agg(F.max(F.struct("modified_at", cut_short.alias("cut_short"))).alias("held"))
    action = F.lower(F.trim(F.col("action")))
    noticed = (
        file_events.where(action.isin(*NOTICES) & F.col("event_time").isNotNull())
        .groupBy("path")
        .agg(F.max(F.struct("event_time", "event_id", (action == "deleted").alias("deleted"))).alias("notice"))
    )
    held_at, noticed_at, deleted = F.col("held.modified_at"), F.col("notice.event_time"), F.col("notice.deleted")
    needed = (
        F.when(deleted & (noticed_at > held_at), "remove")
        .when(held_at.isNull() & ~deleted, "fetch")
        .when((~deleted & (noticed_at > held_at)) | F.col("held.cut_short"), "refetch")
    )
    return (
        held.join(noticed, "path", "full")
        .select("path", needed.alias("action"), held_at.alias("held_at"), noticed_at.alias("noticed_at"))
        .where(F.col("action").isNotNull())
    )
