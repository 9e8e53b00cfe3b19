"""File round trips for the sources and sinks, and quality checks for the learned models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from quire.plans import similarity
from quire.sources.books import read_book_folder


def test_book_folder_reads_one_row_per_file(spark, scratch_dir):
    files = {
        "lf.txt": "Title: One\nbody\n".encode(),
        "crlf.txt": "Title: Two\r\nbody\r\n".encode(),
        "with space+100%.txt": b"spaced",
        "shelf_01/deep.txt": b"in a subfolder",
        "empty.txt": b"",
        "bom.txt": "﻿Title: Bom\n".encode(),
        "latin.txt": "caf\xe9".encode("latin-1"),
        "_index_0.txt": b"listing",
    }
    os.makedirs(os.path.join(scratch_dir, "shelf_01"))
    for name, data in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(data)
    rows = {r.file_name: r.text for r in read_book_folder(spark, scratch_dir).collect()}
    assert set(rows) == {"lf.txt", "crlf.txt", "with space+100%.txt", "bom.txt", "latin.txt", "deep.txt"}
    assert rows["crlf.txt"] == "Title: Two\r\nbody\r\n"
    assert rows["bom.txt"].startswith("﻿")


def test_language_classifier_meets_quality_bar(spark, medium):
    rows = similarity.language_classifier(spark, medium).toPandas()
    assert rows["predicted_language"].notna().all()
    training = rows[~rows.held_out & rows.label.notna()]
    assert set(rows.predicted_language) <= set(training.label)
    frequent = training.label.value_counts()
    frequent = set(frequent[frequent >= 50].index)
    held = rows[rows.held_out & rows.label.isin(frequent)]
    if len(held):
        assert (held.label == held.predicted_language).mean() >= 0.85
    assert not rows[rows.label.isna()].held_out.any()


def test_topic_clusters_give_each_book_one_topic(spark, small):
    topics = similarity.book_topic_clusters(spark, small)
    assert topics.groupBy("file_name").count().where(F.col("count") > 1).count() == 0
    values = {r.topic for r in topics.select("topic").distinct().collect()}
    assert values <= set(range(8))
    kept = similarity.postings(spark, small).select("file_name").distinct().count()
    assert topics.count() == kept
