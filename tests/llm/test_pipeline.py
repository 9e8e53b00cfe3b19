"""The corpus pipeline as a whole and stage by stage, on invented documents with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_lines long, row int"


def _text(name: str, n: int = 80) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Extra columns have the names of results, which must not touch them."""
    leak = _text("bench", 40)
    texts = [
        (1, _text("a")),
        (2, _text("a")[:-3] + "end"),
        (3, _text("b") + "\nOne line that two documents share"),
        (4, _text("c") + "\nOne line that two documents share"),
        (5, _text("d") + " " + leak),
        (6, "too short"),
        (7, None),
        (8, ""),
        (9, _text("e")),
        (9, _text("e")),
        (10, "again and again " * 40),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(d, t, "x", "host", len(t or ""), "own", -1, 7) for d, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_its_documents(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = spark.createDataFrame(stage(spark, rows, folder).collect(), SCHEMA)
        left[name] = sorted(r.doc_id for r in rows.collect())
        assert {(r.kept, r.n_lines, r.row) for r in rows.collect()} == {("own", -1, 7)}
        assert all(r.n_chars == len(r.text) for r in rows.collect())
    assert left["quality rules"] == left["line dedup"] == [1, 2, 3, 4, 5, 9, 9]
    assert left["near-duplicates"] == [1, 3, 4, 5, 9]
    assert left["benchmark decontamination"] == [1, 3, 4, 9]
    assert {r.doc_id: r.text for r in rows.collect()}[4] == _text("c")


def test_run_packs_what_the_stages_leave(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted({r.doc_id for r in pieces}) == [1, 3, 4, 9]
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.length for r in pieces)


def test_an_empty_table_stays_empty(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
