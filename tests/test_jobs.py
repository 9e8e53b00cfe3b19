"""The book jobs run from the command line on a folder of text files."""

from __future__ import annotations

import os

import pytest

from quire.operators.graphs import connected_components
from quire.plans import corpus, network, similarity


@pytest.mark.parametrize(
    "job,table,rows", [(corpus, "metadata", 3), (similarity, "similarity", 3), (network, "edges", 3)]
)
def test_job_writes_its_table_and_reports(spark, scratch_dir, monkeypatch, job, table, rows):
    """The three books are made up."""
    monkeypatch.setattr(job, "build_session", lambda **_: spark)
    for number in range(3):
        with open(os.path.join(scratch_dir, f"{number}.txt"), "w") as file:
            file.write(f"Title: Book {number}\nAuthor: Writer {number}\nRelease Date: {1990 + number}\n\nshared words stand here{number}\n")
    output = f"{scratch_dir}-out"
    assert job.main([scratch_dir, output]) == 0
    assert spark.read.parquet(f"{output}/{table}").count() == rows
    assert job.main([scratch_dir]) == 2


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id + 1 as a", "id as b").unionByName(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}
