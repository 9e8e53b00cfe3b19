"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import re

from quire.plans import network, similarity, wordcount


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarity_plans_use_hash_joins_and_group_limits(spark, small):
    plan = _plan(similarity.cosine_similarity(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    kept = _plan(similarity.top_terms(spark, small))
    assert "WindowGroupLimit" in kept
    assert not re.search(r"windowspecdefinition\(word#", kept)


def test_edge_list_is_an_equi_join(spark, small):
    plan = _plan(network.influence_edges(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_word_count_aggregates_before_the_shuffle(spark, small):
    plan = _plan(wordcount.word_counts(spark, small))
    assert plan.count("HashAggregate") >= 2


def test_scans_read_only_needed_columns(spark, small):
    df = similarity.top_terms(spark, small)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<path:string,text:string>" in explained
