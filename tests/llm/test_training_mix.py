"""Clusters, source mixes and fill-in-the-middle texts against plain Python versions, on invented rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import infilling, pivot_clusters, source_mix


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> dict:
    vectors = [
        (name, [math.floor(64 * float(x)) for x in values])
        for name, values in rows
        if values is not None and len(values) == 4 and all(x is not None and math.isfinite(x) for x in values)
    ]
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"1:{v[0]}".encode()).hexdigest())
    centroids = [values for _, values in order[:k]]

    def nearest(values):
        return min((sum((a - b) ** 2 for a, b in zip(values, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, values in vectors:
            members[nearest(values)[1]].append(values)
        centroids = [[sum(x) // len(x) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    return {name: (nearest(values)[1], nearest(values)[0], centroids[nearest(values)[1]]) for name, values in vectors}


def test_clusters_match_plain_version(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=4) + 3 * (i % 4)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(150)]
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, math.nan, 1.0, 1.0]), (905, [math.inf] * 4)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, cluster string")
    for k in (6, 1000):
        expected = plain_clusters(rows, k, 3)
        found = pivot_clusters.cluster_vectors(table.repartition(5), k=k, width=4).collect()
        assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == expected
        assert {r.inertia for r in found} == {sum(distance for _, distance, _ in expected.values())}
        assert sum({r.cluster: r.cluster_inertia for r in found}.values()) == found[0].inertia
    assert pivot_clusters.cluster_vectors(table.limit(0), width=4).count() == 0
    assert pivot_clusters.cluster_vectors(table.where("vec_id = 901"), width=4).count() == 0


@pytest.mark.parametrize("step", [1, 2, 3, 40])
def test_boundary_set_selects_every_position(step):
    held = np.zeros(3 * infilling.SPAN, dtype=bool)
    held[5 : 2 * infilling.SPAN : step] = True
    held[-1] = True
    found = infilling.BoundarySet()
    for start in range(0, len(held), infilling.SPAN):
        found.append(start, held[start : start + infilling.SPAN])
    places = np.flatnonzero(held)
    assert len(found) == len(places)
    for k in [0, 1, len(places) // 2, *range(len(places) - 40, len(places))]:
        assert found.select(k) == places[k]


def plain_infilling(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        form, output = "plain", text
    elif h[3] % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(tokens), form, len(prefix), len(prefix) + len(middle), output


def test_infilling_matches_plain_version_and_restores_texts(spark):
    texts = [None, "", "one word", "a <P> mark", "é <P P> 😀 x", "line\nbreaks\r\n\tand  gaps ", "S>tart<", "x" * 70_000]
    texts += ["ab " * 21_845 + "a", "ab " * 21_845 + "abc", "1" * 65_536, "long words and 漢字 " * 9_000]
    rows = [(i if i != 40 else None, texts[i % len(texts)]) for i in range(80)] + [(2, "one word"), (2, "one word")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, form string")
    made = infilling.rearranged(table)
    found = made.withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect()
    key = str
    assert sorted((tuple(r)[:-1] for r in found), key=key) == sorted((plain_infilling(*row) for row in rows), key=key)
    assert sorted(r.text for r in found) == sorted(text or "" for _, text in rows)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert infilling.rearranged(table.limit(0)).count() == 0


def plain_targets(sizes: dict, weights: dict, budget: int) -> dict:
    open_sources, targets = {s for s in sizes if sizes[s]}, dict.fromkeys(sizes, 0.0)
    while open_sources:
        share = (budget - sum(targets[s] for s in sizes if s not in open_sources)) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * share > 3 * sizes[s]}
        if not full:
            return targets | {s: weights[s] * share for s in open_sources}
        targets |= {s: 3.0 * sizes[s] for s in full}
        open_sources -= full
    return targets


def test_mix_reaches_targets_in_whole_documents(spark):
    rows = [(i, "w " * (i % 90 + 1), f"s{i % 5}" if i % 3 else "hot") for i in range(3000)]
    rows += [(4000 + i, "few words " * 5, None) for i in range(30)] + [(5000, None, "none"), (5001, " \n", "none")]
    rows += [(1, "w w", "s1"), (1, "w w", "s1"), (None, "w", "s1")]
    table = spark.createDataFrame([(*row, 1.5) for row in rows], "doc_id long, text string, source string, target double")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    mixed = source_mix.mix_sources(table, source_mix.rotating_weights(table)).collect()
    expected = plain_targets(sizes, weights, sum(sizes.values()))
    assert len(mixed) == len(rows)
    taken = defaultdict(int)
    for row in mixed:
        assert row.source_size == sizes[row.source] and len(row.finish_times) <= 3
        assert math.isclose(row.target, expected[row.source], abs_tol=1e-6)
        taken[row.source] += row.size * len(row.finish_times)
    assert all(abs(taken[s] - expected[s]) <= 90 for s in sizes)
    assert 0 <= sum(sizes.values()) - sum(taken.values()) <= 90
    # Every stretch of the mix has about the weights, as long as no source has reached its limit.
    limit = 3 * sizes[None] / weights[None]
    first = sorted((time, r.source or "", r.size) for r in mixed for time in r.finish_times if time < limit)
    early = defaultdict(int)
    for _, source, size in first[: len(first) // 2]:
        early[source] += size
    shares = [early[s] / weights[s] for s in sizes if s not in ("none", None)]
    assert max(shares) - min(shares) <= 90
    again = source_mix.mix_sources(table.repartition(7), source_mix.rotating_weights(table)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert source_mix.mix_sources(table.limit(0), source_mix.rotating_weights(table)).count() == 0
    some = source_mix.mix_sources(table, spark.createDataFrame([("hot", 1)], "source string, weight int"), budget=500).collect()
    assert 410 <= sum(r.size * len(r.finish_times) for r in some) <= 500
