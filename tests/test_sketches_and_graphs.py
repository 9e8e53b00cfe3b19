"""Approximate and graph queries checked against exact, brute-force versions."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from quire.plans import network, similarity, wordcount


@pytest.fixture(scope="module")
def exact_counts(spark, medium):
    return {r.word: r["count"] for r in wordcount.word_counts(spark, medium).collect()}


def test_vocabulary_estimate_within_two_percent(spark, medium, exact_counts):
    estimate = wordcount.approx_vocabulary_size(spark, medium).collect()[0][0]
    assert abs(estimate - len(exact_counts)) <= 0.02 * len(exact_counts)


def test_heavy_hitters_respect_error_bound(spark, medium, exact_counts):
    n, e = 20, 0.001
    rows = wordcount.approx_top_words(spark, medium).collect()
    total = sum(exact_counts.values())
    ranked = sorted(exact_counts.values(), reverse=True)
    c_n = ranked[n - 1]
    returned = {r.word: r.approx_count for r in rows}
    assert len(returned) <= n
    for word, approx in returned.items():
        assert abs(approx - exact_counts.get(word, 0)) <= e * total
        assert exact_counts.get(word, 0) >= c_n - 2 * e * total
    for word, count in exact_counts.items():
        if count > c_n + 2 * e * total:
            assert word in returned


def test_length_quantiles_have_bounded_rank_error(spark, medium):
    lengths = sorted(r.total_words for r in similarity.book_lengths(spark, medium).collect())
    values = np.array(lengths)
    rows = similarity.approx_book_length_quantiles(spark, medium).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.total_words in set(lengths)
        assert (values < r.total_words).mean() <= r.quantile + 0.01
        assert (values <= r.total_words).mean() >= r.quantile - 0.01


def test_prefix_filtered_pairs_equal_exact_pairs_above_threshold(spark, medium):
    exact = {
        (r.book_a, r.book_b): r.cosine_similarity
        for r in similarity.cosine_similarity(spark, medium).collect()
        if r.cosine_similarity >= 0.8
    }
    found = {(r.book_a, r.book_b): r.cosine_similarity for r in similarity.approx_similar_pairs(spark, medium).collect()}
    assert set(found) == set(exact)
    for pair, score in found.items():
        assert score == pytest.approx(exact[pair], rel=1e-9)


def test_similar_groups_equal_union_find(spark, medium):
    edges = [
        (r.book_a, r.book_b)
        for r in similarity.cosine_similarity(spark, medium).collect()
        if round(r.cosine_similarity, 9) >= 0.9
    ]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {node: (min(group), len(group)) for group in members.values() for node in group}
    got = {r.file_name: (r.group_id, r.group_size) for r in similarity.similar_book_groups(spark, medium).collect()}
    assert got == expected


def _explicit_edges(spark, folder):
    return [(r.influencer, r.influenced) for r in network.influence_edges(spark, folder).collect()]


def test_influence_rank_equals_power_iteration_on_edges(spark, medium):
    authors = [r.author for r in network._first_years(spark, medium).collect()]
    index = {a: i for i, a in enumerate(sorted(authors))}
    n = len(index)
    out = np.zeros(n)
    edges = _explicit_edges(spark, medium)
    for u, _ in edges:
        out[index[u]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, (1 - 0.85) / n) + 0.85 * rank[out == 0].sum() / n
        for u, v in edges:
            new[index[v]] += 0.85 * rank[index[u]] / out[index[u]]
        rank = new
    got = {r.author: r.rank for r in network.author_influence_rank(spark, medium).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for author, i in index.items():
        assert got[author] == pytest.approx(rank[i], abs=1e-12)


def test_descendants_equal_breadth_first_search(spark, medium):
    first = {r.author: r.first_year for r in network._first_years(spark, medium).collect()}
    children = defaultdict(list)
    for u, v in _explicit_edges(spark, medium):
        children[u].append(v)

    def longest(a, memo={}):
        if a not in memo:
            memo[a] = max((1 + longest(c) for c in children[a]), default=0)
        return memo[a]

    got = {r.author: (r.descendants, r.depth) for r in network.influence_descendants(spark, medium).collect()}
    for author in first:
        seen, queue = set(), deque(children[author])
        while queue:
            x = queue.popleft()
            if x not in seen:
                seen.add(x)
                queue.extend(children[x])
        assert got[author] == (len(seen), longest(author))
