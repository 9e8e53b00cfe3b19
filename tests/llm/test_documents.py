"""Document operators against plain Python versions, on small invented rows with nulls, ties and repeats."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import line_quality, line_runs, packing, shingle_join, string_tiling, token_counts, token_files
from quire.llm.encoding import Encoder, tokenizer_file

LONG = " ".join(f"word{i % 700} is" for i in range(6000))
BASE = [f"w{i}" for i in range(60)]
ROWS = [
    (1, " ".join(BASE)),
    (2, " ".join(BASE)),
    (3, " ".join([*BASE[:59], "other"])),
    (4, " ".join([*BASE[:58], "some", "other"])),
    (5, "One long common line\nown line of five\nOne long common line"),
    (6, "  one LONG common line\t\nshort\nlast"),
    (7, None),
    (8, ""),
    (9, "  spaced   out   text  \n\n with gaps  "),
    (10, LONG),
    (11, "a b"),
    (14, "quoted </s> and <|endoftext|> marks<|endoftext|> in <|startoftext|>text"),
    (12, "A B"),
    (12, "A B"),
    (None, "One long common line"),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with extra columns that have the names of results."""
    rows = [(doc_id, text, "h", 5, "x") for doc_id, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long, kept string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return tokenizer_file(request.param)


@cache
def fresh_tokenizer(path: str) -> Tokenizer:
    """The tokenizer as the library loads it."""
    return Tokenizer.from_file(path)


def _ids(path: str, text: str | None) -> list[int]:
    return fresh_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_token_files_give_all_ids_back_in_order(spark, documents, nothing, tokenizer, scratch_dir):
    token_files.write_token_files(documents, f"{scratch_dir}/files", tokenizer, 2)
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    found = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows]
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0]))
    assert found == [(doc_id, [*_ids(tokenizer, text), 2]) for doc_id, text in expected]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    token_files.write_token_files(nothing, f"{scratch_dir}/none", tokenizer, 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packed_pieces_hold_each_id_once(documents, nothing, tokenizer):
    rows = packing.pack_documents(documents.coalesce(1), tokenizer, 2, capacity=256).collect()
    joined = Counter()
    for doc_id in {r.doc_id for r in rows} - {12}:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        joined[(doc_id, b"".join(r.token_ids for r in pieces))] += 1
    texts = dict(ROWS)
    assert joined == Counter(
        (d, np.array([*_ids(tokenizer, t), 2], "<u4").tobytes()) for d, t in texts.items() if d != 12
    )
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 256 * (len(filled) - 1)
    assert packing.pack_documents(nothing, tokenizer, 2).count() == 0


def test_packing_balances_attention_cost():
    lengths = np.array([100, 100, 50, 50, 50, 50])
    pieces = packing.balance(lengths, 200)
    assert sorted(Counter(s for *_, s, _ in pieces).values()) == [3, 3]


def test_histogram_answers_every_limit(documents, tokenizer):
    lengths = sorted(len(_ids(tokenizer, text)) for _, text in ROWS)
    histogram = token_counts.length_histogram(token_counts.encoded_lengths(documents, tokenizer))
    for row in histogram.collect():
        longer = [n for n in lengths if n >= row.n_tokens]
        assert (row.n_documents, row.documents_from) == (lengths.count(row.n_tokens), len(longer))
        assert row.tokens_from == sum(longer)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
    for row in token_counts.totals_at(histogram, [3, 100]).collect():
        assert row.tokens == sum(min(n, row.context_limit) for n in lengths)
        assert row.documents_cut == sum(n > row.context_limit for n in lengths)
    median = histogram.select(token_counts.length_quantile(histogram, 0.5)).first()[0]
    assert median == lengths[(len(lengths) + 1) // 2 - 1]


def test_known_lines_stay_only_in_the_first_document(documents, nothing):
    found = line_runs.drop_known_lines(documents, batches=5)
    assert set(found.columns) == {*documents.columns, "n_dropped"}
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(ROWS)
    assert rows[5].text == ROWS[4][1] and rows[5].n_dropped == 0
    assert rows[6].text == "short\nlast" and (rows[6].n_lines, rows[6].n_dropped) == (3, 1)
    assert rows[2].text == "" and rows[7].text == "" and rows[7].n_lines == 1
    assert rows[None].text == "One long common line"
    assert line_runs.drop_known_lines(nothing).count() == 0


def test_short_documents_keep_the_lines_of_their_own(spark):
    rows = [(1, "One long common line\nfirst"), (2, "One long common line\nown words"), (3, "One long common line")]
    documents = spark.createDataFrame([(d, t, len(t)) for d, t in rows], "doc_id long, text string, n_chars long")
    found = corpus_pipeline.drop_repeated_lines(spark, documents, "").collect()
    assert {tuple(r) for r in found} == {(1, rows[0][1], 26), (2, "own words", 9)}


def test_runs_are_merged_by_level(spark, scratch_dir):
    runs = line_runs.LineRuns(spark, scratch_dir, fanout=2)
    for doc_id in range(1, 8):
        rows = [(line, doc_id) for line in range(doc_id)]
        runs.add(spark.createDataFrame(rows, "line_hash long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert {tuple(r) for r in runs.known().collect()} == {(line, line + 1) for line in range(7)}


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def test_groups_follow_all_links(spark, documents, nothing):
    sets = {doc_id: _shingles(text) for doc_id, text in ROWS if doc_id}
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = shingle_join.join_groups(documents).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == group
    assert group[4] == 1 and [r.component_id for r in found if r.doc_id is None] == [None]
    assert shingle_join.join_groups(nothing).count() == 0


def test_every_link_inside_a_group_counts(spark, monkeypatch):
    """Some texts of the group link to each other only through others, and some are exact copies."""
    monkeypatch.setattr(shingle_join, "TILE_SETS", 7)
    rows = [(d, " ".join(f"w{i}" for i in range(d // 2 * 2, d // 2 * 2 + 100))) for d in range(40)]
    sets = {d: _shingles(text) for d, text in rows}
    expected = {a: sum(100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for b in sets if b != a) for a in sets}
    rows += [(100 + d, " ".join(f"v{i}" for i in range(200 + 4 * d))) for d in range(40)]
    sets |= {d: _shingles(text) for d, text in rows[40:]}
    for a in range(100, 140):
        expected[a] = sum(100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for b in range(100, 140) if b != a)
    found = shingle_join.join_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == expected
    assert {r.component_id for r in found} == {0, 100} and min(expected.values()) < 39


def test_similar_texts_without_links_are_not_paired_one_by_one(spark, monkeypatch):
    """All texts share most words, but only each of the last five is linked, to the one 45 places before it."""
    monkeypatch.setattr(shingle_join, "TILE_SETS", 20)
    compared, linked_pairs = [], shingle_join.linked_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked_pairs(pairs, *others)

    monkeypatch.setattr(shingle_join, "linked_pairs", counted)
    texts = [[f"own{d}" if (i + 3 * d) % 20 == 0 else f"w{i}" for i in range(120)] for d in range(50)]
    texts[45:] = [[*texts[d], "end"] for d in range(5)]
    rows = [(d, " ".join(words)) for d, words in enumerate(texts)]
    found = shingle_join.join_groups(spark.createDataFrame(rows, "doc_id long, text string"), with_links=False).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d - 45 if d >= 45 else d for d in range(50)}
    assert max(compared) <= 2 * len(rows)


def test_reordered_passages_are_leaks(spark, nothing):
    item = [f"t{i}" for i in range(30)]
    moved = ["x", *item[20:], "y", *item[:10], "z", *item[10:20]]
    rows = [(1, " ".join(moved)), (2, " ".join(item[:12])), (3, None), (4, " ".join(item[::-1]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "t1 t2")], "item_id long, text string")
    found = string_tiling.leaked_items(documents, items, block_chars=40).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(1, 7, 1.0)]
    assert sorted(t.words for t in found[0].tiles) == [10, 10, 10]
    assert string_tiling.leaked_items(nothing, items).count() == 0


def test_quality_rules_remove_what_a_host_repeats(spark, documents, nothing):
    own = [" ".join(f"d{d}w{i}" for i in range(60)) for d in range(6)]
    rows = [(d, f"shared banner line\n{own[d]}", "a") for d in range(6)]
    rows += [(10, "again and again " * 40, "a"), (11, "short", "b"), (12, own[0], "a"), (12, own[0], "a"), (13, None, None)]
    found = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_documents=3)
    verdicts = {r.doc_id: (r.kept, r.common) for r in found.collect()}
    assert found.count() == len(rows)
    assert verdicts[0] == (True, None) and verdicts[3] == (True, [0])
    assert not any(verdicts[d][0] for d in (10, 11, 13)) and verdicts[12][0]
    cleaned = found.select("doc_id", line_quality.without_lines(found["text"], found["common"]).alias("text"))
    assert {r.doc_id: r.text for r in cleaned.collect()}[3] == own[3]
    measured = {r.doc_id: r for r in line_quality.judge_documents(documents).collect()}
    assert measured[5].n_dup_lines == 1 and measured[10].base_failed and measured[7].n_words == 0
    assert line_quality.judge_documents(nothing).count() == 0


def test_common_lines_are_a_share_of_the_host(spark):
    """One line in 8 texts is common among 40 texts of a host, and not among 800."""
    rows = [(d, f"{'menu' if d % 1000 < 8 else 'x'}\nown {d}", f"h{d // 1000}") for d in [*range(40), *range(1000, 1800)]]
    rows = [(d, text.replace("x\n", ""), host) for d, text, host in rows]
    found = line_quality.common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.common for r in found.collect()} == {d: [0] for d in range(1, 8)}


def test_spaces_in_common_lines_are_no_characters(spark):
    rows = [(d, f"a b\tc d\nown {d}", "h") for d in range(8)]
    found = line_quality.common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.common_chars for r in found.collect()} == {d: 4 for d in range(1, 8)}


def test_byte_planes_round_trip():
    for size in (0, 1, token_files.BLOCK_IDS + 3):
        ids = np.arange(size, dtype=np.uint32) * 65_537
        assert zlib.crc32(token_files.from_planes(token_files.to_planes(ids)).tobytes()) == zlib.crc32(ids.tobytes())


def test_a_full_encoder_keeps_the_pieces_it_met_again(tokenizer):
    encoder, whole = Encoder(tokenizer, remembered_bytes=20_000), Tokenizer.from_file(tokenizer)
    for part in range(6):
        text = "the old clock " + " ".join(f"w{part}x{i}" for i in range(60))
        (_, ids, _), = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    encoder.trim()
    assert encoder.held <= 20_000 and " clock" in encoder.rows and " w0x1" not in encoder.rows
