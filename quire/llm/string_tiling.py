"""Benchmark decontamination by greedy string tiling of documents with test items.

A document leaks a test item when passages of it cover most of the item's
words, in whatever order they stand.  Tiling repeatedly marks the longest run of
words that both have and that no tile uses yet, so a passage whose sentences
were moved about is still covered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.word_hashes import hash_windows, hash_words, text_slices

_SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word: int, item_word: int, words: int>>"


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles `(word in text, word in item, words)` of at least `least` words, longest first.

    Both inputs are arrays of word hashes.  Windows of `least` words are found
    by their rolling hash and then extended word by word over what no tile uses
    yet.  Of equal lengths the earliest in the item, then in the text, goes first.
    """
    windows = hash_windows(item, least)
    seeds = np.flatnonzero(np.isin(hash_windows(text, least), windows))
    places = defaultdict(list)
    for place, window in zip(seeds.tolist(), hash_windows(text, least)[seeds].tolist()):
        places[window].append(place)
    starts = [(j, places[w]) for j, w in enumerate(windows.tolist()) if w in places]
    text_words, item_words = text.tolist(), item.tolist()
    free_text, free_item = [True] * len(text_words), [True] * len(item_words)
    tiles: list[tuple[int, int, int]] = []
    while True:
        best, found = least, []
        for j, found_at in starts:
            for i in found_at:
                n = 0
                while (
                    j + n < len(item_words)
                    and i + n < len(text_words)
                    and free_item[j + n]
                    and free_text[i + n]
                    and item_words[j + n] == text_words[i + n]
                ):
                    n += 1
                if n > best:
                    best, found = n, [(i, j)]
                elif n == best:
                    found.append((i, j))
        if not found:
            return tiles
        for i, j in found:
            if all(free_text[i : i + best]) and all(free_item[j : j + best]):
                tiles.append((i, j, best))
                free_text[i : i + best] = free_item[j : j + best] = [False] * best


def leaked_items(
    documents: DataFrame, items: DataFrame, seed_words: int = 5, coverage: float = 0.6, block_chars: int = 4_000_000
) -> DataFrame:
    """`(doc_id, item_id, coverage, tiles)` for each document that covers a test item.

    `items` has `item_id` and `text`.  `coverage` is the share of the item's
    words that lie in tiles of `seed_words` words or more.  An item with fewer
    words, or a null or empty text on either side, matches nothing.  Repeated rows
    on either side each count.  The test items go to the tasks in blocks of
    about `block_chars` characters, each held against all documents.
    """
    size = items.select(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    parts = items.select(F.col("item_id").cast("long"), "text", F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block"))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(blocks):
        wanted = parts.where(F.col("block") == block).select("item_id", "text").toArrow().combine_chunks()
        leaks = rows.mapInArrow(_search(wanted, seed_words, coverage), _SCHEMA)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(items: pa.Table, seed_words: int, coverage: float):
    names = items.column("item_id").to_pylist()
    texts = pa.array(items.column("text").to_pylist(), pa.string()).fill_null("")
    words, firsts = hash_words(texts)
    item_words = [words[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
    windows = [hash_windows(x, seed_words) for x in item_words]
    owners = np.repeat(np.arange(len(windows)), [len(x) for x in windows])
    seeds = np.concatenate([*windows, np.empty(0, dtype=np.uint64)])
    order = np.argsort(seeds, kind="stable")
    seeds, owners = seeds[order], owners[order]
    hit = np.zeros(1 << 20, dtype=bool)
    hit[seeds & np.uint64(len(hit) - 1)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            texts = batch.column("text").fill_null("")
            for row, end in text_slices(texts):
                words, firsts = hash_words(texts.slice(row, end - row))
                windows = hash_windows(words, seed_words)
                near = np.flatnonzero(hit[windows & np.uint64(len(hit) - 1)])
                near = near[np.isin(windows[near], seeds)]
                texts_with = np.searchsorted(firsts, near, side="right") - 1
                inside = near + seed_words <= firsts[texts_with + 1]
                for text in np.unique(texts_with[inside]).tolist():
                    own = windows[near[inside & (texts_with == text)]]
                    low, high = np.searchsorted(seeds, own, "left"), np.searchsorted(seeds, own, "right")
                    for item in np.unique(np.concatenate([owners[a:b] for a, b in zip(low, high)])).tolist():
                        tiles = greedy_tiles(words[firsts[text] : firsts[text + 1]], item_words[item], seed_words)
                        share = sum(n for *_, n in tiles) / len(item_words[item])
                        if share >= coverage:
                            leaks.append((row + text, item, share, tiles))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([row for row, *_ in leaks], pa.int64())),
                    pa.array([names[item] for _, item, *_ in leaks], pa.int64()),
                    pa.array([share for *_, share, _ in leaks], pa.float64()),
                    pa.array(
                        [[dict(zip(("doc_word", "item_word", "words"), tile)) for tile in tiles] for *_, tiles in leaks],
                        pa.list_(pa.struct([(x, pa.int32()) for x in ("doc_word", "item_word", "words")])),
                    ),
                ],
                names=["doc_id", "item_id", "coverage", "tiles"],
            )

    return search
