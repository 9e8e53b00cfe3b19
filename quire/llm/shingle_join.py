"""Exact Jaccard join of documents on word shingles, and the groups its links form.

Two documents link when the Jaccard similarity of their sets of distinct
shingles reaches a threshold.  The join finds every group that all such links
would form, without comparing all pairs:

1. Documents with equal sets are one node from the start.
2. Shingles get one global order, rare ones first.  Sets that reach the
   threshold must share a shingle in their leading parts, so only these parts are
   joined, and shingles that one set alone has there drop out at once.
3. Each group of sets that share a leading shingle is led by one of them.
   Every set is compared with the leader that it has most of these in common
   with.  This is repeated with other leaders as long as it adds a tenth to
   the links, and costs no more than the group's size each time.
4. Where a shingle still joins several components, its sets are compared across
   components.  The few sets of a rare shingle are paired one by one.  Those of other
   shingles meet in tiles, and only links that join two components leave a tile, so
   the rows don't grow with the square of a group of similar texts.
5. All links lie inside components by now.  To count them, each component's sets
   meet in tiles as well.

Tiles are dealt by size band, and only tiles of one band or of two neighbouring
ones meet, so no set meets one whose size rules out a link.

A pair is first tested with hashed bitmaps: each bit that only one of the two
has set stands for a shingle the other lacks, which bounds the overlap from above.
Pairs that the bound lets through are settled by intersecting the sorted sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.word_hashes import mix, shingle_sets, text_slices
from quire.operators.graphs import connected_components
from quire.session import fresh_location, release_shuffles, remove_folder, stored

#: Buckets of document ids among which those of candidate pairs are marked.
ID_BUCKETS = 1 << 20
#: How many of the most frequent shingles are ranked last; it changes speed, not results.
RANKED_SHINGLES = 50_000
#: The most sets with one leading shingle that are paired one by one; it changes speed, not results.
PAIRED_SETS = 16
#: About how many sets, and how many shingles in all, a tile has of each side.
TILE_SETS, TILE_SHINGLES = 256, 1 << 18
#: The columns that name a tile.
TILE = ("group", "lower_band", "same_band", "low", "high")
#: How many shingles a task holds at once while it makes sets.
HELD_SHINGLES = 1 << 20


def _set_id(shingles: np.ndarray) -> int:
    """An id that equal sets share, as a signed 64-bit integer."""
    return int(mix(mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles)).reshape(1)).astype(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle's hash, in a power of two of bits: two to four for each shingle, 512 at least."""
    bits = np.zeros(max(512, 2 << len(shingles).bit_length()), dtype=np.uint8)
    bits[shingles % np.uint64(len(bits))] = 1
    return np.packbits(bits).tobytes()


def _overlap_bound(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """The most shingles that sets with these bitmaps and sizes can share; the longer bitmap is folded."""
    x, y = (np.frombuffer(bitmap, dtype=np.uint8) for bitmap in (a, b))
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(bits.reshape(-1, size)) for bits in (x, y))
    return min(n_a - int(np.bitwise_count(x & ~y).sum()), n_b - int(np.bitwise_count(y & ~x).sum()))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of batches with a `text` column, and the shingles of each of their rows.

    A part has about `HELD_SHINGLES` shingles, or one long text's.
    """
    for batch in batches:
        texts, first, found, held = batch.column("text").fill_null(""), 0, [], 0
        for start, end in text_slices(texts):
            found += shingle_sets(texts.slice(start, end - start), width)
            held += sum(map(len, found[start - first :]))
            if held >= HELD_SHINGLES or end == len(texts):
                yield batch.slice(first, end - first), found
                first, found, held = end, [], 0


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """`(doc_id, n_shingles, set_id, bitmap, frequent)` of each document.

    `frequent` lists the shingles that at least eight different sets in one part of a
    batch have, with the number of these sets, at the part's first document.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _sets(batches, width):
            ids = [_set_id(shingles) if len(shingles) else None for shingles in found]
            different = {set_id: shingles for set_id, shingles in zip(ids, found)}
            together = np.concatenate([*different.values(), np.empty(0, dtype=np.uint64)])
            values, counts = np.unique(together, return_counts=True)
            shared = counts >= 8
            marks = zip(values[shared].astype(np.int64).tolist(), counts[shared].tolist())
            frequent = [[{"shingle": shingle, "sets": n} for shingle, n in marks], *[[]] * (len(found) - 1)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(shingles) for shingles in found], pa.int64()),
                    "set_id": pa.array(ids, pa.int64()),
                    "bitmap": pa.array([_bitmap(shingles) for shingles in found], pa.binary()),
                    "frequent": pa.array(frequent, pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int64())]))),
                }
            )

    schema = "doc_id long, n_shingles long, set_id long, bitmap binary, frequent array<struct<shingle:long,sets:long>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def leading_shingles(documents: DataFrame, width: int, percent: int, frequent: list[int]) -> DataFrame:
    """`(shingle, set_id, n_shingles, n_from)`: each set's first shingles in the global order.

    `n_from` counts the set's shingles from this one on.

    `frequent` lists the shingles that come last, the most frequent first.  Two
    sets whose similarity is at least `percent` share one of these rows' shingles.
    """
    values = np.array(frequent, dtype=np.int64).view(np.uint64)
    by_value = np.argsort(values)
    values, places = values[by_value], (len(values) - by_value).astype(np.int64)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _sets(batches, width):
            seen, parts, owners, sizes, from_here = set(), [], [], [], []
            for shingles in found:
                if not len(shingles) or (set_id := _set_id(shingles)) in seen:
                    continue
                seen.add(set_id)
                size = len(shingles)
                if len(values):
                    at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                    last = np.where(values[at] == shingles, places[at], 0)
                    shingles = shingles[np.argsort(last, kind="stable")]
                parts.append(shingles[: size + (-percent * size // 100) + 1])
                owners.append(set_id)
                sizes.append(size)
                from_here.append(np.arange(size, size - len(parts[-1]), -1))
            if parts:
                counts = [len(part) for part in parts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": np.concatenate(parts).view(np.int64),
                        "set_id": np.repeat(owners, counts),
                        "n_shingles": np.repeat(sizes, counts),
                        "n_from": np.concatenate(from_here),
                    }
                )

    return documents.select("text").mapInArrow(lead, "shingle long, set_id long, n_shingles long, n_from long")


def _reaches(overlap: Column | np.ndarray, a: Column | np.ndarray, b: Column | np.ndarray, percent: int):
    return 100 * overlap >= percent * (a + b - overlap)


def remade_sets(wanted: DataFrame, known: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """`(set_id, shingles)` of the texts that may have one of the wanted `set_id`s; others and repeats can be among them.

    Only texts whose id falls in a marked bucket have their set made again.  The
    marks have a fixed size and save a shuffle of all texts.
    """
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BUCKETS)).alias("bucket")
    marks = known.join(wanted, "set_id").select(bucket).distinct().toArrow().column("bucket")
    needed = np.zeros(ID_BUCKETS, dtype=bool)
    needed[marks.to_numpy()] = True

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = (batch.filter(pa.array(needed[batch.column("bucket").to_numpy()])) for batch in batches)
        for _, found in _sets(marked, width):
            found = [(_set_id(shingles), shingles.tobytes()) for shingles in found if len(shingles)]
            yield pa.RecordBatch.from_pydict(
                {
                    "set_id": pa.array([set_id for set_id, _ in found], pa.int64()),
                    "shingles": pa.array([shingles for _, shingles in found], pa.binary()),
                }
            )

    return documents.select(bucket, "text").mapInArrow(sets, "set_id long, shingles binary")


def linked_pairs(pairs: DataFrame, known: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs `(a, b)` of set ids whose similarity is at least `percent`.

    `known` has one row for each set: `set_id`, one `doc_id` with it, its size `n` and its `bitmap`.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ("bitmap_a", "bitmap_b", "n_a", "n_b")
            rows = zip(*(batch.column(name).to_pylist() for name in names))
            close = [_reaches(_overlap_bound(a, b, n_a, n_b), n_a, n_b, percent) for a, b, n_a, n_b in rows]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                linked.append(_reaches(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    path = fresh_location(pairs.sparkSession, "shingle-pairs")
    sides = [
        known.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bitmap").alias(f"bitmap_{x}"))
        for x in ("a", "b")
    ]
    pairs = stored(pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(possible, "a long, b long"), f"{path}/possible")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = remade_sets(wanted, known, documents, width)
    found = stored(texts, f"{path}/sets").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    both = pairs.join(found.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a")), "a").join(
        found.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b")), "b"
    )
    linked = stored(both.mapInArrow(settle, "a long, b long"), f"{path}/linked")
    remove_folder(pairs.sparkSession, f"{path}/possible")
    remove_folder(pairs.sparkSession, f"{path}/sets")
    return linked


def _size_band(size: Column, percent: int) -> Column:
    """A number for each set size; sets that link have the same or neighbouring ones."""
    return F.floor(F.log(size) / F.lit(math.log(100 / percent)))


def _possible_links(table: pa.Table, percent: int, labels: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """`(set, other sets)` for each set on a tile's left side: those on the right that it may link to by their bitmaps.

    With `labels`, sets that have the same label when their turn comes are left out.
    """
    sizes, side = (table.column(name).to_numpy() for name in ("n", "side"))
    # Side 2 is a tile that meets itself.
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    if not len(left) or not len(right):
        return
    bitmaps = [np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in table.column("bitmap")]
    width = min(len(x) for x in bitmaps)
    folded = np.stack([np.bitwise_or.reduce(x.reshape(-1, width)) for x in bitmaps])
    for a in left:
        missing = np.bitwise_count(folded[a] & ~folded[right]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(folded[right] & ~folded[a]).sum(axis=1, dtype=np.int64)
        bound = np.minimum(sizes[a] - missing, sizes[right] - extra)
        possible = right[_reaches(bound, sizes[a], sizes[right], percent) & (right != a)]
        yield a, possible if labels is None else possible[labels[possible] != labels[a]]


def _linked_sets(table: pa.Table, percent: int, labels: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Those of the possible links that are links, by the sets' `shingles`."""
    found = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in found])
    values, places = np.unique(np.concatenate(found), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    held = np.zeros(len(values), dtype=bool)
    for a, possible in _possible_links(table, percent, labels):
        held[places[a]] = True
        overlap = np.array([np.count_nonzero(held[places[b]]) for b in possible], dtype=np.int64)
        held[places[a]] = False
        yield a, possible[_reaches(overlap, sizes[a], sizes[possible], percent)]


def _meetings(members: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The sets of each tile: every two sets of one `group` whose sizes allow a link meet in one.

    `members` has `group`, `set_id` and any other columns, which are kept; `known` is as in
    `linked_pairs`.  `TILE` names a tile, and `side` is 0 or 1, or 2 if the tile meets itself.
    """
    kept = [*members.columns, "n", "bitmap"]
    members = members.join(known.select("set_id", "n", "bitmap"), "set_id").withColumn("band", _size_band(F.col("n"), percent))
    n_sets = F.count(F.lit(1))
    tiles = F.least(n_sets, F.ceil(F.greatest(n_sets / TILE_SETS, F.sum("n") / TILE_SHINGLES))).cast("int")
    bands = members.groupBy("group", "band").agg(tiles.alias("tiles"))
    smaller = bands.select("group", (F.col("band") + 1).alias("band"), F.col("tiles").alias("below"))
    larger = bands.select("group", (F.col("band") - 1).alias("band"), F.col("tiles").alias("above"))
    bands = bands.join(smaller, ["group", "band"], "left").join(larger, ["group", "band"], "left")
    dealt = members.join(bands, ["group", "band"]).withColumn("tile", F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int"))

    def meetings(others: str, shift: int, low: Callable, high: Callable, side: Callable) -> Column:
        """One entry for each tile that the set's own tile meets: `low` and `high` name the two."""
        count = F.coalesce(others, F.lit(0))
        numbers = F.filter(F.sequence(F.lit(0), count), lambda number: number < count)
        return F.transform(
            numbers,
            lambda number: F.struct(
                (F.col("band") + shift).alias("lower_band"), F.lit(others == "tiles").alias("same_band"),
                low(number).cast("int").alias("low"), high(number).cast("int").alias("high"), side(number).cast("int").alias("side"),
            ),
        )

    own = F.col("tile")
    met = F.concat(
        meetings("tiles", 0, lambda n: F.least(n, own), lambda n: F.greatest(n, own), lambda n: F.when(n == own, 2).when(own > n, 1).otherwise(0)),
        meetings("above", 0, lambda n: own, lambda n: n, lambda n: F.lit(0)),
        meetings("below", -1, lambda n: n, lambda n: own, lambda n: F.lit(1)),
    )
    return dealt.select(*kept, F.explode(met).alias("met")).select(*kept, "met.*")


def _with_shingles(meetings: DataFrame, members: DataFrame, known: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """The sets of each tile with their `shingles`."""
    wanted = members.select("set_id").distinct()
    sets = remade_sets(wanted, known, documents, width).join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    return meetings.join(sets, "set_id")


def joining_links(members: DataFrame, known: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links `(a, b)` that join all components of a `group` which any links between its sets join.

    `members` has `group`, `set_id` and `component`; `known` is as in `linked_pairs`.  A tile
    gives fewer links than it has sets.  Sets meet by their bitmaps first, and shingles
    are fetched only for those that may have a link.
    """

    def choose(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chosen = np.zeros(len(table), dtype=bool)
        for a, possible in _possible_links(table, percent, table.column("component").to_numpy()):
            chosen[a] |= len(possible) > 0
            chosen[possible] = True
        return table.select(["group", "set_id", "component"]).filter(pa.array(chosen))

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        labels = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        links = []
        for a, linked in _linked_sets(table, percent, labels):
            joined, first = np.unique(labels[linked], return_index=True)
            links += [(ids[a], ids[b]) for b in linked[first]]
            labels[np.isin(labels, joined)] = labels[a]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    path = fresh_location(documents.sparkSession, "possible-members")
    possible = _meetings(members, known, percent).groupBy(*TILE).applyInArrow(choose, "group long, set_id long, component long")
    possible = stored(possible.distinct(), path)
    tiles = _with_shingles(_meetings(possible, known, percent), possible, known, documents, width)
    return tiles.groupBy(*TILE).applyInArrow(join, "a long, b long")


def count_links(members: DataFrame, known: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """`(set_id, n_others)`: how many documents with another set each set links to.

    `members` has `node`, a set id, and its `component`; `known` is as in `linked_pairs`,
    with `copies`, the number of documents that have the set.
    """

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        copies, side = (table.column(name).to_numpy() for name in ("copies", "side"))
        linked_to = np.zeros(len(table), dtype=np.int64)
        for a, linked in _linked_sets(table, percent):
            linked_to[a] += copies[linked].sum()
            if side[a] != 2:
                linked_to[linked] += copies[a]
        return pa.table({"set_id": table.column("set_id"), "n_others": linked_to})

    members = members.select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    members = members.join(known.select("set_id", "copies"), "set_id")
    tiles = _with_shingles(_meetings(members, known, percent), members, known, documents, width)
    counted = tiles.groupBy(*TILE).applyInArrow(compare, "set_id long, n_others long")
    return counted.groupBy("set_id").agg(F.sum("n_others").alias("n_others"))


def join_groups(documents: DataFrame, width: int = 4, percent: int = 85, with_links: bool = True) -> DataFrame:
    """`(doc_id, n_shingles, component_id, n_links)`: every document with its links and the group they put it in.

    Documents link when their sets of distinct `width`-word shingles have a
    Jaccard similarity of at least `percent` hundredths; A-Z count as a-z.  A text
    with fewer words is one shingle as a whole.  `component_id` is the smallest
    `doc_id` that links reach.  A null or wordless text has no shingles and
    stays alone.  `n_links` is the number of other rows that the document links
    to, exact copies included; without `with_links` it is left out, which saves the
    comparisons inside groups.  Rows that share a `doc_id` each have their own row here.  Rows
    without a `doc_id` take no part and have a null component and no links.
    """
    spark: SparkSession = documents.sparkSession
    path = fresh_location(spark, "shingle-join")
    named = documents.where(F.col("doc_id").isNotNull())
    described = stored(describe_sets(documents, width), f"{path}/described")
    known = described.where(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull())
    sets = known.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bitmap").alias("bitmap"),
        F.count(F.lit(1)).alias("copies"),
    )
    sets = stored(sets, f"{path}/sets")
    ranked = described.select(F.inline("frequent")).groupBy("shingle").agg(F.sum("sets").alias("sets"))
    frequent = [row[0] for row in ranked.orderBy(F.desc("sets"), "shingle").limit(RANKED_SHINGLES).collect()]

    leading = stored(leading_shingles(named, width, percent, frequent), f"{path}/leading")
    shared = leading.groupBy("shingle").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
    shared = shared.where(F.col("first") != F.col("last")).select("shingle", "first")
    shared = stored(leading.join(shared, "shingle").distinct(), f"{path}/shared")
    remove_folder(spark, f"{path}/leading")

    links = split = None
    found = spark.createDataFrame([], "node long, component long")
    merging, number, n_links = True, 0, 0
    while merging:
        members = shared.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "shingle", "set_id", "n_shingles", "n_from", F.coalesce("component", "set_id").alias("component")
        )
        several = members.groupBy("shingle").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count(F.lit(1)).alias("n_sets"),
            F.min(F.struct(F.xxhash64("set_id", F.lit(number)), F.col("set_id").alias("leader"), "component")).alias("lead"),
        )
        several = several.where(F.col("low") != F.col("high")).select("shingle", "n_sets", "lead.leader", F.col("lead.component").alias("led"))
        split = stored(members.join(several, "shingle"), f"{path}/split-{number}")
        common = split.where(F.col("component") != F.col("led")).groupBy("leader", "set_id").count()
        closest = common.groupBy(F.col("set_id").alias("b")).agg(F.max(F.struct("count", "leader"))["leader"].alias("a"))
        new = linked_pairs(closest.select("a", "b"), sets, named, width, percent)
        n_new, number = new.count(), number + 1
        merging, n_links = 10 * n_new > n_links, n_links + n_new
        if merging:
            remove_folder(spark, f"{path}/split-{number - 1}")
        release_shuffles(spark)
        if n_new:
            links = new if links is None else links.unionByName(new)
            found = connected_components(links)

    few = split.where(F.col("n_sets") <= PAIRED_SETS).withColumn("band", _size_band(F.col("n_shingles"), percent))
    left = few.select("shingle", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band"), F.col("set_id").alias("a"), F.col("component").alias("component_a"), F.col("n_shingles").alias("n_a"), F.col("n_from").alias("from_a"))
    right = few.select("shingle", "band", F.col("set_id").alias("b"), F.col("component").alias("component_b"), F.col("n_shingles").alias("n_b"), F.col("n_from").alias("from_b"))
    # Of a linked pair's common shingles, all come from the first one on in both sets.
    across = left.join(right, ["shingle", "band"]).where(
        (F.col("component_a") < F.col("component_b"))
        & _reaches(F.least("from_a", "from_b"), F.col("n_a"), F.col("n_b"), percent)
    )
    more = linked_pairs(across.select("a", "b").distinct(), sets, named, width, percent)
    # Shingles with one leader mostly have the same sets, which then meet once for all of them.
    many = split.where(F.col("n_sets") > PAIRED_SETS).select(F.col("leader").alias("group"), "set_id", "component").distinct()
    joined = joining_links(many, sets, named, width, percent)
    more = more.unionByName(stored(joined, f"{path}/joined"))
    if not more.isEmpty():
        found = connected_components(more if links is None else links.unionByName(more))

    linked, columns = found.withColumnRenamed("node", "set_id"), ["doc_id", "n_shingles"]
    if with_links:
        others = stored(count_links(found, sets, named, width, percent), f"{path}/links")
        copied = sets.where(F.col("copies") > 1).select("set_id", (F.col("copies") - 1).alias("n_copies"))
        linked = linked.join(others, "set_id", "left").join(copied, "set_id", "full")
        n_links = F.coalesce("n_others", F.lit(0)) + F.coalesce("n_copies", F.lit(0))
        columns.append(F.when(F.col("doc_id").isNotNull(), n_links).otherwise(0).alias("n_links"))
    grouped = described.join(linked, "set_id", "left").select(*columns, F.coalesce("component", "set_id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"),
        *["n_links"] * with_links,
    )
