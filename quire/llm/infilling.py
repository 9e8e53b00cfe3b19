"""Fill-in-the-middle training texts: each document cut in three and reordered, so that a model learns to fill gaps.

Cuts fall between tokens.  A text's token boundaries are kept as a compressed
set of positions in containers of 65,536 positions each, and the place of the
k-th boundary comes from a search of the containers' cumulative sizes and a
look-up inside one container.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1 << 16
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}


class BoundarySet:
    """Ascending positions, each span of 65,536 held as an array, a bitmap or runs, whichever is smallest."""

    def __init__(self) -> None:
        self.containers: list[tuple[int, str, np.ndarray]] = []
        self.totals = [0]

    def __len__(self) -> int:
        return self.totals[-1]

    def append(self, start: int, held: np.ndarray) -> None:
        """Add the positions `start + i` at which `held` is true; spans must come in order."""
        places = np.flatnonzero(held)
        if not len(places):
            return
        breaks = np.flatnonzero(np.diff(places) != 1) + 1
        if 4 * (len(breaks) + 1) <= min(2 * len(places), SPAN // 8):
            firsts = np.concatenate([places[:1], places[breaks]])
            container = "runs", np.stack([firsts, np.diff([0, *breaks, len(places)])]).astype(np.int32)
        elif 2 * len(places) <= SPAN // 8:
            container = "array", places.astype(np.uint16)
        else:
            container = "bitmap", np.packbits(held, bitorder="little")
        self.containers.append((start, *container))
        self.totals.append(self.totals[-1] + len(places))

    def select(self, k: int) -> int:
        """The position with exactly `k` smaller ones in the set."""
        number = int(np.searchsorted(self.totals, k, side="right")) - 1
        start, kind, data = self.containers[number]
        k -= self.totals[number]
        if kind == "array":
            return start + int(data[k])
        if kind == "runs":
            before = np.cumsum(data[1]) - data[1]
            run = int(np.searchsorted(before, k, side="right")) - 1
            return start + int(data[0, run] + k - before[run])
        sizes = np.cumsum(np.bitwise_count(data), dtype=np.int64)
        byte = int(np.searchsorted(sizes, k, side="right"))
        k -= int(sizes[byte] - np.bitwise_count(data[byte]))
        return start + 8 * byte + int(np.flatnonzero(np.unpackbits(data[byte : byte + 1], bitorder="little"))[k])


def token_boundaries(text: str) -> BoundarySet:
    """Where tokens of a text start or end, in code points.

    A token is a run of ASCII letters, or any other single character; a text
    of n tokens has n + 1 boundaries.
    """
    found, in_word = BoundarySet(), False
    for start in range(0, len(text) + 1, SPAN):
        points = np.frombuffer(text[start : start + SPAN].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letters = (points | 32) - np.uint32(97) < 26
        if len(letters) < SPAN:
            letters = np.append(letters, False)
        inside = letters.copy()
        inside[1:] &= letters[:-1]
        inside[0] &= in_word
        found.append(start, ~inside)
        in_word = bool(letters[-1])
    return found


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, one, other in batches:
        rows = []
        for text, *draws in zip(texts, one.to_pylist(), other.to_pylist()):
            boundaries = token_boundaries(text.as_py())
            low, high = sorted(draw % len(boundaries) for draw in draws)
            rows.append((len(boundaries) - 1, boundaries.select(low), boundaries.select(high)))
        n, first, second = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        yield pa.StructArray.from_arrays([pa.array(n), pa.array(first), pa.array(second)], ["n", "first", "second"])


def rearranged(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """`(doc_id, n_tokens, form, first_cut, second_cut, output)` of every document.

    Four numbers drawn from the SHA-256 of `<seed>:<doc_id>` fix the two cuts,
    in code points, and the `form`: `psm` puts the suffix before the middle, `spm`
    also before the prefix, each part after its mark; `plain` leaves the text
    as it is.  Texts that are empty or hold a mark are plain, and so are `plain_percent` of
    the others.  Null counts as empty, and a null id draws as an empty one.  Repeated rows
    come out alike.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.sha2(name, 256).alias("hash")
    )
    draws = [F.conv(F.substring("hash", 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    cuts = F.arrow_udf(_cuts, "struct<n:long,first:long,second:long>")
    cut = drawn.select("doc_id", "text", *draws).withColumn("cut", cuts("text", "draw_0", "draw_1"))

    text, first, second = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    marked = F.lit(False)
    for mark in MARKS.values():
        marked |= text.contains(mark)
    plain = (text == "") | marked | (F.col("draw_2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(MARKS["prefix"]), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MARKS["middle"]), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(MARKS["suffix"]), F.substring(text, second + 1, F.char_length(text)))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
    )
    return cut.withColumn("form", form).select(
        "doc_id",
        F.col("cut.n").alias("n_tokens"),
        "form",
        F.col("cut.first").alias("first_cut"),
        F.col("cut.second").alias("second_cut"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of `rearranged`."""
    parts = F.split(output, f"{MARKS['prefix']}|{MARKS['suffix']}|{MARKS['middle']}", -1)
    prefix, suffix = (F.when(form == "psm", F.get(parts, F.lit(a))).otherwise(F.get(parts, F.lit(b))) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
