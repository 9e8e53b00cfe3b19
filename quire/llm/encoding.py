"""Token ids of whole texts, for use inside Arrow tasks.

Splitting a text into pre-tokens costs far more than looking a word up, so the
encoder cuts texts before single spaces, where no pre-token can reach across,
and keeps the ids of each distinct cut piece it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quire.llm.word_hashes import text_slices

#: Text that is encoded at once; the more, the fewer look-ups of repeated pieces.
SLICE_BYTES = 1 << 22

#: Pieces that are encoded in one call, whose results take far more memory than their ids.
CALL_PIECES = 20_000

#: A space between white space, or between white space and the text's end, where pre-tokens can reach across a cut.
WIDE_GAP = r"[\s\x0b\x1c-\x1f\x{85}\pZ] (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_bytes(pieces: list[str]) -> int:
    """About what these strings and their entries take."""
    return sum(map(len, pieces)) + 160 * len(pieces)


class Encoder:
    """Encodes string columns with one tokenizer file; the pieces it remembers take about `remembered_bytes`.

    Ids are those that the tokenizers library gives for the whole text.  A text that
    spells out one of the tokenizer's special tokens thus has that token's id there.
    """

    def __init__(self, path: str, remembered_bytes: int = 1 << 26):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole_only = "|".join([WIDE_GAP, *special])
        self.remembered_bytes = remembered_bytes
        self._forget()

    def trim(self) -> None:
        """If the pieces take more than they may, forget those that were not met again, or all if the rest is over half of that."""
        if self.held <= self.remembered_bytes:
            return
        kept = np.flatnonzero(self.met_again)
        pieces = list(self.rows)
        pieces = [pieces[row] for row in kept.tolist()]
        starts, lengths = self.starts[kept], np.diff(self.starts)[kept]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]
        self._forget()
        held = _held_bytes(pieces)
        if held <= self.remembered_bytes // 2:
            self.rows, self.ids, self.held = dict(zip(pieces, range(len(pieces)))), ids, held
            self.starts, self.met_again = np.concatenate([[0], ends]), np.zeros(len(pieces), dtype=bool)

    def _forget(self) -> None:
        self.held = 0
        self.met_again = np.empty(0, dtype=bool)
        self.rows: dict[str, int] = {}
        self.ids = np.empty(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _lookup(self, pieces: list[str]) -> np.ndarray:
        """Row of each piece in the store of known ids; encodes the unknown ones."""
        rows = np.fromiter(map(self.rows.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        unknown = np.flatnonzero(rows < 0)
        self.met_again[rows[rows >= 0]] = True
        if len(unknown):
            new = list(dict.fromkeys(pieces[i] for i in unknown.tolist()))
            new_ids, lengths = [], []
            for start in range(0, len(new), CALL_PIECES):
                some = self.tokenizer.encode_batch_fast(new[start : start + CALL_PIECES], add_special_tokens=False)
                ids = [e.ids for e in some]
                new_ids.append(np.fromiter(chain.from_iterable(ids), dtype=np.uint32))
                lengths += map(len, ids)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.ids = np.concatenate([self.ids, *new_ids])
            self.met_again = np.concatenate([self.met_again, np.zeros(len(new), dtype=bool)])
            self.held += _held_bytes(new)
            ends = self.starts[-1] + np.cumsum(lengths)
            self.starts = np.concatenate([self.starts, ends])
            rows[unknown] = [self.rows[pieces[i]] for i in unknown]
        return rows

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Store rows of all texts' pieces in order, and each text's first piece."""
        self.trim()
        words = pc.split_pattern(texts, " ")
        firsts = words.offsets.to_numpy()[:-1].astype(np.int64)
        firsts = firsts - firsts[0]
        flat = words.flatten()
        opening = flat.take(pa.array(firsts)).dictionary_encode()
        coded = flat.dictionary_encode()
        inner = pc.binary_join_element_wise("", coded.dictionary, " ")
        known = self._lookup(pa.concat_arrays([inner, opening.dictionary]).to_numpy(zero_copy_only=False).tolist())
        rows = known[coded.indices.to_numpy()]
        rows[firsts] = known[len(coded.dictionary) + opening.indices.to_numpy()]
        return rows, firsts

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """`(first row, ids, counts)` for slices of the texts: all ids in order, and how many each text has.

        A null counts as empty.
        """
        texts = texts.fill_null("")
        for row, end in text_slices(texts, SLICE_BYTES):
            parts = list(self._encode_slice(texts.slice(row, end - row)))
            yield row, np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _encode_slice(self, texts: pa.Array):
        odd = np.flatnonzero(pc.match_substring_regex(texts, self.whole_only).to_numpy(zero_copy_only=False))
        start = 0
        for row in [*odd.tolist(), len(texts)]:
            if row > start:
                yield self._encode_plain(texts.slice(start, row - start))
            if row < len(texts):
                ids = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids
                yield np.array(ids, dtype=np.uint32), np.array([len(ids)])
            start = row + 1

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, firsts = self._pieces(texts)
        starts = self.starts[rows]
        lengths = self.starts[rows + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.ids[places], np.add.reduceat(lengths, firsts)


_loaded = lru_cache(maxsize=1)(Encoder)


@contextmanager
def encoder(path: str) -> Iterator[Callable]:
    """`Encoder.encode` for one task.

    The worker keeps the tokenizer and a bounded number of pieces for later tasks, and
    gives back what else the task has used.
    """
    loaded = _loaded(path)
    try:
        yield loaded.encode
    finally:
        loaded.trim()
        pa.default_memory_pool().release_unused()
