"""Cost-balanced packing of documents into fixed-length training sequences.

Attention makes a long piece dearer than several short ones with as many
tokens.  The packer estimates a piece's cost as `linear * n + quadratic * n**2`
and deals documents, longest first, to the cheapest sequence that has room, so
that sequences, and the training steps made of them, take about equal time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.encoding import encoder

SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def balance(
    lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 4096
) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts into as few sequences as hold them all.

    Returns pieces `(document, start, length, sequence, offset)`.  A document
    stays whole if any sequence has room for it; otherwise it is cut, and the
    emptiest sequences take its parts.  Ties go to the earlier document and
    the earlier sequence.
    """
    room = np.full(-(-int(lengths.sum()) // capacity), capacity, dtype=np.int64)
    cost = np.zeros(len(room))
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= min(left, capacity)
            target = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(left, int(room[target]))
            pieces.append((document, start, length, target, capacity - int(room[target])))
            room[target] -= length
            cost[target] += linear * length + quadratic * length * length
            start, left = start + length, left - length
    return pieces


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, window: int = 1024
) -> DataFrame:
    """Pieces of all documents, each with its token ids and its place in a sequence.

    Reads `doc_id` and `text`; ids are the text's, then `end_id`, so a null or
    empty text gives one id.  `token_ids` holds little-endian unsigned 32-bit
    integers.  Every task packs its own rows in windows of about `window` full
    sequences; nothing is shuffled, and only a window's last sequence can be
    short.  A sequence lies within one window, and `sequence_id` holds the task
    and the sequence's number there.  Repeated rows are packed each for itself.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        names, ids, held = [], [], 0
        with encoder(tokenizer_path) as encode:
            for batch in batches:
                for row, part, counts in encode(batch.column("text")):
                    names += batch.column("doc_id").slice(row, len(counts)).to_pylist()
                    ids += [np.append(x, np.uint32(end_id)) for x in np.split(part, np.cumsum(counts)[:-1])]
                    held += len(part) + len(counts)
                    if held >= window * capacity:
                        yield place(names, ids, made)
                        made += -(-held // capacity)
                        names, ids, held = [], [], 0
        if names:
            yield place(names, ids, made)

    def place(names: list, ids: list[np.ndarray], made: int) -> pa.RecordBatch:
        lengths = np.array([len(x) for x in ids])
        pieces = balance(lengths, capacity)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([names[d] for d, *_ in pieces], pa.int64()),
                "start": [start for _, start, *_ in pieces],
                "length": [length for _, _, length, *_ in pieces],
                "token_ids": [ids[d][start : start + n].astype("<u4").tobytes() for d, start, n, *_ in pieces],
                "doc_tokens": [int(lengths[d]) for d, *_ in pieces],
                "sequence_id": [made + sequence for *_, sequence, _ in pieces],
                "offset": [offset for *_, offset in pieces],
            }
        )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
