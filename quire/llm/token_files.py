"""Token-id files: whole documents' ids as byte planes, compressed, with a chunk index.

A token file folder holds two Parquet tables.  A row of `chunks` is a run of
whole documents in ascending order: their ids and token counts, and the token
ids in blocks of `BLOCK_IDS`.  Each block of little-endian unsigned 32-bit ids is
turned so that all first bytes come first, then all second bytes and so on, and
each of these four planes is compressed with zstandard by itself; high bytes,
which repeat, then shrink to little.  `index` has a row for each chunk: its
place among all ids and its first and last document, so that a reader can find a
document or a token range without opening other chunks.  Spark's own writer
commits the files, so they can lie in any store and survive lost tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.encoding import encoder

BLOCK_IDS = 65_536
CHUNK_IDS = 1 << 20
_PLANES = 4

_CHUNK = "shard int, chunk int, doc_ids array<long>, doc_tokens array<long>, n_ids long, planes array<binary>"
_DOCUMENT = "doc_id long, start long, n_tokens long, token_ids binary"


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Compressed byte planes of the ids, block after block."""
    compress = zstandard.ZstdCompressor(level=level).compress
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[start : start + BLOCK_IDS], dtype="<u4")
        planes += [compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, _PLANES).T]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that `to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = [np.empty(0, dtype="<u4")]
    for start in range(0, len(planes), _PLANES):
        turned = [np.frombuffer(expand(plane), dtype=np.uint8) for plane in planes[start : start + _PLANES]]
        blocks.append(np.stack(turned, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every row's `text`, then `end_id`, and write them in ascending `doc_id` order.

    A null or empty text gives `end_id` alone.  Rows without a `doc_id` come
    first, and rows that share one stand next to each other.  `path` must not
    exist yet.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, made = TaskContext.get().partitionId(), 0
        names, counts, ids, held = [], [], [], 0
        with encoder(tokenizer_path) as encode:
            for batch in batches:
                for row, some_ids, some_counts in encode(batch.column("text")):
                    names += batch.column("doc_id").slice(row, len(some_counts)).to_pylist()
                    counts += (some_counts + 1).tolist()
                    ids.append(np.insert(some_ids, np.cumsum(some_counts), end_id))
                    held += len(ids[-1])
                    if held >= CHUNK_IDS:
                        yield chunk(shard, made, names, counts, np.concatenate(ids))
                        made += 1
                        names, counts, ids, held = [], [], [], 0
        if names:
            yield chunk(shard, made, names, counts, np.concatenate(ids))

    def chunk(shard: int, number: int, names: list, counts: list, ids: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "chunk": pa.array([number], pa.int32()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "doc_tokens": pa.array([counts], pa.list_(pa.int64())),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "planes": pa.array([to_planes(ids)], pa.list_(pa.binary())),
            }
        )

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = ordered.select("doc_id", "text").mapInArrow(chunks, _CHUNK)
    written.write.option("compression", "none").parquet(f"{path}/chunks")

    stored = documents.sparkSession.read.schema(_CHUNK).parquet(f"{path}/chunks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    stored.select(
        "shard",
        "chunk",
        "n_ids",
        F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("in_shard"),
        F.col("doc_ids")[0].alias("first_doc"),
        F.element_at("doc_ids", -1).alias("last_doc"),
    ).join(shards, "shard").select(
        "shard", "chunk", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_ids", "first_doc", "last_doc"
    ).coalesce(1).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`(doc_id, start, n_tokens, token_ids)` of every document in a token file folder.

    `start` counts the ids of all documents before this one; `token_ids` holds
    little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"]).tobytes()
                counts = np.array(row["doc_tokens"])
                ends = np.cumsum(counts)
                cuts = zip((4 * (ends - counts)).tolist(), (4 * ends).tolist())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["start"] + ends - counts,
                        "n_tokens": counts,
                        "token_ids": [ids[a:b] for a, b in cuts],
                    }
                )

    chunks = spark.read.schema(_CHUNK).parquet(f"{path}/chunks")
    starts = spark.read.parquet(f"{path}/index").select("shard", "chunk", "start")
    placed = chunks.join(starts, ["shard", "chunk"])
    return placed.select("start", "doc_ids", "doc_tokens", "planes").mapInArrow(documents, _DOCUMENT)
