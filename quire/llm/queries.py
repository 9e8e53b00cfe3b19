"""Named queries over a folder with the Parquet tables `documents`, `benchmark` and `pages`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    infilling,
    line_quality,
    line_runs,
    packing,
    pivot_clusters,
    shingle_join,
    source_mix,
    string_tiling,
    token_counts,
    token_files,
    web_archive,
)
from quire.llm.encoding import tokenizer_file
from quire.session import fresh_location

END_ID = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens for every encoded length, with the totals that each context limit leaves."""
    lengths = token_counts.encoded_lengths(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return token_counts.length_histogram(lengths)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's repetition measures and whether the quality rules keep it."""
    return line_quality.judge_documents(_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archive says of each."""
    path = fresh_location(spark, "archive")
    web_archive.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return web_archive.archived_pages(web_archive.read_archives(spark, path))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, with a digest of what stays."""
    return line_runs.drop_known_lines(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item's words in shared passages."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return string_tiling.leaked_items(_documents(spark, folder), items)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_join.join_groups(_documents(spark, folder))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list each document's ids as read back from them."""
    path = fresh_location(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding vector, with a checksum of the cluster's centroid."""
    found = pivot_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256")
    )


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2 and 3 in turn."""
    documents = _documents(spark, folder)
    mix = source_mix.mix_sources(documents, source_mix.rotating_weights(documents))
    taken = F.size("finish_times") * F.col("size")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of each document's fill-in-the-middle text, and checksums of it and of the text restored from it."""
    made = infilling.rearranged(_documents(spark, folder))
    cut = F.col("form") != "plain"
    return made.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        F.when(cut, F.col("first_cut")).alias("prefix_chars"),
        F.when(cut, F.col("second_cut") - F.col("first_cut")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
