"""Named queries: each operator of this package over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedprofile.llm import (
    contamination,
    lengths,
    licences,
    near_duplicates,
    neighbours,
    packing,
    pieces,
    repeats,
    toxicity,
    warc,
    wavelet,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents consist of or name in a line."""
    return licences.find_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids in wavelet-matrix shards, read back: place, length and checksum of each."""
    docs = _table(spark, folder, "documents")
    return wavelet.read_documents(wavelet.write_shards(docs, _tokenizer("word_bpe_49k.json"), end_id=2))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps of the documents, from their exact length histogram."""
    docs = _table(spark, folder, "documents")
    return lengths.context_limits(lengths.length_histogram(docs, _tokenizer("byte_bpe_50k.json")))


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Pages archived with repeated payloads stored once, and the ordered index read back from the archives."""
    return warc.capture_index(_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours by inner product of every 20th embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, labels.filter(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages that occurred earlier in the corpus go."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids packed into sequences of 2048."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as SentencePiece ids and decoded again: digests of both, to compare with other systems."""
    docs = _table(spark, folder, "documents")
    return pieces.encode_documents(docs, _tokenizer("piece_bpe_32k.model"), decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )
