"""Exact histogram of encoded document lengths, and what every context limit keeps of a corpus.

Documents are encoded once and counted by length. Suffix sums over that histogram then answer, for
any context limit, how many documents reach it and how many ids survive truncation, so trying
another limit costs no further pass over the texts.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare, written
from speedprofile.llm.tokens import encoder

# Lengths are summed in blocks of this many, so no task sorts the whole histogram.
BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """(length, documents): how many documents encode to exactly `length` ids, stored for any number of uses.

    Null and empty texts count at length 0. An empty table gives an empty histogram. Each batch is
    counted before the shuffle, which carries one row per length and task.
    """
    prepare(docs.sparkSession)

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            total.update(len(ids) // 4 for ids in encoder(tokenizer).encode(batch["text"]))
        if total:
            yield pd.DataFrame({"length": list(total), "documents": list(total.values())})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "length long, documents long")
    return written(counted.groupBy("length").agg(F.sum("documents").alias("documents")), "length-histogram")


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means.

    documents_at_least and tokens_at_least are the suffix sums over documents of `length` ids or
    more. kept_tokens is the corpus size once every document is cut to `length` ids, and
    share_whole the share of documents that fit whole. Between two listed lengths kept_tokens grows
    by the next row's documents_at_least for each id, so the table answers every limit.
    """
    block = F.floor(F.col("length") / BLOCK)
    by_length = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), block.alias("block"))
    blocks = by_length.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    # One row per BLOCK lengths: the longest document bounds this table, not the number of documents.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"),
        F.sum("d").over(everything).alias("d_all"),
        F.sum("t").over(everything).alias("t_all"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    at_least = by_length.join(offsets, "block").select(
        "length",
        "documents",
        (F.sum("documents").over(within) + F.col("d_later")).alias("documents_at_least"),
        (F.sum("tokens").over(within) + F.col("t_later")).alias("tokens_at_least"),
        "d_all",
        "t_all",
    )
    return at_least.select(
        "length",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        (F.col("t_all") - F.col("tokens_at_least") + F.col("length") * F.col("documents_at_least")).alias("kept_tokens"),
        ((F.col("d_all") - F.col("documents_at_least") + F.col("documents")) / F.col("d_all")).alias("share_whole"),
    )


def at_limit(limits: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents that reach it, and ids kept when all are cut to it.

    `limits` comes from context_limits. Above the longest document nothing is cut; for an empty
    corpus both figures are 0.
    """
    reached = F.when(F.col("length") >= limit, F.col("length"))
    row = limits.agg(
        F.min_by(F.struct("length", "documents_at_least", "kept_tokens"), reached).alias("next"),
        F.max("kept_tokens").alias("all"),
    )
    return row.select(
        F.lit(limit).cast("long").alias("limit"),
        F.coalesce("next.documents_at_least", F.lit(0)).alias("documents_at_least"),
        F.coalesce(
            F.col("next.kept_tokens") - (F.col("next.length") - limit) * F.col("next.documents_at_least"),
            F.col("all"),
            F.lit(0),
        ).alias("kept_tokens"),
    )


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """One row: the smallest length that holds at least `share` of the documents whole; null if there are none."""
    return limits.filter(F.col("share_whole") >= share).agg(F.min("length").alias("length"))
