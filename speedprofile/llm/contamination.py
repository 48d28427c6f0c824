"""Find benchmark items that leaked into training documents, however long the documents are.

Comparing MinHash signatures of a short item and a long document fails, since their similarity is
tiny even when the item is wholly inside. So only the items are sketched: a sketch holds the
smallest hashes of an item's word shingles, and a document is a candidate if it contains enough of
them. Items are partitioned by size, and each size class keeps as many minima as it needs for a
document at the threshold never to be missed. Candidates are then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare, written
from speedprofile.operators.joins import checked_broadcast

WORDS = 5
CONTAINMENT = 0.8
# Up to so many shingle rows (16 bytes each) are broadcast; larger benchmarks are shuffled.
BROADCAST_SHINGLES = 4_000_000
# Long texts are cut into overlapping stretches of so many shingles before they are spread to rows.
_STRETCH = 512


def word_shingles(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, shingle): a 64-bit hash for each run of five words, repeats included.

    Words are runs of letters, marks and digits in lower case. A text of one to four words is one
    shingle of all its words; a text without words gives no row.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    read = texts.select(F.col(key).alias("key"), words.alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WORDS - 1), F.lit(1)), F.lit(_STRETCH))
    stretches = read.select("key", F.explode(F.transform(starts, lambda i: F.slice("w", i, _STRETCH + WORDS - 1))).alias("w"))
    placed = stretches.select("key", "w", F.posexplode("w").alias("i", "first"))
    later = [F.get("w", F.col("i") + n) for n in range(1, WORDS)]
    return placed.filter((F.col("i") == 0) | (F.col("i") <= F.size("w") - WORDS)).select(
        F.col("key").alias(key), F.xxhash64("first", *later).alias("shingle")
    )


def _missing_at_most(shingles: Column) -> Column:
    """How many of an item's shingles a document at the threshold may lack."""
    return F.floor(shingles * (1 - CONTAINMENT) + 1e-9)


def sketch_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items as distinct shingles, and their sketches.

    Items with equal shingle sets are one item, named by its smallest item_id; `copies` counts
    them. First result: (item_id, copies, shingles, shingle). Second: (shingle, item_id, needed),
    where `needed` is how many of its sketch a document must contain. Minima are taken among an
    item's rarest shingles first, so phrases that many items share stay out of the sketches.
    """
    hashes = word_shingles(items.filter(F.col("item_id").isNotNull()), "item_id", "text").distinct()
    sets = hashes.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("all"))
    classes = sets.groupBy("all").agg(F.min("item_id").alias("item_id"), F.countDistinct("item_id").alias("copies"))
    shingles = written(
        classes.select("item_id", "copies", F.size("all").alias("shingles"), F.explode("all").alias("shingle")), "benchmark-shingles"
    )
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("items"))
    ranked = (
        shingles.join(frequency, "shingle")
        .groupBy("item_id", "shingles")
        .agg(F.sort_array(F.collect_list(F.struct("items", "shingle"))).alias("minima"))
    )
    # Size classes double: all items of a class keep the minima that its largest size calls for.
    largest = F.pow(F.lit(2), F.ceil(F.log2("shingles")))
    kept = F.least(F.col("shingles"), _missing_at_most(largest) + 1)
    sketches = ranked.select(
        "item_id",
        (kept - _missing_at_most(F.col("shingles"))).alias("needed"),
        F.explode(F.slice("minima", F.lit(1), kept.cast("int"))).alias("minimum"),
    ).select("item_id", "needed", "minimum.shingle")
    return shingles, sketches


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, copies, containment) where a document holds 0.8 or more of an item's shingles.

    item_id stands for all `copies` items with the same shingles. The shingles may lie anywhere in
    the document. Null and empty texts match nothing, and an empty table on either side gives no
    row. Rows that repeat a doc_id count as one document.
    """
    prepare(docs.sparkSession)
    shingles, sketches = sketch_items(items)
    known = checked_broadcast(shingles.select("shingle").distinct(), BROADCAST_SHINGLES)
    # Only shingles of some item matter; they are few, so each document's fit in one row.
    shared = written(
        word_shingles(docs.filter(F.col("doc_id").isNotNull()), "doc_id", "text")
        .join(known, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("shingle").alias("found")),
        "shared-shingles",
    )
    candidates = (
        shared.select("doc_id", F.explode("found").alias("shingle"))
        .join(checked_broadcast(sketches, BROADCAST_SHINGLES), "shingle")
        .groupBy("doc_id", "item_id", "needed")
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") >= F.col("needed"))
    )
    whole_items = shingles.groupBy("item_id", "copies").agg(F.collect_list("shingle").alias("all"))
    containment = F.size(F.array_intersect("found", "all")) / F.size("all")
    return (
        candidates.select("doc_id", "item_id")
        .join(whole_items, "item_id")
        .join(shared, "doc_id")
        .select("doc_id", "item_id", "copies", containment.alias("containment"))
        .filter(F.col("containment") >= CONTAINMENT - 1e-9)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    return docs.join(find_contamination(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
