"""Find known licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling.
canonical() removes those differences, so equal licences get equal digests and one hash join finds
them among any number of texts. The same rules prepare both sides of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedprofile.llm.licence_texts import LICENCES, NOTICES

# A line that names the holder: "Copyright (c) 2020 A. Author", "(c) 2020 A. Author", or the
# "All rights reserved." that often follows it.
_HOLDER_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|[0-9<\[])|(?:\(c\)|©)\s*(?:copyright|[0-9<\[])|all rights reserved\W*$)[^\n]*$"
)

# Spellings that licence guidelines treat as equal, each as a pattern and what replaces it.
_SPELLINGS = [
    (r"\b(analy|authori|capitali|categori|emphasi|initiali|maximi|minimi|optimi|organi|reali|recogni|utili)s", "$1z"),
    (r"\b(licen|offen|practi|defen)c(?=e|ing)", "$1s"),
    (r"\b(fav|lab|hon|behavi)our", "$1or"),
    (r"\b(label|model|signal|cancel|fulfil)l", "$1"),
    (r"\b(catal|anal)ogue", "$1og"),
    (r"\b(acknowled|jud)gement", "$1gment"),
    (r"\bcentre", "center"),
    (r"\b(sub|non) (?=licens|commercial)", "$1"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bwhilst\b", "while"),
    (r"\bper cent\b", "percent"),
    (r"\bhttps\b", "http"),
]


def canonical(text: Column) -> Column:
    """Lower case, one spelling, no copyright lines or punctuation; lines stay apart. Null is empty."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _HOLDER_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{M}\p{N}]*\n[^\p{L}\p{M}\p{N}]*", "\n")
    out = F.regexp_replace(out, r"[^\p{L}\p{M}\p{N}\n]+", " ")
    for pattern, spelling in _SPELLINGS:
        out = F.regexp_replace(out, pattern, spelling)
    return F.trim(out, F.lit(" \n"))


def _digest(one_line: Column) -> Column:
    return F.sha2(one_line, 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, digest) of the licence texts and notices that this library knows."""
    rows = [(name, text) for catalogue in (LICENCES, NOTICES) for name, texts in catalogue.items() for text in texts]
    known = spark.createDataFrame(rows, "licence string, text string")
    digest = _digest(F.translate(canonical(F.col("text")), "\n", " "))
    return known.select("licence", digest.alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(texts: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: key, licence (the whole text is that licence) and line_licences (whole lines that are one).

    `known` maps digests to licences and comes from known_licences or a larger catalogue; it holds
    a row per licence, so it is broadcast. licence is null and line_licences empty where nothing
    matches, as for null and empty texts. Rows that repeat a key give one row.
    """
    read = texts.select(F.col(key).alias("key"), canonical(F.col(text)).alias("canonical"))
    # The first unit is the whole text on one line, the others its lines.
    units = read.select("key", F.concat(F.translate("canonical", "\n", " "), F.lit("\n"), F.col("canonical")).alias("units"))
    digests = units.select("key", F.posexplode(F.split("units", "\n")).alias("place", "unit")).select(
        "key", (F.col("place") == 0).alias("whole"), _digest(F.col("unit")).alias("digest")
    )
    found = (
        digests.join(F.broadcast(known), "digest")
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
        )
    )
    return (
        texts.select(F.col(key).alias("key"))
        .distinct()
        .join(found, "key", "left")
        .select(
            F.col("key").alias(key),
            "licence",
            F.coalesce("line_licences", F.array().cast("array<string>")).alias("line_licences"),
        )
    )
