"""The stages together, on documents with planted faults among given ones."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


def test_faults_go_and_clean_documents_stay_whole(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01")  # smaller tables have too few toxic labels to learn from
    given = spark.read.parquet(f"{source}/documents.parquet")
    item = spark.read.parquet(f"{source}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first().text
    base = given.agg(F.max("doc_id")).first()[0] + 1
    passage = prose(60, 1)
    # Made-up documents, one for each thing that a stage has to find or leave alone.
    planted = {
        "clean": prose(150, 2),
        "first": f"{prose(80, 3)} {passage} {prose(80, 4)}",
        "copy of clean": prose(150, 2),
        "near copy of clean": prose(150, 2) + " more",
        "repeats a passage": f"{prose(80, 5)} {passage} {prose(80, 6)}",
        "leak": f"{prose(80, 7)} {item} {prose(80, 8)}",
        "null": None,
        "empty": "",
        "long": prose(6000, 9),
    }
    rows = spark.createDataFrame([(base + i, text) for i, text in enumerate(planted.values())], "doc_id long, text string")
    docs = given.unionByName(rows, allowMissingColumns=True).select(*(F.col(f.name).cast(f.dataType) for f in given.schema))
    docs.write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")

    lengths: dict[int, int] = {}
    for r in corpus_pipeline.run(spark, scratch).collect():
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = {name: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for name, text in planted.items()}
    left = {name: lengths.get(base + i) for i, name in enumerate(planted)}
    assert [name for name, n in left.items() if n is None] == ["copy of clean", "near copy of clean", "leak"]
    assert {name for name, n in left.items() if n == whole[name]} == {"clean", "first", "null", "empty", "long"}
    gone = len(tokenizer.encode(passage, add_special_tokens=False).ids)
    assert np.isclose(whole["repeats a passage"] - left["repeats a passage"], gone, atol=4)

    toxic = {r.doc_id for r in spark.read.parquet(f"{source}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & lengths.keys()) < len(toxic) / 2 and len(lengths) > given.count() / 2
