"""Whole tables of documents and pages, compared with the plainest way to the same result."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from speedprofile.llm import queries
from speedprofile.llm.near_duplicates import SIMILARITY, similarity
from speedprofile.llm.packing import CAPACITY
from speedprofile.llm.shingles import shingle_counts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def components(nodes, links):
    """The smallest node that each node is linked to, directly or not."""
    least = {n: n for n in nodes}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {n: root(n) for n in nodes}


def test_near_duplicate_groups(spark, folder, texts):
    counts = {i: shingle_counts(t) for i, t in texts.items()}
    ids = [i for i in texts if len(counts[i][0])]
    scores = {(a, b): similarity(counts[a], counts[b]) for a in ids for b in ids if a < b}
    found = {r.doc_id: r.group_id for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert found.keys() == texts.keys()
    # Signatures may miss a pair just above the limit, but no clear one, and nothing below it counts.
    assert all(found[a] == found[b] for (a, b), score in scores.items() if score >= 0.9)
    possible = components(texts, [pair for pair, score in scores.items() if score >= SIMILARITY])
    assert all(possible[i] == possible[group] for i, group in found.items())
    assert len(set(found.values())) < len(texts)


def test_benchmark_leaks(spark, folder, texts):
    def runs(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    items: dict[frozenset, list[int]] = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        if r.item_id is not None and runs(r.text or ""):
            items.setdefault(frozenset(runs(r.text)), []).append(r.item_id)
    held = {i: runs(t) for i, t in texts.items()}
    want = {(i, min(ids)) for i, own in held.items() for item, ids in items.items() if len(own & item) >= 0.8 * len(item) - 1e-9}
    got = [(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, total = set(), 0
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        cuts = [0, *range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)]
        want |= {(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    rows = queries.packed_sequences(spark, folder).collect()
    assert len(rows) == len(want) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= CAPACITY and len(filled) <= -(-total // CAPACITY) + 1


def test_capture_history(spark, folder):
    want, first = {}, {}
    for r in sorted(spark.read.parquet(f"{folder}/pages.parquet").collect(), key=lambda r: r.page_id):
        payload = (r.html or "").encode()
        response = first.setdefault(payload, r.page_id) if len(payload) >= 100 else r.page_id
        again = response != r.page_id
        digest = hashlib.sha256(payload).hexdigest()
        want[r.page_id] = (len(payload), digest, "revisit" if again else "response", response if again else None)
    rows = queries.capture_history(spark, folder).collect()
    assert len(rows) == len(want)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want
