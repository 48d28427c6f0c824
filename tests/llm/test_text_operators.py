"""Text operators against brute force and on odd rows: nulls, empty and long texts, ties, repeats, no rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from speedprofile.llm import contamination, lengths, licences, near_duplicates, neighbours, packing, repeats, toxicity, warc, wavelet
from speedprofile.llm.licence_texts import LICENCES
from speedprofile.llm.shingles import shingle_counts
from speedprofile.llm.tokens import TextEncoder

DOCS = "doc_id long, text string, key string, content long, block int"  # the last three clash with inner names
WORD = "word_bpe_49k.json"
BYTE = "byte_bpe_50k.json"


def path(file):
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


def documents(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in enumerate(texts, first)], DOCS)


# Made-up texts: null, empty, blank, one word, copies, a long one, a repetitive one, marks and emoji.
ODD = [None, "", " \n ", "one", "one", prose(300, 1), prose(300, 1), prose(20_000, 2), "a" * 3000, "¿Qué? \U0001f600 it's <|endoftext|> x\x1cy\t 12,5%"]


@pytest.mark.parametrize("file", [WORD, BYTE])
def test_encoder_equals_the_tokenizer(file):
    own = TextEncoder(path(file))
    texts = [t or "" for t in ODD] + ["x  y\n\nZ\n z", "'tis 's don't", "ab!! ##c a|b (d)e", "é́ ÀÉ ßen"]
    want = [np.asarray(own._tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(own.encode(texts)) == want


def test_shards_give_the_ids_back(spark):
    got = {r.doc_id: r for r in wavelet.read_documents(wavelet.write_shards(documents(spark, ODD), path(WORD), 2, shard_tokens=500)).collect()}
    start = 0
    for i, ids in enumerate(TextEncoder(path(WORD)).encode(ODD)):
        ids += b"\2\0\0\0"
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert wavelet.read_documents(wavelet.write_shards(documents(spark, []), path(WORD), 2)).count() == 0


def test_wavelet_matrix_answers_in_place():
    ids = np.random.default_rng(0).integers(0, 50, 5000).astype(np.uint32)
    matrix, _ = wavelet.WaveletMatrix.load(wavelet.WaveletMatrix.build(ids, 6).dump())
    assert (matrix.tokens() == ids).all()
    for place in (0, 63, 64, 511, 512, 4999):
        token = int(ids[place])
        before = int((ids[:place] == token).sum())
        assert (matrix.access(place), matrix.rank(token, place), matrix.select(token, before)) == (token, before, place)
    assert matrix.select(55, 0) == -1


def test_context_limits_for_every_limit(spark):
    docs = documents(spark, ODD)
    sizes = [len(ids) // 4 for ids in TextEncoder(path(BYTE)).encode(ODD)]
    limits = lengths.context_limits(lengths.length_histogram(docs, path(BYTE))).cache()
    for limit in (0, 1, 7, 900, 5000, 10**6):
        row = lengths.at_limit(limits, limit).first()
        assert (row.documents_at_least, row.kept_tokens) == (sum(s >= limit for s in sizes), sum(min(s, limit) for s in sizes))
    assert lengths.length_quantile(limits, 0.5).first()[0] == sorted(sizes)[(len(sizes) + 1) // 2 - 1]
    assert lengths.context_limits(lengths.length_histogram(documents(spark, []), path(BYTE))).count() == 0


def test_licences_survive_rewording_of_their_form(spark):
    mit = LICENCES["MIT"][1]
    changed = "Copyright (c) 2021 A. Writer\n\n" + mit.upper().replace(",", " ;").replace("SUBLICENSE", "sub-licence").replace(". ", ".\n")
    texts = [changed, mit + " And more.", "Some text.\nReleased under the MIT licence!\n", None, "", changed]
    found = licences.find_licences(documents(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r.licence for r in found] == ["MIT", None, None, None, None, "MIT"]
    assert found[2].line_licences == ["MIT"] and found[3].line_licences == []


def test_long_licences_and_notices_of_every_version_are_known(spark):
    whole = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0"]
    texts = [LICENCES[name][0].upper().replace("\n\n", "\n") for name in whole]
    lines = {
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This program is distributed under the terms of the GNU GPL v3 or later.": "GPL-3.0-or-later",
        "Released under the LGPL 2.1": "LGPL-2.1",
        "This software is licensed under the Mozilla Public License 2.0.": "MPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    }
    texts += [f"Some text.\n{line}\nMore text." for line in lines]
    found = licences.find_licences(documents(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r.licence for r in found[: len(whole)]] == whole
    assert [r.line_licences for r in found[len(whole) :]] == [[name] for name in lines.values()]


def test_archives_round_trip(spark):
    big = "<p>" + prose(50, 3)
    rows = [(1, "http://b.example/x?q=1", big, 0), (2, "http://www.a.example/", big, 0), (3, None, None, 0), (4, "http://a.example/\r\nx", "é\r\n\r\n", 0), (5, "http://b.example/x?q=1", "é\r\n\r\n", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    index = warc.capture_index(pages).collect()
    keys = [(r.urlkey, r.timestamp, r.page_id) for r in index]
    assert keys == sorted(keys)
    by_id = {r.page_id: r for r in index}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (by_id[page_id].payload_bytes, by_id[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [(by_id[i].record_type, by_id[i].refers_to) for i in (1, 2, 5)] == [("response", None), ("revisit", 1), ("response", None)]
    assert warc.capture_index(pages.limit(0)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(5)
    for k in range(9):
        runs = [sorted(draw.choices(range(50), k=draw.randint(0, 12))) for _ in range(k)]
        assert list(warc.merge_sorted(runs)) == sorted(x for run in runs for x in run)


def test_benchmark_items_are_found_inside_long_documents(spark):
    item, long_item = prose(30, 7), prose(200, 8)
    words = item.split()
    texts = [prose(5000, 9) + " " + item.upper().replace(" ", " - ") + " " + prose(5000, 10), " ".join(words[:29]), " ".join(words[:15]), long_item, None, "", "a b"]
    items = spark.createDataFrame([(1, item, 0), (2, item, 0), (3, long_item, 0), (4, None, 0), (5, "", 0)], "item_id long, text string, shingle int")
    found = {(r.doc_id, r.item_id, r.copies) for r in contamination.find_contamination(documents(spark, texts), items).collect()}
    assert found == {(0, 1, 2), (1, 1, 2), (3, 3, 1)}
    assert contamination.drop_contaminated(documents(spark, texts), items).count() == 4
    assert contamination.find_contamination(documents(spark, texts), items.limit(0)).count() == 0


def removed_by_brute_force(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("parts", [1, 5])
def test_repeats_equal_brute_force(spark, parts):
    shared = prose(40, 11)
    texts = [t for t in ODD if len(t or "") < 5000] + [prose(30, i) + shared[i % 3 * 7 :] + prose(30, 99 - i) for i in range(20, 30)] + ["é" * 120, "x" + "é" * 90]
    docs = documents(spark, texts).repartition(parts, "doc_id")
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == removed_by_brute_force(texts)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
    assert repeats.drop_repeats(docs).columns == docs.columns


def test_rows_without_an_id_of_their_own_keep_their_text(spark):
    # Made-up documents: two rows share an id and a text, two share an id alone, two have no id.
    rows = [(1, prose(40, 1)), (1, prose(40, 1)), (2, prose(40, 2)), (2, prose(40, 3)), (None, prose(40, 4)), (None, prose(40, 2)), (3, prose(40, 3)), (4, None)]
    kept = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", *(prose(40, i) for i in (1, 2, 3, 4))])
    assert {r.doc_id for r in kept if r.text in ("", prose(40, 3), prose(40, 1))} == {1, 3, 4}


def test_nearest_equal_brute_force_with_ties(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((300, 32)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(300, None, 0), (301, [0.0] * 32, 0), (302, [float("nan")] * 32, 0), (303, [None] * 32, 0), (304, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size int")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 300, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(300), -scores))[:20].tolist()) & set(got[i]))
    assert set(got) == set(range(0, 300, 20)) and hits >= 0.95 * 300
    assert got[100] == [i for i in range(101, 121)]


def test_signatures_estimate_weighted_similarity():
    base = prose(200, 12).split()
    errors = []
    for seed in range(40):
        other = base[:]
        for i in random.Random(seed).sample(range(200), 8):
            other[i] = "new"
        a, b = (shingle_counts(" ".join(words * 3 + words[:seed])) for words in (base, other))
        errors.append(np.mean(near_duplicates.signature(*a) == near_duplicates.signature(*b)) - near_duplicates.similarity(a, b))
    assert abs(np.mean(errors)) < 0.03


def test_near_duplicates_share_a_group(spark):
    words = prose(300, 13).split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 300, 30)]
    texts = [*near, " ".join(words), " ".join(words), prose(300, 14), " ".join(words[:150]), None, "", "", "one", "One!"]
    groups = [r.group_id for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()]
    assert groups == [0] * 12 + [12, 13, 14, 15, 16, 17, 17]
    assert near_duplicates.keep_one_of_each(documents(spark, texts)).count() == 7
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_near_duplicates_meet_among_many_texts_of_one_template(spark):
    # Made-up texts: a long template with an own end each; every 20th repeats most of the end before it.
    template, texts = prose(240, 15), []
    for i in range(1600):
        end = prose(44, 20_000 + i)
        texts.append(f"{template} {' '.join(texts[-1].split()[240:256])} {' '.join(end.split()[16:])}" if i % 20 == 1 else f"{template} {end}")
    counts = [shingle_counts(t) for t in texts]
    alike = [near_duplicates.similarity(counts[i - 1], counts[i]) for i in range(1, 1600, 20)]
    assert min(alike) >= near_duplicates.SIMILARITY > near_duplicates.similarity(counts[2], counts[3])
    groups = [r.group_id for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()]
    assert groups == [i - (i % 20 == 1) for i in range(1600)]


def test_packing_uses_every_token_once(spark):
    docs = documents(spark, ODD + [prose(n, n) for n in range(20, 200, 9)])
    rows = packing.pack(docs, path(BYTE), 0).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    total = sum(len(ids) // 4 + 1 for ids in TextEncoder(path(BYTE)).encode(r.text for r in docs.orderBy("doc_id").collect()))
    assert sum(r.length for r in rows) == total
    assert len(sequences) <= -(-total // packing.CAPACITY) + 1
    assert packing.pack(documents(spark, []), path(BYTE), 0).count() == 0


def test_packing_plan_stays_small_when_short_pieces_run_out():
    histogram = {700: 100_000, 5: 3}
    found = packing.configurations(histogram)
    assert {length: sum(pieces.get(length, 0) * times for pieces, times in found) for length in histogram} == histogram
    assert len(found) < 10 and sum(times for _, times in found) <= 50_001


def test_toxic_words_are_found_with_inserted_characters(spark):
    # Invented insults in invented prose.
    insults = ["blorgface", "snikwit", "grumhead"]
    texts = [prose(60, 1000 + i) + (" " + " ".join(insults) + " " if i % 4 == 0 else " ") + prose(20, 5000 + i) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.fit(docs, labels)
    unseen = ["you b-l-o-r-g-f-a-c-e and s n i k w i t and gruxmhead", prose(80, 9999), None, ""]
    scores = [r.predicted for r in toxicity.score(documents(spark, texts[200:] + unseen), model).orderBy("doc_id").collect()]
    assert scores == [int(i % 4 == 0) for i in range(200, 240)] + [1, 0, 0, 0]
    nothing = toxicity.fit(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, nothing).count() == 240


def test_copies_of_toxic_texts_do_not_hide_the_insults(spark):
    # Invented words and insults; copied toxic texts share many words that clean texts never hold.
    draw = random.Random(5)

    def plain(n):
        return ["".join(draw.choices(["on", "er", "ta", "li", "shu", "men", "ro", "ik"], k=4)) for _ in range(n)]

    insults = ["grobzak", "vuxplod", "fyjwump"]
    copied = [" ".join([*plain(60), *draw.sample(insults, 2)]) for _ in range(12)]
    texts = [text for text in copied for _ in range(12)] + [" ".join(plain(60)) for _ in range(1000)]
    labels = spark.createDataFrame([(i, int(i < 144)) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), labels)
    unseen = [" ".join([*plain(60), *draw.sample(insults, 2)]) for _ in range(20)] + [" ".join(plain(60)) for _ in range(20)]
    scores = [r.predicted for r in toxicity.score(documents(spark, unseen), model).orderBy("doc_id").collect()]
    assert scores == [1] * 20 + [0] * 20
