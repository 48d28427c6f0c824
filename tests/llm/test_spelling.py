"""Spelling variants against a comparison of all pairs of words."""

import random
import re

from speedprofile.llm import spelling

LETTERS = "abcé"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(n):
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def grouped(words):
    return {tuple(r) for r in spelling.group_variants(words).collect()}


def test_variants_equal_brute_force(spark, monkeypatch):
    # Made-up words of few letters, so that many are near; frequencies that chain and tie.
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 60)  # several parts to a block
    draw = random.Random(3)
    n = {"".join(draw.choices(LETTERS, k=draw.choice((6, 6, 7, 8)))): 5 ** draw.randint(1, 6) for _ in range(1500)}
    n |= {"x" * 3000: 7, "x" * 3001: 35, "x" * 2999 + "y": 35}
    words = spark.createDataFrame([(w, k, 0, 0) for w, k in n.items()], "word string, n long, part int, best int")
    want = by_brute_force(n)
    assert len({w for w, form, root, *_ in want if form and form != root}) > 20
    assert grouped(words) == want
    assert grouped(words.limit(0)) == set()
    assert grouped(words.limit(1)) == {(r.word, None, r.word, r.n, 0, None) for r in words.limit(1).collect()}


def test_words_are_the_longest_runs_of_letters(spark):
    texts = [None, "", "Éléphant, éléphant! ÉLÉPHANT", "elephants-Elephants ELEPHANTS_elephants1", "short abc×def"] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    want = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            want[word] = want.get(word, 0) + 1
    got = {r.word: r.n for r in spelling.count_words(docs, min_count=2).collect()}
    assert got == {w: k for w, k in want.items() if len(w) >= 6 and k >= 2}
    assert "elephants" in got and "abc×def" in got
    assert spelling.count_words(docs.limit(0)).count() == 0
