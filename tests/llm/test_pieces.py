"""Encoding by a prefix table against the model's own library, and the way back."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from speedprofile.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: null, empty, blank, spaces in a row, characters without a piece, long runs, marks.
TEXTS = [
    None, "", " ", "  a   b ", "\n\t\r\n", "one", "one", "a" * 5000, " " * 77, "▁x▁▁y", "<s></s><0x0A>", "x\0y\x1cz",
    "¿Qué? \U0001f600\U0001f600 12,5% x²y³. é́ ßen", "漢字かな交じり文　です" * 30, "snake_case __init__(self) != x_{ij}",
]


def ids(library, text):
    return np.asarray(library.encode(text or "", add_bos=True, add_eos=True), "<u4").tobytes()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_documents_encode_and_decode_as_the_library_does(spark, library):
    rows = [(i, t, b"x", "clash") for i, t in enumerate(TEXTS)] + [(None, "no key", b"x", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, decoded string")
    both = pieces.encode_documents(docs, MODEL, decoded=True)
    got = {r.doc_id: r for r in both.collect()}
    assert {r.doc_id: r for r in pieces.decode_documents(both.drop("decoded"), MODEL).collect()} == got
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        want = ids(library, text)
        assert bytes(got[doc_id].ids) == want
        assert got[doc_id].decoded == library.decode(np.frombuffer(want, "<u4").tolist())
    assert pieces.decode_documents(pieces.encode_documents(docs.limit(0), MODEL), MODEL).count() == 0


def test_random_texts_of_vocabulary_parts_encode_as_the_library_does(library):
    draw = random.Random(1)
    parts = [library.id_to_piece(i).replace(pieces.SPACE, " ") for i in range(259, 32_000, 7)] + list(" .,'_-0²é")
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3000)]
    own = pieces.PieceEncoder(MODEL)
    assert list(own.encode(texts)) == [ids(library, t) for t in texts]
    own._runs = pieces._WHOLE  # as for a model whose pieces cross the borders of runs
    assert list(own.encode(texts[:300])) == [ids(library, t) for t in texts[:300]]


def test_every_prefix_has_its_last_token(library):
    own = pieces.PieceEncoder(MODEL)
    text = "▁unbelievable▁▁▁▁12"
    last = own.last_tokens(text)
    assert last[-1] == -1
    for end in range(1, len(text) + 1):
        assert own._text[last[end - 1]] == own._merged(text[:end])[-1]
