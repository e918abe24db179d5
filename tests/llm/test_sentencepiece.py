"""The transducer against the reference encoder, all segmentations, and round trips."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest
import sentencepiece

from tests.llm.texts import SCHEMA, documents
from tillroll.llm.sentencepiece_fst import Decoder, Model, Transducer, decode, default_model_path, encode, load_model


@pytest.fixture(scope="module")
def model():
    return load_model(default_model_path())


def _ids(fst, text):
    return np.frombuffer(fst.encode(text), np.int32).tolist()


def test_ids_equal_the_library(model):
    known = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    fst, rnd = Transducer(model), random.Random(1)
    alphabet = ["a", "e", "th", "ing", "S", " ", " ", "  ", "\n", "\t", "\r\n", "▁", "é", "é", "日本", "🙂", "​", ".", ",", "1", "20", "==", "<s>", "<0x41>", "don't", " "]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    texts += [t for _, t, *_ in documents(9) if t is not None] + ["a" * 3000, " " * 300, "ab" * 1500, "\0", "=" * 999]
    for text in texts:
        assert _ids(fst, text) == known.encode(text), repr(text[:80])


def test_unigram_path_is_the_lightest():
    pieces = {"<unk>": 0.0, "▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -3.3, "▁a": -3.5, "aba": -6.0, "bb": -6.0}
    m = Model(tuple(pieces), tuple(pieces.values()), (2, *[1] * (len(pieces) - 1)), False, False, True, False)
    fst, names = Transducer(m), list(pieces)
    for letters in product("ab", repeat=7):
        text = "".join(letters)
        weight = [0.0]
        for end in range(1, len(text) + 2):
            weight.append(min(weight[end - len(p)] - w for p, w in pieces.items() if ("▁" + text)[:end].endswith(p) and end >= len(p)))
        ids = _ids(fst, text)
        assert "".join(names[i] for i in ids) == "▁" + text
        assert -sum(pieces[names[i]] for i in ids) == pytest.approx(weight[-1])


def test_round_trip_of_whole_texts(spark, model):
    rows = documents(10)
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "piece_ids").withColumnRenamed("source", "decoded")
    coded = encode(df, model)
    back = {r.doc_id: r for r in decode(coded, model).collect()}
    assert all(back[d].decoded == t for d, t, *_ in rows)
    assert all((back[d].piece_ids is None) == (t is None) for d, t, *_ in rows)
    assert encode(df.limit(0), model).collect() == []


def test_decoder_joins_bytes_and_marks_unknown(model):
    assert Decoder(model).decode(np.array([], np.int32)) == ""
    known = sentencepiece.SentencePieceProcessor(model_file=os.path.abspath(default_model_path()))
    for text in ("🙂 a", "日本語", " two  spaces "):
        assert Decoder(model).decode(np.array(known.encode(text))) == text
