"""Words too rare for the dictionary. All texts are made up for the test."""

import os
import random
import time

import numpy as np
from sentencepiece import SentencePieceProcessor

from viewlens.llm import sentencepiece_lattice as lattice

PATH = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_rare_words_go_through_the_lattice_and_equal_the_library(spark, monkeypatch):
    source = random.Random(50)
    texts = ["".join(source.choices("abcdeé世界中 .,XYZ01\n\r", k=source.randrange(1, 90))) for _ in range(300)]
    library = SentencePieceProcessor(model_file=PATH)
    wanted = {i: library.encode(t) for i, t in enumerate(texts)}
    vocabulary = lattice.Vocabulary.read(PATH)
    vocabulary.model = b""  # the tasks have no library to fall back on
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.ids for r in lattice.encode(docs, vocabulary).collect()} == wanted


def test_one_word_alone_gets_the_ids_of_the_whole_table(spark):
    source = random.Random(51)
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.5, "aba": -7.5, "bb": -6.0}
    words = sorted({"".join(source.choices("abc", k=source.randrange(1, 9))) for _ in range(60)})
    for by_merges in (False, True):
        model = lattice.Vocabulary(b"", ["<unk>", *scores], [0.0, *scores.values()], [False] + [True] * len(scores), [], 0, by_merges, np.ones((5, 5), dtype=bool))
        got = {r.word: r.ids for r in lattice.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()}
        assert got == {w: lattice.word_encoder(model)(w) for w in words}


def test_long_words_take_no_quadratic_time():
    encoded = lattice.word_encoder(lattice.Vocabulary.read(PATH))
    began = time.monotonic()
    assert len(encoded("世界中" * 100_000)) > 1000
    assert time.monotonic() - began < 20
