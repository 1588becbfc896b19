"""Scores that depend on more than one word of context. All texts are made up for the test."""

import numpy as np
import pytest

from viewlens.llm.backoff_lm import score_documents


def test_two_words_of_context_count(spark):
    rows = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "x b d"), (4, "x b d")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(rows).collect()}
    # a: 1 of 9 words elsewhere, two lengths given up; b after a: always, one given up; c after b: 1 of 3, but always after a b.
    assert got[1].log_score == pytest.approx(np.log(0.4**2 / 9) + np.log(0.4) + np.log(1))
    assert got[1].n_known == 1
