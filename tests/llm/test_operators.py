"""Operators on text, pages and vectors against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewlens.llm.backoff_lm import score_documents
from viewlens.llm.decontaminate import benchmark_overlaps, drop_contaminated
from viewlens.llm.html_text import extract_main_text
from viewlens.llm.licenses import detect_licenses, license_summary
from viewlens.llm.line_templates import drop_recurring_lines
from viewlens.llm.nearest import nearest_neighbours
from viewlens.llm.ngram_join import near_duplicates
from viewlens.llm.sentencepiece_lattice import Vocabulary, decode, encode, encode_words
from viewlens.llm.toxicity import score_toxicity
from viewlens.llm.url_rules import judge_urls

ODD = [(900, None), (901, ""), (902, " \n "), (903, "é中 👍"), (None, "a row without an id"), (904, "w " * 30_000), (905, "same text"), (905, "same text")]


def prose(seed: int, n: int) -> list[str]:
    words = random.Random(seed)
    return ["".join(words.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 60)
    changed = [*base[:30], "other", *base[31:]]
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(changed)), (4, " ".join(prose(2, 60))), (5, "one two")]
    return spark.createDataFrame(rows + ODD, "doc_id long, text string").withColumn("set_id", F.lit("clash"))


def empty(frame):
    return frame.where("false")


def test_near_duplicates_equal_brute_force(docs):
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs, n=4, percent=85).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (900, 900), (901, 901), (902, 902), (905, 905)} <= got
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(empty(docs)).count() == 0


def test_groups_of_many_changed_copies_equal_brute_force(spark):
    texts = random.Random(12)
    rows = []
    for i in range(240):
        words = prose(i % 8, 50)
        for _ in range(texts.randrange(3)):
            words[texts.randrange(50)] = texts.choice("vwxyz")
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(47)} for i, t in rows}
    name = dict.fromkeys(sets)
    for i in sets:  # ids ascend, so the first to reach a document names its component
        queue = [i] if name[i] is None else []
        while queue:
            a = queue.pop()
            if name[a] is None:
                name[a] = i
                queue += [b for b in sets if name[b] is None and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == name


def test_recurring_lines_go_from_later_documents_only(spark, docs):
    shared = " ".join(prose(3, 12))
    rows = spark.createDataFrame([(1, f"first of all\n{shared} 17"), (2, f"{shared} 23\nand more"), (3, "and more")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_recurring_lines(rows).collect()} == {1: f"first of all\n{shared} 17", 2: "and more", 3: "and more"}
    assert drop_recurring_lines(docs).count() == docs.count()
    assert drop_recurring_lines(empty(docs)).count() == 0


def test_passages_inside_long_sentences_go(spark):
    passage = prose(7, 60)
    rows = spark.createDataFrame([(1, " ".join([*prose(8, 40), *passage, *prose(9, 40)])), (2, " ".join([*prose(10, 30), *passage, *prose(11, 30)])), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in drop_recurring_lines(rows.withColumn("n_pieces", F.lit("clash"))).collect()}
    assert got[1].n_dropped == 0 and len(got[1].text.split()) == 140
    left = got[2].text.split()
    assert left[:30] == prose(10, 30) and left[-30:] == prose(11, 30) and len(left) < 60 + 30
    assert (got[2].n_pieces, got[2].n_dropped, got[3].text, got[3].n_pieces) == (1, 1, None, 0)


def test_replaced_words_dont_hide_a_leak(spark, docs):
    item = prose(4, 30)
    hidden = [*item[:10], "x", *item[11:20], "y", *item[21:]]
    leaky = spark.createDataFrame([(7, " ".join([*prose(5, 50), *hidden, *prose(6, 50)]))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, "no id")], "item_id long, text string")
    found = benchmark_overlaps(leaky, bench).collect()
    assert [(r.doc_id, r.item_id, r.doc_start, r.n_words, r.n_same) for r in found] == [(7, 1, 50, 30, 28)]
    assert drop_contaminated(docs, bench).count() == docs.count()
    assert benchmark_overlaps(docs, empty(bench)).count() == 0


def test_main_text_of_pages(spark):
    page = "<nav>menu</nav><div class='cookie-notice'>c</div><article><h1>T &amp; x</h1><p>One <b>bo</b>ld\n two<p>three<form>f</form></article><footer>end</footer>"
    pages = spark.createDataFrame([(1, "http://a.b/1", page), (2, "http://a.b/2", None), (3, None, "plain  text")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()} == {1: ("T & x One bold two three", 24), 2: ("", 0), 3: ("plain text", 10)}
    assert extract_main_text(empty(pages)).count() == 0


def test_backoff_scores_count_other_documents(spark, docs):
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(rows, order=2).collect()}
    assert got[1].log_score == pytest.approx(np.log(0.4 * 1 / 2) + np.log(1 / 1))
    assert (got[3].n_words, got[3].log_score, got[3].word_score) == (0, 0.0, None)
    assert score_documents(docs).count() == docs.count()
    assert score_documents(empty(docs)).count() == 0


def test_license_phrases_and_ranks(spark, docs):
    rows = spark.createDataFrame([(1, "CC-BY cc by. Released under the MIT License"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in license_summary(detect_licenses(rows)).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].labels) == (9, 2, 0, 2, "cc-by", "cc-by,mit")
    assert (got[2].n_words, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert license_summary(detect_licenses(docs)).count() == docs.count()


def test_toxicity_ranks_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    got = score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    bad, good = ([r.score for r in got if r.toxic == kind] for kind in (1, 0))
    assert np.mean([np.mean([(b > g) + (b == g) / 2 for g in good]) for b in bad]) > 0.75
    assert score_toxicity(docs, empty(labels)).where("score between 0 and 1").count() == docs.count()


def test_nearest_neighbours_find_most_of_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 32))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(601, None), (602, [0.0] * 32), (603, [float("nan")] * 32), (604, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    best = {(q, int(v)) for q in range(0, 600, 20) for v in [x for x in np.argsort(-(points @ points[q])) if x != q][:10]}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)
    assert all(r.score == pytest.approx(points[r.query_id] @ points[r.vec_id]) for r in found)
    assert nearest_neighbours(empty(vectors), vectors).count() == 0


def test_longest_site_rule_wins(spark):
    urls = ["https://A.example.NET/en/1?x", "http://example.net/de", "http://x.org/fr/", None, "no address", "http://free-bets.example.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("a.example.net", "example.net/en/", "allow"), ("example.net", "net/", "block"), ("x.org", "org/fr/", "allow"), ("", None, "allow"), ("", None, "allow"), ("free-bets.example.org", None, "block")]


def test_tokens_equal_the_library_and_decode_exactly(docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    vocabulary, library = Vocabulary.read(path), SentencePieceProcessor(model_file=path)
    for row in decode(encode(docs, vocabulary), vocabulary).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_unigram_words_take_the_best_path(spark):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.5, "aba": -7.5, "bb": -6.0}
    pieces = ["<unk>", *scores]
    model = Vocabulary(b"", pieces, [0.0, *scores.values()], [False] + [True] * len(scores), [], 0, False, np.ones((5, 5), dtype=bool))

    def best(word):
        ends = [(scores[word[:i]] + (best(word[i:])[0] if word[i:] else 0.0), i) for i in range(1, len(word) + 1) if word[:i] in scores]
        return max(ends)

    words = ["a", "abab", "bbaab", "abba", "babab"]
    got = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert len(got) == len(words)
    for row in got:
        assert "".join(pieces[i] for i in row.ids) == row.word
        assert sum(scores[pieces[i]] for i in row.ids) == pytest.approx(best(row.word)[0])
