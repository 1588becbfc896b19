"""Source mixing against targets worked out round by round. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from viewlens.llm.source_mix import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string"


def targets_by_rounds(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Share out by weight, stop what is above its bound there, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped, total = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in stopped]
        left, weighs = total - sum(stopped.values()), sum(weight[s] for s in open_)
        target = {s: left * weight[s] / weighs for s in open_}
        above = [s for s in open_ if target[s] > most * sizes[s]]
        if not above:
            return stopped | target
        stopped |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(5)
    rows = [(i, "w\t" * int(pick.lognormvariate(3, 1)), pick.choice(["a", "a", "a", "b", "B", "é", None])) for i in range(2000)]
    odd = [(2000, None, "a"), (2001, "", None), (2002, " \n\x0b ", "b"), (2003, "long " * 50_000, "c"), (2004, "same", "b"), (2004, "same", "b"), (None, "no id", "b"), (2005, "", "all empty")]
    return spark.createDataFrame(rows + odd, SCHEMA).withColumn("size", F.lit("clash")).withColumn("copies", F.lit("clash"))


def test_sources_come_near_their_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        assert 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    expected = targets_by_rounds(sizes)
    assert sizes["c"] == 50_000
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= largest[source]


def test_the_same_seed_takes_the_same_documents(docs):
    taken = lambda seed, parts: sorted((r.doc_id or -1, r.size, r.copies) for r in mix_sources(docs.repartition(parts), seed=seed).collect())
    assert taken(1, 3) == taken(1, 7)
    assert taken(1, 3) != taken(2, 3)


def test_the_mix_holds_each_document_once_per_copy(docs):
    expected = {(r.doc_id, r.source): r.copies for r in mix_sources(docs).where("doc_id < 2000").collect() if r.copies}
    mixed = mixed_documents(docs).where("doc_id < 2000").groupBy("doc_id", "source", "text").count().collect()
    assert {(r.doc_id, r.source): r["count"] for r in mixed} == expected


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
