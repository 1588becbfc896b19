"""Passages of short lines and sentences that recur in other documents. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from viewlens.llm.line_templates import drop_recurring_lines


def words(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choices("abcdefghij", k=5)) for _ in range(n)]


def grouped(seed: int, n: int, size: int, between: str) -> str:
    own = words(seed, n)
    return between.join(" ".join(own[i : i + size]) for i in range(0, n, size))


def left(spark, *texts: str) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_recurring_lines(rows).orderBy("doc_id").collect()]


def test_passages_of_short_lines_and_sentences_go(spark):
    menu, verse = grouped(1, 60, 3, "\n"), grouped(2, 60, 4, ". ") + "."
    first = f"{' '.join(words(3, 9))}\n{menu}\n{' '.join(words(4, 9))}. {verse} {' '.join(words(5, 9))}"
    second, third = f"{' '.join(words(6, 9))}\n{menu}\n{' '.join(words(7, 9))}", f"{' '.join(words(8, 9))}. {verse} {' '.join(words(9, 9))}"
    got = left(spark, first, second, third)
    assert got[0] == first
    assert got[1] == f"{' '.join(words(6, 9))}\n{' '.join(words(7, 9))}"
    assert got[2] == f"{' '.join(words(8, 9))}. {' '.join(words(9, 9))}"


def test_runs_of_one_word_go(spark):
    run = " ".join(["la"] * 80)
    got = left(spark, *(f"{' '.join(words(i, 30))} {run} {' '.join(words(i + 1, 30))}" for i in (10, 20)))
    assert got[0].split().count("la") == 80 and got[1].split().count("la") < 20
    assert got[1].split()[:30] == words(20, 30) and got[1].split()[-30:] == words(21, 30)


def test_lines_that_lose_their_end_stay_lines(spark):
    shared = " ".join(words(30, 12)) + "."
    assert left(spark, f"{shared} x", f"One here. {shared}\nand two") == [f"{shared} x", "One here. \nand two"]


def test_two_lines_that_differ_in_a_name_both_stay(spark):
    lines = [f"The court ordered the company to pay {name} today" for name in ("Smith", "Jones")]
    assert left(spark, *lines) == lines
    notice = [f"A new parcel is waiting for {name} at the post office" for name in ("Ann", "Bob", "Cy", "Dee", "Eve", "Flo")]
    assert left(spark, *notice) == [notice[0]] + [""] * 5


def test_rows_with_one_doc_id_and_clashing_columns(spark):
    shared, other = " ".join(words(50, 12)), " ".join(words(51, 12))
    rows = spark.createDataFrame([(1, shared), (1, shared), (1, other), (2, other), (None, shared), (3, None)], "doc_id long, text string")
    for name in ("owner", "ranges", "template", "bytes", "holder", "settled", "n_dropped"):
        rows = rows.withColumn(name, F.lit("clash"))
    got = drop_recurring_lines(rows)
    assert got.columns == [*rows.drop("n_dropped").columns, "n_pieces", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == sorted([(1, shared), (1, shared), (1, other), (2, ""), (0, shared), (3, "")])
