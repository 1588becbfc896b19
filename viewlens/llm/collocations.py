"""Phrases whose words keep together, mined from the counts of all word sequences.

Sequences are counted one length after the other. A longer one can only be frequent if both the
sequences within it that are one word shorter are, so tasks look these up in a bit set and pass on
few others; what the bit set lets through by chance is counted too and falls out by its count.

The counts then lie in two sorted streams, as external n-gram estimators keep them. In prefix
order each phrase follows its own beginnings, in suffix order its own endings, so that one pass
over each stream brings every phrase together with the counts of all its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.llm.tables import saved
from viewlens.llm.words import LOWER, Words, mix, slices, split_words

#: Size of the bit set of frequent sequences: 8 MB for any corpus.
FILTER_BITS = 1 << 26
#: Ends a piece of text; no phrase goes across.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

_READS = LOWER.copy()
_READS[list(PIECE_ENDS)] = ord("\n")


def _split(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words, and whether each goes on in the piece of the word before it."""
    words = split_words(texts, b" \n", _READS)
    joined = np.zeros(len(words.start), dtype=bool)
    joined[1:] = (words.start[1:] == words.end[:-1] + 1) & (words.data[words.end[:-1]] == ord(" "))
    joined[words.first[:-1][words.first[:-1] < len(joined)]] = False
    return words, joined


def _runs(words: Words, joined: np.ndarray, n: int) -> np.ndarray:
    """Where sequences of n words begin."""
    whole = np.ones(max(len(joined) - n + 1, 0), dtype=bool)
    for k in range(1, n):
        whole &= joined[k : len(whole) + k]
    return np.flatnonzero(whole)


def _slots(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """The places of the sequences of n words from `at` in the bit set."""
    code = np.full(len(at), n, dtype=np.uint64)
    for k in range(n):
        code = mix(code + words.hash[at + k])
    return (code & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _texts(words: Words, at: np.ndarray, n: int) -> pa.Array:
    start, size = words.start[at], words.end[at + n - 1] - words.start[at]
    bounds = np.concatenate([[0], np.cumsum(size)])
    data = words.data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)]
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(data))


def _spaced(text: Column) -> Column:
    """Text with one space for every run of spaces and tabs."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09]{2,}|\x09", " ")


def _counted(texts: DataFrame, lengths: tuple[int, ...], known: Broadcast | None) -> DataFrame:
    """(lang, phrase, length, count) of the word sequences of `texts(lang, text)`.

    `known` marks the frequent sequences that are one word shorter than the shortest asked for.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = None if known is None else known.value
        for rows in slices(batches):
            words, joined = _split(rows.column("text"))
            if frequent is not None:
                shorter = lengths[0] - 1
                at = _runs(words, joined, shorter)
                slot = _slots(words, at, shorter)
                kept = np.zeros(len(joined), dtype=bool)
                kept[at] = frequent[slot >> 3] >> (7 - (slot & 7)) & 1
            for n in lengths:
                at = _runs(words, joined, n)
                if frequent is not None:
                    for k in range(n - shorter + 1):
                        at = at[kept[at + k]]
                langs = rows.column("lang").take(pa.array(words.text_of[at]))
                found = pa.table([langs, _texts(words, at, n)], ["lang", "phrase"]).group_by(["lang", "phrase"]).aggregate([([], "count_all")])
                found = found.append_column("length", pa.array(np.full(found.num_rows, n, np.int32)))
                found = found.select(["lang", "phrase", "length", "count_all"]).rename_columns(["lang", "phrase", "length", "count"])
                yield from found.cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("count", pa.int64())])).to_batches()

    counts = texts.mapInArrow(count, "lang string, phrase string, length int, count long")
    return counts.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))


def _marked(phrases: DataFrame, n: int) -> Broadcast:
    """A bit set of these phrases of n words."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "phrase"):
            words, _ = _split(rows.column("phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(_slots(words, words.first[:-1], n))], ["slot"])

    found = phrases.select("phrase").mapInArrow(slots, "slot long")
    # One row for each 64 bits, of which there are a million at most.
    blocks = found.groupBy(F.shiftright("slot", 6).alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    packed = np.packbits(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    return phrases.sparkSession.sparkContext.broadcast(packed)


def _part_counts(counts: DataFrame, words: Column, longest: int, name: str) -> DataFrame:
    """`counts` with the count of each phrase's first 1, 2, ... words, in the order of `words`.

    Sorted by their words, phrases follow their own beginnings, with nothing but other phrases of
    the same beginning in between. So the last phrase of k words seen is the beginning.
    """
    stream = Window.partitionBy("lang", words[0]).orderBy(words).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = [F.last(F.when(F.col("length") == k, F.col("count")), ignorenulls=True).over(stream) for k in range(1, longest)]
    return counts.withColumn(name, F.array(*seen))


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together rather than apart.

    Takes docs (text, lang); null languages are one named `und`. Words lie between spaces and tabs,
    with A-Z lower-cased, and phrases never cross one of `.,;:!?` or a line end. Candidates are the
    phrases of 2 to `longest` words that occur at least `least` times, overlaps included. Cut in
    two, a phrase that occurs a times with parts that occur l and r times scores
    2,000,000 * a / (l + r), rounded down; its lowest cut counts, ties going to the shortest first
    part. A phrase goes if a longer candidate that holds it has `contained` % of its occurrences.

    Returns the `top` phrases of each language by score, count and text: lang, rank (from 1),
    phrase, a, l, r, n (all words of the language) and score. Null and empty texts hold no words;
    repeated rows count each; other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), _spaced(F.col("text")).alias("text"))
    words = saved(_counted(texts, (1,), None), "words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = F.col("count") >= least
    counts = found = words.where(frequent)
    # Few sequences of three words are left to count, so all longer ones are counted with them.
    for lengths in [(2,), tuple(range(3, longest + 1))][: longest - 1]:
        found = saved(_counted(texts, lengths, _marked(found, lengths[0] - 1)).where(frequent), "phrases")
        counts = counts.unionByName(found)

    split = F.split("phrase", " ")
    streams = _part_counts(counts.withColumn("words", split), F.col("words"), longest, "firsts")
    streams = saved(_part_counts(streams.withColumn("backwards", F.reverse("words")), F.col("backwards"), longest, "lasts").drop("backwards"), "streams")
    phrases = streams.where("length > 1")

    cut = lambda k: F.struct(F.get("firsts", k - 1).alias("l"), F.get("lasts", F.col("length") - k - 1).alias("r"), k.alias("k"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("length") - 1), cut)
    scored = phrases.select("lang", "phrase", "count", F.explode(cuts).alias("cut")).selectExpr("lang", "phrase", "count as a", "cut.*")
    scored = scored.withColumn("score", F.expr("(cast(a as decimal(19,0)) * 2000000) div cast(l + r as decimal(20,0))"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    # Whatever holds a phrase at a distance also holds one that is a word longer, no less often.
    size = F.col("length") - 1
    held = lambda part, count: F.when((size > 1) & (100 * F.col("count") >= contained * F.get(count, size - 1)), F.array_join(part, " "))
    parts = F.array(held(F.slice("words", 1, size), F.col("firsts")), held(F.slice("words", 2, size), F.col("lasts")))
    inside = phrases.select("lang", F.explode(parts).alias("phrase")).where("phrase is not null").distinct()
    own = lowest.join(inside.hint("merge"), ["lang", "phrase"], "left_anti").join(totals, "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
