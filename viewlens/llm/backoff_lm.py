"""Language-model scores by stupid backoff, from n-gram counts of the corpus itself.

Counts are tables partitioned by n-gram hash. Documents are dealt into blocks; a block asks
each partition once for the n-grams that occur in it, as packed arrays, and sums its
documents' scores from the counts that come back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import saved
from viewlens.llm.words import Words, mix, split_words

#: Text per block of documents, and per partition of the counts. Their number grows with the text.
BLOCK_BYTES = 8_000_000


def _codes(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, a row for each n, and whether they lie in the text."""
    place = np.arange(len(words.hash)) - words.first[:-1][words.text_of]
    codes, running = np.zeros((order, len(place)), dtype=np.uint64), np.zeros(len(place), dtype=np.uint64)
    for n in range(order):
        running = running * np.uint64(0x9E3779B97F4A7C15)
        running[n:] += words.hash[: max(len(place) - n, 0)]
        codes[n] = mix(running + np.uint64(n))
    return codes, place >= np.arange(order)[:, None]


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, after one byte that says how many."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"u{packed[0]}", offset=1).astype(np.int64)


def _asked(words: Words, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    codes, inside = _codes(words, order)
    kinds, where, count = np.unique(codes[inside], return_inverse=True, return_counts=True)
    return kinds, where, count, inside


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score every row of `docs(doc_id, text)` under an n-gram model of all the other texts.

    Each word counts the longest n-gram ending at it that occurs elsewhere: its count over that
    of its context, times `backoff` for every n-gram length given up. A document's own
    occurrences are taken off all counts, so a text is not judged by itself; a word that occurs
    nowhere else scores as if seen once among all words, after all backoffs.

    Returns doc_id, n_words, log_score (natural logarithms summed over the words), word_score
    (their mean, null without words) and n_known (words whose longest n-gram occurs elsewhere).
    Words lie between white space and ignore the case of A-Z. A null or empty text has no words
    and log_score 0. Copies count as occurrences elsewhere; rows that repeat are scored each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_BYTES
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(parts)).cast("int"))

    def ask(rows: pa.Table) -> pa.Table:
        kinds, _, count, _ = _asked(split_words(rows.column("text").combine_chunks()), order)
        bounds = np.searchsorted(kinds >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(parts))
        names = [n for n in range(parts) if bounds[n + 1] > bounds[n]]
        block = rows.column("block")[0].as_py()
        packed = lambda x, pack: pa.array([pack(x[bounds[n] : bounds[n + 1]]) for n in names], pa.binary())
        return pa.table([pa.array(names, pa.int32()), pa.array([block] * len(names), pa.int32()), packed(kinds, np.ndarray.tobytes), packed(count, _packed)], ["part", "block", "grams", "counts"])

    def count(rows: pa.Table) -> pa.Table:
        grams = [np.frombuffer(x, dtype=np.uint64) for x in rows.column("grams").to_pylist()]
        counts = np.concatenate([_unpacked(x) for x in rows.column("counts").to_pylist()])
        _, where = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(where, weights=counts).astype(np.int64)[where]
        ends = np.cumsum([len(g) for g in grams])
        return pa.table([rows.column("part"), rows.column("block"), pa.array([_packed(totals[e - len(g) : e]) for g, e in zip(grams, ends, strict=True)], pa.binary())], ["part", "block", "totals"])

    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        words = split_words(rows.column("text").combine_chunks())
        kinds, where, _, inside = _asked(words, order)
        replies = replies.sort_by("part").column("totals").to_pylist()
        totals = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, replies)])
        text = words.text_of
        # What a document says itself is taken off: an n-gram's count less its count in the text.
        _, own, times = np.unique(np.broadcast_to(text, inside.shape)[inside] * len(kinds) + where, return_inverse=True, return_counts=True)
        elsewhere = np.zeros(inside.shape, dtype=np.int64)
        elsewhere[inside] = totals[where] - times[own]
        logs = np.full(len(text), order * np.log(backoff))
        for n in range(order):
            seen = elsewhere[n] > 0
            context = np.ones(len(text), dtype=np.int64)
            if n:
                context[1:] = elsewhere[n - 1][:-1]
            logs[seen] = np.log(elsewhere[n][seen] / np.maximum(context[seen], 1)) + (order - 1 - n) * np.log(backoff)
        single = np.ones(len(text), dtype=bool)
        for n in range(1, order):
            single &= elsewhere[n] <= 0
        sums = lambda x: np.bincount(text, weights=x, minlength=rows.num_rows)
        return pa.table([rows.column("doc_id"), pa.array(np.diff(words.first)), pa.array(sums(logs)), pa.array(sums(single).astype(np.int64)), pa.array(sums(elsewhere[-1] > 0).astype(np.int64))], ["doc_id", "n_words", "logs", "n_single", "n_known"])

    asked = dealt.groupBy("block").applyInArrow(ask, "part int, block int, grams binary, counts binary")
    replies = asked.groupBy("part").applyInArrow(count, "part int, block int, totals binary")
    summed = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, logs double, n_single long, n_known long")
    summed = saved(summed, "scores")
    # Scores of single words are shares of all words elsewhere, which are known only now.
    words = summed.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    log_score = F.col("logs") - F.col("n_single") * F.log(F.greatest(F.lit(words) - F.col("n_words"), F.lit(1)))
    return summed.select("doc_id", "n_words", log_score.alias("log_score"), F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("word_score"), "n_known")
