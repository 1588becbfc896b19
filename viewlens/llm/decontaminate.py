"""Overlaps between documents and benchmark items, found by spaced seeds.

A seed is a run of words seen through a fixed mask that ignores some positions, so a seed
still matches when a word at an ignored position was replaced. Seeds of benchmark items and
documents are joined on their hash, and the words around each hit are then compared in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import saved, without_ids
from viewlens.llm.words import NOT_ALPHANUMERIC, mix, slices, split_words

#: Positions compared (1) and ignored (0). In any 15 words of which up to three were replaced,
#: at least one of these masks fits somewhere on words that all remained.
MASKS = ("1111100001", "10011111", "110110011", "10101111")
#: The benchmark's seeds are also kept as a set of this many bits (2 MB at any benchmark size),
#: by which tasks discard nearly all seeds of clean text before any shuffle.
FILTER_BITS = 1 << 24


def _seeds(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, hash) of every seed that lies inside one text."""
    end = np.repeat(first[1:], np.diff(first))
    at, out = [], []
    for name, mask in enumerate(MASKS):
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        code = np.full(n, name + 1, dtype=np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                code = code * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        inside = np.flatnonzero(np.arange(n) + len(mask) <= end[:n])
        at.append(inside)
        out.append(mix(code[inside]))
    return (np.concatenate(at), np.concatenate(out)) if at else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        words = split_words(rows.column("text"), NOT_ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays([rows.column("item_id"), _lists(words.hash.view(np.int64), words.first)], ["item_id", "item_words"])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        words = split_words(rows.column("text"), NOT_ALPHANUMERIC)
        at, code = _seeds(words.hash, words.first)
        text = words.text_of[at]
        yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(text)), pa.array(at - words.first[text]), pa.array(code.view(np.int64))], ["item_id", "item_at", "seed"])


def _best_stretch(same: np.ndarray, tolerance: float) -> tuple[int, int, int]:
    """(start, end, matches) of the stretch with most matches of which at most `tolerance` differ."""
    gain = np.concatenate([[0.0], np.cumsum(np.where(same, tolerance, tolerance - 1.0))])
    low = np.minimum.accumulate(gain)
    start = np.flatnonzero(np.concatenate([[True], gain[1:] < low[:-1]]))  # new lows: where stretches can start
    matches = np.concatenate([[0], np.cumsum(same)])
    high = np.maximum.accumulate(gain[::-1])[::-1]
    best = (0, 0, 0)
    for s in start:
        e = int(np.searchsorted(-high, -(gain[s] - 1e-9), side="right")) - 1  # the last end that is not below the start
        if e > s and matches[e] - matches[s] > best[2]:
            best = (int(s), e, int(matches[e] - matches[s]))
    return best


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, percent: int = 80) -> DataFrame:
    """Stretches that a document shares with a benchmark item, replaced words tolerated.

    Returns one row per document (doc_id, text) and item (item_id, text) that share a stretch:
    doc_id, item_id, doc_start and item_start (words from 0), n_words (length of the stretch)
    and n_same (equal words in it). At least `percent` % of the stretch's words are equal and
    at least `min_words` words in all, or the whole item's if it has fewer. Words are runs of
    letters and digits, ignoring the case of A-Z and all punctuation. Of several stretches the
    longest counts. Items too short for a mask (under 8 words), and null or empty texts, match
    nothing. Rows with a null id are left out; rows that repeat an id count once.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    items = benchmark.mapInArrow(_items, "item_id long, item_words array<long>")
    seeds = saved(benchmark.mapInArrow(_item_seeds, "item_id long, item_at long, seed long"), "seeds")
    slots = seeds.select(F.pmod("seed", F.lit(FILTER_BITS)).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    known = np.zeros(FILTER_BITS, dtype=bool)
    known[slots] = True
    known = spark.sparkContext.broadcast(np.packbits(known))
    reach = max(len(m) for m in MASKS) + int(min_words / (percent / 100))

    def near_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of words around possible hits, each with its seeds."""
        bits = np.unpackbits(known.value)
        for rows in slices(batches):
            words = split_words(rows.column("text"), NOT_ALPHANUMERIC)
            at, code = _seeds(words.hash, words.first)
            hit = np.flatnonzero(bits[(code & np.uint64(FILTER_BITS - 1)).astype(np.int64)])
            hit = hit[np.argsort(at[hit], kind="stable")]
            at, code = at[hit], code[hit]
            if not len(at):
                continue
            text = words.text_of[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (at[1:] - at[:-1] > 2 * reach)
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(at))
            low = np.maximum(at[begins] - reach, words.first[text[begins]])
            high = np.minimum(at[ends - 1] + 2 * reach, words.first[text[begins] + 1])
            size = high - low
            bounds = np.concatenate([[0], np.cumsum(size)])
            inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - low, size)
            offset = at - np.repeat(low, ends - begins)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(text[begins])),
                    pa.array(low - words.first[text[begins]]),
                    _lists(words.hash[inside].view(np.int64), bounds),
                    _lists(offset, np.append(begins, len(at))),
                    _lists(code.view(np.int64), np.append(begins, len(at))),
                ],
                ["doc_id", "start", "words", "at", "seeds"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                one, two = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("words", "item_words"))
                shift = batch.column("shift")[row].as_py()
                low, high = max(0, shift), min(len(one), len(two) + shift)
                s, e, same = _best_stretch(one[low:high] == two[low - shift : high - shift], 1 - percent / 100)
                if same >= min(min_words, len(two)):
                    found.append((batch.column("doc_id")[row].as_py(), batch.column("item_id")[row].as_py(), batch.column("start")[row].as_py() + low + s, low - shift + s, e - s, same))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 6)], ["doc_id", "item_id", "doc_start", "item_start", "n_words", "n_same"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    near = saved(docs.mapInArrow(near_hits, "doc_id long, start long, words array<long>, at array<long>, seeds array<long>"), "near")
    near = near.withColumn("stretch", F.xxhash64("doc_id", "start", "words"))
    hits = near.select("stretch", F.explode(F.arrays_zip("at", "seeds")).alias("hit")).select("stretch", "hit.at", F.col("hit.seeds").alias("seed"))
    placed = hits.join(seeds, "seed").select("stretch", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = placed.join(near.select("stretch", "doc_id", "start", "words"), "stretch").join(items, "item_id")
    overlaps = pairs.select("doc_id", "item_id", "start", "words", "shift", "item_words").mapInArrow(compare, "doc_id long, item_id long, doc_start long, item_start long, n_words long, n_same long")
    best = F.max(F.struct("n_same", (-F.col("n_words")).alias("brevity"), (-F.col("doc_start")).alias("early"), "n_words", "doc_start", "item_start")).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.doc_start", "best.item_start", "best.n_words", "best.n_same")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, percent: int = 80) -> DataFrame:
    """The rows of `docs` that share no such stretch with any benchmark item, unchanged."""
    return without_ids(docs, saved(benchmark_overlaps(docs, benchmark, min_words, percent).select("doc_id"), "found"))
