"""Removal of lines that recur across documents, by a fixed-depth tree of log templates.

A line is filed by its number of words and its leading words, as log parsers file messages.
Below that, fields that vary are generalised: words with digits always, and in each of several
templates of the line one interleaved group of the remaining positions. Two lines that differ
in a few fields of one group share a template, whatever stands in those fields. Passages can
also recur in the middle of longer lines, so each sentence of a line is filed too, with only
its words with digits generalised. Passages of short lines and sentences, and parts of long
ones, are found by overlapping stretches of the whole text: they begin and end where lines and
sentences do, and in long sentences at words chosen by what stands around them. A template that
occurs in several documents is kept in the first of them only; one with an open field must occur
in more of them, since two documents may well say different things in like words.

The texts are read twice. The first pass counts template hashes alone. The second places only
the templates that recur, so that positions of unique text are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import free_name, saved
from viewlens.llm.words import Words, hash_runs, mix, slices, split_words, text_bytes

#: In sentences with more words, stretches can also begin and end inside.
LONG_SENTENCE = 24
#: There they do so at words whose hash is the least among so many words on either side.
STRETCH_RADIUS = 4
SENTENCE_ENDS = np.isin(np.arange(256), [33, 46, 63])
#: Recurring templates are also kept as a set of this many bits (16 MB at any size of the corpus),
#: by which tasks leave out nearly all others before any shuffle.
FILTER_BITS = 1 << 27
#: So many of all occurrences, at most, can lie between the commonest templates. Those are sent
#: to every task, which bounds both their number and how often any other can meet in one task.
COMMON_SHARE = 100_000


def _piece_bounds(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the lines and sentences of the texts begin, and where the last one ends. They begin
    after a line feed and after the space behind a full stop, question or exclamation mark."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:] = data == 10
    stops = np.flatnonzero(SENTENCE_ENDS[data[:-1]])
    starts[stops[data[stops + 1] == 32] + 2] = True
    starts[first] = True
    return np.flatnonzero(starts)


def _running(values: np.ndarray) -> np.ndarray:
    """Running sums, beginning with 0. Of booleans they count those that are true."""
    out = np.zeros(len(values) + 1, dtype=np.int32 if values.dtype == bool else values.dtype)
    np.cumsum(values, dtype=out.dtype, out=out[1:])
    return out


def _covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of `size` bytes lie in any of the ranges."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, start, 1)
    np.subtract.at(change, end, 1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def _parts_from(words: Words, places: np.ndarray) -> np.ndarray:
    """Where the parts of the texts begin that start at these bytes, and the end of the last, in words."""
    begins = np.zeros(len(words.start) + 1, dtype=bool)
    begins[np.searchsorted(words.start, places)] = True
    begins[words.first] = True
    begins[-1] = True
    return np.flatnonzero(begins)


def _stretch_starts(word: np.ndarray) -> np.ndarray:
    """Whether a stretch can begin at each word. Equal passages have equal starts inside, and
    in runs of repeated words they begin again with each repetition."""
    code = mix(word + np.append(word[1:], np.uint64(0)) * np.uint64(3))
    least = np.ones(len(code), dtype=bool)
    for k in range(1, STRETCH_RADIUS + 1):
        least[k:] &= code[k:] <= code[:-k]
        least[:-k] &= code[:-k] <= code[k:]
    return least


def _templates(texts: pa.Array, leading: int, groups: int, line_words: int, sentence_words: int) -> list[np.ndarray]:
    """(text, first byte, end, template) of every template of the texts' lines, sentences and stretches.
    Those with an open field are odd numbers, all others even."""
    words = split_words(texts)
    _, first = text_bytes(texts)
    text = words.text_of
    if not len(text):
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
    bounds = _piece_bounds(words.data, first)
    sentences, lines = _parts_from(words, bounds), _parts_from(words, np.flatnonzero(words.data == 10))
    # What goes with each word: the space up to the next, or to the edges of its line or sentence.
    low, high = words.start.copy(), np.append(words.start[1:], len(words.data))
    piece = np.searchsorted(bounds, words.start[sentences[:-1]], side="right")
    low[sentences[:-1]] = bounds[piece - 1]
    high[sentences[1:] - 1] = bounds[piece]
    word = words.hash.copy()
    word[np.searchsorted(words.start, np.flatnonzero((words.data >= 48) & (words.data <= 57)), side="right") - 1] = 1
    out = []

    def keep(start: np.ndarray, end: np.ndarray, code: np.ndarray, field: int = 0) -> None:
        origin = first[text[start]]
        out.append((text[start], low[start] - origin, high[end - 1] - origin, mix(code) & ~np.uint64(1) | np.uint64(field)))

    count = np.diff(lines)
    place = np.arange(len(word)) - np.repeat(lines[:-1], count)
    part = mix(word + mix(place.astype(np.uint64)))
    whole = np.diff(_running(part)[lines])
    long = count >= line_words
    keep(lines[:-1][long], lines[1:][long], (whole + count.astype(np.uint64))[long])
    # Running sums over every groups-th word, from which each line's share of any field follows.
    every = np.zeros((len(part) // groups + 2, groups), dtype=np.uint64)
    every[1:].flat[: len(part)] = part
    every = np.cumsum(every, axis=0, dtype=np.uint64)
    for g in range(groups):
        column = (lines[:-1] + g) % groups
        begin, end = (-(-(x - column) // groups) for x in (np.minimum(lines[:-1] + leading, lines[1:]), lines[1:]))
        code = whole - (every[end, column] - every[begin, column])
        chosen = long & (end > begin) & ((end - begin) * groups <= count)
        keep(lines[:-1][chosen], lines[1:][chosen], (code + mix(count.astype(np.uint64) * np.uint64(groups) + np.uint64(g)))[chosen], field=1)

    count = np.diff(sentences)
    is_edge = np.zeros(len(word) + 1, dtype=bool)
    is_edge[lines] = True
    chosen = (count >= sentence_words) & ~(is_edge[sentences[:-1]] & is_edge[sentences[1:]])
    sentence_start, sentence_end = sentences[:-1][chosen], sentences[1:][chosen]

    begins = _stretch_starts(word) & np.repeat(count > LONG_SENTENCE, count)
    begins[sentences[:-1]] = True
    start = np.flatnonzero(begins)
    # To the second start that follows, or a later one if that is near, but not beyond the text.
    stop = np.maximum(np.arange(len(start)) + 2, np.searchsorted(start, start + sentence_words))
    end = np.minimum(np.append(start, len(word))[np.minimum(stop, len(start))], words.first[1:][text[start]])
    chosen = end - start >= sentence_words
    start, end = np.append(sentence_start, start[chosen]), np.append(sentence_end, end[chosen])
    keep(start, end, hash_runs(word, start, end))
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def _without(texts: pa.Array, ranges: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without some ranges of bytes, their numbers of lines and sentences, and how many of these lost text."""
    data, first = text_bytes(texts)
    bounds = _piece_bounds(data, first)
    owner = np.searchsorted(first, bounds[:-1], side="right") - 1
    held = pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False)
    origin = np.repeat(first[:-1], held)
    packed = ranges.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    gone = _covered(len(data), origin + (packed >> 32), origin + (packed & (2**32 - 1)))
    lost = np.diff(_running(gone)[bounds]) > 0
    # A line of which words stay keeps its line feed, so that it doesn't run into the next.
    feeds = np.flatnonzero(data == 10)
    begins = np.maximum(np.append(0, feeds[:-1] + 1)[: len(feeds)], first[np.searchsorted(first, feeds, side="right") - 1])
    stays = _running(~gone & (data > 32))
    gone[feeds[stays[feeds] > stays[begins]]] = False
    offsets = _running(~gone)[first].astype(np.int64)
    rest = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[~gone])).cast(pa.string())
    text = pc.if_else(pa.array(held > 0), pc.utf8_rtrim(rest, characters=" "), texts)
    return text, np.bincount(owner, minlength=len(texts)), np.bincount(owner[lost], minlength=len(texts))


def _filter(templates: DataFrame) -> np.ndarray:
    """The set of bits in which each template's last ones name a place."""
    place = F.pmod("template", F.lit(FILTER_BITS))
    blocks = templates.select(F.expr(f"pmod(template, {FILTER_BITS}) div 32768").alias("block"), (place % 32768).alias("bit")).repartition("block")
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for block, part in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        bits[block * 4096 : (block + 1) * 4096] = np.frombuffer(part, dtype=np.uint8)
    return bits


def _runs(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first byte, end) of each run of covered bytes."""
    edge = np.zeros(len(covered) + 1, dtype=bool)
    edge[first] = True
    begins = covered & (edge[:-1] | ~np.append(False, covered[:-1]))
    ends = covered & (edge[1:] | ~np.append(covered[1:], False))
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(first, start, side="right") - 1
    return text, start - first[text], end - first[text]


def drop_recurring_lines(docs: DataFrame, leading: int = 3, groups: int = 5, line_words: int = 5, sentence_words: int = 8, varied: int = 5) -> DataFrame:
    """Drop every line, sentence or stretch whose template occurs in a document with a smaller doc_id.

    Returns the columns of `docs` (doc_id, text and any others) with the remaining text, plus
    n_pieces (lines and sentences of the text) and n_dropped (those that lost text); columns of
    these two names are replaced. Words lie between white space and ignore the case of A-Z. Lines
    under `line_words` and sentences under `sentence_words` words go only with a stretch around
    them, and stretches under `sentence_words` words always stay, since they recur by chance. At
    most one in `groups` words of a line is open to variation at a time, besides words with
    digits, and only if such lines stand in `varied` or more rows: of two lines that differ in a
    name both stay. What recurs only inside one document stays. A null text stays null with no
    pieces; rows with a null doc_id neither lose lines nor cause losses. Rows that share a doc_id
    lose nothing to each other.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_pieces", "n_dropped").withColumn("text", F.col("text").cast("string"))
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            text, _, _, template = _templates(rows.column("text"), leading, groups, line_words, sentence_words)
            # Only templates with an open field must not count twice within a text.
            field = np.flatnonzero(template & np.uint64(1))
            field = field[np.lexsort((text[field], template[field]))]
            again = field[1:][(text[field[1:]] == text[field[:-1]]) & (template[field[1:]] == template[field[:-1]])]
            text, template = np.delete(text, again), np.delete(template, again)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text)), pa.array(template.view(np.int64))], ["doc_id", "template"])

    filed = known.mapInArrow(count, "doc_id long, template long").groupBy("template").agg(F.min("doc_id").alias("holder"), F.count("*").alias("n"))
    recurring = saved(filed.where(F.col("n") >= F.when(F.col("template") % 2 != 0, varied).otherwise(2)), "templates")
    bits = spark.sparkContext.broadcast(_filter(recurring))
    total = recurring.agg(F.sum("n")).first()[0] or 0
    common = recurring.where(F.col("n") * COMMON_SHARE > total).select("template", "holder").toPandas().sort_values("template")
    common = spark.sparkContext.broadcast((common["template"].to_numpy(np.int64), common["holder"].to_numpy(np.int64)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where recurring templates stand. What common ones settle is joined into runs of bytes,
        and what lies inside those needs no further look."""
        templates, holders = common.value
        for rows in slices(batches):
            text, start, end, template = _templates(rows.column("text"), leading, groups, line_words, sentence_words)
            slot = (template & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            kept = np.flatnonzero(bits.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            text, start, end, template = text[kept], start[kept], end[kept], template[kept].view(np.int64)
            doc = rows.column("doc_id").to_numpy()
            at = np.minimum(np.searchsorted(templates, template), max(len(templates) - 1, 0))
            is_common = templates[at] == template if len(templates) else np.zeros(len(template), dtype=bool)
            goes = np.flatnonzero(is_common)
            goes = goes[doc[text[goes]] > holders[at[goes]]]
            data, first = text_bytes(rows.column("text"))
            covered = _covered(len(data), first[text[goes]] + start[goes], first[text[goes]] + end[goes])
            bare = _running(~covered)
            is_open = ~is_common & (bare[first[text] + end] > bare[first[text] + start])
            run_text, run_start, run_end = _runs(covered, first)
            text = np.concatenate([text[is_open], run_text])
            span = np.concatenate([(start[is_open] << 32) + end[is_open], (run_start << 32) + run_end])
            settled = np.arange(len(text)) >= is_open.sum()
            # Settled runs have no template to look up; a hash of their place spreads them evenly.
            key = np.concatenate([template[is_open], mix((doc[run_text] + run_start).astype(np.uint64)).view(np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(doc[text]), pa.array(span), pa.array(key), pa.array(settled)], ["doc", "bytes", "template", "settled"])

    placed = known.mapInArrow(place, "doc long, bytes long, template long, settled boolean").join(recurring.select("template", "holder"), "template", "left")
    owner, ranges = free_name(docs, "owner"), free_name(docs, "ranges")
    repeated = placed.where("settled or doc > holder").groupBy(F.col("doc").alias(owner)).agg(F.collect_set("bytes").alias(ranges))
    names = [*docs.columns, "n_pieces", "n_dropped"]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            text, n_pieces, n_dropped = _without(rows.column("text"), rows.column(ranges))
            columns = [text if name == "text" else rows.column(name) for name in names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_pieces), pa.array(n_dropped)], names)

    marked = docs.join(repeated, F.col("doc_id") == F.col(owner), "left").drop(owner)
    return marked.mapInArrow(drop, docs.withColumns({n: F.lit(None).cast("long") for n in names[-2:]}).schema)
