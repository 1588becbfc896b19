"""SentencePiece encoding and decoding.

Frequent words are encoded relationally, each once for the whole corpus: all substrings up to
the longest piece are joined to the table of pieces, which gives the lattice of a word's
possible pieces, and a higher-order aggregate folds the lattice into the word's segmentation:
by Viterbi's best path for unigram models, by order of merges for byte-pair models, whose
scores are merge ranks and no probabilities. The encoded words are a dictionary of bounded
size that is sent to every task. Rarer words are segmented by the same rules where they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewlens.llm.tables import saved
from viewlens.llm.words import hash_spans, slices, text_bytes

SPACE = "▁"
#: Bounds of the dictionary: words, and characters of a word.
DICTIONARY_WORDS = 500_000
WORD_CHARS = 40
#: A word is considered for the dictionary where one slice of texts holds it so often.
SLICE_COUNT = 3
#: Rare words whose ids a task remembers.
REMEMBERED_WORDS = 50_000

#: Classes of bytes between which no word is cut if some piece spans them. Pieces of program text
#: hold carriage returns, which count as symbols.
_SPACE, _ALPHANUMERIC, _SYMBOL, _CONTROL, _BEYOND_ASCII = range(5)
_CLASSES = np.array([_BEYOND_ASCII if b > 127 else _SPACE if b == 32 else _CONTROL if (b < 32 and b != 13) or b == 127 else _ALPHANUMERIC if chr(b).isalnum() else _SYMBOL for b in range(256)], dtype=np.uint8)


@dataclass
class Vocabulary:
    """A model's pieces by id. Byte pieces hold their byte; control pieces are empty."""

    model: bytes
    pieces: list[str]
    scores: list[float]
    normal: list[bool]
    byte_ids: list[int]
    unknown: int
    by_merges: bool
    cuts: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            model = file.read()
        p = SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        pieces = [p.id_to_piece(i) for i in ids]
        normal = [not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)) for i in ids]
        byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = [p.get_score(i) for i in ids]
        cuts = np.ones((5, 5), dtype=bool)
        cuts[_BEYOND_ASCII, _BEYOND_ASCII] = False
        for piece, kept in zip(pieces, normal, strict=True):
            if kept:
                classes = _CLASSES[np.frombuffer(piece.replace(SPACE, " ").encode(), dtype=np.uint8)]
                cuts[classes[:-1], classes[1:]] = False
        if not cuts[_CONTROL].all() or not cuts[:, _CONTROL].all():
            raise ValueError("pieces with control characters are not supported")
        whole = all(float(s).is_integer() for s, kept in zip(scores, normal, strict=True) if kept)
        return cls(model, pieces, scores, normal, byte_ids if p.is_byte(byte_ids[0]) else [], p.unk_id(), whole, cuts)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(p, i, s) for i, (p, s, kept) in enumerate(zip(self.pieces, self.scores, self.normal, strict=True)) if kept]
        return spark.createDataFrame(rows, "piece string, id int, score double")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` worked out once instead of at each mention in `use`."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merged(edges: Column, size: Column) -> Column:
    """Ends of the pieces after all merges: the best-ranked piece that joins two neighbours comes
    first, the leftmost of equals."""

    def fold(edges: Column) -> Column:
        def merge(ends: Column, _: Column) -> Column:
            # A start that is no end has position 0, which leads to the end 0, where no piece stops.
            joins = F.filter(edges, lambda e: F.get(ends, F.array_position(ends, e["start"]).cast("int") + 1) == e["stop"])
            outside = lambda best: F.when(best.isNull(), ends).otherwise(F.filter(ends, lambda x: (x <= best["start"]) | (x >= best["stop"])))
            return _once(F.array_min(joins), outside)

        return F.aggregate(F.sequence(F.lit(2), F.greatest(size, F.lit(2))), F.sequence(F.lit(-1), size), merge)

    return F.filter(_once(F.filter(edges, lambda e: e["stop"] - e["start"] > 1), fold), lambda x: x >= 0)


def _best_path(edges: Column, size: Column, unknown_cost: float) -> Column:
    """Ends of the pieces on the path with the smallest sum of costs (Viterbi)."""
    state = lambda cost, start: F.struct(cost.alias("cost"), (-start).alias("back"))

    def reach(best: Column, stop: Column) -> Column:
        known = F.transform(F.filter(edges, lambda e: e["stop"] == stop), lambda e: state(F.get(best, e["start"])["cost"] + e["cost"], e["start"]))
        single = state(F.get(best, stop - 1)["cost"] + F.lit(unknown_cost), stop - 1)
        return F.concat(best, F.array(F.array_min(F.concat(known, F.array(single)))))

    def trace(best: Column) -> Column:
        back = lambda ends, _: F.when(F.get(ends, F.lit(0)) <= 0, ends).otherwise(F.concat(F.array(-F.get(best, F.get(ends, F.lit(0)))["back"]), ends))
        return F.aggregate(F.sequence(F.lit(1), size), F.array(size), back)

    return _once(F.aggregate(F.sequence(F.lit(1), size), F.array(state(F.lit(0.0), F.lit(0))), reach), trace)


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, ids) for every distinct non-empty `word`, in which `SPACE` stands for a space."""
    pieces = F.broadcast(vocabulary.table(words.sparkSession))  # bounded by the vocabulary
    longest = max(len(p) for p, kept in zip(vocabulary.pieces, vocabulary.normal, strict=True) if kept)
    size = F.length("word")
    words = words.select("word").where(size > 0).distinct()
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(size, F.col("start") + longest))).alias("stop"))
    edges = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start"))).join(pieces, "piece")
    edge = F.struct((-F.col("score")).alias("cost"), "start", "stop", "id")  # in this order, the least is merged first
    lattice = words.join(edges.groupBy("word").agg(F.collect_list(edge).alias("edges")), "word", "left")
    lattice = lattice.withColumn("edges", F.coalesce("edges", F.array().cast("array<struct<cost:double,start:int,stop:int,id:int>>")))
    worst = 10 - min((s for s, kept in zip(vocabulary.scores, vocabulary.normal, strict=True) if kept), default=0.0)
    ends = _merged(F.col("edges"), size) if vocabulary.by_merges else _best_path(F.col("edges"), size, worst)

    def ids(start: Column, stop: Column) -> Column:
        fit = F.filter("edges", lambda e: (e["start"] == start) & (e["stop"] == stop))
        if not vocabulary.byte_ids:
            return F.when(F.size(fit) > 0, F.transform(fit, lambda e: e["id"])).otherwise(F.array(F.lit(vocabulary.unknown)))
        code = F.hex(F.encode(F.substring("word", start + 1, stop - start), "UTF-8"))
        value = lambda i: F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int")
        table = F.array(*map(F.lit, vocabulary.byte_ids))
        return F.when(F.size(fit) > 0, F.transform(fit, lambda e: e["id"])).otherwise(F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda i: F.get(table, value(i))))

    cut = lattice.select("word", "edges", ends.alias("ends"))
    steps = F.transform(F.sequence(F.lit(1), F.size("ends") - 1), lambda i: ids(F.get("ends", i - 1), F.get("ends", i)))
    return cut.select("word", F.flatten(steps).alias("ids"))


def _merged_ends(word: str, costs: dict[str, float]) -> list[int]:
    """As `_merged`, for one word and in time that hardly grows faster than its length."""
    end, begin = list(range(1, len(word) + 1)), list(range(-1, len(word)))  # of the piece at a place, and before it
    joins = [(costs[word[i : i + 2]], i, i + 1, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in costs]
    heapify(joins)
    while joins:
        _, start, middle, stop = heappop(joins)
        if end[start] != middle or end[middle] != stop:
            continue
        end[start], end[middle], begin[stop] = stop, -1, start
        if start and (joined := word[begin[start] : stop]) in costs:
            heappush(joins, (costs[joined], begin[start], start, stop))
        if stop < len(word) and (joined := word[start : end[stop]]) in costs:
            heappush(joins, (costs[joined], start, stop, end[stop]))
    return [e for e in end if e > 0]


def _best_path_ends(word: str, costs: dict[str, float], longest: int, unknown_cost: float) -> list[int]:
    """As `_best_path`, for one word."""
    best = [(0.0, 0)]
    for stop in range(1, len(word) + 1):
        known = [(best[i][0] + costs[word[i:stop]], -i) for i in range(max(0, stop - longest), stop) if word[i:stop] in costs]
        best.append(min([*known, (best[stop - 1][0] + unknown_cost, 1 - stop)]))
    ends = [len(word)]
    while (start := -best[ends[-1]][1]) > 0:
        ends.append(start)
    return ends[::-1]


def word_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """A function that gives the ids of one non-empty word, equal to those of `encode_words`."""
    known = [(p, i, -s) for i, (p, s, kept) in enumerate(zip(vocabulary.pieces, vocabulary.scores, vocabulary.normal, strict=True)) if kept]
    ids, costs = {p: i for p, i, _ in known}, {p: cost for p, _, cost in known}
    longest, worst = max(map(len, ids), default=1), 10 + max(costs.values(), default=0.0)
    by_merges, byte_ids, unknown = vocabulary.by_merges, vocabulary.byte_ids, vocabulary.unknown

    @lru_cache(maxsize=REMEMBERED_WORDS)
    def encoded(word: str) -> list[int]:
        ends = _merged_ends(word, costs) if by_merges else _best_path_ends(word, costs, longest, worst)
        out = []
        for start, stop in zip([0, *ends], ends, strict=False):
            piece = ids.get(word[start:stop])
            out += [piece] if piece is not None else [byte_ids[b] for b in word[start:stop].encode()] if byte_ids else [unknown]
        return out

    return encoded


def _words(texts: pa.Array, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, start, end, first): parts of the texts that no piece spans, after the space that every text begins with."""
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
    data, first = text_bytes(pc.if_else(pc.greater(pc.binary_length(texts), 0), spaced, pa.scalar("", pa.large_string())))
    classes = _CLASSES[data]
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = cuts[classes[:-1], classes[1:]]
    begins[first[:-1][np.diff(first) > 0]] = True
    start = np.flatnonzero(begins)
    return data, start, np.append(start[1:], len(data)), np.searchsorted(start, first)


def _gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """values[start:start + size] of each pair, one after the other."""
    before = np.cumsum(size) - size
    return values[np.repeat(start - before, size) + np.arange(int(size.sum()))]


def _frequent_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    cuts = vocabulary.cuts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            data, start, end, _ = _words(rows.column("text"), cuts)
            _, at, times = np.unique(hash_spans(data, start, end), return_index=True, return_counts=True)
            kept = times >= SLICE_COUNT
            text = data.tobytes()
            words = [text[start[i] : end[i]].decode() for i in at[kept]]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times[kept])], ["word", "times"])

    counts = docs.select("text").mapInArrow(count, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    counts = saved(counts.where(F.length("word") <= WORD_CHARS), "words")
    level = F.floor(F.log2("times")).cast("int")
    lowest, total = 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 64 rows
        total += row["count"]
        if total > DICTIONARY_WORDS:
            break
        lowest = row["level"]
    return counts.where(level >= lowest).select(F.translate("word", " ", SPACE).alias("word"))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The token ids of every row of `docs(doc_id, text)`, as the model's own library gives them.

    Returns the columns of `docs` with `ids` and n_tokens added, or replaced if it has them. A null or empty text has no
    tokens. Characters without a piece become byte pieces, or the unknown piece in models
    without those. Texts are encoded whole; repeated rows are encoded each.
    """
    spark = docs.sparkSession
    docs = docs.drop("ids", "n_tokens")
    known = encode_words(_frequent_words(docs, vocabulary), vocabulary).toArrow()
    data, first = text_bytes(pc.replace_substring(known.column("word").combine_chunks(), SPACE, " "))
    codes = hash_spans(data, first[:-1], first[1:])
    order = np.argsort(codes)
    lists = known.column("ids").combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    dictionary = spark.sparkContext.broadcast((codes[order], (np.cumsum(sizes) - sizes)[order], sizes[order], values))
    cuts, names = vocabulary.cuts, [*docs.columns, "ids", "n_tokens"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, starts, sizes, values = dictionary.value
        rare_ids = word_encoder(vocabulary)
        for rows in slices(batches):
            data, start, end, first = _words(rows.column("text"), cuts)
            kinds, at, own = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(codes, kinds), max(len(codes) - 1, 0))
            hit = codes[place] == kinds if len(codes) else np.zeros(len(kinds), dtype=bool)
            begin, size = np.zeros(len(kinds), dtype=np.int64), np.zeros(len(kinds), dtype=np.int64)
            begin[hit], size[hit] = starts[place[hit]], sizes[place[hit]]
            text = data.tobytes()
            rare = [rare_ids(text[start[i] : end[i]].decode().replace(" ", SPACE)) for i in at[~hit]]
            size[~hit] = [len(x) for x in rare]
            begin[~hit] = len(values) + np.cumsum(size[~hit]) - size[~hit]
            pool = np.concatenate([values, np.fromiter((i for x in rare for i in x), dtype=np.int32)])
            ids = _gather(pool, begin[own], size[own])
            bounds = np.concatenate([[0], np.cumsum(size[own])])[first]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(np.diff(bounds))], names)

    schema = docs.withColumns({"ids": F.lit(None).cast("array<int>"), "n_tokens": F.lit(None).cast("long")}).schema
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(apply, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds or replaces `decoded`, the text that the token ids stand for, in every row of `encoded(ids)`.
    Control pieces and null ids give nothing; null lists give an empty text."""
    value = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)} | {vocabulary.unknown: " ⁇ ".encode()}
    pieces = [p.replace(SPACE, " ").encode() if kept else value.get(i, b"") for i, (p, kept) in enumerate(zip(vocabulary.pieces, vocabulary.normal, strict=True))]
    size = np.array([len(p) for p in pieces])
    table = np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum(size) - size, size
    encoded = encoded.drop("decoded")
    names = [*encoded.columns, "decoded"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, start, size = table
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = []
                for ids in rows.column("ids"):
                    ids = ids.values.drop_null().to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, dtype=np.int32)
                    texts.append(_gather(data, start[ids], size[ids]).tobytes().removeprefix(b" ").decode(errors="replace"))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(apply, encoded.withColumn("decoded", F.lit("")).schema)
