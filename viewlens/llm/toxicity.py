"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import saved
from viewlens.llm.words import LOWER, NOT_ALPHANUMERIC, Words, hash_spans, slices, split_words, text_bytes

#: Trees are grown on this many labelled rows at most, and calibrated on as many others.
TRAINING_ROWS = 50_000

#: Further insults are learned from this many labelled texts of either kind at most.
LEXICON_TEXTS = 5_000
#: Word beginnings that are learned, in bytes; they cover a word's inflections.
BEGINNINGS = (5, 6, 7, 8)
#: A beginning is learned if it is in so many toxic texts, and so many times likelier there.
LEAST_TEXTS, LEAST_RATIO = 8, 5.0

#: Insults, in the four languages of the corpus.
INSULTS = (
    "idiot idiots moron morons stupid dumb dumbass loser losers clown clowns scum trash garbage worthless pathetic disgusting fool imbecile retard retarded "
    "jerk creep pig swine vermin coward freak ugly filthy bastard bitch asshole arsehole dickhead prick cunt twat whore slut "
    "dumm dummkopf vollidiot trottel abschaum arschloch schlampe widerlich wertlos erbärmlich hurensohn "
    "crétin débile connard connasse salope ordure minable dégoûtant abruti imbécile "
    "idiota estúpido estúpida imbécil basura escoria gilipollas cabrón puta asqueroso patético inútil"
).split()
CURSES = "fuck fucking fucked fucker shit shitty crap damn hell piss scheiße scheisse fick verdammt merde putain mierda joder coño".split()
THREATS = "kill die dead hurt murder rape burn hang shoot destroy stirb umbringen crève tuer mourir muere matar".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi ton ta tes te tú ti tus vosotros usted".split()
#: How symbols that stand for letters read.
DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")

FEATURES = ("length", "insults", "any_insult", "curses", "threats", "second_person", "insults_near_second_person", "disguised", "capitals", "exclamations", "questions", "symbols", "digits", "repeated_words", "line_length", "learned", "any_learned")


def _hashes(words: list[str]) -> np.ndarray:
    data, first = text_bytes(pa.array(words))
    return np.sort(hash_spans(data, first[:-1], first[1:]))


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]


def _beginnings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, hash) of the first bytes of all words long enough."""
    size = words.end - words.start
    word = np.concatenate([np.flatnonzero(size >= n) for n in BEGINNINGS])
    length = np.concatenate([np.full(np.count_nonzero(size >= n), n) for n in BEGINNINGS])
    return word, hash_spans(words.data, words.start[word], words.start[word] + length)


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Hashes of word beginnings typical of toxic texts, from `labels(doc_id, label)`."""
    some = [labels.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEXICON_TEXTS) for kind in (0, 1)]
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(saved(some[0].unionByName(some[1]), "labels")), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"), NOT_ALPHANUMERIC)
            word, code = _beginnings(words)
            text = words.text_of[word]
            order = np.lexsort((text, code))
            code, text = code[order], text[order]
            new = np.ones(len(code), dtype=bool)
            new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
            toxic = rows.column("label").to_numpy(zero_copy_only=False)[text[new]]
            kinds, start = np.unique(code[new], return_index=True)
            total = np.diff(np.append(start, len(toxic)))
            bad = np.add.reduceat(toxic, start) if len(start) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array((total - bad).astype(np.int64))], ["code", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in read.groupBy("label").count().collect()}
    counts = read.select("text", "label").mapInArrow(count, "code long, toxic long, clean long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / sizes.get(1.0, 1)) / ((F.col("clean") + 1) / sizes.get(0.0, 1))
    typical = counts.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc(ratio), "code").limit(5000)
    return np.sort(typical.select("code").toPandas()["code"].to_numpy(dtype=np.int64).view(np.uint64))


def text_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of FEATURES for each text. Rates are per word or per character; `lexicon` is learned."""
    raw, first = text_bytes(texts)
    words = split_words(texts, NOT_ALPHANUMERIC)
    insult, curse, threat, person = (np.isin(words.hash, _hashes(x)) for x in (INSULTS, CURSES, THREATS, SECOND_PERSON))
    # Distance in words to the next second-person word on either side, within the text.
    place = np.arange(len(person)) + 1000 * words.text_of
    spots = place[person]
    near = np.zeros(len(person), dtype=bool)
    if len(spots):
        at = place[insult]
        right = np.searchsorted(spots, at)
        gap = np.minimum(np.abs(spots[np.minimum(right, len(spots) - 1)] - at), np.abs(at - spots[np.maximum(right - 1, 0)]))
        near[np.flatnonzero(insult)[gap <= 5]] = True
    undone = np.frombuffer(LOWER.tobytes().translate(DISGUISES), dtype=np.uint8)
    plain = split_words(texts, bytes(b for b in NOT_ALPHANUMERIC if b not in b"@$!"), undone)
    plain_insults = _per_text(np.isin(plain.hash, _hashes(INSULTS)), plain.first)
    word, code = _beginnings(words)
    learned = np.zeros(len(words.hash), dtype=bool)
    learned[word[np.isin(code, lexicon)]] = True
    repeated = np.zeros(len(words.hash), dtype=bool)
    repeated[1:] = words.hash[1:] == words.hash[:-1]
    count, size = np.diff(words.first), np.diff(first)
    per_word = lambda flags: _per_text(flags, words.first) / np.maximum(count, 1)
    per_byte = lambda flags: _per_text(flags, first) / np.maximum(size, 1)
    insults = _per_text(insult, words.first)
    letters = _per_text(((raw | 32) >= 97) & ((raw | 32) <= 122), first)
    return np.stack(
        [
            np.log1p(count),
            per_word(insult),
            np.log1p(insults),
            per_word(curse),
            per_word(threat),
            per_word(person),
            per_word(near),
            np.maximum(plain_insults - insults, 0) / np.maximum(count, 1),
            _per_text((raw >= 65) & (raw <= 90), first) / np.maximum(letters, 1),
            per_byte(raw == 33),
            per_byte(raw == 63),
            per_byte(np.isin(raw, np.frombuffer(b"#$%&*@^_~|<>{}", dtype=np.uint8))),
            per_byte((raw >= 48) & (raw <= 57)),
            per_word(repeated),
            np.log1p(size / (1 + _per_text(raw == 10, first))),
            per_word(learned),
            np.log1p(_per_text(learned, words.first)),
        ],
        axis=1,
    )


def with_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """(doc_id, features) of every row of `docs(doc_id, text)`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            values = text_features(rows.column("text"), lexicon)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32)), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, features array<double>")


def fold(doc_id: Column) -> Column:
    """A document's fold from 0 to 4. Labels of fold 0 are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


@dataclass
class ToxicityModel:
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def score(self, features: DataFrame) -> DataFrame:
        """Adds `score`, the calibrated probability that a text is toxic."""
        if self.trees is None:
            return features.withColumn("score", F.lit(self.prior)).drop("features")
        raw = self.trees.transform(features.withColumn("vector", array_to_vector("features")))
        raw = raw.withColumn("margin", vector_to_array("rawPrediction")[1])
        if self.calibration is None:
            return raw.select("doc_id", vector_to_array("probability")[1].alias("score"))
        # Steps of the calibration hold many texts; the margin keeps their order within a step.
        score = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0)) * 0.998 + 0.002 / (1 + F.exp(-F.col("margin")))
        return self.calibration.transform(raw).select("doc_id", score.alias("score"))


def train(features: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on `labels(doc_id, label)`: trees on folds 2 to 4, calibration on fold 1.

    With labels of one kind only there is nothing to learn, and every text gets their mean.
    """
    known = features.join(labels, "doc_id").withColumn("vector", array_to_vector("features"))
    bounded = lambda rows: saved(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "training")
    grown, held = bounded(known.where(fold(F.col("doc_id")) > 1)), bounded(known.where(fold(F.col("doc_id")) == 1))
    facts = grown.agg(F.avg("label").alias("mean"), F.countDistinct("label").alias("kinds")).first()
    if facts["kinds"] < 2:
        return ToxicityModel(None, None, float(facts["mean"] or 0.0))
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=30, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=3).fit(grown.coalesce(4))
    if held.isEmpty():
        return ToxicityModel(trees, None, facts["mean"])
    margins = trees.transform(held).select(vector_to_array("rawPrediction")[1].alias("margin"), "label")
    return ToxicityModel(trees, IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(margins), facts["mean"])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of `docs(doc_id, text)` with a model learned from `labels(doc_id, toxic)`.

    Returns doc_id, held_out (whether its label was out of bounds for learning), score from 0 to
    1 and predicted (1 from a score of 0.5). Null and empty texts are scored as texts without
    words. Repeated rows are scored each; of several labels of a document the higher counts.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("label"))
    labels = saved(labels.where(fold(F.col("doc_id")) != 0), "labels")
    lexicon = learn_lexicon(docs, labels.where(fold(F.col("doc_id")) > 1))
    features = saved(with_features(docs, lexicon), "features")
    scored = train(features, labels).score(features)
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
