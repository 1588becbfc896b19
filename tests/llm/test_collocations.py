"""Phrase mining against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from viewlens.llm.collocations import mine_collocations

SCHEMA = "doc_id long, lang string, text string"


def brute_force(rows, longest, least, top):
    counts, n, out = defaultdict(Counter), Counter(), []
    for _, lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for p in candidates.keys() - inside:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def prose(pick: random.Random, size: int) -> str:
    words = ["New", "york", "city", "é", "É", "a", "a", "of", "the", "\x01", "a\x01", "x-y", "中"]
    return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n"]) for _ in range(size))


def test_phrases_equal_brute_force(spark):
    pick = random.Random(9)
    rows = [(i, pick.choice(["en", "en", "fr", None, "und"]), prose(pick, pick.randrange(90))) for i in range(300)]
    rows += [(300, "en", None), (301, "en", ""), (302, None, " .,\n"), (303, "de", "a a " * 40_000), (304, "fr", "end "), (305, "fr", " begin")] + [rows[0]] * 3
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("count", F.lit("clash")).withColumn("words", F.lit("clash"))
    for longest, least, top in ((4, 5, 2000), (4, 30, 20), (2, 8, 2000), (5, 3, 2000)):
        got = mine_collocations(docs, longest=longest, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, least, top)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
