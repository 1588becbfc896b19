"""Licence detection by ordered signature rules, in built-in SQL functions only."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.license_rules import BASE_PHRASES, RULES, LicenseRule

#: Everything that is no digit, ASCII letter or character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: tuple[LicenseRule, ...]) -> Column:
    """The rules as one constant array of structs."""
    base = [LicenseRule(phrase, phrase, label, 0, 0.6) for phrase, label in BASE_PHRASES.items()]
    rows = [
        {"keywords": r.keywords.split("|"), "pattern": f"(?<= )(?:{r.pattern})(?= )", "label": r.label, "priority": r.priority, "weight": r.weight, "base": i < len(base)}
        for i, r in enumerate([*base, *rules])
    ]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<keywords:array<string>,pattern:string,label:string,priority:int,weight:double,base:boolean>>")


def _found(rule: Column) -> Column:
    """Where the rule fits: structs with the first word, the word after the last, and the rule's traits."""
    gaps = F.transform(F.split("words", rule["pattern"], -1), _spaces)
    fits = F.transform(F.regexp_extract_all("words", rule["pattern"], F.lit(0)), _spaces)
    start = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), fits.alias("fit")),
        F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("found")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + F.coalesce(x["fit"], F.lit(0))).alias("at"),
            F.when(x["fit"].isNull(), state["found"])
            .otherwise(F.concat(state["found"], F.array(F.struct((state["at"] + x["gap"]).alias("start"), (state["at"] + x["gap"] + x["fit"] + 1).alias("stop")))))
            .alias("found"),
        ),
        lambda state: state["found"],
    )
    return F.transform(start, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["weight"].alias("weight"), rule["base"].alias("base")))


def detect_licenses(docs: DataFrame, rules: tuple[LicenseRule, ...] = RULES) -> DataFrame:
    """Find licence wordings in every row of `docs(doc_id, text)`.

    Returns doc_id, n_words, and `detections`: structs with start and stop (words from 0),
    priority, label, weight and base. Words are runs of digits, letters and characters beyond
    ASCII, ignoring the case of A-Z. Each rule runs only on
    texts that hold one of its keywords, which every wording that fits it contains.
    A detection inside one of higher priority, or inside a longer one of the same priority, is
    suppressed; base phrases are always reported and suppress nothing. A null or empty text has
    no words and no detections. Every row is handled alone, so repeated rows are no matter.
    """
    keywords = sorted({k for r in rules for k in r.keywords.split("|")} | set(BASE_PHRASES))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN_WORDS, " ")), F.lit(" "))
    plain = docs.select("doc_id", F.lower(words).alias("words"))
    n_words = F.when(F.length("words") == 2, 0).otherwise(_spaces(F.col("words")) - 1).cast("long")
    present = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(F.col("words"), k))
    held = plain.select("doc_id", "words", n_words.alias("n_words"), present.alias("held"))
    due = F.filter(_rule_table(rules), lambda r: F.arrays_overlap(r["keywords"], F.col("held")))
    nothing = F.array().cast("array<struct<start:int,stop:int,priority:int,label:string,weight:double,base:boolean>>")
    found = held.select("doc_id", "n_words", F.when(F.size("held") > 0, F.array_distinct(F.flatten(F.transform(due, _found)))).otherwise(nothing).alias("found"))
    outranks = lambda g, h: ~g["base"] & (g["start"] <= h["start"]) & (g["stop"] >= h["stop"]) & ((g["priority"] > h["priority"]) | ((g["priority"] == h["priority"]) & (g["stop"] - g["start"] > h["stop"] - h["start"])))
    kept = F.filter("found", lambda h: h["base"] | ~F.exists("found", lambda g: outranks(g, h)))
    return found.select("doc_id", "n_words", kept.alias("detections"))


def license_summary(detected: DataFrame) -> DataFrame:
    """One row per row of `detect_licenses`: doc_id, n_words, n_base (base phrases), first_word and
    last_word (their smallest and largest start, null without any), base_labels and labels (distinct,
    sorted, joined by commas) and score (weight of the clearest detection, 0 without any)."""
    base = F.filter("detections", lambda d: d["base"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = F.transform(base, lambda d: d["start"])
    return detected.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"),
    )
