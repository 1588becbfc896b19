"""Block and allow rules for page addresses, indexed by their rarest literal word.

Rules name a site (`example.com/de/`: that host, its subdomains, paths that start so) or give a
pattern of literal words with `*` for anything between. An address fetches only the rules whose
rarest word it holds, and only those run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    text: str
    verdict: str
    site: bool = False


SITE_RULES = (
    Rule("net/", "block", True),
    Rule("example.net/en/", "allow", True),
    Rule("example.com/de/", "block", True),
    Rule("org/fr/", "allow", True),
)

#: Words in a host or path that mark advertising, tracking, gambling, adult and link-farm pages.
UNWANTED_WORDS = (
    "adserver", "ads-*track", "ad-track", "affiliate-links", "banner-ads", "bet-bonus", "casino",
    "cheap-pills", "clickbait", "crypto-giveaway", "download-crack", "escort", "free-bets", "free-money",
    "free-spins", "keygen", "link-farm", "lottery-winner", "malware", "online-poker", "payday-loan",
    "phishing", "pixel-track", "popunder", "porn", "replica-watches", "seo-links", "serial-key", "sex-cam",
    "slot-machine", "spam-farm", "spambot", "sports-betting", "viagra", "warez", "wp-login", "xxx",
)
PATTERN_RULES = (*(Rule(w, "block") for w in UNWANTED_WORDS), Rule("abuse*report", "allow"), Rule("anti-phishing", "allow"))


def _pattern(rule: Rule) -> str:
    """A regular expression for the host in lower case followed by the path."""
    if rule.site:
        host, _, path = rule.text.partition("/")
        return rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    return "(?i)(?<![a-z0-9])" + ".*".join(re.escape(x) for x in rule.text.split("*")) + "(?![a-z0-9])"


def _words(rule: Rule) -> list[str]:
    """Literal words that any address the rule fits holds in full."""
    whole = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", rule.text)
    if rule.site and rule.text[-1].isalnum():
        whole = whole[:-1]  # the path may go on
    return sorted({w.lower() for w in whole})


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """Judge every row of `pages(page_id, url)`.

    Returns page_id, host, path, rule (text of the longest site rule that fits, else null) and
    verdict: that rule's; without one, that of the longest pattern that fits; else allow. The
    host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased; the path
    from there to the next `?` or `#`. A null address or one without `://` has an empty host
    and path, which no rule fits.
    """
    spark = pages.sparkSession
    rest = F.when(F.col("url").contains("://"), F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"(?s)^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract("rest", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    address = F.concat("host", "path")
    word = F.explode(F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+")))
    addresses = split.select("host", "path").distinct()
    table = spark.createDataFrame([(r.text, r.verdict, r.site, _pattern(r), w) for r in rules for w in _words(r)], "rule string, verdict string, site boolean, pattern string, word string")
    used = addresses.select(word.alias("word")).join(F.broadcast(table.select("word").distinct()), "word").groupBy("word").count()
    rarest = F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")
    index = table.join(used, "word", "left").groupBy("rule", "verdict", "site", "pattern").agg(rarest)
    fitting = addresses.select("host", "path", word.alias("word")).join(F.broadcast(index), "word").where(F.regexp_like(address, F.col("pattern")))
    best = F.max(F.struct("site", F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    judged = fitting.groupBy("host", "path").agg(best)
    return split.join(judged, ["host", "path"], "left").select("page_id", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
