"""Allowing and blocking web pages by rules on their address.

Every rule is a regular expression, filed under one word that all addresses it
fits must contain: the one of its words that fewest addresses have. Each address
looks up its own words and runs only the expressions it finds there, so
thousands of rules cost little. Built from Spark SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; ``words`` are words
    that every fitting address has in full, in lower case. Rules with a larger ``rank`` win."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host, its subdomains and all paths that start with ``path``.
    Of several that fit, the longest wins, and any wins over a word rule."""
    complete = re.findall(WORD, host) + re.findall(WORD + "(?=[^a-z0-9])", path.lower())
    return Rule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(complete), 1 + len(host + path))


def word_rule(phrase: str) -> Rule:
    """Blocks hosts that hold the phrase as whole words."""
    return Rule(phrase, "block", rf"^([^/]*[^a-z0-9/])?{re.escape(phrase)}([^a-z0-9]|$)", tuple(re.findall(WORD, phrase)), 0)


def offer_rule(word: str) -> Rule:
    """Blocks paths that offer what the word names: ``cheap-pills``, ``poker_online``."""
    offers = "|".join(OFFERS)
    return Rule(f"/{word}", "block", rf"(?i)/([^/]*[^a-z0-9/])?(({offers})[^a-z0-9/]+{word}|{word}[^a-z0-9/]+({offers}))([^a-z0-9]|$)", (word,), 0)


OFFERS = (
    "best", "bonus", "buy", "chat", "cheap", "dating", "discount", "fast", "free", "instant", "live", "online", "order",
    "payday", "sale", "sports", "videos", "win",
)
GOODS = (
    "adult", "bet", "bets", "betting", "bingo", "casino", "casinos", "cialis", "escort", "escorts", "gambling", "jackpot",
    "loan", "loans", "meds", "pills", "poker", "porn", "sex", "slots", "viagra", "xxx",
)
SPAM_HOSTS = [word_rule(word) for word in (*GOODS, "ad", "ads", "adserver", "spam")]
"""Words in the host names of pages that hold advertising, gambling, pills, loans
or adult content. A site rule can allow a host that only writes about them."""
SPAM_PATHS = [offer_rule(word) for word in GOODS] + [
    Rule(f"/{word}/", "block", rf"(?i)/{word}(/|$)", (word,), 0) for word in ("adult", "casino", "casinos", "porn", "xxx")
]
"""The same on the path, where such a word counts beside an offer, or as a folder
of its own if it leaves no doubt: news and shops use the other words too."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    address = F.when(url.contains("://"), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    address = F.coalesce(F.regexp_extract(address, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(address, r"(?s)^[^/]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.substr(address, F.length(host) + 1)


def _indexed(rules: list[Rule], words: DataFrame) -> DataFrame:
    """The rules, each under its word that fewest addresses have."""
    spark = words.sparkSession
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.words), r.rank) for r in rules], "rule string, verdict string, pattern string, words array<string>, rank int")
    options = table.select("rule", "verdict", "pattern", "rank", F.explode("words").alias("word"))
    counts = words.join(F.broadcast(options.select("word").distinct()), "word", "left_semi").groupBy("word").count()
    rarest = Window.partitionBy("rule", "pattern").orderBy(F.coalesce("count", F.lit(0)), "word")
    return options.join(counts, "word", "left").withColumn("place", F.row_number().over(rarest)).where("place = 1").drop("place", "count")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each page as ``row`` with host, path, the winning ``rule`` and its
    ``verdict``; both are null where no rule fits.

    Addresses are judged once, however many pages share them. Ranks tie in
    favour of the first rule by name. A null address has no host and fits no rule.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    distinct = rows.select(address.alias("address")).distinct()
    words = distinct.select("address", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit(WORD), F.lit(0)))).alias("word"))
    fitting = words.join(F.broadcast(_indexed(rules, words)), "word").where(F.regexp_like("address", F.col("pattern")))
    best = fitting.groupBy("address").agg(F.max_by(F.struct("rule", "verdict"), F.struct("rank", "rule")).alias("best"))
    judged = rows.withColumn("address", address).join(best, "address", "left")
    return judged.select("row", "host", "path", "best.rule", "best.verdict")
