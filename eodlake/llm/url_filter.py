"""Verdicts on URLs: fixed rules first, then a naive Bayes classifier over the words of host and path.

Host names run words together.  They are split into the most likely sequence of words, by
word frequencies counted over the pages' own texts.  The classifier learns from the URLs
themselves: hosts that name an unwanted subject are examples of blocked ones, all others of
allowed ones, and the words they come with decide about the rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# (host, start of the path, verdict)
RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

# Words that name gambling, adult, pharmacy, spam, tracking and piracy sites.
UNWANTED = (
    "ads adult advert adverts bet bets betting bingo cams casino cialis crack cracked doubleclick escort gamble gambling hookup "
    "jackpot keygen lottery malware nude phishing pills poker popunder porn roulette sex slots spam torrent track tracker tracking "
    "viagra warez xxx"
).split()

# A word counts if it makes up this share of all words, so there are 100,000 at most.
LEAST_SHARE = 1e-5
LONGEST_WORD = 24
FEATURES = 1 << 18
# Weight, in words, of the overall word frequencies in each class.
PRIOR_WORDS = 100.0
HOSTS_KEPT = 100_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty if the URL is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def first_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules that fit, as a struct of ``rule`` and ``verdict``, or NULL.

    A rule fits its host and all subdomains if the path starts with the rule's.  Of rules equally
    long the one with the longer host counts.  Every task tests all rules on each URL.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    listed = F.array(*[
        F.struct(F.lit(len(h + p)).alias("size"), F.lit(len(h)).alias("host_size"), F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
        for h, p, v in rules
    ])
    fits = lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"])
    best = F.array_max(F.filter(listed, fits))
    return F.when(best.isNotNull(), F.struct(F.concat(best["host"], best["path"]).alias("rule"), best["verdict"].alias("verdict")))


def word_counts(texts: DataFrame, text_col: str, markup: bool = False, least_share: float = LEAST_SHARE) -> dict[str, int]:
    """Words of a to z that make up ``least_share`` of all, counted over all rows; a word next to other letters or digits is none.

    With ``markup`` tags, scripts and styles are left out.
    """
    text = F.lower(F.col(text_col))
    if markup:
        text = F.regexp_replace(text, r"(?s)<(script|style)\b.*?(</\1\s*>|\z)|<[^>]*>", " ")
    words = texts.select(F.explode(F.split(text, r"[^\p{L}\p{N}]+")).alias("word"))
    counts = words.filter(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$")).groupBy("word").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return {r.word: r.n for r in counts.filter(F.col("n") >= F.lit(least_share) * total).collect()}


class Segmenter:
    """Splits names into the most likely sequence of words."""

    def __init__(self, counts: dict[str, int], known: list[str] = UNWANTED):
        # Words known beforehand are as frequent as an average word at least.
        usual = max(1, sum(counts.values()) // max(len(counts), 1))
        counts = counts | {w: max(counts.get(w, 0), usual) for w in known}
        self.total = sum(counts.values())
        self.cost = {w: float(-np.log(n / self.total)) for w, n in counts.items()}
        self.longest = max(map(len, counts), default=1)

    def unknown(self, length: int) -> float:
        """Cost of a word without a count: each letter makes it ten times as unlikely."""
        return float(np.log(self.total + 1) + length * np.log(10))

    def split(self, name: str) -> list[str]:
        """The words of a name of letters: the sequence of least cost by the Viterbi algorithm.

        A stretch without known words stays whole.
        """
        # For each place, the least cost up to it and where its last word starts, known or unknown.
        best, back = [0.0], [0]
        # An unknown word may have any length; the cheapest start of one that is still open.
        open_cost, open_start = self.unknown(0), 0
        for end in range(1, len(name) + 1):
            open_cost += float(np.log(10))
            cost, start = open_cost, open_start
            for begin in range(max(0, end - self.longest), end):
                known = self.cost.get(name[begin:end])
                if known is not None and best[begin] + known <= cost:
                    cost, start = best[begin] + known, begin
            best.append(cost)
            back.append(start)
            if cost + self.unknown(0) < open_cost:
                open_cost, open_start = cost + self.unknown(0), end
        words, end = [], len(name)
        while end > 0:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]


def _feature(word: str) -> int:
    return zlib.crc32(word.encode()) % FEATURES


def _urls(batch: pa.RecordBatch, host_words: Callable[[str], list[str]]) -> Iterator[tuple[list[str], list[str]]]:
    """The words of host and path of every row; numbers all count as one word."""
    for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
        yield host_words(host), ["0" if w.isdigit() else w for w in re.findall(r"\w+", path.lower())]


def _splitter(segmenter: Segmenter) -> Callable[[str], list[str]]:
    """Words of a host, remembered for the hosts a task has seen last."""

    @lru_cache(HOSTS_KEPT)
    def host_words(host: str) -> list[str]:
        # Only names of a to z are split; numbers and other alphabets stay whole.
        names = re.findall(r"[a-z]+|[0-9]+|[^\W\d_a-z]+", host)
        return [w for name in names for w in (segmenter.split(name) if "a" <= name[0] <= "z" else [name])]

    return host_words


class WordClasses:
    """Multinomial naive Bayes over hashed words with the two classes allowed and blocked."""

    def __init__(self, counts: np.ndarray, urls: np.ndarray):
        """``counts``: words by class and feature; ``urls``: URLs by class."""
        overall = counts.sum(axis=0)
        share = overall / max(overall.sum(), 1)
        # Words count as often in either class as overall, until the class has its own counts.
        rate = (counts + PRIOR_WORDS * share) / (counts.sum(axis=1, keepdims=True) + PRIOR_WORDS)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.evidence = np.where(overall > 0, np.log(rate[1]) - np.log(rate[0]), 0.0)
        self.prior = float(np.log(urls[1] + 1) - np.log(urls[0] + 1))

    def blocked(self, words: list[str]) -> float:
        """Probability that a URL of these words belongs to the blocked ones."""
        odds = self.prior + sum(self.evidence[_feature(w)] for w in words)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def learn_classes(urls: DataFrame, segmenter: Segmenter, unwanted: list[str] = UNWANTED) -> WordClasses:
    """Count the words of all URLs with ``host`` and ``path``; a host with an unwanted word is an example of a blocked one.

    Tasks send sums by hashed word, so what is shuffled and what the driver receives is bounded.
    """
    sent = urls.sparkSession.sparkContext.broadcast(segmenter)
    named = frozenset(unwanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host_words = _splitter(sent.value)
        total = np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            for host, path in _urls(batch, host_words):
                row = total[int(not named.isdisjoint(host))]
                # The last place counts the URLs themselves.
                row[-1] += 1
                for w in host + path:
                    row[_feature(w)] += 1
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], names=["feature", "allowed", "blocked"])

    parts = urls.select("host", "path").mapInArrow(count, "feature bigint, allowed bigint, blocked bigint")
    counts = np.zeros((2, FEATURES + 1))
    for r in parts.groupBy("feature").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).collect():
        counts[:, r.feature] = r.allowed, r.blocked
    return WordClasses(counts[:, :-1], counts[:, -1])


def judge_urls(pages: DataFrame, segmenter: Segmenter, classes: WordClasses, url_col: str = "url", rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host, path, rule, verdict, blocked`` to every row.

    ``rule`` is the longest rule that fits, NULL if none does; then the classifier decides.  ``blocked`` is its
    probability in either case.  A URL that is NULL or has no ``://`` has neither host nor path and is allowed.
    Columns of these names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    added = ["host", "path", "rule", "verdict", "blocked"]
    parts = pages.select(*[c for c in pages.columns if c not in added], host.alias("host"), path.alias("path"))
    sent = pages.sparkSession.sparkContext.broadcast((segmenter, classes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host_words = _splitter(sent.value[0])
        for batch in batches:
            found = [sent.value[1].blocked(h + p) if h or p else 0.0 for h, p in _urls(batch, host_words)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, "blocked"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    scored = parts.mapInArrow(score, f"{fields}, blocked double")
    ruled = scored.withColumn("fitting", first_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("blocked") > 0.5, BLOCK).otherwise(ALLOW)
    return ruled.select(
        *[c for c in scored.columns if c != "blocked"], F.col("fitting.rule").alias("rule"), F.coalesce("fitting.verdict", own).alias("verdict"), "blocked"
    )


def page_verdicts(spark, tables: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL; words are counted over the texts of all pages."""
    pages = read_table(spark, tables, "pages")
    segmenter = Segmenter(word_counts(pages, "html", markup=True))
    host, path = url_parts(F.col("url"))
    classes = learn_classes(pages.select(host.alias("host"), path.alias("path")), segmenter)
    return judge_urls(pages.select("page_id", "url"), segmenter, classes).select("page_id", "host", "path", "rule", "verdict", "blocked")
