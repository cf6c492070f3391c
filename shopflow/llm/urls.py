"""Allow or block urls: by rules where one fits, else by what the words of host and path suggest.

Host names are written without spaces, so they are first split into words: a unigram model of the pages' own words
gives the most probable split (Viterbi). A multinomial naive Bayes model over host words and path tokens, learned
from the urls that rules decide, then judges the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

LONGEST_WORD = 24
BUCKETS = 1 << 16  # tokens share counts by hash, so the model has a fixed size
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and the start of a path, such as ``example.com/en/``; it fits the host and its subdomains."""

    site: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.site.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path``; both are empty if the url is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return {
        "host": F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    }


def word_counts(html: DataFrame) -> DataFrame:
    """``word, n``: how often each word of letters a-z stands in the text of ``html``, tags left out."""
    text = F.translate(F.regexp_replace("html", "<[^>]*>", " "), UPPER, LOWER)
    words = html.select(F.explode(F.split(text, "[^a-z]+")).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, words: list[tuple[int, str, int]], total: int) -> list[str]:
    """The most probable split of ``name`` into ``words``, given as (start, word, count); unknown letters stand alone."""
    ends: dict[int, list] = {}
    for start, word, n in words:
        ends.setdefault(start + len(word), []).append((start, log(n / total)))
    unknown = -log(total) - 10
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = [(end - 1, unknown), *ends.get(end, [])]
        best.append(max((best[a][0] + p, a) for a, p in options))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1] : end])
        end = best[end][1]
    return out[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` for distinct ``names(name)``. Each name meets only the words it contains."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    at = F.sequence(F.lit(0), F.length("name") - 1)
    parts = F.flatten(F.transform(at, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - i)),
        lambda n: F.struct(i.alias("at"), F.substring(F.col("name"), i + 1, n).alias("word")),
    )))
    inside = names.select("name", F.explode(parts).alias("part")).select("name", "part.at", "part.word")
    known = inside.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("at", "word", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        found = ([(w["at"], w["word"], w["n"]) for w in k] if k is not None else [] for k in known)
        return pd.Series([best_split(n, k, total) for n, k in zip(name, found)], dtype=object)

    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def _host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host, words`` for distinct ``hosts(host)``."""
    labels = hosts.select("host", F.posexplode(F.split("host", "[^a-z0-9]+")).alias("at", "name")).where("name != ''")
    split = stored(split_names(labels.select("name").distinct(), counts), "names")
    return labels.join(split, "name").groupBy("host").agg(F.flatten(F.sort_array(F.collect_list(F.struct("at", "words")))["words"]).alias("words"))


def _weights(judged: DataFrame) -> np.ndarray:
    """For each bucket, how much more it speaks for ``block`` than for ``allow``; last, the odds before any token."""
    seen = judged.groupBy("verdict").count().collect()
    number = {r["verdict"]: r["count"] for r in seen}
    if len(number) < 2:
        return np.append(np.zeros(BUCKETS), -1.0 if "block" not in number else 1.0)
    tokens = np.ones((2, BUCKETS))
    for r in judged.select("verdict", F.explode("tokens").alias("token")).groupBy("verdict", "token").count().collect():
        tokens[int(r["verdict"] == "block"), r["token"]] += r["count"]
    allow, block = np.log(tokens / tokens.sum(axis=1, keepdims=True))
    return np.append(block - allow, log(number["block"] / number["allow"]))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url, html)``.

    The longest rule that fits decides (the first of equally long ones); ``rule`` is null where none does, and the model decides.
    A url without host and path is allowed unless a rule fits. If the rules decide no url, or all alike, the model follows them.
    A null html adds no words. Other columns are ignored.
    """
    parts = pages.select("page_id", *[c.alias(n) for n, c in url_parts(F.col("url")).items()])
    longest = sorted(rules, key=lambda r: -len(r.site))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), F.lit(getattr(r, value))) for r in longest])
    parts = stored(parts.withColumns({"rule": pick("site"), "ruled": pick("verdict")}), "url-parts")
    words = stored(_host_words(parts.select("host").distinct(), stored(word_counts(pages), "words")), "host-words")

    path = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), "[^a-z0]+"), lambda t: t != "")
    tokens = F.concat(
        F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host "), w)), path
    )
    bucket = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("int"))
    urls = parts.join(words, "host", "left").withColumn("tokens", bucket)
    weights = _weights(urls.where("ruled is not null").select(F.col("ruled").alias("verdict"), "tokens"))
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def odds(tokens: pd.Series) -> pd.Series:
        w = shared.value
        return pd.Series([w[-1] + w[np.asarray(t, np.int64)].sum() if len(t) else -1.0 for t in tokens], dtype=float)

    judged = F.coalesce("ruled", F.when(odds("tokens") > 0, "block").otherwise("allow"))
    return urls.select("page_id", "host", "path", "rule", judged.alias("verdict"))
