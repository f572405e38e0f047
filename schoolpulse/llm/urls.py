"""Allow or block web addresses by rules, and else by the words in their names."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.rows import flat_map, written

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, under a path."""

    host: str
    path: str
    verdict: str


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(str.maketrans(_UPPER, _LOWER)), slash + path


def matching_rule(host: str, path: str, rules: tuple[Rule, ...]) -> Rule | None:
    """The longest rule that fits."""
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host + r.path), r.host), default=None)


def named(host: str, path: str, rules: tuple[Rule, ...]) -> list[tuple[str, str]]:
    """(part, name) for each run of letters in host and path.

    Rules have had their say on their own words; only the others speak for or against.
    """
    ruled = {word for r in rules for word in re.findall(r"[^\W\d_]+", f"{r.host} {r.path}".lower())}
    parts = (("host", host), ("path", path.lower()))
    return [(part, run) for part, text in parts for run in re.findall(r"[^\W\d_]+", text) if run not in ruled]


class Segmenter:
    """Splits names written without spaces into the likeliest words.

    ``counts`` needs only the words that stand in the names, if ``total`` is that of all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: -math.log(n / total) for word, n in counts.items()}
        self.unknown = math.log(total) + 2.0  # for each letter outside a known word

    def split(self, name: str) -> tuple[str, ...]:
        """Viterbi over all ways to cut ``name`` into words of the unigram model."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + self.cost.get(name[start:end], self.unknown * (end - start)), start) for start in range(end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


@dataclass(frozen=True)
class Model:
    """Tables of all counts, which may be larger than memory, and their totals."""

    words: DataFrame  # word, count
    total: int  # of all words
    longest: int  # letters of the longest word
    tokens: DataFrame  # token, and its count in allowed and in blocked urls
    prior: float  # log-odds of blocked to allowed urls
    unseen: float  # log-odds of a token without any count


def _with_tokens(names: DataFrame, words: DataFrame, total: int, longest: int) -> DataFrame:
    """``names`` with one row for each word of the column ``name``, as ``token`` marked by ``part``.

    Each distinct name meets the counts of just those words that stand in it.
    """
    spark = names.sparkSession
    distinct = written(spark, names.select("name").distinct(), "distinct-names")

    def prepare_parts():
        def parts(name):
            ends = ((i, j) for i in range(len(name)) for j in range(i + 2, min(len(name), i + longest) + 1))
            return [(name, part) for part in {name[i:j] for i, j in ends}]

        return parts

    known = flat_map(distinct, prepare_parts, "name string, word string").join(words, "word").select("name", "word", "count")
    known = known.union(distinct.select("name", F.lit(""), F.lit(0).cast("long")))  # names without any known word

    def prepare_split():
        return lambda name, own: [(name, Segmenter({w["word"]: w["count"] for w in own if w["word"]}, total).split(name))]

    grouped = known.groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("own"))
    split = written(spark, flat_map(grouped, prepare_split, "name string, split array<string>"), "split-names")
    return names.join(split, "name").withColumn("word", F.explode("split")).withColumn("token", F.concat_ws(":", "part", "word")).drop("split", "word")


def train(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url", html: str = "html") -> Model:
    """Count words in all pages, and name tokens of all urls that a rule decides.

    All counts stay in tables, so rare words and tokens count however large the corpus is.
    """
    spark = pages.sparkSession
    plain = F.regexp_replace(F.col(html), r"<[^>]*>", " ")
    words = pages.select(F.explode(F.split(F.lower(plain), r"[^\p{L}]+")).alias("word")).where(F.length("word") > 1)
    words = written(spark, words.groupBy("word").count(), "page-words")
    total, longest = (n or 0 for n in words.agg(F.sum("count"), F.max(F.length("word"))).first())

    def prepare():
        def names(value):
            host, path = host_and_path(value)
            rule = matching_rule(host, path, rules)
            return [(rule.verdict, *name) for name in (*named(host, path, rules), (None, None))] if rule else []

        return names

    def count(verdict):
        return F.sum(F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0)).alias(verdict)

    decided = flat_map(pages.select(url), prepare, "verdict string, part string, name string")
    decided = written(spark, decided.groupBy("verdict", "part", "name").count(), "decided-names")
    allowed, blocked = (n or 0 for n in decided.where("name is null").agg(count(ALLOW), count(BLOCK)).first())
    tokens = _with_tokens(decided.where("name is not null"), words, total, longest).groupBy("token").agg(count(ALLOW), count(BLOCK))
    tokens = written(spark, tokens, "url-tokens")
    size, allow, block = (n or 0 for n in tokens.agg(F.count("*"), F.sum(ALLOW), F.sum(BLOCK)).first())
    return Model(words, total, longest, tokens, math.log((blocked + 1) / (allowed + 1)), math.log((allow + size + 1) / (block + size + 1)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: Model, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page.

    The longest fitting rule decides, written as host and path. Other urls go by the words
    of their names: multinomial naive Bayes over the segmented host and path. A url that is
    null or has no ``://`` has an empty host and path and gets the commoner verdict, as does a
    url without any name; ties are allowed. Repeated rows are judged alike.
    """
    spark = pages.sparkSession

    def prepare():
        def judge(key, value):
            host, path = host_and_path(value)
            rule = matching_rule(host, path, rules)
            return [(key, host, path, rule.host + rule.path, rule.verdict, []) if rule else (key, host, path, None, None, named(host, path, rules))]

        return judge

    schema = "page_id long, host string, path string, rule string, verdict string, names array<struct<part: string, name: string>>"
    found = written(spark, flat_map(pages.select(page_id, url), prepare, schema), "addresses")
    unruled = found.where("size(names) > 0")
    runs = unruled.select("host", "path", "names").distinct().select("host", "path", F.inline("names"))

    # Log-odds are summed as whole billionths, so that the order of rows doesn't matter.
    odds = F.log((F.coalesce(BLOCK, F.lit(0)) + 1) / (F.coalesce(ALLOW, F.lit(0)) + 1)) + model.unseen
    tokens = _with_tokens(runs.select("part", "name").distinct(), model.words, model.total, model.longest).join(model.tokens, "token", "left")
    weights = written(spark, tokens.groupBy("part", "name").agg(F.sum(F.round(odds * 1e9).cast("long")).alias("odds")), "name-odds")
    scores = written(spark, runs.join(weights, ["part", "name"]).groupBy("host", "path").agg(F.sum("odds").alias("odds")), "address-odds")

    def verdict(odds):
        return F.when(odds + round(model.prior * 1e9) > 0, BLOCK).otherwise(ALLOW)

    judged = unruled.join(scores, ["host", "path"]).withColumn("verdict", verdict(F.col("odds")))
    rest = found.where("size(names) = 0").withColumn("verdict", F.coalesce("verdict", verdict(F.lit(0))))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return rest.select(columns).union(judged.select(columns))
