"""URL filtering: explicit host and path rules first, then a learned verdict.

The learned part is a logistic regression on hashed character n-grams of the
host and the path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text import ascii_lower, spare_names

#: Words that stand in the names of unwanted sites, and of others.
UNWANTED = (
    "casino slots jackpot poker betting roulette bonus-spins pills viagra meds pharmacy diet-pills weight-loss "
    "xxx porn adult-cams escort hot-singles sexy replica fake-watches cheap-bags payday loans easy-cash "
    "free-phone claim-prize winner lottery crack keygen warez torrents serial-keys spam link-farm seo-links "
    "buy-followers phishing verify-account bank-login crypto-doubler get-rich miracle-cure malware"
).split()
WANTED = (
    "news times daily weather sports football travel recipes kitchen garden library museum university college "
    "school science physics history biology research health hospital clinic advice parliament government city "
    "council bank insurance bookstore music theatre cinema festival magazine journal encyclopedia wiki docs "
    "software code project forum community blog photos maps trains airport hotel farm forest mountain river "
    "north station other another something people this that thing place house family children company"
).split()
#: What sites of either kind have in common, so that it tells nothing.
HOST_FORMS = ("www.{a}-{b}", "{a}-{b}", "{a}{b}", "blog.{a}", "m.{a}-{c}", "{c}-{a}", "{a}.{c}", "www.{a}", "{c}{a}")
COMMON = "best online my the top world info web net-shop site center group club point".split()
ENDS = ("example", "example.org", "example.net", "example.com", "test")
PATHS = ("", "/", "/en/{n}", "/de/{n}/", "/fr/{n}?page=2&ref=x", "/es/{n}#top", "/{a}/{n}.html", "/index.html", "/{c}/{a}", "/posts/{n}", "/2021/05/{a}")


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[UrlRule], host: Column, path: Column, part: str) -> Column:
    """``part`` (an attribute) of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        out = F.when(rule.fits(host, path), F.lit(getattr(rule, part))).otherwise(out)
    return out


def url_grams(host: Column, path: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """Character n-grams of the host and path, marked by where they come from."""

    def grams(text: Column, mark: str, n: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.when(F.length(padded) >= n, F.sequence(F.lit(1), F.length(padded) - (n - 1)))
        found = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))
        return F.coalesce(found, F.array().cast("array<string>"))

    return F.concat(*[grams(text, mark, n) for text, mark in ((host, "h:"), (path, "p:")) for n in sizes])


def labelled_urls(spark: SparkSession, n: int = 1200) -> DataFrame:
    """The library's own training table: ``n`` made-up URLs (``url``), and whether to block them (``label``).

    Unwanted and other sites differ in the words of their names alone; both have the same
    kinds of hosts, endings, languages and paths.  Every call gives the same rows.
    """
    draw = random.Random(0)
    rows = []
    for i in range(n):
        words = UNWANTED if i % 2 else WANTED
        parts = {"a": draw.choice(words), "b": draw.choice(words), "c": draw.choice(COMMON), "n": draw.randint(1, 999)}
        host, path = draw.choice(HOST_FORMS).format(**parts), draw.choice(PATHS).format(**parts)
        rows.append((f"https://{host}.{draw.choice(ENDS)}{path}", i % 2))
    return spark.createDataFrame(rows, "url string, label int")


def train_url_model(labelled: DataFrame, features: int = 1 << 12) -> PipelineModel:
    """Fit the classifier on ``url`` and ``label`` (1 to block); null labels are left out."""
    rows = labelled.where(F.col("label").isNotNull()).select(
        url_grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"), F.col("label").cast("double")
    )
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(rows.coalesce(1))


def judge_urls(
    pages: DataFrame, key: str, rules: Sequence[UrlRule], model: PipelineModel, url: str = "url", block_from: float = 0.5
) -> DataFrame:
    """``key``, host, path, the deciding rule (or null), verdict and the model's block probability.

    Null URLs and those without ``://`` have an empty host and path and get the
    model's verdict on those.  Every input row gives one output row.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    (name,) = spare_names(parts, "page_key")
    scored = model.transform(parts.withColumnRenamed(key, name).withColumn("grams", url_grams(host, path)))
    learned = vector_to_array("probability")[1]
    return scored.select(
        F.col(name).alias(key),
        "host",
        "path",
        longest_rule(rules, host, path, "name").alias("rule"),
        F.coalesce(
            longest_rule(rules, host, path, "verdict"), F.when(learned >= block_from, "block").otherwise("allow")
        ).alias("verdict"),
        learned.alias("block_probability"),
    )
