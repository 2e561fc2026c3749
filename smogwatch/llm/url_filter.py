"""Allow or block URLs by rules and, where none fits, by a learned model.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.  All steps are DataFrame and Spark
ML operations, so no row passes through Python.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
GRAM_SIZES = (3, 4)

#: Host names of unwanted and wanted sites, labelled by hand.
BLOCKED_NAMES = """
casino casino-royal online-casino casino-bonus jackpot-win win-casino big-win slots poker free-poker free-spins bets
sports-bets bets-online live-bets cheap-meds pills pills-shop cheap-pills buy-pills diet-pills cheap-watches replica
spam spam-links link-farm spam-farm content-farm seo-spam ads ads-server track-ads ads-track click-track popup-ads
free-money quick-loans free-gift free-stuff xxx-videos adult-cams hot-singles crack-keygen warez-free
""".split()
ALLOWED_NAMES = """
museum garden harbour weather compiler university library kitchen railway bicycle history hospital science theatre
mountain parliament chemistry school astronomy radio teacher orchestra letters river theorem bakery carpenter birds
harvest translation stories engineer ocean city-council maps village others hearing northern station nation thread
threshold father gathering edition tionesta thering wherever adherent inherit ethics fashion reading printing lantern
weekend answer sheriff nurse restaurant entrance industry standard blender tablet interest eastern portrait lyrics
""".split()
_SUBDOMAINS = ("", "www.", "blog.", "m.")
_PATHS = ("/", "/en/12", "/fr/7.html", "/about", "/de/90/", "/es/31", "/en/4")
#: A URL is blocked only if the model gives it at least this probability of being unwanted.
MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class Rule:
    """Applies to ``host``, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both are empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each within its own marks; all digits count as 0."""

    def of(part: Column, mark: str) -> Column:
        chars = F.split(F.concat(F.lit(mark), F.translate(part, "123456789", "000000000"), F.lit("$")), "")
        sizes = [
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(chars) - size + 1, F.lit(1))),
                lambda i, size=size: F.concat(F.lit(mark), F.array_join(F.slice(chars, i, size), "")),
            )
            for size in GRAM_SIZES
        ]
        return F.concat(*sizes)

    return F.concat(of(host, "^"), of(path, "/"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The bundled training table ``url, label``; label 1 means unwanted.

    Every name occurs with each subdomain and path, so that neither tells the
    labels apart.
    """
    rows = [
        {"url": f"http://{subdomain}{name}.test{path}", "label": label}
        for label, names in ((1, BLOCKED_NAMES), (0, ALLOWED_NAMES))
        for name in names
        for subdomain in _SUBDOMAINS
        for path in _PATHS
    ]
    parsed = F.from_json(F.lit(json.dumps(rows)), "array<struct<url:string,label:double>>")
    return spark.range(1).select(F.inline(parsed))


def _hashed(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="url_grams", outputCol="url_features")
    return hashing.transform(urls.withColumn("url_grams", url_grams(host, path))).drop("url_grams")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on ``labelled(url, label)``; rows without label are ignored."""
    rows = _hashed(labelled.where("label IS NOT NULL"), *host_and_path(F.col("url")))
    return LogisticRegression(
        featuresCol="url_features", predictionCol="unwanted", regParam=0.001, standardization=False, maxIter=50,
        threshold=MIN_PROBABILITY,
    ).fit(rows.coalesce(1))


def judge_urls(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url, ...)``.

    The longest fitting rule decides, and ``rule`` shows it as host and path.
    Otherwise ``rule`` is null and the model decides.  A null url counts as empty.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    best_rule, best_verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + rule.host)) & F.startswith("path", F.lit(rule.path))
        best_rule = F.when(fits, F.lit(rule.host + rule.path)).otherwise(best_rule)
        best_verdict = F.when(fits, F.lit(rule.verdict)).otherwise(best_verdict)
    judged = model.transform(_hashed(urls, F.col("host"), F.col("path")))
    learned = F.when(F.col("unwanted") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", best_rule.alias("rule"), F.coalesce(best_verdict, learned).alias("verdict"))
