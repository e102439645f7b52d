"""Judging URLs by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.  It learns from a small table of
labelled URLs, so it recognises unlisted hosts by the words that such hosts are made of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import read_table

FEATURES = 1 << 18
GRAM_SIZES = (3, 4, 5)
# Hosts with the start of a path, and the verdict for URLs below them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    part = lambda i: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text with its ends marked, each behind ``mark``."""
    text = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        grams = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
        return F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>"))

    return F.concat(*[of_size(n) for n in GRAM_SIZES])


def _features(urls: DataFrame) -> DataFrame:
    """Adds the hashed n-grams of columns host and path as ``features``."""
    grams = urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams).drop("grams")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model to a small table of url and blocked (0 or 1); rows without a label are left out."""
    host, path = url_parts(F.col("url"))
    rows = labelled.where("blocked is not null").select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"))
    return LogisticRegression(regParam=0.01, maxIter=100).fit(_features(rows))


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits: its host or a subdomain, with a path that starts like the rule's."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule (or null), verdict (allow or block) and the model's probability of block.

    URLs without host and path are allowed.  Repeated rows are judged alike.  Other columns are ignored.
    """
    from pyspark.ml.functions import vector_to_array

    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(_features(rows)).select(
        "page_id", "host", "path", rule_for(F.col("host"), F.col("path"), list(rules)).alias("rule"),
        vector_to_array("probability")[1].alias("block_probability"),
    )
    learned = F.when((F.col("block_probability") > 0.5) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    verdict = learned
    for rule, wanted in rules.items():
        verdict = F.when(F.col("rule") == rule, wanted).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")


def judge_pages(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Judge the url of every page of a data folder with a model trained from ``labelled``."""
    return judge(read_table(spark, data_dir, "pages"), train(labelled))
