"""URL filter: rules for known sites, logistic regression for all others.

The regression reads hashed character n-grams of host and path and is trained
on a small table of labelled URLs. Everything is Spark SQL and Spark ML, so a
verdict is a projection of the URL column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import stored
from weft.sources.tables import read_table

FEATURES = 1 << 14
SIZES = (3, 4)
#: Labelled URLs that the regression is trained on, chosen by a hash.
SAMPLE = 20_000

#: (verdict, host, path prefix); the longest rule that fits a URL decides.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest fitting rule, or null. A rule also fits subdomains."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    found = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(prefix),
                    F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, name, prefix in ordered]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of ``^host`` and ``/path``, told apart by a prefix."""
    def grams(text: Column, mark: str, n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), F.substring(text, i, n)))
    host, path = F.concat(F.lit("^"), host, F.lit("$")), F.concat(path, F.lit("$"))
    return reduce(F.concat, [grams(t, m, n) for t, m in ((host, "h"), (path, "p")) for n in SIZES])


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", url_grams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def fit_urls(labelled: DataFrame) -> Model | str:
    """A model from rows ``host, path, verdict``; with one verdict or none, that verdict (or allow)."""
    verdicts = [r[0] for r in labelled.select("verdict").distinct().collect()]
    if len(verdicts) < 2:
        return verdicts[0] if verdicts else "allow"
    rows = _features(labelled).withColumn("label", (F.col("verdict") == "block").cast("double"))
    return LogisticRegression(regParam=0.001, maxIter=50).fit(rows.select("features", "label"))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]], model: Model | str,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row; other columns are not read.

    Without a fitting rule ``rule`` is null and the model decides. A null URL
    or one without ``://`` has an empty host and path, which the model judges.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    if isinstance(model, str):
        other = F.lit(model)
    else:
        urls = model.transform(_features(urls))
        other = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return urls.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                       F.coalesce(F.col("ruled.verdict"), other).alias("verdict"))


def labelled_urls(pages: DataFrame, rules: list[tuple[str, str, str]], sample: int = SAMPLE,
                  url_col: str = "url") -> DataFrame:
    """The small training table: about ``sample`` distinct URLs that the rules decide."""
    urls = pages.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = (urls.withColumn("verdict", fitting_rule(F.col("host"), F.col("path"), rules)["verdict"])
             .where("verdict is not null"))
    n = max(1, ruled.count())
    draw = F.pmod(F.xxhash64("host", "path"), F.lit(1 << 30)) < int(min(1, sample / n) * (1 << 30))
    return stored(ruled.where(draw).distinct(), "labelled_urls")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block for every URL of the ``pages`` table."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url"])
    return judged_urls(pages, RULES, fit_urls(labelled_urls(pages, RULES)))
