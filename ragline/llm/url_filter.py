"""Block and allow lists for URLs, with gradient-boosted trees for the rest.

Listed hosts and paths decide first. Every other URL is judged by trees on
lexical features: length, depth, digit ratio, entropy, number of parameters, and how often URLs with the
same last host label are blocked. The trees are trained on labelled URLs; where no others exist, those that
the lists decide serve as labels.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.session import cut_lineage

#: Rule (host, then path) and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled URLs that the trees are fitted on, about; drawn by a hash of the URL.
TRAIN_ROWS = 20_000
TREES, DEPTH = 20, 4
FEATURES = ["url_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: it covers its host with all subdomains, and paths that start with its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def last_label(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL's own characters give, and its last host label as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    share = lambda kept: F.coalesce((F.length(F.regexp_replace(url, kept, "")) / F.nullif(length, F.lit(0))), F.lit(0.0))
    each = F.filter(F.split(url, ""), lambda c: c != "")
    entropy = F.aggregate(
        F.transform(F.array_distinct(each), lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length),
        F.lit(0.0),
        lambda total, p: total - p * F.log2(p),
    )
    return urls.withColumns(
        {
            "url_length": length.cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
            "digit_ratio": share("[^0-9]"),
            "entropy": F.coalesce(entropy, F.lit(0.0)),
            "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]", "")).cast("double"),
            "suffix": last_label(F.col("host")),
        }
    )


def judge(urls: DataFrame, labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Add ``blocked`` (0.0 or 1.0) to ``urls`` by trees fitted on ``labelled``.

    Both have the columns url, host and path; ``labelled`` also has label (1 for blocked). With labels of
    one kind only, or none, every URL gets that kind (0 if there are none).
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return urls.withColumn("blocked", F.lit(float(next(iter(counts), 0))))
    drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < 1_000_003 * train_rows / sum(counts.values())
    sample = cut_lineage(lexical_features(labelled.where(drawn)).select("url", "suffix", *FEATURES[:-1], F.col("label").cast("double").alias("label")))
    # Blocked share of each suffix among all labelled URLs, as a sample misses rare ones; drawn towards one half where few URLs have it.
    share = (F.sum("label") + 1) / (F.count(F.lit(1)) + 2)
    suffixes = cut_lineage(labelled.groupBy(last_label(F.col("host")).alias("suffix")).agg(share.alias("suffix_blocked")))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    ready = lambda rows: assembler.transform(rows.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"]))
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7)
    model = trees.fit(ready(sample).select("features", "label").coalesce(4))
    return model.setPredictionCol("blocked").transform(ready(lexical_features(urls))).drop("features", "rawPrediction", "probability", "suffix", *FEATURES)


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every row's URL.

    Returns one row per row of ``pages``: id, url, host, path, rule (null if none fits) and verdict
    (``allow`` or ``block``). A null or malformed URL has an empty host and path, fits no rule, and is judged by its features.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    of_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    urls = cut_lineage(urls.withColumn("listed", of_rule))
    labelled = urls.where("listed IS NOT NULL").withColumn("label", (F.col("listed") == "block").cast("int"))
    verdict = F.coalesce("listed", F.when(F.col("blocked") == 1, "block").otherwise("allow"))
    return judge(urls, labelled).select("id", "url", "host", "path", "rule", verdict.alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet")).drop("url").withColumnRenamed("id", "page_id")
