"""URL filtering: explicit rules first, then gradient-boosted trees on how a URL looks.

The trees learn from URLs that the rules label and judge the URLs no rule fits, by
length, depth, digit ratio, entropy, number of parameters, and what is known of the
last two labels of the host (how often it occurs, how often it is blocked).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.staging import beside, stage

#: Host and path prefix, and what to do with URLs under it.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: The trees are fitted on at most this many labelled URLs, those with the lowest hashes.
TRAINING_ROWS = 20_000

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_count", "suffix_blocked"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` (or a domain above it) and ``path``."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        under = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        fits.append(F.when(under & F.col("path").startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(url: Column) -> dict[str, Column]:
    """What the trees see of the URL itself."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    shares = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size,
    )
    return {
        "length": F.length(text).cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
        "digit_ratio": (F.length(text) - F.length(F.regexp_replace(text, "[0-9]+", ""))) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.size(F.split(F.regexp_extract(text, r"\?([^#]*)", 1), "[&=]")).cast("double"),
    }


def judge_urls(frame: DataFrame, url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    Without rule-labelled URLs of both kinds there is nothing to learn, and the URLs no
    rule fits get the one verdict known, or ``allow``.  Existing columns of these names
    are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = [F.col(c).alias(f"kept_{k}") for k, c in enumerate(frame.columns)]
    names = {f"kept_{k}": c for k, c in enumerate(frame.columns) if c not in added}
    link = F.col(f"kept_{frame.columns.index(url)}")
    verdict = reduce(lambda x, r: x.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    parsed = frame.select(*kept).withColumns({"host": host(link), "path": path(link)})
    ruled = parsed.withColumn("rule", matching_rule(rules)).withColumn("ruled", verdict)
    seen = ruled.withColumns(lexical_features(link)).withColumn("suffix", F.substring_index("host", ".", -2))

    labelled = seen.where("ruled IS NOT NULL").select(*FEATURES[:5], "suffix", (F.col("ruled") == "block").cast("double").alias("label"), F.xxhash64(link).alias("order"))
    sample = stage(labelled.orderBy("order", "suffix").limit(TRAINING_ROWS), "url-sample")
    # Over all URLs, so that what is known of a host does not depend on the sample.
    blocked, known = F.count_if(F.col("ruled") == "block"), F.count("ruled")
    suffixes = ruled.groupBy(F.substring_index("host", ".", -2).alias("suffix")).agg(
        F.log1p(F.count("*")).alias("suffix_count"), ((blocked + 1) / (known + 2)).alias("suffix_blocked")
    )
    suffixes = beside(stage(suffixes, "url-suffixes"))
    classes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}  # two rows at most

    def with_suffix(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(suffixes, "suffix", "left"))

    if len(classes) == 2:
        trees = GBTClassifier(maxIter=15, maxDepth=4, checkpointInterval=-1, seed=1, weightCol="weight")
        weight = F.when(F.col("label") == 1, 1 / classes[1.0]).otherwise(1 / classes[0.0])  # either class counts alike
        model = trees.fit(with_suffix(sample).select("features", "label", (weight * 1000).alias("weight")).coalesce(2))
        judged = model.transform(with_suffix(seen)).withColumn("blocked", F.col("prediction") == 1)
    else:
        judged = seen.withColumn("blocked", F.lit(set(classes) == {1.0}))
    learned = F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        *(F.col(k).alias(c) for k, c in names.items()), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
