"""Finding benchmark items in training texts.

A window of a text, as long as an item, matches by the weighted similarity of its
5-word shingles with the item's.  A window with enough similarity must share one of
the item's rarest shingles, as the others together weigh too little: joining on
those finds every match, and each candidate is then compared exactly.

A window that shares no shingle with an item has similarity 0 to it, so windows are
taken where a text and an item share a shingle, lined up on it.  Words are compared
without case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.staging import beside, stage

SHINGLE = 5
LEAST_SIMILARITY = 0.8

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-case words without ASCII punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAKS), "")


def shingles(words: str) -> Column:
    """Hashes of all runs of 5 words, in order; none for fewer words."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, SHINGLE))))


def telling_shingles(spread: DataFrame, weights: DataFrame) -> DataFrame:
    """Each item's rarest shingles, as few as weigh more than a match can lack."""
    own = Window.partitionBy("number")
    rarer = own.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    weighed = spread.join(weights, "shingle").withColumn("total", F.sum("weight").over(own))
    weighed = weighed.withColumn("before", F.coalesce(F.sum("weight").over(rarer), F.lit(0.0)))
    # The margin is for sums rounded in another order.
    return weighed.where(F.col("before") <= (1 - LEAST_SIMILARITY + 1e-9) * F.col("total")).select("number", "item_size", "shingle")


def find_leaks(
    frame: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per text and benchmark item found in it: ``key``, ``item``, ``start`` (word), ``similarity``.

    The best window counts, ties to the first.  Items of fewer than 5 words, and null or
    shorter texts, match nothing.  Rows with equal keys are taken as one text each and
    reported once.  Items with equal ids, null included, are all searched for and reported as
    one.  Keys must not be null: such rows are left out.
    """
    items = benchmark.select(F.col(item).alias("item"), plain_words(F.col(item_text)).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).withColumn("item_shingles", shingles("item_words"))
    items = items.withColumn("item_size", F.size("item_words"))
    # Different texts may share an id, as in merged benchmarks; each is searched for under its own number.
    items = items.dropDuplicates(["item", "item_words"]).withColumn("number", F.monotonically_increasing_id())
    items = stage(items, "benchmark-items")
    # A shingle that many items share says less about each.
    spread = items.select("number", "item_size", F.explode(F.array_distinct("item_shingles")).alias("shingle"))
    weights = stage(spread.groupBy("shingle").agg((1 / F.count("*")).alias("weight")), "benchmark-weights")
    telling = stage(telling_shingles(spread, weights), "benchmark-telling")
    seeds = items.select("item_size", F.posexplode("item_shingles").alias("item_place", "shingle")).distinct()
    seeds = stage(seeds, "benchmark-seeds")
    rows = seeds.count()

    texts = frame.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("words")).where("key IS NOT NULL")
    places = texts.select("key", F.posexplode(shingles("words")).alias("place", "shingle"))
    shared = places.join(beside(seeds, rows), "shingle")
    starts = shared.select("key", "item_size", F.greatest(F.col("place") - F.col("item_place"), F.lit(0)).alias("start"))
    starts = stage(starts.distinct(), "benchmark-windows")

    # Only texts that share a shingle with an item come here.
    per_text = starts.groupBy("key").agg(F.collect_set(F.struct("start", "item_size")).alias("windows"))
    windows = (
        texts.join(per_text, "key")
        .select("key", "words", F.explode("windows").alias("window"))
        .select("key", "window.*", F.slice("words", F.col("window.start") + 1, F.col("window.item_size")).alias("window_words"))
    )
    windows = stage(windows.withColumn("own", F.array_distinct(shingles("window_words"))).drop("window_words"), "benchmark-shingles")
    told = windows.select("key", "start", "item_size", "own", F.explode("own").alias("shingle"))
    found = told.join(beside(telling), ["item_size", "shingle"]).dropDuplicates(["key", "number", "start"])
    found = found.drop("shingle").join(beside(items.select("number", "item", "item_shingles"), rows), "number")
    found = found.select(
        "key",
        "number",
        "item",
        "start",
        F.array_intersect("own", "item_shingles").alias("both"),
        F.explode(F.array_union("own", "item_shingles")).alias("shingle"),
    ).withColumn("common", F.array_contains("both", F.col("shingle")))
    weight = F.coalesce("weight", F.lit(1.0))
    scored = found.join(beside(weights, rows), "shingle", "left").groupBy("key", "number", "item", "start")
    scored = scored.agg((F.sum(F.when(F.col("common"), weight).otherwise(0.0)) / F.sum(weight)).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return (
        scored.where(F.col("similarity") >= LEAST_SIMILARITY)
        .groupBy("key", "item")
        .agg(best)
        .select(F.col("key").alias(key), F.col("item").alias(item), (-F.col("best.start")).alias("start"), "best.similarity")
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
