"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies the stages to the folder's ``documents``.  Each stage
gets what the one before kept, written as Parquet and read again, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import find_leaks
from sensorlake.llm.packing import pack_texts
from sensorlake.llm.passages import remove_repeats
from sensorlake.llm.quality import judge_quality
from sensorlake.llm.similarity import similar_texts
from sensorlake.llm.staging import beside, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and one row of each document."""
    found = similar_texts(docs).where("doc_id != component_id").select("doc_id")
    kept = docs.join(beside(stage(found.distinct(), "near-duplicates")), "doc_id", "left_anti").select(docs.columns)
    # Few tables repeat a key, so only those rows are gathered.
    repeated = stage(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-keys")
    if repeated.isEmpty():
        return kept
    several = kept.join(beside(repeated), "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"))
    one = several.groupBy("row.doc_id").agg(F.min("row").alias("row")).select("row.*")
    return kept.join(beside(repeated), "doc_id", "left_anti").select(docs.columns).unionByName(one)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without words go."""
    cleaned = remove_repeats(docs).where(r"n_removed = 0 OR text RLIKE '[^ \\t-\\r]'")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(beside(stage(leaks.select("doc_id").distinct(), "leaks")), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece of a document."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("shared passages", remove_shared_passages),
    ("benchmark leaks", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
