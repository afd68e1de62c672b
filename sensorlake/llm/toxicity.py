"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, its pairs of neighbouring words and its
pairs with one word between them, each hashed to one of ``2 ** BITS`` weights.  The
weights are learned online by FTRL-proximal: every weight has its own learning rate,
which falls as its feature is met, and stays zero until the evidence for it exceeds
the L1 penalty.  So few weights remain, and they fit in a small broadcast table.

Learning takes a bounded sample of labelled texts; scoring takes every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.staging import stage
from sensorlake.llm.textblocks import NOT_ALNUM, as_block, find_words, hash_words, scramble, text_blocks

BITS = 20
#: The weights are learned from at most this many different labelled texts, those with the lowest hashes.
TRAINING_TEXTS = 20_000
#: How often the learner goes through its texts.
PASSES = 4

#: Learning rate and its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.1

_BIAS = 0
_PAIR = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def _features(texts: pa.ChunkedArray, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, sorted, and where each text's features start.

    With ``useful``, a mask over all features, the others are left out.
    """
    block = as_block(texts)
    words = find_words(block, NOT_ALNUM)
    hashes = hash_words(block, words)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    found, owners = [hashes], [owner]
    for gap, factor in enumerate(_PAIR, 1):
        same = owner[gap:] == owner[:-gap]
        found.append(scramble(hashes[:-gap][same] * factor + hashes[gap:][same]))
        owners.append(owner[gap:][same])
    places = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    owner = np.concatenate(owners)
    if useful is not None:
        kept = useful[places]
        places, owner = places[kept], owner[kept]
    both = np.unique((owner << BITS) | places)
    first = np.searchsorted(both, np.arange(len(words.first), dtype=np.int64) << BITS)
    return (both & ((1 << BITS) - 1)).astype(np.int32), first


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in text_blocks(batches):
        features, first = _features(table["text"])
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features))
        yield from table.drop_columns(["text"]).append_column("features", lists).to_batches()


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over rows in their order; yields the weights that are not zero."""
    total, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.sign(z) * L1 - z) * (np.abs(z) > L1) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    last = None
    for batch in batches:
        rows = batch["features"]
        starts, places = rows.offsets.to_numpy(), rows.values.to_numpy()
        labels, steps = batch["label"].to_numpy(), zip(batch["pass"].to_pylist(), batch["order"].to_pylist())
        for k, step in enumerate(steps):
            if step == last:  # the same text again, under a repeated key
                continue
            last = step
            own = np.append(places[starts[k] : starts[k + 1]], _BIAS)
            z, n = total[own], squares[own]
            w = weights(z, n)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            more = n + slope * slope
            total[own] = z + slope - (np.sqrt(more) - np.sqrt(n)) / ALPHA * w
            squares[own] = more
    final = weights(total, squares)
    kept = np.flatnonzero(final)
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(final[kept])], ["feature", "weight"])


def learn_weights(
    frame: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", texts: int = TRAINING_TEXTS
) -> DataFrame:
    """(feature, weight) learned from the frame's texts that ``labels`` marks 0 or 1 under ``key``.

    A text that occurs often counts once, with the mean of its labels.  Rows without key
    or label teach nothing; a null text counts as empty.  At most ``2 ** BITS`` rows.
    """
    order = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    rows = frame.select(F.col(key).alias("key"), order.alias("order"))
    sample = rows.join(marked, "key").groupBy("order").agg(F.avg("label").alias("label"), F.min("key").alias("key"))
    sample = stage(sample.orderBy("order").limit(texts), "labelled-texts")
    taught = frame.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    taught = taught.join(F.broadcast(sample), "key").select("text", "order", "label")  # at most `texts` rows
    features = taught.mapInArrow(_extract, "order long, label double, features array<int>")
    steps = features.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    return steps.repartition(1).sortWithinPartitions("pass", "order").mapInArrow(_learn, "feature int, weight double")


def score_texts(frame: DataFrame, weights: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row: how likely the text is toxic, from the text alone.

    A null or empty text gets the score of a text without features.  An existing column
    ``score`` is replaced.
    """
    rows = weights.toArrow()  # at most 2 ** BITS
    table = np.zeros(1 << BITS, np.float32)
    table[rows["feature"].to_numpy()] = rows["weight"].to_numpy()
    bias = float(table[_BIAS])
    shared = frame.sparkSession.sparkContext.broadcast(table)
    source = frame.drop("score") if text != "score" else frame.withColumnRenamed("score", "text")
    column = text if text != "score" else "text"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        useful = table != 0
        for block in text_blocks(batches, column):
            features, first = _features(block[column], useful)
            sums = np.concatenate([[0.0], np.cumsum(table[features], dtype=np.float64)])
            values = 1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + bias, -35, 35)))
            yield from block.append_column("score", pa.array(values)).to_batches()

    return source.mapInArrow(score, T.StructType([*source.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the documents teaches nothing."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = learn_weights(documents.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_texts(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
