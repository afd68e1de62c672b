"""Near-duplicate texts: an exact Jaccard join on word shingles by prefix filtering.

A text is its set of 5-word shingles.  All sets are ordered alike, rare shingles first,
so two sets similar enough share a shingle among the first few of each.  Texts with
equal sets are one class, and classes with the same prefix and size form a group that
is compared through its prefix once.

Groups that share a prefix shingle are first held against the most central group of
that shingle only, which joins most copies at a cost in proportion to their number.
What is then still apart is compared in full: every member outside the central
group's component with every member of another component, after bounds on size and on
the sets' difference.  Candidates are verified on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connect
from sensorlake.llm.staging import beside, partitions, stage
from sensorlake.llm.textblocks import distinct_shingles, text_blocks

#: Two texts link when 100 * shared shingles >= PERCENT * all shingles of both.
PERCENT = 80
#: Shingles ranked by frequency at most; others count as rare. This order changes the cost, never the result.
RANKED = 2_000_000
#: Words of 64 bits in a set's signature. More tell sets apart that are just not similar enough.
SIGNATURE_WORDS = 16
_ROUGH_BITS = 27
_IN_BLOCK = 8


def _count_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent shingles (32 bits of their hash, sorted), their counts, and a bit map of those in two texts or more."""
    parts = 1 << max(3, (4 * partitions(texts) - 1).bit_length())
    shift = 32 - parts.bit_length() + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches):
            sets = distinct_shingles(table["text"])
            hashes = np.sort((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32))
            # A shingle in many texts of the block is sent a few times only.
            kept = np.ones(len(hashes), dtype=bool)
            kept[_IN_BLOCK:] = hashes[_IN_BLOCK:] != hashes[:-_IN_BLOCK]
            hashes = hashes[kept]
            cuts = np.searchsorted(hashes, np.arange(1, parts, dtype=np.uint64) << np.uint64(shift))
            pieces = [x.tobytes() for x in np.split(hashes, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts)), pa.array(pieces, pa.binary())], ["part", "hashes"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = key[0].as_py()
        pieces = [np.frombuffer(x.as_py(), np.uint32) for b in batches for x in b.column("hashes")]
        hashes, counts = np.unique(np.concatenate(pieces), return_counts=True)
        size = 1 << _ROUGH_BITS
        bits = np.zeros(size // parts, dtype=bool)
        bits[(hashes[counts > 1] >> np.uint32(32 - _ROUGH_BITS)) - part * (size // parts)] = True
        often = np.flatnonzero(counts >= _IN_BLOCK)
        often = np.sort(often[np.argsort(-counts[often], kind="stable")[: RANKED // parts]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([part]),
                *(pa.array([x.tobytes()], pa.binary()) for x in (np.packbits(bits), hashes[often], counts[often].astype(np.uint32))),
            ],
            ["part", "bits", "hashes", "counts"],
        )

    pieces = texts.select("text").mapInArrow(gather, "part long, hashes binary")
    counted = pieces.groupBy("part").applyInArrow(count, "part long, bits binary, hashes binary, counts binary")
    rows = sorted(counted.collect())  # 16 MB of bits and RANKED shingles at most
    if not rows:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32), np.zeros(1 << (_ROUGH_BITS - 3), np.uint8)
    hashes, counts, bits = (b"".join(bytes(r[name]) for r in rows) for name in ("hashes", "counts", "bits"))
    return np.frombuffer(hashes, np.uint32), np.frombuffer(counts, np.uint32), np.frombuffer(bits, np.uint8)


def _describe(texts: DataFrame) -> DataFrame:
    """Per text: set size ``n``, two hashes of the set, ``signature`` and the prefix shingles shared with other texts."""
    shared = texts.sparkSession.sparkContext.broadcast(_count_shingles(texts))
    kind = texts.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, counts, bits = shared.value
        for table in text_blocks(batches):
            sets = distinct_shingles(table["text"])
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            hashes = np.concatenate(sets)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            rough = short >> np.uint32(32 - _ROUGH_BITS)
            repeated = np.flatnonzero(bits[rough >> 3] >> (7 - (rough & 7)).astype(np.uint8) & 1)
            rank = np.zeros(len(hashes), np.uint32)
            if len(often):
                at = np.minimum(np.searchsorted(often, short[repeated]), len(often) - 1)
                rank[repeated] = np.where(often[at] == short[repeated], counts[at], 1)
            else:
                rank[repeated] = 1
            rows = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                n = b - a
                own, order = hashes[a:b], rank[a:b]
                size = n - -(-PERCENT * n // 100) + 1 if n else 0
                single = int((order == 0).sum())
                prefix = np.zeros(0, np.uint64)
                if single < size:
                    places = np.flatnonzero(order)
                    places = places[np.argsort(order[places], kind="stable")[: size - single]]
                    prefix = own[places]
                places = (own >> np.uint64(8)).astype(np.int64) % (64 * SIGNATURE_WORDS)
                sides = np.packbits((np.bincount(places, minlength=64 * SIGNATURE_WORDS) & 1).astype(bool))
                rows.append((n, own.sum(dtype=np.uint64), np.bitwise_xor.reduce(own * (own | np.uint64(1))) if n else 0, sides.view(np.int64), single, prefix.view(np.int64)))
            n, one, two, sides, single, prefix = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(table["key"].chunks),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.array(sides, pa.list_(pa.int64())),
                    pa.array(single, pa.int64()),
                    pa.array(prefix, pa.list_(pa.int64())),
                ],
                ["key", "n", "one", "two", "signature", "single", "prefix"],
            )

    schema = f"key {kind}, n long, one long, two long, signature array<long>, single long, prefix array<long>"
    return stage(texts.mapInArrow(describe, schema), "shingle-sets")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, "text_b"):
            same = []
            for x, y in zip(distinct_shingles(table["text_a"]), distinct_shingles(table["text_b"])):
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield from table.select(["a", "b"]).filter(pa.array(same, pa.bool_())).to_batches()

    kind = texts.schema["key"].dataType.simpleString()
    joined = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    joined = joined.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {kind}, b {kind}")


def _may_link(x: str, y: str) -> Column:
    """Bounds that every pair similar enough meets: on the sizes, and on what only one set has."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = sum(
        (F.bit_count(F.col(f"{x}.signature")[k].bitwiseXOR(F.col(f"{y}.signature")[k])) for k in range(SIGNATURE_WORDS)), F.lit(0)
    )
    sizes = (100 * n >= PERCENT * m) & (100 * m >= PERCENT * n)
    # |x - y| + |y - x| <= (1 - s) / (1 + s) * (|x| + |y|) for a similarity of s or more.
    return sizes & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m))


def similar_texts(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the lowest key that links lead to, for every text.

    Words are runs of anything but white space, with A-Z lower-cased.  A text of fewer than
    5 words is one shingle; a null text or one without words has none and links with nothing.
    Rows with equal keys share a component and give a row each; rows with a null key are
    left out.
    """
    texts = frame.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    described = _describe(texts)
    sets = described.where("n > 0")
    copies = sets.groupBy("n", "one", "two").agg(F.min("key").alias("class"))
    copies = stage(copies, "equal-sets")
    classes = sets.where(F.size("prefix") > 0).join(copies.select(F.col("class").alias("key")), "key")
    group = ["n", "prefix"]
    groups = classes.groupBy(*group).agg(
        F.min("key").alias("group"), F.min("single").alias("single"), F.count("*").alias("size")
    )
    members = classes.join(groups.drop("single", "size"), group).select("key", "group", "n", "signature")
    members, groups = stage(members, "group-members"), stage(groups, "prefix-groups")

    postings = groups.select("group", "single", "size", F.explode("prefix").alias("shingle"))
    # Shingles that the same groups hold, as those of a shared passage, lead to the same
    # pairs: one stands for all. A shingle of a single text leads to none.
    holders = [F.bit_xor(F.xxhash64("group", F.lit(k))).alias(f"holders{k}") for k in range(2)]
    central = postings.groupBy("shingle").agg(
        F.min(F.struct("single", "group")).alias("hub"), F.count("*").alias("n"), F.sum("size").alias("size"), *holders
    )
    central = central.where("size > 1").groupBy("n", "holders0", "holders1").agg(F.min("shingle").alias("shingle"), F.min("hub.group").alias("hub"))
    central = stage(central.select("shingle", "hub", "n"), "central-groups")
    many = members.groupBy("group").count().where("count > 1").select("group")
    to_hub = postings.join(central.where("n > 1"), "shingle").select("group", "hub").union(many.select("group", F.col("group")))
    pairs = members.join(to_hub.distinct(), "group").where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b"))
    hubs = members.alias("y")
    pairs = pairs.join(members.alias("x"), F.col("a") == F.col("x.key")).join(hubs, F.col("b") == F.col("y.key"))
    pairs = stage(pairs.where(_may_link("x", "y")).select("a", "b"), "central-pairs")

    whole = texts.join(beside(members.select("key")), "key", "left_semi")
    whole = stage(whole, "candidate-texts")
    links = stage(_verified(pairs, whole), "central-links")
    joined = connect(links)
    known = members.join(joined.withColumnRenamed("node", "key"), "key", "left")
    known = stage(known.withColumn("component", F.coalesce("component", "key")), "joined-members")

    hub_component = known.select(F.col("key").alias("hub"), F.col("component").alias("hub_component"))
    buckets = central.join(hub_component, "hub").select("shingle", "hub_component")
    placed = postings.select("group", "shingle").join(known, "group").join(buckets, "shingle")
    placed = stage(placed.select("shingle", "key", "n", "signature", "component", "hub_component"), "placed-members")
    apart = placed.where("component != hub_component").alias("x")
    rest = apart.join(placed.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
    rest = rest.where((F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))
    rest = rest.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    links = links.union(_verified(stage(rest, "remaining-pairs"), whole))

    components = connect(links).withColumnRenamed("node", "class")
    named = copies.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    return (
        described.join(named, ["n", "one", "two"], "left")
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
