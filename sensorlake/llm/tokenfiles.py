"""Compressed files of token ids, coded with a static range asymmetric numeral system.

Ids are counted over the whole corpus first; the counts, scaled to a power of two,
are the frequency table that all blocks share.  A block holds the ids of whole
documents in key order.  Its ids are dealt to interleaved coder states, so numpy
codes thousands of ids at a time, and blocks need nothing but the shared table.
Checkpoints inside a block hold the states and the place in its code, so a reader
can start there; a checksum covers the block's ids.

A written folder holds two Parquet tables: ``table`` (id, frequency) and ``blocks``,
partitioned by ``shard``.  Shards and the blocks in them ascend by key.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import session
from sensorlake.llm.staging import partitions, stage
from sensorlake.llm.textblocks import text_blocks
from sensorlake.llm.tokens import encoder

#: Text bytes in a block; a longer text has a block of its own.
BLOCK_TEXT_BYTES = 4 << 20
SCALE_BITS = 20
LANES = 4096
#: Steps between checkpoints: each step codes one id per lane.
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS, at least 1 for every id that occurs."""
    total = 1 << SCALE_BITS
    seen = counts > 0
    if seen.sum() > total:
        raise ValueError(f"more than {total} different ids")
    if not seen.any():
        return np.zeros(len(counts), np.int64)
    scaled = np.where(seen, np.maximum(1, counts * (total / counts.sum())).astype(np.int64), 0)
    order = np.argsort(-scaled, kind="stable")
    excess = int(scaled.sum()) - total
    if excess <= 0:
        scaled[order[0]] -= excess
        return scaled
    for i in order:  # the largest give way first
        give = min(excess, int(scaled[i] + 1) // 2)
        give = min(give, int(scaled[i]) - 1)
        scaled[i] -= give
        excess -= give
        if not excess:
            break
    return scaled if not excess else scale_counts(np.minimum(counts, 1))


@lru_cache(maxsize=1)
def _coder(frequencies: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scaled = np.frombuffer(frequencies, np.int64)
    before = np.cumsum(scaled) - scaled
    return scaled.astype(np.uint64), before.astype(np.uint64), np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def code(ids: np.ndarray, frequencies: bytes) -> tuple[bytes, bytes]:
    """The code words of a block and its checkpoints."""
    scaled, before, _ = _coder(frequencies)
    lanes = min(LANES, max(1, len(ids) // 64))
    states = np.full(lanes, _LOW)
    words: list[np.ndarray] = []
    marks = []
    written = 0
    for step in range(-(-len(ids) // lanes) - 1, -1, -1):
        part = ids[step * lanes : (step + 1) * lanes]
        x, f = states[: len(part)], scaled[part]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full]
        words.append((out & np.uint64(0xFFFFFFFF)).astype("<u4"))
        written += len(out)
        x[full] = out >> _WORD
        whole = x // f
        states[: len(part)] = (whole << np.uint64(SCALE_BITS)) + (x - whole * f) + before[part]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, written, states.copy()))
    coded = np.concatenate(words[::-1]).tobytes() if words else b""
    header = np.array([lanes, len(marks)], "<u8").tobytes()
    return coded, header + b"".join(
        np.array([step, written - at], "<u8").tobytes() + kept.astype("<u8").tobytes() for step, at, kept in marks[::-1]
    )


def decode(coded: bytes, checkpoints: bytes, count: int, frequencies: bytes, part: int | None = None) -> np.ndarray:
    """The ids of a block, or of the part after one checkpoint up to the next."""
    if not count:
        return np.zeros(0, np.uint32)
    scaled, before, symbols = _coder(frequencies)
    words = np.frombuffer(coded, "<u4")
    numbers = np.frombuffer(checkpoints, "<u8")
    lanes, marks = int(numbers[0]), numbers[2:].reshape(int(numbers[1]), -1)
    step, at = (int(v) for v in marks[part or 0][:2])
    states = marks[part or 0][2:].astype(np.uint64)
    first = step * lanes
    last = count if part is None else min(count, (step + CHECKPOINT_STEPS) * lanes)
    ids = np.empty(last - first, np.uint32)
    for begin in range(0, last - first, lanes):
        x = states[: min(lanes, last - first - begin)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        found = symbols[slot]
        x = scaled[found] * (x >> np.uint64(SCALE_BITS)) + slot - before[found]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
        states[: len(x)] = x
        ids[begin : begin + len(x)] = found
    return ids


def _planes(ids: np.ndarray) -> bytes:
    """All first bytes, then all second bytes... up to the last that is ever set: packs better than whole ids."""
    width = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].T).tobytes()


def _from_planes(data: pa.Scalar, count: int) -> np.ndarray:
    ids = np.zeros((count, 4), np.uint8)
    if count:
        ids.T[: len(data.as_buffer()) // count] = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, count)
    return ids.view("<u4").ravel()


def write_token_files(
    frame: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, ``end_id`` after each, into token files at a new folder ``path``.

    A null or empty text is one ``end_id``.  Rows with equal keys are kept, in any order;
    null keys come first; other columns are ignored; an empty table gives empty tables.
    """
    source = frame.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    columns = f"shard int, block int, before long, keys array<{kind}>, lengths array<long>"
    id_counts = np.dtype([("id", "<u4"), ("n", "<u4")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = encoder(tokenizer).encode
        shard, before = TaskContext.get().partitionId(), 0
        for number, block in enumerate(text_blocks(batches, size=BLOCK_TEXT_BYTES)):
            ids, first = run(block["text"], end_id)
            times = np.bincount(ids)
            seen = np.flatnonzero(times)
            used = np.empty(len(seen), id_counts)
            used["id"], used["n"] = seen, times[seen]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([before]),
                    pa.array([block["key"].to_pylist()], pa.list_(key_type)),
                    pa.array([np.diff(first)]),
                    pa.array([used.tobytes()], pa.binary()),
                    pa.array([_planes(ids)], pa.binary()),
                ],
                ["shard", "block", "before", "keys", "lengths", "used", "planes"],
            )
            before += len(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for data in batch.column("used"):
                used = np.frombuffer(data.as_buffer(), id_counts)
                if len(used) and used["id"][-1] >= len(total):
                    total = np.append(total, np.zeros(used["id"][-1] + 1 - len(total), np.int64))
                total[used["id"]] += used["n"]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    key_type = _arrow_type(source, "key")
    ordered = source.repartitionByRange(partitions(frame), "key").sortWithinPartitions("key")
    staged = stage(ordered.mapInArrow(encode, f"{columns}, used binary, planes binary"), "token-ids")
    spark = frame.sparkSession
    # At most one row per id of the vocabulary.
    counts = staged.select("used").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    dense = np.zeros(max((r.id for r in counts), default=0) + 1, np.int64)
    for r in counts:
        dense[r.id] = r.n
    scaled = scale_counts(dense)
    shared = spark.sparkContext.broadcast(scaled.tobytes())
    spark.createDataFrame(
        [(i, int(f)) for i, f in enumerate(scaled.tolist())], "id long, frequency long"
    ).coalesce(1).write.parquet(f"{path}/table")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                ids = _from_planes(part.column("planes")[0], sum(part.column("lengths")[0].as_py()))
                coded, checkpoints = code(ids, shared.value)
                kept = ["shard", "block", "before", "keys", "lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in kept),
                        pa.array([coded], pa.binary()),
                        pa.array([checkpoints], pa.binary()),
                        pa.array([zlib.crc32(ids.astype("<u4"))], pa.int64()),
                    ],
                    [*kept, "code", "checkpoints", "crc32"],
                )

    blocks = staged.drop("used").mapInArrow(compress, f"{columns}, code binary, checkpoints binary, crc32 long")
    blocks.write.partitionBy("shard").parquet(f"{path}/blocks")


def _arrow_type(frame: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(frame.schema[column].dataType)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Each document's key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  A block that does not fit its
    checksum fails the read.
    """
    table = spark.read.parquet(f"{path}/table").orderBy("id").collect()  # one row per id of the vocabulary
    shared = spark.sparkContext.broadcast(np.array([r.frequency for r in table], np.int64).tobytes())
    blocks = spark.read.parquet(f"{path}/blocks") if _has_rows(table) else None
    if blocks is None:
        return spark.createDataFrame([], f"{key} long, start long, n_tokens long, ids binary")
    key_type = _arrow_type(blocks.select(F.explode("keys").alias("key")), "key")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ids = decode(row["code"], row["checkpoints"], int(lengths.sum()), shared.value)
                data = memoryview(ids.astype("<u4")).cast("B")
                if zlib.crc32(data) != row["crc32"]:
                    raise ValueError(f"checksum of block {row['block']} in shard {row['shard']} does not fit")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), row["shard"], np.int32)),
                        pa.array(row["keys"], key_type),
                        pa.array(row["before"] + ends - lengths),
                        pa.array(lengths),
                        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                    ],
                    ["shard", "key", "place", "n_tokens", "ids"],
                )

    documents = blocks.mapInArrow(expand, f"shard int, key {kind}, place long, n_tokens long, ids binary")
    # One row per shard, and a shard is one partition of the write: small enough to broadcast.
    sizes = blocks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    return documents.join(F.broadcast(shards.select("shard", before.alias("shard_start"))), "shard").select(
        F.col("key").alias(key), (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def _has_rows(table: list) -> bool:
    return any(r.frequency for r in table)


def stored_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files, read them back, and give each document's place and checksum."""
    if tokenizer is None:
        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = session.work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
