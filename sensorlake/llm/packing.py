"""Packing token sequences of fixed length under several limits at once.

Instruction data limits a training sequence in more than one way: its tokens,
the segments whose attention is masked from each other, and the tokens that bear
loss.  This is vector bin packing.  Each open sequence takes the example whose
demands have the largest dot product with what the sequence has left, so examples
that use up the plentiful resource go first.  An example is cut only when nothing
whole fits any more and more than ``slack`` tokens would be padding.

Every task packs its own block of texts: no shuffle, and one partly filled
sequence per block at most.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textblocks import text_blocks
from sensorlake.llm.tokens import ENCODE_BYTES, encoder


class _Waiting:
    """Examples of one kind that wait to be placed, by size."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.examples: dict[int, list[int]] = {}

    def put(self, example: int, size: int) -> None:
        if size not in self.examples:
            insort(self.sizes, size)
            self.examples[size] = []
        self.examples[size].append(example)

    def largest(self, limit: int) -> int:
        """The largest size up to ``limit``, or 0."""
        place = bisect_right(self.sizes, limit)
        return self.sizes[place - 1] if place else 0

    def take(self, size: int) -> int:
        example = self.examples[size].pop()
        if not self.examples[size]:
            del self.examples[size]
            self.sizes.pop(bisect_right(self.sizes, size) - 1)
        return example


def pack_block(
    tokens: np.ndarray, trained: np.ndarray, length: int, segments: int, loss: int, slack: int
) -> list[tuple[int, int, int, int, int]]:
    """Place examples of the given token counts; ``trained`` marks those that bear loss.

    Returns (example, start, length, sequence, offset) pieces that cover every token once.
    Among examples that bear loss the dot product grows with the size, and so it does among
    the others; so only the largest of each kind that fits is ever compared.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    start = [0] * len(tokens)
    waiting = _Waiting(), _Waiting()
    for i, (left, bears) in enumerate(zip(tokens.tolist(), trained.tolist())):
        while left >= length and (not bears or loss >= length):  # whole sequences of one long example
            pieces.append((i, start[i], length, sequence, 0))
            start[i] += length
            left -= length
            sequence += 1
        if left:
            waiting[bears].put(i, left)
    while waiting[0].sizes or waiting[1].sizes:
        room, places, budget, offset = length, segments, loss, 0
        while room and places:
            limits = room, min(room, budget)
            sizes = [w.largest(limit) for w, limit in zip(waiting, limits)]
            weights = room / length**2, room / length**2 + budget / loss**2
            bears = int(sizes[1] * weights[1] >= sizes[0] * weights[0])
            take = size = sizes[bears]
            if not size:  # nothing whole fits: cut an example, unless little would be gained
                open_ = [k for k in (0, 1) if waiting[k].sizes]
                bears = max(open_, key=lambda k: limits[k], default=0)
                take = limits[bears]
                if not open_ or not take or (take <= slack and offset):
                    break
                size = waiting[bears].sizes[-1]
            i = waiting[bears].take(size)
            pieces.append((i, start[i], take, sequence, offset))
            start[i] += take
            if size > take:
                waiting[bears].put(i, size - take)
            offset += take
            room -= take
            places -= 1
            budget -= take * bears
        sequence += 1
    return pieces


def pack_texts(
    frame: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    trained: str | None = None,
    end_id: int = 1,
    length: int = 2048,
    max_segments: int | None = None,
    max_loss_tokens: int | None = None,
    slack: int = 8,
) -> DataFrame:
    """Tokenize and pack whole texts; one row per piece of a text.

    Columns: the key, ``start`` (ids of the text before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  ``end_id`` follows each text, so a null or empty text
    has one token.  ``trained`` names a boolean column of the rows whose tokens bear
    loss (null: they do); without it all do.  Rows with equal keys are packed each.
    Other columns are ignored; an empty table gives an empty result.  Without a limit on
    segments or loss-bearing tokens the length is the only one.
    """
    max_segments = length if max_segments is None else max_segments
    limit = length if max_loss_tokens is None else max_loss_tokens
    if min(length, max_segments, limit) < 1:
        raise ValueError("length, max_segments and max_loss_tokens must be at least 1")
    source = frame.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        (F.coalesce(F.col(trained), F.lit(True)) if trained else F.lit(True)).alias("trained"),
    )
    schema = f"key {source.schema['key'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequences = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches, size=ENCODE_BYTES):
            ids, first = encode(block["text"], end_id)
            counts = np.diff(first)
            pieces = np.array(
                pack_block(counts, block["trained"].to_numpy(), length, max_segments, limit, slack), np.int64
            ).reshape(-1, 5)
            texts, start, size, sequence, offset = pieces.T
            data = memoryview(ids.astype("<u4")).cast("B")
            places = ((first[texts] + start) * 4).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(block["key"].chunks).take(pa.array(texts)),
                    pa.array(start),
                    pa.array(size),
                    pa.array([data[a : a + 4 * n] for a, n in zip(places, size.tolist())], pa.binary()),
                    pa.array(counts[texts]),
                    pa.array(sequence + sequences),
                    pa.array(offset),
                ],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequences += int(sequence.max(initial=-1)) + 1

    return source.mapInArrow(pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of the packed ``documents`` with a checksum of its ids."""
    if tokenizer is None:
        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
