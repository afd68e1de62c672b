"""Removing passages that repeat across texts, by sliding spans of sentences.

From every sentence, and up to every sentence, the shortest run of consecutive
sentences with enough words is hashed.  Hashes are compared over the whole corpus;
the first place of a repeated span stays, and every sentence that another place of
one covers is removed.  A repeated passage is so covered from its first whole
sentence to its last.

A passage may start and end inside sentences and hold few whole ones.  So runs of 50
words are compared too, wherever they start, and the whole sentences in a repeated
one are covered as well.  To compare few of them, each run is first known by the
lowest hash of its shorter runs: equal runs have the same one.  A bit map tells which
of these occur twice; only runs around them are compared.

Of equal spans in one block of texts only the first can be the first of all, so only
that one is compared with other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.staging import beside, stage
from sensorlake.llm.textblocks import Block, as_block, find_words, hash_words, scramble, text_blocks

LEAST_WORDS = 30
#: Equal words that make a repeated passage wherever they start, and the words of the shorter runs within.
RUN_WORDS = 50
MARK_WORDS = 20
#: The bit map of repeated short runs has 2**_SLOT_BITS bits. More runs than that cost time, never a result.
_SLOT_BITS = 27
_SLOTS_IN_ROW = 32768  # of Spark's bitmap functions
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?")] = True


def find_sentences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """First word of each sentence (and one past the last), first byte, first sentence of each text, and the words.

    A sentence ends after a full stop, exclamation or question mark at the end of a word,
    and at a line end.
    """
    words = find_words(block)
    n = len(words.starts)
    lines = np.concatenate([[0], np.cumsum(block.data == 10)])
    opens = np.zeros(n, dtype=bool)
    opens[1:] = _ENDS[block.data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1]])
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    sentences = np.flatnonzero(opens)
    first = np.searchsorted(sentences, words.first)
    return np.append(sentences, n), np.append(words.starts[sentences], len(block.data)), first, words


def repeated_spans(block: Block, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last sentence (within the text) and hash of every span."""
    places, _, first, words = find_sentences(block)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    count = len(texts)
    begins = np.arange(count)
    ends = np.searchsorted(places, places[:-1] + least)  # one past the last sentence
    forward = ends <= first[texts + 1]
    starts = np.searchsorted(places, places[1:] - least, "right") - 1
    backward = (places[1:] >= least) & (starts >= first[texts])
    spans = np.unique(
        np.concatenate([begins[forward] << 32 | ends[forward], starts[backward] << 32 | (begins[backward] + 1)])
    )
    a, b = spans >> 32, spans & 0xFFFFFFFF
    codes = hash_runs(hash_words(block, words), places[a], places[b])
    return texts[a], a - first[texts[a]], b - 1 - first[texts[a]], codes


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words, from its start up to its end."""
    powers = np.cumprod(np.full(len(hashes) + 1, _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(hashes) + 1, _BASE_INVERSE, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    return scramble((total[ends] - total[starts]) * inverse[starts])


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The lowest or highest of every ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def run_marks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First word (within the block) and hash of the short runs that are the lowest in a run of RUN_WORDS."""
    words = find_words(block)
    n = len(words.starts)
    if n < RUN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(n - MARK_WORDS + 1)
    codes = hash_runs(hash_words(block, words), starts, starts + MARK_WORDS)
    within = RUN_WORDS - MARK_WORDS + 1
    lowest = _slide(codes, within, np.minimum)
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    lowest[texts[: len(lowest)] != texts[RUN_WORDS - 1 :]] = 0  # such a run would cross into the next text
    edge = np.zeros(within - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), within, np.maximum) == codes)
    return at, codes[at]


def marked_runs(block: Block, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last whole sentence and hash of every run of RUN_WORDS around the marks at these words."""
    places, _, first, words = find_sentences(block)
    texts = np.searchsorted(words.first, at, "right") - 1
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, np.maximum(at + MARK_WORDS - RUN_WORDS, words.first[texts]), 1)
    np.add.at(change, at + 1, -1)
    starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    texts = np.searchsorted(words.first, starts, "right") - 1
    inside = starts + RUN_WORDS <= words.first[texts + 1]
    starts, texts = starts[inside], texts[inside]
    a = np.searchsorted(places, starts)
    b = np.searchsorted(places, starts + RUN_WORDS, "right") - 2
    whole = a <= b
    starts, texts, a, b = starts[whole], texts[whole], a[whole], b[whole]
    codes = hash_runs(hash_words(block, words), starts, starts + RUN_WORDS)
    return texts, a - first[texts], b - first[texts], codes


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _shared_marks(source: DataFrame) -> np.ndarray:
    """A bit map of the short runs that are a mark in two places or more."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches):
            _, codes = run_marks(as_block(table["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], ["code"])

    marks = source.select("text").mapInArrow(mark, "code long")
    slot = F.shiftrightunsigned("code", 64 - _SLOT_BITS) + 1  # Spark's bitmaps count from 1
    shared = marks.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select(slot.alias("slot"))
    rows = shared.groupBy(F.bitmap_bucket_number("slot").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bits = np.zeros((1 << _SLOT_BITS) // 8, np.uint8)
    size = _SLOTS_IN_ROW // 8
    for r in stage(rows, "shared-marks").collect():  # 16 MB at most
        bits[(r.row - 1) * size : r.row * size] = np.frombuffer(r.bits, np.uint8)
    return bits


def split_later(
    keys: np.ndarray, texts: np.ndarray, a: np.ndarray, b: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Places that may be the first of their span, and those after an equal span here, one for each cover.

    ``keys`` are the ranks of the texts' keys.
    """
    places = keys[texts] << 32 | a
    order = np.lexsort((places, codes))
    places, codes = places[order], codes[order]
    opens = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    first = places == np.repeat(places[opens], np.diff(np.append(opens, len(codes))))
    later = order[~first]
    later = later[np.lexsort((b[later], a[later], texts[later]))]
    same = (np.diff(texts[later]) == 0) & (np.diff(a[later]) == 0) & (np.diff(b[later]) == 0)
    return order[first], later[np.append(True, ~same)[: len(later)]]


def merge_spans(covers: pa.ListArray) -> pa.ListArray:
    """Each row's spans (a, b), which may overlap, as the fewest that cover the same sentences."""
    rows, spans = len(covers), covers.flatten()
    a, b = (spans.field(c).to_numpy().astype(np.int64) for c in ("a", "b"))
    if not len(a):
        return covers
    width = int(b.max()) + 3  # rows are laid end to end, too far apart to touch
    before = np.repeat(np.arange(rows), covers.value_lengths().to_numpy()) * width
    order = np.argsort(a + before)
    a, ends = (a + before)[order], np.maximum.accumulate((b + before)[order])
    opens = np.flatnonzero(np.append(True, a[1:] > ends[:-1] + 1))
    a, ends = a[opens], ends[np.append(opens[1:], len(ends)) - 1]
    offsets = np.searchsorted(a, np.arange(rows + 1) * width).astype(np.int32)
    merged = [pa.array((x % width).astype(np.int32)) for x in (a, ends)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(merged, ["a", "b"]))


def remove_repeats(
    frame: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """Every row with its text cleaned, ``n_sentences`` before and ``n_removed``.

    The first place is the one with the lowest key, then the earliest.  Texts without a
    repeated span, null and empty ones stay as they are; a text may become empty.  Rows
    with equal keys count as one text and keep what it keeps; null keys are left alone.
    """

    source = frame.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    kind = source.schema["key"].dataType.simpleString()
    shared = frame.sparkSession.sparkContext.broadcast(_shared_marks(source))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for table in text_blocks(batches):
            block = as_block(table["text"])
            at, marks = run_marks(block)
            slots = _slots(marks)
            at = at[(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)]
            found = zip(repeated_spans(block, least_words), marked_runs(block, at))
            texts, a, b, codes = (np.concatenate(x) for x in found)
            keys = pa.concat_arrays(table["key"].chunks)
            ranks = pc.rank(keys, tiebreaker="dense").to_numpy().astype(np.int64)
            first, later = split_later(ranks, texts, a, b, codes)
            rows = np.concatenate([first, later])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(codes[rows].view(np.int64)),
                    pa.array(np.arange(len(rows)) >= len(first)),
                    keys.take(pa.array(texts[rows])),
                    pa.array(a[rows].astype(np.int32)),
                    pa.array(b[rows].astype(np.int32)),
                ],
                ["code", "later", "key", "a", "b"],
            )

    found = source.mapInArrow(spans, f"code long, later boolean, key {kind}, a int, b int")
    # What is known to come later needs no comparison and is dealt out by its text.
    by_code = Window.partitionBy(F.when(F.col("later"), F.xxhash64("key", "a")).otherwise(F.col("code")), "later")
    later = found.withColumn("place", F.rank().over(by_code.orderBy("key", "a"))).where("later OR place > 1")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), merge_spans(batch.column("covers"))], ["key", "covers"])

    covers = later.groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("covers"))
    covers = stage(covers.mapInArrow(merge, f"key {kind}, covers array<struct<a: int, b: int>>"), "covered-sentences")

    names = [c for c in frame.columns if c not in ("n_sentences", "n_removed")]
    rows = frame.select(*(F.col(c).alias(f"kept_{k}") for k, c in enumerate(names)))
    n_spans = covers.agg(F.sum(F.size("covers"))).first()[0] or 0
    covers = beside(covers, n_spans)
    rows = rows.join(covers, F.col(f"kept_{names.index(key)}") == covers["key"], "left").drop("key")
    column = f"kept_{names.index(text)}"
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "covers")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, column):
            block = as_block(table[column])
            _, places, first, _ = find_sentences(block)
            counts = np.diff(first)
            removed = np.zeros(table.num_rows, np.int64)
            texts = table[column].to_pylist()
            for d, covered in enumerate(table["covers"].to_pylist()):
                if not covered:
                    continue
                gone = np.zeros(counts[d] + 1, np.int64)
                for span in covered:
                    gone[span["a"]] += 1
                    gone[span["b"] + 1] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                cuts = np.append(places[first[d] : first[d + 1]], block.offsets[d + 1])
                kept = [block.data[block.offsets[d] : cuts[0]].tobytes()]
                kept += [block.data[cuts[k] : cuts[k + 1]].tobytes() for k in np.flatnonzero(~gone)]
                texts[d] = b"".join(kept).decode("utf-8", "replace")
                removed[d] = gone.sum()
            at = table.column_names.index(column)
            table = table.set_column(at, column, pa.array(texts, pa.string())).drop_columns(["covers"])
            table = table.append_column("n_sentences", pa.array(counts.astype(np.int64)))
            yield from table.append_column("n_removed", pa.array(removed)).to_batches()

    cleaned = rows.mapInArrow(clean, f"{fields}, n_sentences long, n_removed long")
    return cleaned.select(*(F.col(f"kept_{k}").alias(c) for k, c in enumerate(names)), "n_sentences", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
