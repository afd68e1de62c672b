"""Whole texts as numpy arrays: words, word hashes and shingle sets of a block of rows.

Operators that run in Python tasks read Arrow batches.  ``text_blocks`` regroups
them into blocks of a bounded number of bytes and rows, whatever the session's batch
size, so memory per task is bounded by the block and by the longest single text.
Everything else works on the bytes of a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
#: What a row counts for besides its text, so that blocks of short texts are bounded too.
ROW_BYTES = 64
SHINGLE_WORDS = 5

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word made of anything but ASCII white space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Bytes that end a word made of ASCII letters, digits and non-ASCII characters.
NOT_ALNUM = np.ones(256, dtype=bool)
NOT_ALNUM[48:58] = NOT_ALNUM[65:91] = NOT_ALNUM[97:123] = NOT_ALNUM[128:] = False

_RANDOM = np.random.Generator(np.random.PCG64(20240901))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Block(NamedTuple):
    """The texts of a block: their bytes end to end, and where each text starts."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word positions in a block; words ``first[d]:first[d + 1]`` belong to text ``d``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``size`` bytes of rows; a longer text stands alone."""
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False) + ROW_BYTES
        ends = np.cumsum(lengths, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + size - held_bytes, "right")))
            held.append(batch.slice(row, stop - row))
            held_bytes += int(ends[stop - 1] - done)
            row = stop
            if held_bytes >= size or row < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, held_bytes = [], 0
                pa.default_memory_pool().release_unused()  # workers live on between tasks
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def as_block(texts: pa.ChunkedArray | pa.Array) -> Block:
    """Bytes and offsets of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, places, data = texts.buffers()
    if not len(texts) or data is None:
        return Block(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return Block(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def find_words(block: Block, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are not separators; no word crosses two texts."""
    inside = ~separators[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = block.offsets[:-1] < block.offsets[1:]
    heads, tails = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased; equal words have equal hashes everywhere."""
    n = len(block.data)
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _powers[k] = np.cumprod(powers)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[block.data]] * _powers[0][:n], out=total[1:])
    if n > 4 * BLOCK_BYTES:  # one very long text: give its power tables back
        inverse = _powers[1]
        _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    else:
        inverse = _powers[1]
    return scramble((total[words.ends] - total[words.starts]) * inverse[words.starts])


def hash_shingles(hashes: np.ndarray, words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, text by text, and where each text's runs start.

    A text with fewer words has its whole sequence as its one shingle, and none without words.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total += padded[k : k + len(hashes)] * _PLACE_CODES[k]
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    out = total[at]
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[words.first[d] : words.first[d + 1]]
        out[first[d]] = (own * _PLACE_CODES[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return scramble(out), first


def distinct_shingles(texts: pa.ChunkedArray | pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's set of shingle hashes, sorted."""
    block = as_block(texts)
    words = find_words(block)
    shingles, first = hash_shingles(hash_words(block, words), words, size)
    return [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
