"""Token counts of texts under a unigram vocabulary, without tokenizing them.

The distinct white-space words of a block form a trie.  Level by level, the best
score of each prefix is computed once for all words that share it: the best score
of a shorter prefix plus that of the piece in between.  The number of pieces on
the best path is kept where words end, and a text's count is the sum over its words.
Long runs without white space share few prefixes and are searched one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textblocks import as_block, find_words, text_blocks

#: A word of more bytes is searched by itself, as each level of the trie costs the same for one word as for many.
LONGEST_WORD = 256
#: Bytes of a long word whose pieces are looked up at once.
PART_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 22
_SALTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Vocabulary(NamedTuple):
    """Pieces by hash, in two tables of slots, with their scores; ``other`` scores any byte without a piece."""

    slots: tuple[np.ndarray, np.ndarray]
    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    other: float


def _hash(pieces: list[bytes]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for k, piece in enumerate(pieces):
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) % 2**64
        out[k] = value
    return out


def _slot(hashes: np.ndarray, salt: int) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(salt)) >> np.uint64(64 - _SLOT_BITS)


def build_vocabulary(scores: dict[str, float]) -> Vocabulary:
    """Index pieces for look-up; a piece that starts a word starts with a space."""
    pieces = [p.encode() for p in scores]
    hashes = _hash(pieces)
    values = np.fromiter(scores.values(), float, len(scores))
    slots = []
    waiting = np.arange(len(pieces))
    for salt in _SALTS:
        table = np.full(1 << _SLOT_BITS, -1, np.int32)
        places = _slot(hashes[waiting], salt)
        table[places[::-1]] = waiting[::-1]
        waiting = waiting[table[places] != waiting]
        slots.append(table)
    if len(waiting):
        raise ValueError("the vocabulary is too large for its tables")
    return Vocabulary((slots[0], slots[1]), hashes, values, max(map(len, pieces)), float(values.min()) - 10)


@lru_cache(maxsize=1)
def piece_vocabulary(path: str) -> Vocabulary:
    """Unigram scores for the pieces of a sentencepiece file that lists them by falling frequency.

    Such a file may hold ranks instead of probabilities; the n-th piece then gets a
    probability in proportion to 1 / n, as word frequencies in large corpora fall.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # Single characters stand at the end of such files whatever their frequency.
    total = np.log(np.sum(1 / np.arange(1, len(kept) + 1)))
    return build_vocabulary(
        {model.id_to_piece(i).replace("▁", " "): float(-np.log(n) - total) for n, i in enumerate(kept, 1)}
    )


def _look_up(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """Scores of the pieces with these hashes; minus infinity where there is none."""
    out = np.full(len(hashes), -np.inf)
    for salt, table in zip(_SALTS, vocabulary.slots):
        found = table[_slot(hashes, salt)]
        real = (found >= 0) & (vocabulary.hashes[found] == hashes)
        out[real] = vocabulary.scores[found[real]]
    return out


def count_word_tokens(words: pa.LargeBinaryArray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens on the best path through " " + word, for distinct words."""
    n = len(words)
    order = pa.compute.sort_indices(words).to_numpy()
    block = as_block(words.take(pa.array(order)))
    lengths = np.diff(block.offsets) + 1
    counts = np.zeros(n, np.int64)
    active = np.arange(n)  # in alphabetical order, so words with a common prefix are neighbours
    node = np.zeros(n, np.int64)
    # For each of the last levels: scores and token counts by word, and the hash of the word so far.
    scores, tokens, prefix = [np.zeros(n)], [np.zeros(n, np.int64)], [np.zeros(n, np.uint64)]
    powers = np.cumprod(np.full(vocabulary.longest + 1, _BASE, np.uint64)) if vocabulary.longest else np.zeros(1, np.uint64)
    depth = 0
    while len(active):
        depth += 1
        byte = np.full(len(active), 32, np.uint8) if depth == 1 else block.data[block.offsets[active] + depth - 2]
        new = np.ones(len(active), dtype=bool)
        new[1:] = (node[active][1:] != node[active][:-1]) | (byte[1:] != byte[:-1])
        heads = active[new]
        level = np.cumsum(new) - 1
        node[active] = level
        hashed = prefix[-1][heads] * _BASE + byte[new].astype(np.uint64) + np.uint64(1)
        best = scores[-1][heads] + vocabulary.other
        used = tokens[-1][heads] + 1
        for back in range(1, min(depth, vocabulary.longest) + 1):
            piece = hashed - prefix[-back][heads] * powers[back - 1]
            score = scores[-back][heads] + _look_up(vocabulary, piece)
            better = score > best
            best[better] = score[better]
            used[better] = tokens[-back][heads][better] + 1
        for history, values, kind in ((scores, best, float), (tokens, used, np.int64), (prefix, hashed, np.uint64)):
            current = np.zeros(n, kind)
            current[active] = values[level]
            history.append(current)
            if len(history) > vocabulary.longest:
                del history[0]
        ended = lengths[active] == depth
        counts[active[ended]] = used[level[ended]]
        active = active[~ended]
    out = np.zeros(n, np.int64)
    out[order] = counts
    return out


def count_long_word_tokens(word: np.ndarray, vocabulary: Vocabulary) -> int:
    """Tokens on the best path through " " + word, for the bytes of one word of any length."""
    data = np.concatenate([np.full(1, 32, np.uint8), word])
    longest = vocabulary.longest
    # Score and token count up to each of the last places, the newest last; they carry over from part to part.
    scores, tokens = [0.0], [0]
    for start in range(0, len(data), PART_BYTES):
        ends = np.arange(start + 1, min(start + PART_BYTES, len(data)) + 1)
        hashes, power = np.zeros(len(ends), np.uint64), 1
        pieces: list[list[tuple[int, float]]] = [[] for _ in ends]
        for size in range(1, min(longest, int(ends[-1])) + 1):
            skipped = max(0, size - int(ends[0]))  # places with fewer bytes before them
            hashes[skipped:] += (data[ends[skipped:] - size].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
            power = power * int(_BASE) % 2**64
            found = _look_up(vocabulary, hashes[skipped:])
            at = np.flatnonzero(found > -np.inf)
            for k, score in zip((at + skipped).tolist(), found[at].tolist()):
                pieces[k].append((size, score))
        for options in pieces:
            best, used = scores[-1] + vocabulary.other, tokens[-1] + 1
            for size, score in options:
                if scores[-size] + score > best:
                    best, used = scores[-size] + score, tokens[-size] + 1
            scores.append(best)
            tokens.append(used)
        del scores[:-longest], tokens[:-longest]
    return tokens[-1]


def count_tokens(frame: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row: the tokens of its whole text under the vocabulary of ``model``.

    A null, empty or white-space text has 0.  A character without a piece counts as one
    token for each of its bytes.  An existing ``n_tokens`` column is replaced.
    """
    kept = [c for c in frame.columns if c != "n_tokens"]
    source = frame.select(*kept)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in source.schema)}, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(model)
        for table in text_blocks(batches, text):
            block = as_block(table[text])
            words = find_words(block)
            long = words.ends - words.starts > LONGEST_WORD
            starts, ends = words.starts[~long], words.ends[~long]
            mask = np.zeros(len(block.data) + 1, np.int8)
            mask[starts] += 1
            np.subtract.at(mask, ends, 1)
            data = block.data[np.cumsum(mask[:-1], dtype=np.int8) > 0]
            places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data)]
            ).dictionary_encode()
            counts = np.zeros(len(long), np.int64)
            counts[~long] = count_word_tokens(column.dictionary, vocabulary)[column.indices.to_numpy()]
            for k in np.flatnonzero(long):
                counts[k] = count_long_word_tokens(block.data[words.starts[k] : words.ends[k]], vocabulary)
            total = np.concatenate([[0], np.cumsum(counts)])
            yield from table.append_column("n_tokens", pa.array(np.diff(total[words.first]).astype(np.int64))).to_batches()

    return source.mapInArrow(count, schema)


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token count of every document, to plan a training mix before tokenizing it."""
    if model is None:
        model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, model).select("doc_id", F.length("text").alias("n_chars"), "n_tokens")
