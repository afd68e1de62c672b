"""Token ids of whole texts by a given tokenizer file, encoding each distinct piece of text once.

Texts repeat their words, so a block is cut into pieces at places where no token
can cross: before a single space that a visible character follows, after a
single line end between visible characters, and between a letter or digit and
common punctuation.  Each distinct piece is encoded once
by the ``tokenizers`` library and the results are put together by position.  This
holds for tokenizers that split their input into runs of letters, digits and other
characters before merging, with a space kept at the front of a run or dropped.
"""

from __future__ import annotations

import os
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.textblocks import NOT_ALNUM, Block, as_block

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Text bytes in a block to encode.
ENCODE_BYTES = 4 << 20

#: Pieces in one call of the tokenizer, whose results take far more memory than their ids.
LEARNED_AT_ONCE = 1024

#: Memory for remembered pieces, and what each takes besides its bytes and ids.
REMEMBERED_BYTES = 24 << 20
PIECE_BYTES = 18

#: First bytes of characters that are surely not white space (two and three byte
#: white space starts with C2, E1, E2 or E3).
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:0xF5] = True
_ASCII_VISIBLE = np.zeros(256, dtype=bool)
_ASCII_VISIBLE[33:127] = True
_ALNUM = ~NOT_ALNUM
_ALNUM[128:] = False
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!,.:;?")] = True


def piece_starts(block: Block) -> np.ndarray:
    """Byte positions where a block may be cut without changing any token."""
    data = block.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        seen = _VISIBLE[data]
        cut[:-2] = (data[:-1] == 32) & seen[1:]
        cut[2:-1] |= (data[1:-1] == 10) & seen[2:] & _ASCII_VISIBLE[data[:-2]]
        # C3 leads accented Latin letters, but for the signs C3 97 and C3 B7.
        letter = _ALNUM[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:-1] |= letter[:-1] & _PUNCTUATION[data[1:]]
    cut[block.offsets] = True
    return np.flatnonzero(cut[:-1])


def _spelled_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes of text each id stands for, if the tokenizer keeps every byte; else None."""
    from tokenizers.decoders import ByteLevel

    if tokenizer.normalizer is not None or not isinstance(tokenizer.decoder, ByteLevel):
        return None
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    spelled = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    for token, number in vocabulary.items():
        spelled[number] = len(token)  # one character for each byte
    return spelled


class Encoder:
    """Encodes text columns; remembers pieces between blocks, those met again first.

    What is remembered takes about ``remembered`` bytes, so long pieces, as of scripts
    without spaces, are fewer.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spelled = _spelled_bytes(self.tokenizer)
        self.remembered = remembered
        self.known = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)
        self.blocks = np.zeros(0, np.uint16)  # in how many blocks each piece was met, up to 1000

    def _sizes(self) -> np.ndarray:
        """Bytes that each piece takes."""
        return PIECE_BYTES + pc.binary_length(self.known).to_numpy() + 4 * np.diff(self.first)

    def _forget(self) -> None:
        """Keep the pieces that most blocks share, half of what may be remembered at most."""
        taken = np.bincount(self.blocks, self._sizes(), 1001)[::-1].cumsum()[::-1]  # by pieces in so many blocks or more
        kept = self.blocks >= max(2, int((taken > self.remembered // 2).sum()))
        lengths = np.diff(self.first)
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.first = np.concatenate([[0], np.cumsum(lengths[kept])])
        self.known = self.known.filter(pa.array(kept))
        self.blocks = np.ones(len(self.known), np.uint16)

    def _learn(self, pieces: pa.LargeBinaryArray) -> None:
        ids, lengths = [self.ids], []
        for k in range(0, len(pieces), LEARNED_AT_ONCE):
            part = pieces[k : k + LEARNED_AT_ONCE]
            texts = [p.decode("utf-8", "replace") for p in part.to_pylist()]
            found = self._encode_together(texts, np.cumsum(pc.binary_length(part).to_numpy()))
            if found is None:
                lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                found = np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))
            ids.append(found[0])
            lengths.append(found[1])
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate(ids)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(lengths))])
        self.blocks = np.concatenate([self.blocks, np.zeros(len(pieces), np.uint16)])

    def _encode_together(self, texts: list[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of all texts and how many each has, told apart by the bytes that ids spell; None if they don't fit.

        One result for many texts takes far less time than one for each.
        """
        if self.spelled is None:
            return None
        whole = self.tokenizer.encode_batch_fast([texts], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(whole.ids, np.uint32)
        places = np.concatenate([[0], np.cumsum(self.spelled[ids])])
        stops = np.searchsorted(places, ends)
        if places[-1] != ends[-1] or (places[stops] != ends).any():
            return None
        return ids, np.diff(stops, prepend=0)

    def pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The block's pieces as numbers of remembered pieces, and where each starts."""
        starts = piece_starts(block)
        places = np.append(starts, len(block.data)).astype(np.int64)
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(block.data)]
        ).dictionary_encode()
        if self._sizes().sum() > self.remembered:
            self._forget()
        numbers = pc.fill_null(pc.index_in(column.dictionary, self.known), -1).to_numpy().astype(np.int64)
        new = numbers < 0
        if new.any():
            numbers[new] = np.arange(len(self.known), len(self.known) + new.sum())
            self._learn(column.dictionary.filter(pa.array(new)))
        self.blocks[numbers] = np.minimum(self.blocks[numbers] + 1, 1000)
        return numbers[column.indices.to_numpy()], starts

    def counts(self, texts: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
        """How often each id below ``size`` occurs in the texts."""
        numbers, _ = self.pieces(as_block(texts))
        times = np.bincount(numbers, minlength=len(self.first) - 1)
        return np.bincount(self.ids, np.repeat(times, np.diff(self.first)), size).astype(np.int64)

    def encode(self, texts: pa.ChunkedArray | pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, ``end_id`` after each text, and where each text starts."""
        block = as_block(texts)
        numbers, starts = self.pieces(block)
        lengths = (self.first[1:] - self.first[:-1])[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        first = ends[np.searchsorted(starts, block.offsets)]
        # An Arrow text column holds less than 2 GB, so places fit 32 bits.
        source = np.repeat((self.first[numbers] - ends[:-1]).astype(np.int32), lengths)
        source += np.arange(ends[-1], dtype=np.int32)
        texts_before = np.arange(len(first))
        ids = np.full(ends[-1] + len(first) - 1, end_id, np.uint32)
        place = np.ones(len(ids), dtype=bool)
        place[first[1:] + texts_before[:-1]] = False
        ids[place] = self.ids[source]
        return ids, first + texts_before


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = Encoder(path)
    return _encoders[path]
