"""Licence notices in texts, found through a positional index of rare words.

Every notice template has postings (word, position).  The rarest words of a
template, by document frequency over the corpus, are its anchors.  A text's
anchor words are looked up and each hit says where the template would start;
starts on which at least two anchors agree are compared word by word, and a label
is given when most of the template's weight is there and its key phrase stands in
place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textblocks import NOT_ALNUM, as_block, find_words, hash_words, text_blocks

#: Phrases whose every place is counted: words that stand consecutively, and their label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices as their licences word them: label, text, key phrase within it.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related rights", "waived all copyright and related"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
]

ANCHORS = 3
LEAST_MATCH = 0.7


def _hashes(text: str) -> np.ndarray:
    block = as_block(pa.array([text]))
    return hash_words(block, find_words(block, NOT_ALNUM))


def _hits(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in a sorted list of hashes, and which they are."""
    # The top 16 bits rule out nearly every other word first.
    rough = np.zeros(1 << 16, dtype=bool)
    rough[wanted >> np.uint64(48)] = True
    places = np.flatnonzero(rough[hashes >> np.uint64(48)])
    found = np.minimum(np.searchsorted(wanted, hashes[places]), len(wanted) - 1)
    same = wanted[found] == hashes[places]
    return places[same], found[same]


def _runs(hashes: np.ndarray, texts: np.ndarray, phrase: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of the starts where the phrase's words stand consecutively in one text."""
    starts = starts[(starts >= 0) & (starts + len(phrase) <= len(hashes))]
    starts = starts[texts[starts] == texts[starts + len(phrase) - 1]]
    for k, word in enumerate(phrase):
        starts = starts[hashes[starts + k] == word]
    return starts


def word_frequencies(frame: DataFrame, text: str = "text", notices: list[tuple[str, str, str]] = NOTICES) -> dict[int, int]:
    """In how many texts each word of the notices occurs, by word hash."""
    wanted = np.unique(np.concatenate([_hashes(t) for _, t, _ in notices]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for table in text_blocks(batches):
            block = as_block(table["text"])
            words = find_words(block, NOT_ALNUM)
            places, found = _hits(hash_words(block, words), wanted)
            texts = np.searchsorted(words.first, places, "right") - 1
            total += np.bincount(np.unique(texts * len(wanted) + found) % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["word", "n"])

    rows = frame.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long")
    totals = {r.word: r.n for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}  # a row per notice word
    return {int(h): int(totals.get(k, 0)) for k, h in enumerate(wanted)}


def scan_licenses(
    frame: DataFrame, text: str = "text", notices: list[tuple[str, str, str]] = NOTICES, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """Add the licence columns to every row, over its whole text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the phrases;
    ``labels`` of phrases and notices; ``score``, the best match (1 for a phrase).  Words are
    runs of ASCII letters, digits and other non-ASCII characters, without case.  A null text
    counts as empty; without a find, places are null, labels empty and the score 0.
    """
    frequencies = word_frequencies(frame, text, notices)
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    source = frame.select(*(c for c in frame.columns if c not in added))
    kinds = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in source.schema)}, {kinds}"
    most = max(frequencies.values(), default=0) + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = [(_hashes(p), label) for p, label in phrases.items()]
        index = []
        for label, notice, key in notices:
            words = _hashes(notice)
            weights = 1 + np.log(np.array([most / (frequencies[int(w)] + 1) for w in words]).clip(1))
            anchors = np.argsort(-weights, kind="stable")[:ANCHORS]
            index.append((label, words, weights / weights.sum(), anchors, _hashes(key)))
        wanted = np.unique(np.concatenate([p[:1] for p, _ in base] + [w[a] for _, w, _, a, _ in index]))
        for table in text_blocks(batches, text):
            block = as_block(table[text])
            words = find_words(block, NOT_ALNUM)
            hashes = hash_words(block, words)
            texts = np.repeat(np.arange(table.num_rows), np.diff(words.first))
            places, found = _hits(hashes, wanted)
            starts = []
            own: list[set[str]] = [set() for _ in range(table.num_rows)]
            for phrase, label in base:
                at = _runs(hashes, texts, phrase, places[wanted[found] == phrase[0]])
                starts.append(at)
                for d in np.unique(texts[at]):
                    own[d].add(label)
            at = np.sort(np.concatenate(starts)).astype(np.int64)
            n_base = np.bincount(texts[at], minlength=table.num_rows)
            ends = np.cumsum(n_base)
            has = n_base > 0
            first = np.full(table.num_rows, -1)
            last = np.full(table.num_rows, -1)
            first[has] = at[(ends - n_base)[has]] - words.first[:-1][has]
            last[has] = at[ends[has] - 1] - words.first[:-1][has]
            base_labels = [",".join(sorted(x)) for x in own]
            score = has.astype(float)
            for label, template, weights, anchors, key in index:
                guesses = np.concatenate([places[wanted[found] == template[a]] - a for a in anchors])
                guesses, votes = np.unique(guesses, return_counts=True)
                guesses = guesses[votes >= min(2, len(anchors))]
                guesses = guesses[(guesses >= 0) & (guesses < len(hashes))]
                reach = np.minimum(guesses[:, None] + np.arange(len(template)), len(hashes) - 1)
                same = (hashes[reach] == template) & (texts[reach] == texts[guesses][:, None])
                match = same @ weights
                shift = next(k for k in range(len(template)) if (template[k : k + len(key)] == key[: len(template) - k]).all())
                placed = np.isin(guesses + shift, _runs(hashes, texts, key, guesses + shift))
                for start, share in zip(guesses[placed & (match >= LEAST_MATCH)], match[placed & (match >= LEAST_MATCH)]):
                    own[texts[start]].add(label)
                    score[texts[start]] = max(score[texts[start]], min(1.0, share))
            columns = [
                pa.array(np.diff(words.first).astype(np.int64)),
                pa.array(n_base.astype(np.int64)),
                pa.array(first, mask=~has),
                pa.array(last, mask=~has),
                pa.array(base_labels, pa.string()),
                pa.array([",".join(sorted(x)) for x in own], pa.string()),
                pa.array(score),
            ]
            for name, column in zip(added, columns):
                table = table.append_column(name, column)
            yield from table.to_batches()

    return source.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
