"""How far the sources of a language differ in the words they use.

Every source of a language gives each of the language's common terms a smoothed
share; two sources differ by the sum of the gaps between their shares.  A share
depends only on the source and on how often the term occurs there, its count level,
and most terms of a source have one of few levels.  So the gaps are not summed term
by term: with one indicator column for each source and level, the product of that
matrix with its transpose counts the terms that hold one level in one source and one
in the other, for all pairs of levels at once, and each count is multiplied by the
gap between the two shares.  Terms are dealt into blocks and sources into tiles, so
a task holds one block of terms for two tiles of sources at a time, whatever the size
of the corpus.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.staging import beside, stage
from sensorlake.llm.textblocks import LOWER, as_block, find_words, text_blocks

#: A term belongs to a language if it is in this many of its texts.
MIN_TEXTS = 30
#: How many of a source's own terms are listed.
TOP_TERMS = 50
#: Shares are whole multiples of one in so many; every term counts this much more than it occurs.
UNIT, EXTRA = 1_000_000_000, 5

#: Terms in a block and sources in a tile.
BLOCK_TERMS = 512
TILE_SOURCES = 64

COUNTED = ["lang", "source", "term", "n", "texts"]

#: Bytes that end a term made of ASCII letters and non-ASCII characters.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False


def count_terms(frame: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, texts): how often a term occurs in a source, and in how many texts.

    Nulls count as empty strings.  Each language and source also has a row with a null
    term, so that those without terms are known; its ``texts`` counts all texts.
    """

    def as_rows(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        *names, n, texts = columns
        return pa.RecordBatch.from_arrays([*names, pa.array(n.astype(np.int64)), pa.array(texts.astype(np.int64))], COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches):
            langs, sources = (table[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
            both = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            both, group, size = np.unique(both, return_inverse=True, return_counts=True)
            names = [
                langs.dictionary.take(pa.array(both // len(sources.dictionary))),
                sources.dictionary.take(pa.array(both % len(sources.dictionary))),
            ]
            yield as_rows(*names, pa.nulls(len(both), pa.string()), np.zeros(len(both)), size)

            block = as_block(table["text"])
            words = find_words(block, NOT_LETTER)
            sizes = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int32)
            letters = LOWER[block.data][~NOT_LETTER[block.data]]
            terms = pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(sizes), pa.py_buffer(letters)).dictionary_encode()
            owner = np.repeat(np.arange(table.num_rows), np.diff(words.first))
            # One number for each pair of text and term, then for each pair of group and term.
            kinds = max(1, len(terms.dictionary))
            pairs, n = np.unique(owner * kinds + terms.indices.to_numpy(), return_counts=True)
            places, at = np.unique(group[pairs // kinds] * kinds + pairs % kinds, return_inverse=True)
            own = pa.array(places // kinds)
            texts = np.bincount(at, minlength=len(places))
            yield as_rows(*(x.take(own) for x in names), terms.dictionary.take(pa.array(places % kinds)), np.bincount(at, n, len(places)), texts)

    filled = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (language, "lang"), (source, "source"))]
    counted = frame.select(*filled).mapInArrow(count, "lang string, source string, term string, n long, texts long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: str, total: str) -> F.Column:
    """A term's share, from its count, the count of all terms and the number ``terms`` of terms."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10)) * ({n} + {EXTRA})) DIV ({total} + {EXTRA} * terms)")


def _price(keys: tuple, table: pa.Table) -> pa.Table:
    """Sums of gaps between the sources of two tiles, over one block of terms.

    Rows without a term give a source's share for terms it does not have, and the
    number of terms in the block.
    """
    absent = table.filter(pc.is_null(table["term"]))
    present = table.filter(pc.is_valid(table["term"]))
    tile, number = absent["tile"].to_numpy(), absent["number"].to_numpy()
    column = {s: k for k, s in enumerate(number.tolist())}
    kinds = pc.dictionary_encode(present["term"]).combine_chunks() if present.num_rows else None
    rows = kinds.indices.to_numpy() if kinds is not None else np.zeros(0, np.int64)
    shares = np.tile(absent["share"].to_numpy(), (len(kinds.dictionary) if kinds is not None else 0, 1))
    shares[rows, [column[s] for s in present["number"].to_pylist()]] = present["share"].to_numpy()
    rest = absent["block_terms"][0].as_py() - len(shares)  # terms of the block that none of these sources has

    def indicators(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One column for each source and level, the share it stands for, and where each source's columns start."""
        levels = [np.unique(np.append(shares[:, c], absent["share"][c].as_py())) for c in columns]
        first = np.concatenate([[0], np.cumsum([len(x) for x in levels])])
        ones = np.zeros((len(shares), first[-1]), np.float32)
        for k, c in enumerate(columns):
            ones[np.arange(len(shares)), first[k] + np.searchsorted(levels[k], shares[:, c])] = 1
        return ones, np.concatenate(levels), first

    left, right = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
    right_ones, right_shares, right_first = indicators(right)
    found = []
    for c in left:
        ones, own, _ = indicators(np.array([c]))
        joint = (ones.T @ right_ones).astype(np.int64)  # at most BLOCK_TERMS, so exact
        gaps = (joint * np.abs(own[:, None] - right_shares[None, :])).sum(0)
        missing = rest * np.abs(absent["share"][c].as_py() - absent["share"].to_numpy()[right])
        found.append(np.add.reduceat(gaps, right_first[:-1]) + missing)
    a, b = np.repeat(number[left], len(right)), np.tile(number[right], len(left))
    value = np.concatenate(found)
    if tile.min() != tile.max():  # each pair of tiles comes once
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(value, 2)
    kept = a != b
    return pa.table({"lang": pa.array([keys[0].as_py()] * int(kept.sum()), pa.string()), "a": a[kept], "b": b[kept], "value": value[kept]})


def audit_sources(
    frame: DataFrame,
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    min_texts: int = MIN_TEXTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the other sources of the language by their distance; part ``term``
    ranks the terms that a source uses more than its language does, up to ``top_terms``.
    Equal values rank in the order of their items.  Null languages, sources and texts count
    as empty strings.  A source without terms still has its distances; in a language
    without common terms all distances are 0.  Repeated rows count as often as they stand.
    """
    counts = stage(count_terms(frame, text, language, source), "source-terms")
    every = Window.partitionBy("lang", "term")
    cells = counts.where("term IS NOT NULL").withColumns({
        "in_texts": F.sum("texts").over(every),
        "n_lang": F.sum("n").over(every),
        "first": F.min("source").over(every) == F.col("source"),
    })
    cells = stage(cells.where(F.col("in_texts") >= min_texts).drop("in_texts", "texts"), "common-terms")

    languages = cells.where("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = sources.fillna(0, ["terms", "total", "total_lang"]).withColumn("number", number)
    sources = sources.withColumn("tile", F.expr(f"number DIV {TILE_SOURCES}"))
    sources = sources.withColumn("blocks", F.expr(f"greatest(1, (terms + {BLOCK_TERMS - 1}) DIV {BLOCK_TERMS})"))
    sources = stage(sources, "sources")

    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    priced = cells.join(beside(sources), ["lang", "source"])
    present = priced.select("lang", "number", "tile", block, "term", _share("n", "total").alias("share"), F.lit(None).cast("long").alias("block_terms"))
    sizes = priced.where("first").groupBy("lang", block).agg(F.count("*").alias("block_terms"))
    absent = sources.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    # Without common terms there is nothing to divide by, and nothing to price.
    none = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0)
    absent = absent.join(beside(stage(sizes, "term-blocks")), ["lang", "block"], "left").select(
        "lang", "number", "tile", "block", F.lit(None).cast("string").alias("term"), none.alias("share"), F.coalesce("block_terms", F.lit(0)).alias("block_terms")
    )
    tiles = sources.groupBy("lang").agg((F.max("tile") + 1).alias("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    dealt = present.unionByName(absent).join(beside(tiles), "lang").select("*", other)
    dealt = dealt.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    gaps = dealt.groupBy("lang", "low", "high", "block").applyInArrow(_price, "lang string, a int, b int, value long")
    gaps = gaps.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "number", "source")
    pairs = gaps.join(beside(names.withColumnRenamed("number", "a")), ["lang", "a"])
    pairs = pairs.join(beside(names.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))), ["lang", "b"])

    own = priced.withColumn("value", _share("n", "total") - _share("n_lang", "total_lang")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = own.select("lang", "source", F.col("term").alias("item"), "value").withColumn("rank", F.row_number().over(best))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(best)}).select(columns).unionByName(
        own.where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns)
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
