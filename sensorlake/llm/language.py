"""Language identification by prediction by partial matching over bytes.

Each language has a tree of the byte contexts seen in its training texts, up to
``ORDER`` bytes deep.  The cost of a byte is the code length that partial matching
gives it: its share in the longest known context, or the cost of an escape there
plus its cost in the next shorter one, down to an even share.  The counts are
frozen after training, so costs are laid out as one table per language and a
text's code length is a sum of look-ups.  The shortest code names the language.

Bytes are first mapped to symbols: letters a-z without case, one symbol for all
digits, one for white space, one for other ASCII characters, and each byte above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textblocks import SPACES, Block, as_block, text_blocks

ORDER = 2
UNKNOWN = "und"

_SYMBOLS = np.full(256, 2, np.int32)
_SYMBOLS[SPACES] = 0
_SYMBOLS[48:58] = 1
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(3, 29)
_SYMBOLS[128:] = np.arange(29, 157)
SIZE = 157


def _grams(block: Block) -> np.ndarray:
    """Each byte with the ``ORDER`` before it as one number; a text starts after white space."""
    symbols = _SYMBOLS[block.data]
    grams = symbols.copy()
    for back in range(1, ORDER + 1):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back] if back < len(symbols) else 0
        for k in range(back):
            places = block.offsets[:-1] + k
            before[places[places < block.offsets[1:]]] = 0
        grams += before * np.int32(SIZE**back)
    return grams


def count_contexts(frame: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """(lang, gram, n) over whole texts; at most SIZE ** (ORDER + 1) rows a language.

    Rows without text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for table in text_blocks(batches):
            names = table["lang"].combine_chunks()
            for name in names.unique().to_pylist():
                own = as_block(table.filter(pa.compute.equal(names, name))["text"])
                more = np.bincount(_grams(own), minlength=SIZE ** (ORDER + 1))
                total[name] = total[name] + more if name in total else more
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "gram", "n"]
            )

    taught = frame.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    return taught.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def code_lengths(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits for every symbol after every context, from a language's gram counts."""
    full = np.zeros(SIZE ** (ORDER + 1))
    full[grams] = counts
    bits = np.full(SIZE, np.log2(SIZE))
    for order in range(ORDER + 1):
        seen = full.reshape(-1, SIZE ** (order + 1)).sum(0).reshape(-1, SIZE)
        total = seen.sum(1, keepdims=True)
        kinds = (seen > 0).sum(1, keepdims=True)
        shorter = np.tile(bits.reshape(-1, SIZE), (len(seen) // max(1, bits.size // SIZE), 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            known = np.log2(total + kinds) - np.log2(seen)
            escape = np.log2(total + kinds) - np.log2(kinds)
        bits = np.where(total == 0, shorter, np.where(seen > 0, known, escape + shorter))
    return bits.ravel().astype(np.float32)


def identify(frame: DataFrame, contexts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the text alone.

    ``score`` is the winner's share when code lengths count as likelihoods.  A text that
    is null or has no letter, and every text if nothing was taught, gets ``und`` and 0.
    Equal code lengths go to the first language in alphabetical order.
    """
    spark = frame.sparkSession
    rows = contexts.toArrow()  # bounded: see count_contexts
    names = sorted(rows["lang"].unique().to_pylist())
    tables = []
    for name in names:
        own = rows.filter(pa.compute.equal(rows["lang"], name))
        tables.append(code_lengths(own["gram"].to_numpy(), own["n"].to_numpy()))
    shared = spark.sparkContext.broadcast(tables)
    kept = [c for c in frame.columns if c not in ("lang_pred", "score")]
    source = frame.select(*kept, F.col(text).rlike(r"\p{L}").alias("lang_pred"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in source.schema[:-1])}, lang_pred string, score double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, text):
            block = as_block(table[text])
            grams = _grams(block)
            lengths = np.zeros((len(names) or 1, table.num_rows))
            total = np.zeros(len(grams) + 1)
            for k, bits in enumerate(shared.value):
                np.cumsum(bits[grams], dtype=np.float64, out=total[1:])
                lengths[k] = np.diff(total[block.offsets])
            best = lengths.argmin(0)
            with np.errstate(under="ignore"):
                share = 1 / np.exp2(np.maximum(lengths.min(0) - lengths, -1000)).sum(0)
            lettered = np.array([bool(x) and bool(names) for x in table["lang_pred"].to_pylist()], dtype=bool)
            table = table.drop_columns(["lang_pred"])
            table = table.append_column("lang_pred", pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], pa.string()))
            table = table.append_column("score", pa.array(np.where(lettered, share, 0.0)))
            yield from table.to_batches()

    return source.mapInArrow(predict, schema)


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents teaches nothing."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    contexts = count_contexts(documents.where(~held_out).select("text", "lang"))
    predicted = identify(documents.select("doc_id", "text"), contexts)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
