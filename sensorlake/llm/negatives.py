"""Hard negatives: for an anchor and a row of its class, the closest rows of other classes.

Scores are inner products of whole-number vectors.  Every row is stored with its
angles to a few reference directions.  By the triangle inequality two vectors are at
least as far apart as their angles to any reference differ, and at most as far as
those angles add up to.  Rows are sorted by class and angle and scored in windows of
neighbours: the window's ranges of angles and lengths bound the scores that an anchor
can reach in it, and only windows whose bounds meet what the anchor still looks for
are scored.  The bounds allow for rounding, so no row is lost.

Anchors come in blocks of a bounded number of bytes.  Each block is broadcast and
passes over all rows once for its positives and once for its negatives; a task hands
on only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.staging import partitions, stage

#: Components are multiplied by this and rounded down.
SCALE = 256
REFERENCES = 16
WINDOW_ROWS = 256
#: Anchors are broadcast in blocks of about so many bytes of vectors.
ANCHOR_BYTES = 32 << 20

_MEASURED = "id long, label long, vector array<double>, norm double, angles array<double>, nearest int, angle double"


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values, sizes = lists.flatten().to_numpy(False), np.diff(lists.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _measure(width: int, directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with their whole-number vectors, lengths and angles to the reference directions."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(SCALE * _matrix(batch["vector"], width).astype(np.float64))
            norms = np.linalg.norm(vectors, axis=1)
            angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))
            nearest = angles.argmin(1)
            columns = [batch["id"], batch["label"], _lists(vectors), pa.array(norms), _lists(angles)]
            columns += [pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(angles)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "norm", "angles", "nearest", "angle"])

    return measure


class _Best:
    """The ``k`` highest scores found for each query; ties go to the smaller id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors, k  # a query's floor rises to its k-th best score
        self.found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        self.new: list[list[np.ndarray]] = []

    def add(self, *found: np.ndarray) -> None:
        self.new.append(list(found))
        if sum(len(x[0]) for x in self.new) > 1 << 18:
            self.settle()

    def settle(self) -> list[np.ndarray]:
        query, score, key = (np.concatenate(x) for x in zip(self.found, *self.new))
        order = np.lexsort((key, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.floors.ravel()[query[last]] = score[order][last]
        kept = place < self.k
        self.found, self.new = [query[kept], score[order][kept], key[order][kept]], []
        return self.found


def _search(
    rows: DataFrame, anchors: pa.Table, width: int, k: int, same: bool, floors: np.ndarray, ceilings: np.ndarray
) -> DataFrame:
    """(anchor, query, id, score): each task's ``k`` best rows for every query of every anchor.

    Column q of ``floors`` and ``ceilings`` bounds the scores that query q of an anchor
    accepts.  ``same`` takes other rows of the anchor's class, else rows of other classes.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, floors, ceilings))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, floors, ceilings = shared.value
        best = _Best(floors.copy(), k)
        keys, labels, norms = (anchors[c].to_numpy() for c in ("id", "label", "norm"))
        vectors, angles = _matrix(anchors["vector"], width), _matrix(anchors["angles"], REFERENCES)
        for table in _regrouped(batches):
            own_keys, own_labels, own_norms = (table[c].to_numpy() for c in ("id", "label", "norm"))
            own_vectors, own_angles = _matrix(table["vector"], width), _matrix(table["angles"], REFERENCES)
            # Sums of whole numbers are exact in 24 bits of a float, else in 53 of a double.
            exact = np.float32 if norms.max() * own_norms.max() < 1 << 24 else np.float64
            left, right = vectors.astype(exact), own_vectors.astype(exact)
            for start in range(0, table.num_rows, WINDOW_ROWS):
                w = slice(start, start + WINDOW_ROWS)
                low, high, short, long = own_angles[w].min(0), own_angles[w].max(0), own_norms[w].min(), own_norms[w].max()
                apart = np.cos(np.maximum(np.maximum(low - angles, angles - high).max(1), 0))
                together = np.cos(np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low).min(1), np.pi))
                slack = 1 + 1e-6 * norms * long
                upper = norms * np.where(apart > 0, long, short) * apart + slack
                lower = norms * np.where(together > 0, short, long) * together - slack
                open_ = ((upper[:, None] >= best.floors) & (lower[:, None] <= ceilings)).any(1)
                first, last = own_labels[w].min(), own_labels[w].max()
                open_ &= (labels >= first) & (labels <= last) if same else (labels != first) | (labels != last)
                chosen = np.flatnonzero(open_)
                if not len(chosen):
                    continue
                scores = left[chosen] @ right[w].T
                fits = (labels[chosen, None] == own_labels[w]) == same
                if same:
                    fits &= keys[chosen, None] != own_keys[w]
                for q in range(floors.shape[1]):
                    i, j = np.nonzero(fits & (scores >= best.floors[chosen, q, None]) & (scores <= ceilings[chosen, q, None]))
                    best.add(chosen[i] * floors.shape[1] + q, scores[i, j].astype(np.float64), own_keys[w][j])
        query, score, key = best.settle()
        limit = 2.0**62
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys[query // floors.shape[1]], query % floors.shape[1], key, np.clip(score, -limit, limit).astype(np.int64))],
            ["anchor", "query", "id", "score"],
        )

    return rows.mapInArrow(search, "anchor long, query long, id long, score long")


def _regrouped(batches: Iterator[pa.RecordBatch], rows: int = 16 * WINDOW_ROWS) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, but for the last, whatever the session's batch size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """Each key's ``k`` best rows over all tasks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    frame: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` tells which rows are anchors.  An anchor's positives are its best other rows
    of the same label.  For each, the best rows of other labels follow whose score is from
    ``low`` to ``high`` percent of the positive's; a positive without such rows gives none,
    and so does one with a negative score.  Equal scores go to the smaller key.

    Rows take no part if their label or vector is null or a component is null, infinite or
    not a number.  Shorter vectors count as filled up with zeros.  Rows that repeat a key
    count as often as they stand, but an anchor's key gives one anchor, the row with the
    smallest label and vector, and never its own positive.  Scores are exact up to 2 ** 53.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than all
    rows = frame.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor"))
    sizes = rows.agg(F.max(F.size("vector")).alias("width"), F.count_if("anchor").alias("anchors")).first()
    width = max(1, sizes["width"] or 0)

    sample = _matrix(rows.orderBy(F.xxhash64("vector"), "id").limit(REFERENCES).select("vector").toArrow()["vector"], width)
    sample = np.vstack([sample, np.zeros((REFERENCES - len(sample), width))])
    directions = sample / np.maximum(np.linalg.norm(sample, axis=1), 1e-300)[:, None]
    measure = _measure(width, directions)
    order = ["label", "nearest", "angle", "id"]  # the id splits a vector that many rows share
    stored = rows.drop("anchor").mapInArrow(measure, _MEASURED).repartitionByRange(partitions(frame), *order)
    stored = stage(stored.sortWithinPartitions(*order).drop("nearest", "angle"), "measured-vectors")

    single = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    single = stage(single.mapInArrow(measure, _MEASURED).drop("nearest", "angle"), "anchors")
    blocks = -(-sizes["anchors"] * width * 8 // ANCHOR_BYTES)
    found = []
    for block in range(blocks):
        own = single.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()  # about ANCHOR_BYTES
        if not own.num_rows:
            continue
        anyhow = np.full((own.num_rows, 1), np.inf)
        near = _ranked(_search(stored, own, width, positives, True, -anyhow, anyhow), positives, "anchor").toArrow()
        # A positive's score bounds the scores of its negatives; unused places accept none.
        keys = own["id"].to_numpy()
        by_key = np.argsort(keys)
        place = by_key[np.searchsorted(keys, near["anchor"].to_numpy(), sorter=by_key)], near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        floors, ceilings = np.full((own.num_rows, positives), np.inf), np.full((own.num_rows, positives), -np.inf)
        floors[place], ceilings[place] = -(-low * score // 100), high * score // 100
        pairs = frame.sparkSession.createDataFrame(
            near.select(["anchor", "id", "score", "rank"]).rename_columns(["anchor", "positive_id", "positive_score", "query"])
        )
        hard = _ranked(_search(stored, own, width, negatives, False, floors, ceilings), negatives, "anchor", "query")
        found.append(stage(hard.join(F.broadcast(pairs.withColumn("query", F.col("query") - 1)), ["anchor", "query"]), "negatives"))
    if not found:
        return frame.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
