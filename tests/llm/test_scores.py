"""Toxicity scores, source divergence and hard negatives on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import divergence, negatives, toxicity
from tests.llm.test_corpus import ODD, words

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.fixture(scope="module")
def judged(spark):
    """Texts of which every fourth holds one of three made-up insults somewhere."""
    rng = random.Random(7)
    rows = []
    for k in range(900):
        text = words(rng.randint(5, 60), k)
        if k % 4 == 0:
            text.insert(rng.randrange(len(text) + 1), rng.choice(["grobian", "Wicht", "tropf"]))
        rows.append((k, " ".join(text), int(k % 4 == 0), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string").repartition(4)


def test_toxic_texts_are_told_from_others(spark, judged):
    taught = judged.where("doc_id % 3 != 0").select("doc_id", "text")
    weights = toxicity.learn_weights(taught, judged.select("doc_id", "toxic"))
    assert 0 < weights.count() < 2000
    scored = toxicity.score_texts(judged.withColumn("score", F.lit("old")), weights)
    assert scored.columns == ["doc_id", "text", "toxic", "label", "score"]
    held_out = [(r.toxic, r.score) for r in scored.where("doc_id % 3 = 0").collect()]
    assert all((score >= 0.7) == bool(toxic) for toxic, score in held_out)


def test_odd_texts_get_a_score_and_nothing_taught_gives_even_odds(spark, judged):
    odd = spark.createDataFrame([(k, t) for k, t in enumerate(ODD * 2)], "doc_id long, text string")
    none = spark.createDataFrame([(None, 1), (1, None), (5000, 1)], "doc_id long, toxic int")
    weights = toxicity.learn_weights(odd, none)
    scores = [r.score for r in toxicity.score_texts(odd, weights).collect()]
    assert scores == [0.5] * len(scores)
    weights = toxicity.learn_weights(judged, judged)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(odd, weights).collect()}
    assert len(scores) == len(ODD) * 2 and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2]  # null, empty and blank texts
    assert toxicity.score_texts(odd.limit(0), weights).count() == 0


def plain_audit(rows, min_texts, top):
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(text or ""))
        texts[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    out = []
    for lang, seen in texts.items():
        kept = [w for w, n in seen.items() if n >= min_texts]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(whole[w] - p[w], w.encode()) for w in kept if groups[s][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "tile"), [(512, 64), (3, 2)])
def test_source_audit_matches_python(spark, monkeypatch, block, tile):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    rng = random.Random(3)
    sources = [None, "", "a", "é", "b c", "hot", "hot", "hot"]
    rows = [(" ".join(words(rng.randint(1, 30), k)), rng.choice(["en", "de", None]), rng.choice(sources)) for k in range(120)]
    rows += [(t, "en", "odd") for t in ODD] + [("Ä1Ab AB_ab", "x", "one"), (None, "x", "two"), ("", "y", "only")] + [("same words", "en", "a")] * 20
    frame = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "text string, lang string, source string, term long").repartition(3)
    got = sorted(tuple(r) for r in divergence.audit_sources(frame, min_texts=5, top_terms=7).collect())
    assert got == plain_audit(rows, 5, 7)
    assert divergence.audit_sources(frame.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    sound = [(k, [math.floor(256 * x) for x in v], c) for k, v, c in rows
             if k is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for key, vector, label in sound:
        if not anchors(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, c) for k, v, c in sound)
        for positive, k, _ in [s for s in scored if s[2] == label and s[1] != key][:5]:
            fits = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(key, k, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("anchor_bytes", [32 << 20, 200])
def test_hard_negatives_match_all_scores(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(negatives, "WINDOW_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(k, [float(x) for x in centres[k % 6] + rng.normal(size=8) * 0.4], int(rng.integers(0, 3))) for k in range(300)]
    same = rows[10][1]
    rows += [(k, same, k % 3) for k in range(300, 340)]  # many rows share one vector
    rows += [(400, None, 1), (401, same, None), (402, [1.0, None], 1), (403, [float("nan")] * 8, 1), (404, [float("-inf")] * 8, 2),
             (405, [], 1), (406, [0.0] * 8, 0), (407, [9.0, 1.0], 2), (None, same, 1), (410, [1e4] * 8, 0)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string").repartition(3)
    got = sorted(tuple(r) for r in negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_negatives(rows, lambda k: k % 10 == 0) and got
    assert negatives.mine_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_negatives(frame, F.lit(False)).count() == 0
