"""The corpus pipeline, stage by stage, on documents made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.test_corpus import edited, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in is that it was for on are with as at be this have from or".split()


def prose(seed, sentences=12):
    """Sentences of known words and made-up ones, each its own line."""
    made = words(sentences * 8, seed)
    return "\n".join(
        " ".join(w for pair in zip(made[8 * k : 8 * k + 8], COMMON[k % 10 :]) for w in pair).capitalize() + "." for k in range(sentences)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    leaked = " ".join(words(40, 900)) + "."
    passage = "\n".join(" ".join(words(12, 500 + k)).capitalize() + "." for k in range(6))
    texts = {k: prose(k) for k in range(40)}
    texts |= {
        100: edited(texts[3], 20),  # a near copy
        101: texts[4],  # an exact copy
        102: prose(102) + "\n" + passage,
        103: prose(103) + "\n" + passage,
        104: prose(104) + "\n" + leaked,
        105: "",
        106: None,
        107: "short",
        108: "%$#@ " * 300,
    }
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in texts.items()]
    rows += [rows[0], rows[0], (None, prose(200), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), texts


def keys(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=str)


def test_each_stage_does_its_part(spark, folder):
    root, texts = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    steps = dict(pipeline.STAGES)

    good = steps["quality rules"](spark, docs, root)
    assert good.columns == docs.columns
    assert not {105, 106, 107, 108} & set(keys(good)) and {*range(40), 102, 103, 104} <= set(keys(good))

    one = steps["near duplicates"](spark, docs, root)
    assert one.columns == docs.columns
    assert keys(one) == sorted([*range(40), *range(102, 109), None], key=str)  # each repeated row once, copies gone

    clean = steps["shared passages"](spark, docs.where("doc_id IN (102, 103, 105, 106, 107)"), root)
    found = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    assert found[102][0] == texts[102] and found[107] == ("short", 5)
    assert found[103][0].strip() == prose(103) and found[103][1] == len(found[103][0])

    kept = steps["benchmark leaks"](spark, docs, root)
    assert keys(kept) == [k for k in keys(docs) if k != 104]

    packed = steps["packing"](spark, docs.where("doc_id > 100"), root)
    tokens = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in tokens} == set(range(101, 109)) and all(r.n == r["all"] for r in tokens)


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    root, _ = folder
    kept = set(keys(pipeline.run(spark, root)))
    assert {*range(40), 102, 103} <= kept and not {100, 101, 104, 105, 106, 107, 108} & kept
    os.symlink(f"{root}/benchmark.parquet", tmp_path / "benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
