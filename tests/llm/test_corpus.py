"""Each corpus operator against a plain computation, on rows made up for the tests, odd ones included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorlake import session
from sensorlake.llm import (
    decontamination,
    language,
    licenses,
    packing,
    passages,
    quality,
    similarity,
    tokencounts,
    tokenfiles,
    tokens,
    urls,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "der", "fil", "gor", "hem", "tus")]


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n)]


def edited(text, *places):
    parts = text.split(" ")
    for p in places:
        parts[p] = "changed" + str(p)
    return " ".join(parts)


BASE = " ".join(words(120, 1))
ODD = [None, "", "  \n\t ", "one", "two words", "é ß 日本語", "x" * 5000, "a  b   c \n\n d e", "it's <|endoftext|> 12,5!"]
TEXTS = [
    BASE,
    BASE,
    BASE.upper(),
    edited(BASE, 50),
    edited(BASE, 50, 90),
    edited(BASE, 50, 90, 20),
    edited(BASE, 3, 30, 60, 100),
    " ".join(words(120, 2)),
    "one",
    *ODD,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "en" if k % 2 else None, "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def shingle_set(text):
    found = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_similar_texts_match_all_pairs(documents, empty):
    sets = [shingle_set(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_texts(documents).collect()}
    assert got == {k: (len(s), component[k]) for k, s in enumerate(sets)}
    assert similarity.similar_texts(empty).count() == 0


def test_repeated_passages_go_but_for_the_first(spark):
    shared = " ".join(words(20, 5)) + ". " + " ".join(words(35, 6)) + "."
    own = [" ".join(words(40, 10 + k)) + ".\n" for k in range(3)]
    rows = [(1, own[0] + shared), (2, own[1] + shared + "\n" + own[2]), (3, own[2]), (4, None), (5, ""), (None, shared)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in passages.remove_repeats(frame).collect()}
    assert got == {1: (rows[0][1], 0), 2: (own[1] + own[2], 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (shared, 0)}
    assert passages.remove_repeats(frame.limit(0)).count() == 0


def test_repeated_passages_may_start_and_end_inside_sentences(spark):
    def text(seed, n):
        run = words(60, 77)[:n]  # 20 words end a sentence, 15 are one, the others open the next
        middle = " ".join(run[:20]) + ". " + " ".join(run[20:35]) + ". " + " ".join(run[35:])
        return " ".join(words(9, seed)) + " " + middle + " " + " ".join(words(9, seed + 1)) + "."

    rows = [(1, text(300, 60)), (2, text(310, 60)), (3, text(320, 50)), (4, text(330, 49)), (5, " ".join(words(50, 5)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in passages.remove_repeats(frame).collect()}
    sentence = " ".join(words(60, 77)[20:35]) + ". "
    assert got == {k: (t.replace(sentence, ""), 1) if k in (2, 3) else (t, 0) for k, t in rows}


def test_spans_that_do_not_repeat_are_not_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "work_dir", lambda _, name: str(tmp_path / name))
    rows = [(k, ". ".join(" ".join(words(12, 50 * k + n)) for n in range(30))) for k in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert passages.remove_repeats(frame).where("n_removed > 0").count() == 0
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert stored < sum(len(text) for _, text in rows) / 50


def test_places_after_an_equal_span_match_a_plain_search():
    rng = np.random.default_rng(3)
    for size in (0, 1, 400):
        keys = rng.integers(1, 15, 20)  # some texts share a key
        texts, a, codes = rng.integers(0, 20, size), rng.integers(0, 5, size), rng.integers(0, 40, size).astype(np.uint64)
        b = a + rng.integers(0, 3, size)
        first, later = passages.split_later(keys, texts, a, b, codes)
        places = list(zip(codes.tolist(), keys[texts].tolist(), a.tolist()))
        lowest = {code: min(p for p in places if p[0] == code) for code in codes.tolist()}
        assert sorted(first) == [k for k, p in enumerate(places) if p == lowest[p[0]]]
        covers = [(texts[k], a[k], b[k]) for k in later]
        assert len(covers) == len(set(covers))
        assert set(covers) == {(texts[k], a[k], b[k]) for k, p in enumerate(places) if p != lowest[p[0]]}


def test_leaks_are_found_and_clean_texts_are_not(spark):
    items = [" ".join(words(n, 100 + n)) for n in (14, 37, 59)]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    around = " ".join(words(80, 7))
    rows = [(k, f"{around}, {t.upper()}! {around}") for k, t in enumerate(items)]
    rows += [(5, around), (6, None), (7, ""), (8, "too short"), (9, items[1]), (9, items[1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontamination.find_leaks(frame, bench).collect()}
    assert got == {(0, 0, 80), (1, 1, 80), (2, 2, 80), (9, 1, 0)}
    assert decontamination.find_leaks(frame, bench.limit(0)).count() == 0
    assert decontamination.find_leaks(frame.limit(0), bench).count() == 0


def test_leaks_with_edits_match_a_comparison_of_all_windows(spark):
    rng = random.Random(4)
    items = [" ".join(words(n, 1000 * n + k)) for n in (15, 38, 59) for k in range(30)]
    texts = []
    for text in items:
        n = len(text.split(" "))
        changed = range(n - n // 12, n) if rng.random() < 0.7 else rng.sample(range(n), rng.randint(1, 3))
        texts.append(" ".join(words(9, len(texts))) + " " + edited(text, *changed) + " " + " ".join(words(9, 500 + len(texts))))

    def matches(text, item):
        size, found = len(item.split(" ")), text.split(" ")
        b = shingle_set(item)
        windows = (shingle_set(" ".join(found[k : k + size])) for k in range(len(found) - size + 1))
        return any(len(a & b) >= 0.8 * len(a | b) for a in windows)

    want = {(k, k) for k, (text, item) in enumerate(zip(texts, items)) if matches(text, item)}
    assert 60 < len(want) < len(items)
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, bench).collect()} == want


def test_all_texts_of_an_item_id_are_searched(spark):
    items = [" ".join(words(20, 200 + k)) for k in range(6)]
    ids = [1, 1, 1, None, None, 2]
    bench = spark.createDataFrame([*zip(ids, items), (1, items[0])], "item_id long, text string")
    frame = spark.createDataFrame([*enumerate(items)], "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.similarity) for r in decontamination.find_leaks(frame, bench).collect())
    assert got == [(k, i, 1.0) for k, i in enumerate(ids)]


def test_quality_counts_match_a_plain_count(documents, empty):
    got = {r.doc_id: r for r in quality.judge_quality(documents).where("doc_id >= 0").collect()}
    for k, text in enumerate(TEXTS):
        text = text or ""
        found = WORD.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(found) < 50 or 2 * len(covered) > len(found))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_many_repeated_windows_are_counted(spark):
    text = "\n".join([" ".join(words(30, 3))] * 3 + [" ".join(words(30, 4))])
    row = quality.judge_quality(spark.createDataFrame([(1, text, None)], "doc_id long, text string, lang string")).first()
    assert (row.n_repeat_words, row.n_dup_lines, row.base_failed) == (90, 2, True)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    return path, lambda text, end: np.array(model.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_packing_places_every_id_once(documents, empty):
    path, encode = tokenizer("word_bpe_49k.json")
    limits = {"length": 64, "max_segments": 3, "max_loss_tokens": 50, "slack": 2}
    rows = packing.pack_texts(documents, path, **limits).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == k)
        assert b"".join(data for _, data in pieces) == encode(text, 1).tobytes()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed)])[:-1].tolist()
        assert len(placed) <= 3 and sum(n for _, n in placed) <= 50
    assert packing.pack_texts(empty, path).count() == 0


def test_token_files_round_trip(spark, documents, empty, tmp_path):
    path, encode = tokenizer("byte_bpe_50k.json")
    tokenfiles.write_token_files(documents, str(tmp_path / "a"), path, end_id=0)
    start = 0
    for r, text in zip(sorted(tokenfiles.read_token_files(spark, str(tmp_path / "a")).collect()), TEXTS, strict=True):
        want = encode(text, 0)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(want), want.tobytes())
        start += len(want)
    tokenfiles.write_token_files(empty, str(tmp_path / "b"), path, end_id=0)
    assert tokenfiles.read_token_files(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_take_bounded_memory(name):
    path, encode = tokenizer(name)
    run = tokens.Encoder(path, remembered=50_000)
    for seed in range(12):
        # Without spaces, so every text is one long piece; the last ones come again.
        texts = ["x".join(words(60, 100 * seed + k)) for k in range(40)] + ["short words, é and \u00a0 more", "", None]
        ids, first = run.encode(pa.array(texts), 1)
        assert ids.tobytes() == b"".join(encode(t, 1).tobytes() for t in texts)
        assert len(first) == len(texts) + 1
        assert run.known.nbytes < 100_000  # one block's pieces, and what was remembered before


@pytest.mark.parametrize("count", [0, 1, 63, 5000, 300_000])
def test_coder_starts_at_every_checkpoint(count, monkeypatch):
    monkeypatch.setattr(tokenfiles, "LANES", 64)
    ids = np.random.default_rng(count).geometric(0.01, count).astype(np.uint32)
    table = tokenfiles.scale_counts(np.bincount(ids, minlength=10)).tobytes()
    coded, checkpoints = tokenfiles.code(ids, table)
    whole = tokenfiles.decode(coded, checkpoints, count, table)
    assert zlib.crc32(whole) == zlib.crc32(ids)
    parts = int(np.frombuffer(checkpoints, "<u8")[1])
    pieces = [tokenfiles.decode(coded, checkpoints, count, table, part) for part in range(parts)]
    assert np.array_equal(np.concatenate([whole[:0], *pieces]), ids)


def test_token_counts_match_a_search_over_each_word(spark, documents, monkeypatch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = tokencounts.piece_vocabulary(model)
    scores = dict(zip(pieces.hashes.tolist(), pieces.scores.tolist()))

    def count(word):
        data, best = b" " + word.encode(), [(0.0, 0)]
        for end in range(1, len(data) + 1):
            options = [(best[-1][0] + pieces.other, best[-1][1] + 1)]
            for size in range(1, min(end, pieces.longest) + 1):
                score = scores.get(int(tokencounts._hash([data[end - size : end]])[0]))
                if score is not None:
                    options.append((best[end - size][0] + score, best[end - size][1] + 1))
            best.append(max(options, key=lambda x: x[0]))
        return best[-1][1]

    runs = ["".join(words(n, n)) for n in (60, 200)] + ["日本語の文章は空白なしで続く。" * 20]
    rows = documents.select("text").union(spark.createDataFrame([(f"a {r} b",) for r in runs], "text string"))
    for r in tokencounts.count_tokens(rows, model).collect():
        assert r.n_tokens == sum(count(w) for w in WORD.findall(r.text or "")), r.text
    monkeypatch.setattr(tokencounts, "PART_BYTES", 100)
    for run in runs:
        assert tokencounts.count_long_word_tokens(np.frombuffer(run.encode(), np.uint8), pieces) == count(run)


def test_urls_follow_rules_and_learn_the_rest(spark):
    links = [
        ("https://WWW.Example.com/en/1?x=/net/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/1#a", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("http://a.b.net/fr/", "a.b.net", "/fr/", "net/fr/", "block"),
        ("http://a.com", "a.com", "", None, None),
        ("//a.com/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    frame = spark.createDataFrame([(k, x[0], "clash") for k, x in enumerate(links)], "page_id long, url string, length string")
    for r in urls.judge_urls(frame).collect():
        assert (r.host, r.path, r.rule) == links[r.page_id][1:4]
        assert r.verdict == links[r.page_id][4] or r.rule is None and r.verdict in ("allow", "block")
    assert urls.judge_urls(frame.limit(0)).count() == 0


def test_urls_are_judged_by_hosts_outside_the_training_rows(spark, monkeypatch):
    monkeypatch.setattr(urls, "TRAINING_ROWS", 20)
    hosts = {f"s{k}.org": "block" if k % 2 else "allow" for k in range(10, 34)}
    links = [(f"http://{h}/r/{k}", v) for h, v in hosts.items() for k in range(5)] + [(f"http://{h}/q/7", v) for h, v in hosts.items()]
    frame = spark.createDataFrame(links, "url string, want string")
    judged = urls.judge_urls(frame, rules={f"{h}/r/": v for h, v in hosts.items()})
    assert judged.count() == len(links)
    assert judged.where("verdict != want").count() == 0


def test_licences(spark, empty):
    rows = [
        (0, "Some code. Licensed under CC BY-NC 4.0. All rights reserved."),
        (1, "Released under the MIT License."),
        (2, "The MIT team has a licence to cook, all rights are reserved"),
        (3, "GNU General Public License, general public license"),
        (4, None),
        (5, ""),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[2:8] for r in licenses.scan_licenses(frame).collect()}
    assert got == {
        0: (12, 2, 4, 9, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved"),
        1: (5, 0, None, None, "", "mit"),
        2: (12, 0, None, None, "", ""),
        3: (7, 2, 1, 4, "gpl", "gpl"),
        4: (0, 0, None, None, "", ""),
        5: (0, 0, None, None, "", ""),
    }
    assert licenses.scan_licenses(empty).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.held_out_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_texts_without_letters_have_no_language(documents, empty):
    contexts = language.count_contexts(documents)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(documents, contexts).collect()}
    for k, text in enumerate(TEXTS):
        assert got[k] == (("en", 1.0) if any(c.isalpha() for c in text or "") else ("und", 0.0))
    assert language.identify(empty, language.count_contexts(empty)).count() == 0


def test_merged_spans_cover_the_same_sentences():
    import random

    import pyarrow as pa

    from sensorlake.llm.passages import merge_spans

    rng = random.Random(5)
    rows = [[{"a": a, "b": a + rng.randint(0, 6)} for a in rng.choices(range(60), k=rng.randint(0, 9))] for _ in range(200)]
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    merged = merge_spans(pa.array(rows, kind)).to_pylist()

    def covered(spans):
        return {k for x in spans for k in range(x["a"], x["b"] + 1)}

    assert [covered(r) for r in merged] == [covered(r) for r in rows]
    assert all(x["b"] + 1 < y["a"] for r in merged for x, y in zip(r, r[1:]))
    assert merge_spans(pa.array([[], []], kind)).to_pylist() == [[], []]
