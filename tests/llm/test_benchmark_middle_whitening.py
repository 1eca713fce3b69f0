"""Benchmark passages, fill-in-the-middle examples and whitened embeddings against plain Python
versions, on small rows that the tests build."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.llm import decontamination, fill_middle, jobs, spectrum, whitening
from loomstat.llm.byte_words import WordHasher
from loomstat.llm.fill_middle import CharacterIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(texts, items):
    """(words, words hit, ids of items) per text, by comparing every window with every other."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    rows = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        rows.append((len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return rows


def overlap_case(seed):
    """Texts of few different words, so that windows repeat, with passages of the items in some."""
    draw = random.Random(seed)

    def some(n, vocabulary=("a", "b", "Ä", "été", "x1", "42", "ß", "Zz")):
        return [draw.choice(vocabulary) for _ in range(n)]

    items = [some(n) for n in (0, 1, 3, 4, 5, 9, 10, 11, 40, 40)]
    items += [items[-1], items[-1][:25] + some(9), some(3) * 8]
    texts = [None, "", " .,", *(" ".join(some(draw.randrange(60))) for _ in range(15))]
    for item in items:
        texts.append(" ".join(some(5) + item + some(5)))
        texts.append("-".join(item).upper().replace("ß".upper(), "ß"))
        texts.append("\n".join(item[:9]))
    ids = [*range(len(items) - 2), None, 3]
    return texts, [(i, " ".join(w)) for i, w in zip(ids, items)] + [(50, None), (3, " ".join(items[3]))]


@pytest.mark.parametrize("seed,block_bytes", [(1, 1 << 20), (2, 100)])
def test_overlap_matches_a_comparison_of_all_windows(spark, seed, block_bytes):
    texts, items = overlap_case(seed)
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)],
                                 "id int, text string, earlier_note string, hits string")
    marked = decontamination.mark_benchmark(
        docs, spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    rows = marked.orderBy("id").collect()
    got = [(r.n_words, sum(h["last"] - h["first"] + 1 for h in r.hits), sorted(r["items"]))
           for r in rows]
    assert got == plain_overlap(texts, items)
    assert [r.text for r in rows] == texts and rows[0].earlier_note == "kept"
    assert all(a["last"] + 1 < b["first"] for r in rows for a, b in zip(r.hits, r.hits[1:]))


def test_long_passage_between_texts_is_found_wherever_it_lies(spark):
    """No window spans two texts, and one long text is hashed in several parts."""
    passage = " ".join(f"p{i}" for i in range(10))
    halves = [passage[:14], passage[15:]]
    long = " ".join(f"w{i}" for i in range(400_000)) + " " + passage + "."
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*halves, long])], "id int, text string"
                                 ).coalesce(1)
    marked = decontamination.mark_benchmark(
        docs, spark.createDataFrame([(7, passage)], "item_id int, text string"))
    rows = marked.orderBy("id").collect()
    assert [len(r.hits) for r in rows] == [0, 0, 1]
    assert rows[2].hits[0] == (400_000, 400_009) and rows[2]["items"] == ["7"]


def test_overlap_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.mark_benchmark(docs, none).first()[2:] == (2, [], [])
    some = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert decontamination.mark_benchmark(docs.where("false"), some).collect() == []


def test_equal_words_alone_have_equal_hashes():
    import pyarrow as pa

    hasher = WordHasher(decontamination._WORD_BYTES, lower=True)
    draw = random.Random(5)
    texts = ["".join(draw.choice("abAB zé\n") for _ in range(draw.randrange(80))) for _ in range(300)]
    words = hasher(pa.array(texts))
    plain = [w for t in texts for w in words_of(t)]
    assert words.counts.tolist() == [len(words_of(t)) for t in texts]
    assert len(set(zip(plain, words.hashes.tolist()))) == len(set(plain)) == len(set(words.hashes.tolist()))


# --- fill in the middle ---------------------------------------------------------------------------

MIDDLE_TEXTS = [None, "", "a", "é", "plain text " * 30, "äöü€😀" * 40, "a <P> mark", "<S", "M>", "<<P<S<M",
                "mixed 😀 and plain é" * 500]


def plain_example(key, text):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middle_examples_match_plain_strings_and_restore_the_text(spark):
    rows = [(i, MIDDLE_TEXTS[i % len(MIDDLE_TEXTS)], "old") for i in range(220)] + [(None, "no id", "old")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n string")
    made = fill_middle.restore_text(fill_middle.fill_in_middle(docs)).collect()
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"} and len(made) == len(rows)
    assert fill_middle.fill_in_middle(docs.where("false")).collect() == []


@pytest.mark.parametrize("text", ["", "abc", "é", "aé€😀z" * 7, "😀" * 5])
def test_character_index_converts_both_ways(text):
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:c].encode()) for c in chars])
    assert (index.to_bytes(chars) == at).all() and (index.to_chars(at) == chars).all()


# --- whitening ------------------------------------------------------------------------------------

@pytest.mark.parametrize("eigenvalues", [
    [9, 8.9999, 3, 1, 0.5], [5, 5, 5, 2, 2, 1], [1e9, 1, 1e-3], [4], [2, 1, 0, 0], [3] * 30])
def test_sliced_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(eigenvalues),) * 2))
    matrix = basis * eigenvalues @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = spectrum.leading_eigenpairs(matrix, 16)
    want = [e for e in sorted(eigenvalues, reverse=True) if e][:16]
    assert np.allclose(values, want, rtol=0, atol=1e-13 * sum(eigenvalues))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-13 * sum(eigenvalues))
    for shift in (0.7, 2.5, 6):
        assert spectrum.count_below(matrix, shift) == sum(e < shift for e in eigenvalues)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1000).round(3)
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    rows += [(900, vectors[0].tolist(), "again")] * 40  # copies count once in the fit
    odd = [(901, None), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6),
           (905, []), (906, [1.0, 2.0])]
    df = spark.createDataFrame(rows + [(*r, "odd") for r in odd],
                               "vec_id bigint, embedding array<double>, component string").repartition(20)
    made = whitening.whiten(df, components=4).collect()
    x = {i: np.floor(v * 64).astype(int) + 1_000_000 for i, v in enumerate(vectors)} | {
        900: np.floor(vectors[0] * 64).astype(int) + 1_000_000}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(made) == 4 * (300 + 40) and {r.n for r in made} == {n}
    signs = {}
    for r in made:
        along = basis[:, -r.component]
        want = float((x[r.vec_id] - sums / n) @ along / values[-r.component] ** 0.5)
        if r.vec_id == 7:
            signs[r.component] = np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-8
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert r.identity_error < 1e-9
    for r in made:
        want = float((x[r.vec_id] - sums / n) @ basis[:, -r.component] / values[-r.component] ** 0.5)
        assert abs(want * signs[r.component] - r.whitened) < 1e-8


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<float>")
    assert whitening.whiten(same).collect() == []
    assert whitening.whiten(same.where("false")).collect() == []


def test_sums_do_not_depend_on_the_number_of_tasks(spark):
    numbers = spark.range(500).select(F.array("id", F.col("id") % 7).alias("x"))
    for tasks in (1, 3, 40):
        total = whitening.sum_over(numbers.repartition(tasks), lambda x: x.T @ x)
        assert total.tolist() == [[sum(i * i for i in range(500)), sum(i * (i % 7) for i in range(500))],
                                  [sum(i * (i % 7) for i in range(500)), sum((i % 7) ** 2 for i in range(500))]]


def test_jobs_on_the_landing_tables(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    overlap = jobs.benchmark_overlap(spark, small_dir).collect()
    want = dict(zip(docs, plain_overlap(docs.values(), items)))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in overlap} == {
        i: (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
        for i, (n, hit, found) in want.items()}
    assert any(r.contaminated for r in overlap)
    for r in jobs.middle_examples(spark, small_dir).collect():
        text = docs[r.doc_id] or ""
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(plain_example(r.doc_id, text)[4].encode()).hexdigest()
    white = jobs.whitened_embeddings(spark, small_dir)
    assert white.agg(F.max("identity_error"), F.max("component")).first()[1] == 16
    assert white.first().identity_error < 1e-4
