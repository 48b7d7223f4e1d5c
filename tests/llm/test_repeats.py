"""Near duplicates and repeated sequences, against every pair and every window."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from hearth.llm import cleaning, minimisers, passages, repeats, similar
from hearth.llm.components import components
from tests.llm.corpora import documents, texts


def _covered(texts_, size):
    """For each sequence, which of its places a repeated window covers."""
    windows = Counter(tuple(t[i : i + size]) for t in texts_ for i in range(len(t) - size + 1))
    for t in texts_:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if windows[tuple(t[i : i + size])] > 1:
                gone[i : i + size] = b"\1" * size
        yield t, gone


@pytest.mark.parametrize("most", [20_000, 2])  # the second splits every shared minimiser
def test_repeated_words(spark, monkeypatch, most):
    monkeypatch.setattr(minimisers, "MOST", most)
    monkeypatch.setattr(minimisers, "BUCKET_BYTES", 2_000)
    rows = texts()
    split = [(t or "").encode().split() for _, t in rows]
    want = [(len(t), sum(gone), b" ".join(w for w, g in zip(t, gone) if not g).decode()) for t, gone in _covered(split, 12)]
    got = repeats.remove_repeats(documents(spark, rows), size=12, gram=4).select("n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("most", [20_000, 2])
def test_repeated_bytes(spark, monkeypatch, most):
    monkeypatch.setattr(minimisers, "MOST", most)
    monkeypatch.setattr(minimisers, "BUCKET_BYTES", 2_000)
    rows = texts(2)
    want = []
    for text, gone in _covered([(t or "").encode() for _, t in rows], 50):
        n_spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        want.append((len(text), sum(gone), n_spans, bytes(b for b, g in zip(text, gone) if not g)))
    got = passages.remove_passages(documents(spark, rows), size=50, gram=12)
    got = [(*r[:3], bytes(r[3])) for r in map(tuple, got.select("n_bytes", "n_removed", "n_spans", "kept").collect())]
    assert sorted(got) == sorted(want)


def test_a_copy_alone_in_its_part_is_found(spark, monkeypatch):
    monkeypatch.setattr(minimisers, "MOST", 2)  # three copies make two parts
    monkeypatch.setattr(minimisers, "BUCKET_BYTES", 100)  # parts lie in different buckets
    rows = [(3 * i + k, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(30) for k in range(3)]
    got = repeats.remove_repeats(documents(spark, rows), size=12, gram=4).select("n_removed").collect()
    assert [r["n_removed"] for r in got] == [12] * len(rows)


def test_texts_that_repeat_themselves_travel_once():
    for text in (b"a" * 200_000, b"spam " * 40_000):
        found = passages._runs([text], 200, 48)
        strings = [found.packed(run) for run in range(len(found.key))]
        assert sum(map(len, strings)) < 1.1 * len(text) and found.places().sum() > 1
        found = repeats._runs([text.replace(b"a", b"a ")], 35, 8)
        assert sum(len(found.packed(run)) for run in range(len(found.key))) < 2.2 * len(text)


def test_long_texts_that_repeat_themselves(spark):
    docs = documents(spark, [(1, "a" * 3_000_000), (2, "spam " * 300_000), (3, "unlike " + "-=" * 90), (4, "x")])
    assert {r["id"]: r["n_removed"] for r in passages.remove_passages(docs).collect()} == {1: 3_000_000, 2: 1_500_000, 3: 0, 4: 0}
    assert {r["id"]: r["n_removed"] for r in repeats.remove_repeats(docs).collect()} == {1: 0, 2: 300_000, 3: 0, 4: 0}


def _joined(rows):
    """Class and number of links of each row, from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    near = [[j for j, b in enumerate(sets) if 5 * len(a & b) >= 4 * len(a | b)] for a in sets]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in near[i]) for i in range(len(rows))]
    classes = defaultdict(list)
    for i, r in enumerate(root):
        classes[r].append(-(2**63) if rows[i][0] is None else rows[i][0])
    return [(-(2**63) if i is None else i, min(classes[r]), len(n) - 1) for (i, _), r, n in zip(rows, root, near)]


@pytest.mark.parametrize("block", [20_000, 4])  # the second spreads a group over several tasks
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rows = texts(3)
    got = similar.join_similar(documents(spark, rows)).select("id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == sorted(_joined(rows))


def test_one_of_each_class(spark):
    rows = texts(3)
    docs = documents(spark, rows)
    kept = cleaning.one_of_each_class(docs)
    assert kept.columns == docs.columns
    chosen = [-(2**63) if r["doc_id"] is None else r["doc_id"] for r in kept.collect()]
    assert set(chosen) == {c for _, c, _ in _joined(rows)}


def test_components(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 50)]
    edges = spark.createDataFrame([*path, *star, (7, 7)], "a long, b long").repartition(4)
    got = {(r["node"], r["root"]) for r in components(edges).collect()}
    assert got == {(i, 0) for i in range(61)} | {(100 + i, 100) for i in range(50)}


def test_removed_passages_leave_whole_characters(spark):
    docs = documents(spark, [(1, "é" * 300 + "end"), (2, "x" + "é" * 300), (3, None)])
    cleaned = cleaning.without_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in cleaned.collect()} == {1: ("end", 3), 2: ("x", 1), 3: ("", 0)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    for operator in (repeats.remove_repeats, passages.remove_passages, similar.join_similar):
        assert operator(docs).count() == 0


def test_pipeline_stages_return_documents(spark):
    docs = documents(spark, texts())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned = stage(spark, docs, "")
        assert cleaned.columns == docs.columns
        assert cleaned.count() <= docs.count()
