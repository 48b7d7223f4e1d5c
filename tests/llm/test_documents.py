"""Operators on single documents and lines, against plain loops of their rules."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from hearth.llm import cleaning, copies, lines, quality
from tests.llm.corpora import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(spark):
    rows = texts()
    judged = quality.judge(documents(spark, rows))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = sorted(map(tuple, judged.select("doc.doc_id", *names).collect()), key=repr)
    want = []
    for i, text in rows:
        words, with_word = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k : k + 3])].append(k)
        covered = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        n, r = len(words), len(covered)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want.append((i, n, sum(map(len, words)), symbols, len(with_word) - len(set(with_word)), r, n < 50 or 100 * r > 50 * n))
    assert got == sorted(want, key=repr)


def test_quality_keeps_prose_and_all_columns(spark):
    long = " ".join(f"the house{i} of a friend{i} is by{i} the sea{i} and" for i in range(20))
    symbols = " ".join(f"item{i} | ### <b>" for i in range(80))
    docs = documents(spark, [(1, long), (2, symbols), (3, "too short"), (4, None)])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_windows_are_repeated_only_if_their_whole_hashes_are(spark):
    hashes = [7, 8, 9, 7, 5, 6, 4, 5 + (1 << 62)]  # made up: the last differs from another in a high bit alone
    windows = spark.createDataFrame([(hashes,)], "windows array<long>")
    assert windows.select(quality._repeated_words(F.col("windows"))).first()[0] == 6


def test_stop_words_count_in_any_case_and_only_where_they_are_known(spark):
    text = lambda *stops: " ".join(f"{stop} casa{i} verde{i} junto{i} mar{i}" for i in range(20) for stop in stops[i % len(stops) :][:1])
    rows = [(1, text("De", "Las,", "«Una")), (2, text("THE", "AND")), (3, text("talo")), (4, text("talo")), (5, text("talo"))]
    languages = F.create_map(*[F.lit(x) for pair in {1: "es", 2: "en-GB", 3: "fi", 4: "es"}.items() for x in pair])
    docs = documents(spark, rows).withColumn("lang", languages[F.col("doc_id").cast("int")])
    assert sorted(r["doc_id"] for r in quality.keep_good(docs).collect()) == [1, 2, 3]


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _without_lines(rows):
    order = lambda i: -(2**63) if i is None else i
    first: dict[str, int] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[_key(line)] = min(first.get(_key(line), order(i)), order(i))
    for i, text in rows:
        found = (text or "").split("\n")
        stays = [x for x in found if len(_key(x)) < 10 or first[_key(x)] == order(i)]
        yield i, len(found), len(found) - len(stays), "\n".join(stays)


def test_line_dedup(spark):
    rows = texts()
    left = lines.drop_repeated_lines(documents(spark, rows))
    got = [(None if r["id"] == -(2**63) else r["id"], r["n_lines"], r["n_dropped"], r["kept"]) for r in left.collect()]
    assert sorted(got, key=repr) == sorted(_without_lines(rows), key=repr)


def test_line_dedup_keeps_the_columns(spark):
    rows = texts()
    docs = documents(spark, rows)
    cleaned = cleaning.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.dtypes == docs.dtypes
    assert sorted((r["doc_id"], r["text"]) for r in cleaned.collect() if r["doc_id"] is not None) == sorted(
        (i, text) for i, _, _, text in _without_lines(rows) if i is not None
    )


def test_exact_dedup(spark):
    rows = texts() + [(i, "a very common text") for i in range(1000, 1400)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(-(2**63) if i is None else i)
    want = [
        (-(2**63) if i is None else i, max(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).digest())
        for i, text in rows
    ]
    got = copies.keep_one_copy(documents(spark, rows)).select("id", "keep_id", "group_size", "sha")
    assert sorted((*r[:3], bytes(r[3])) for r in map(tuple, got.collect())) == sorted(want)


def test_frequent_digests_are_few_and_complete(spark):
    digests = spark.range(5000).selectExpr("cast(cast(if(id % 3 = 0, 0, id) as string) as binary) as sha").repartition(7)
    found = [bytes(r["sha"]) for r in copies.frequent(digests, counters=20).collect()]
    assert b"0" in found and len(found) <= 20


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (quality.judge(docs), lines.drop_repeated_lines(docs), copies.keep_one_copy(docs)):
        assert result.count() == 0
