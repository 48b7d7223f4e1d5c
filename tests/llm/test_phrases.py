"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from hearth.llm import phrases
from tests.llm.corpora import documents, texts

STOPS, WORD = re.compile(r"[.,;:!?\x0A-\x0D]"), re.compile(r"[^\x20\x09]+")


def _pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [WORD.findall(piece) for piece in STOPS.split(lower)]


def _best(rows, least, top):
    """The same report by plain loops over ``(lang, text)``."""
    f = defaultdict(Counter)
    words = Counter()
    for lang, text in rows:
        for piece in _pieces(text):
            words[lang or "und"] += len(piece)
            f[lang or "und"].update(tuple(piece[i : i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    for lang, counts in f.items():
        found = []
        around = Counter()
        for phrase, a in counts.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    around[phrase[i : i + n]] = max(around[phrase[i : i + n]], a if a >= least else 0)
        for phrase, a in counts.items():
            if len(phrase) > 1 and a >= least and not (around[phrase] and 100 * around[phrase] >= 80 * a):
                cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


def _rows():
    rng = random.Random(5)
    vocabulary = ["the", "New", "York", "of", "Straße", " x", "été", "a\x00b", "in", *"abcdefgh"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(200))
    rows = []
    for i in range(120):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", " , ", "\r\n", "!"]) for _ in range(rng.randint(0, 150)))
        if i % 3 == 0:
            text += passage
        rows.append((["en", "de", None][i % 5 % 3], text))
    return rows + [("en", None), ("en", ""), ("xx", " .\n"), (None, "in new york " * 3000), ("de", "ha" * 5000), ("de", "no stop " * 400)]


def test_collocations(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "lang string, text string, n int, phrase string, size int").repartition(5)
    for top in (7, 2000):
        got = phrases.collocations(docs, least=9, top=top, group_bytes=20_000)
        assert sorted(map(tuple, got.collect())) == sorted(_best(rows, 9, top))


def test_phrases_of_odd_documents(spark):
    rows = texts()
    docs = documents(spark, rows).withColumnRenamed("digest", "lang")
    assert sorted(map(tuple, phrases.collocations(docs, least=5).collect())) == sorted(_best([("x", t) for _, t in rows], 5, 2000))


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
