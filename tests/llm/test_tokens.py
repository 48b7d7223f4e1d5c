"""Encoding, counting, packing and scoring, against the libraries and plain loops."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from hearth.llm import bpe, ngram_model, packing, token_counts
from tests.llm.corpora import documents, texts

FILE = bpe.tokenizer_text()
LIBRARY, ENCODER = Tokenizer.from_str(FILE), bpe.Encoder(FILE)


def encoded(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abeh't s.,ÉΣß́\n 7漢😀<|") | st.characters(codec="utf-8"), max_size=60))
def test_encoder_agrees_with_the_library(text):
    ids = np.frombuffer(ENCODER.ids(text.encode()), bpe.IDS)
    assert ids.tolist() == encoded(text)
    assert bpe.Decoder(FILE).feed(ids, final=True) == LIBRARY.decode(ids.tolist(), skip_special_tokens=False)


def test_long_runs_and_special_tokens():
    for text in ("the" * 3000, "abab" * 2000 + "c", "x<|endoftext|>y <|ENDOFTEXT|>"):
        assert np.frombuffer(ENCODER.ids(text.encode()), bpe.IDS).tolist() == encoded(text)


def test_ids_are_written_before_the_text_ends():
    machine, read = ENCODER.machine, 0

    def symbols():
        nonlocal read
        for _ in range(5000):
            read += 1
            yield from "the"

    next(machine.encode(symbols()))
    assert read < 10 * machine.lookahead


def test_plain_text_comes_back_in_chunks():
    text = "ein schöner tag , 漢字 und 😀"
    ids = np.frombuffer(ENCODER.ids(text.encode()), bpe.IDS)
    decoder = bpe.Decoder(FILE, plain=True)
    assert ("".join(decoder.feed(ids[i : i + 1]) for i in range(len(ids))) + decoder.feed(ids[:0], final=True)).split() == text.split()


def test_round_trips(spark):
    rows = texts()
    got = bpe.round_trips(documents(spark, rows)).select("n_tokens", "ids_sha256", "decoded_sha256")
    want = []
    for _, text in rows:
        ids = encoded(text)
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        want.append((len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_token_counts(spark):
    scores = token_counts.piece_scores()
    vocabulary = [("<unk>", 0.0), *scores.items(), *((f"<0x{b:02X}>", min(scores.values())) for b in range(256))]
    unigram = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    rows = texts() + [(70, "漢字 😀a ǅ"), (71, "é" * 50)]
    words = lambda text: [w.decode() for w in (text or "").encode().split()]
    want = [(len(words(t)), sum(len(unigram.encode(token_counts.START + w).ids) for w in words(t))) for _, t in rows]
    got = token_counts.count_tokens(documents(spark, rows)).select("n_words", "n_tokens").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_packing(spark):
    rows = [(i, t) for i, t in dict(texts()).items() if i is not None] + [(100 + i, "tree " * (i * 37 % 500)) for i in range(300)]
    length = 256
    packed = packing.pack(documents(spark, rows), length=length).collect()
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(ids) and r["ids_crc32"] == crc32(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["id"]][r["start"]] = ids
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= length
    for i, text in rows:
        assert sum((ids for _, ids in sorted(pieces[i].items())), []) == [*encoded(text), packing.END]
    assert sum(r["length"] for r in packed) > 0.9 * length * len(sequences)


def test_packing_plan_covers_every_rest():
    histogram = {1: 7, 3: 11, 5: 100, 9: 4, 16: 3}
    found = packing.places(histogram, 16)
    used = Counter()
    for size, first, end, sequence, places in found:
        for rank in range(first, end):
            used[sequence + (rank - first) // places] += size
    assert max(used.values()) <= 16
    assert {s: sum(e - f for size, f, e, _, _ in found if size == s) for s in histogram} == histogram


def test_text_scores(spark):
    rows = [(i, t) for i, t in texts() if i is not None] + [(i, "the tree of the house and the tree") for i in range(200, 400)]
    got = ngram_model.score_texts(documents(spark, rows), group_bytes=3000).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    held_out = lambda i: crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(text))
    want = sorted((i, held_out(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, round(base(t), 6)) for i, t in rows)
    assert sorted((*tuple(r)[:5], round(r["base_score"], 6)) for r in got) == want
    unseen = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)

    # a plain model with contexts of up to two words, in which every pair and triple counts, however rare
    seen = Counter()
    for i, text in rows:
        if not held_out(i):
            read = [None, *tokens(text)]
            seen.update((*zip(read, read[1:]), *zip(read, read[1:], read[2:])))
    totals = ngram_model.Totals(n, v, *(sum(c == k for c in counts.values()) for k in (1, 2)))

    def chance(before: tuple, word: bytes | None) -> float:
        if not before:
            return float(totals.probability(counts[word]))
        prior = ngram_model.PRIORS[len(before) - 1]
        often = counts[before[0]] if len(before) == 1 else seen[before]
        return (seen[*before, word] + prior * chance(before[1:], word)) / (often + prior)

    def score(text: str | None) -> float:
        read = [None, *tokens(text)]
        return sum(math.log10(chance(tuple(read[max(i - 2, 0) : i]), read[i])) for i in range(1, len(read)))

    assert sorted((r["id"], round(r["score"], 6)) for r in got) == sorted((i, round(score(t), 6)) for i, t in rows)


def test_requests_and_scores_read_the_same_shuffled_texts(spark):
    scored = ngram_model.score_texts(documents(spark, texts()))
    scored.collect()
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()


def test_requested_hashes_are_small():
    bits = ngram_model.hash_bits(10**6)
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 500_000, np.uint64) >> np.uint64(64 - bits))
    part = ngram_model.packed_keys(keys << np.uint64(64 - bits), 64 - bits)
    assert np.cumsum(ngram_model.decompressed(part)).tolist() == keys.tolist()
    assert len(part) < 4.2 * len(keys)


def test_automaton_is_a_distribution():
    texts = [b"a b a c b a b", b"b b a", b"", b"c a b a"] * 30
    words, firsts = ngram_model.tokens([*texts, b"new a b"])  # the last one isn't learned
    learned = np.arange(len(words)) < firsts[-1]
    *found, later = ngram_model.grams(words, firsts)
    counts = []
    for keys, mask in zip(found, (learned, learned, learned[later]), strict=True):
        known, which = np.unique(keys, return_inverse=True)
        counts.append(np.bincount(which[mask], minlength=len(known)))
    totals = ngram_model.Totals(int(counts[0].sum()), 4, 0, 0)
    automaton = ngram_model.Automaton(words, firsts, counts, totals)
    every = np.arange(automaton.size)
    for state in {0, automaton.start, *automaton.target.tolist()}:
        weights, _ = automaton.step(np.full(automaton.size, state), every)
        assert (10**weights).sum() == pytest.approx(1)
    whole = automaton.read(1000)
    assert all(np.allclose(automaton.read(stretch), whole) for stretch in (1, 2, 3, 50))


def test_empty_tables(spark):
    docs = documents(spark, [])
    for operator in (bpe.round_trips, token_counts.count_tokens, packing.pack, ngram_model.score_texts):
        assert operator(docs).count() == 0
