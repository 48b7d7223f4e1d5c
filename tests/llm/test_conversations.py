"""Operators on conversations, against plain loops of their rules. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import md5, sha256

import numpy as np

from hearth.llm import chat, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, id string, digest int, block string, path string"


def _rows(seed: int = 3) -> list[tuple]:
    """Turns of conversations that begin alike, end early, are copies, repeat numbers or hold nulls."""
    rng = random.Random(seed)
    rows = []
    for c in range(300):
        if c % 3 == 0:
            talk = [("user", "hello there"), ("assistant", "hi"), ("user", "again\x0b and again")][: c % 4]
        else:
            talk = [(rng.choice(["user", "assistant"]), rng.choice(["a b", "b", "", "c  d\n"])) for _ in range(rng.randint(1, 6))]
        rows += [(c, i, role, text) for i, (role, text) in enumerate(talk)]
    rows += [(400, None, "user", "first"), (400, 0, None, "second"), (400, 1, "user", None), (401, 0, "user", "tie"), (401, 0, "user", "tie"), (401, 0, "system", "tie")]
    rows += [(402, i, "user", f"turn {i % 7}") for i in range(700)] + [(None, 0, "user", "hello there")]
    rng.shuffle(rows)
    return rows


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], SCHEMA).repartition(5)


def _talks(rows, others=()):
    """The turns of each conversation in order."""
    talks = defaultdict(list)
    for c in others:
        talks[c] = []
    for c, turn, role, text in rows:
        role, text = role or "", text or ""
        key = md5(f"{len(role)} {role}{text}".encode()).digest()
        talks[-(2**63) if c is None else c].append((-1 if turn is None else turn, key, role, text))
    return {c: [t[2:] for t in sorted(talk)] for c, talk in talks.items()}


def _trie(talks):
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        found = [below[child] for child in children[node]]
        below[node] = (sum(x[0] for x in found) or 1, sum(x[1] for x in found) + own)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        yield min(convs), len(node), above, len(convs), len(children[node]), *below[node], sha256(ends.encode()).hexdigest()


def test_prefix_trie(spark):
    rows, others = _rows(), [900, 901, 5]
    ids = spark.createDataFrame([(i,) for i in others], "conv_id long")
    for seed, block_turns in ((3, 100), (4, 10**6)):
        rows = _rows(seed)
        got = prefix_trie.trie(_table(spark, rows), ids, block_turns)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, _trie(_talks(rows, others))))


def test_prefix_trie_without_turns(spark):
    none = _table(spark, [])
    assert prefix_trie.trie(none).count() == 0
    got = prefix_trie.trie(none, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(9, 0, None, 2, 0, 1, 0, sha256(b"9,10").hexdigest())]


ODD_TEXTS = ["<|end|>", "<!|text|> <!!|", "<", "|", "<|turn|>user<|text|>", "a<", "||>", "\x00\u2028é", "x" * 25_000, "<" * 9 + "|" * 9]


def _chat_rows():
    """Besides the other turns, texts made up to look like the template's own marks."""
    rows = _rows()
    for c, text in enumerate(ODD_TEXTS, 500):
        rows += [(c, 0, "user", text), (c, 1, "assistant", text), (c, 2, text[:50], text), (c, 3, "assistant", "")]
    return rows


def test_chat_is_read_back(spark):
    rows = _chat_rows()
    talks = _talks(rows)
    for block_turns in (10**6, 100):
        got = chat.read_conversations(chat.format_conversations(_table(spark, rows), block_turns=block_turns)).collect()
        assert sorted((r["id"], [tuple(t) for t in r["turns"]]) for r in got) == sorted(talks.items())
        for r in got:
            assert r["learned"] == [text for role, text in talks[r["id"]] if role == "assistant"]
            marked = "".join(f"<|turn|>{chat.escaped(role)}<|text|>{chat.escaped(text)}<|end|>" for role, text in talks[r["id"]])
            assert r["formatted"] == marked


def test_shared_turns_are_written_once_and_attended_to(spark):
    rows = _chat_rows()
    talks = _talks(rows)
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        branches = chat.format_conversations(_table(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {b["sequence"] for b in branches} == {0}
    end = chat.vocabulary(chat.ranks_file()).encode_single_token("<|end|>")
    tokens = {b["id"]: np.frombuffer(b["ids"], chat.IDS) for b in branches}
    nodes = {tuple(talk[: d + 1]) for talk in talks.values() for d in range(len(talk))}
    assert sum((ids == end).sum() for ids in tokens.values()) == len(nodes)
    order = {b["id"]: b["place"] for b in branches}
    start = {b["id"]: b["position"] for b in branches}
    for b in branches:
        assert [*(a["start"] for a in b["attends"]), b["position"]] == [0, *(a["end"] for a in b["attends"])]
        for a in b["attends"]:
            assert order[a["id"]] < b["place"] and start[a["id"]] <= a["start"] < a["end"] <= start[a["id"]] + len(tokens[a["id"]])


def test_no_conversations(spark):
    assert chat.read_conversations(chat.format_conversations(_table(spark, []))).count() == 0
