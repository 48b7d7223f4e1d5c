"""Conversations as training tokens, with what several begin with written once.

A turn is written ``<|turn|>role<|text|>text<|end|>``. The three marks are tokens of their own, and a text that
holds something like them gets an exclamation mark after each ``<`` concerned, which reading takes out again.

Conversations that begin alike are merged to a prefix tree. Each adds one branch: the turns that no
conversation before it has. Branches are numbered depth first, so laying them out by ``sequence`` and
``place`` gives each tree in order, every token once. A branch knows the position of its first token in its
conversation, and which stretches of earlier branches lead to it: its tokens attend to those and to each other, and to nothing else.
A sequence is complete in itself: a tree that fills more than one starts anew in the next.

Defined results: a null role or text is empty; turns with the same number are taken in the order of their digests; a
null id is the smallest long; a copy of a conversation, or of the first turns of one, is a branch without tokens.
Texts of over ``CUT`` characters are encoded piece by piece, so that a run without a space takes no longer than others.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.prefixes import BLOCK_TURNS, in_order, sorted_paths, turns
from hearth.llm.prefix_trie import Minima
from hearth.llm.rows import slices, stored

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Whose texts a model learns to write.
LEARNED = "assistant"
CUT = 10_000
#: Token ids fit in 16 bits.
IDS = np.dtype("<u2")


def ranks_file(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    if len(known) + len(MARKS) > 1 << 16:
        raise ValueError("a vocabulary of at most 65,533 tokens is needed")
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=known, special_tokens={m: len(known) + i for i, m in enumerate(MARKS)})


def escaped(text: str) -> str:
    return re.sub(r"<(!*)\|", r"<!\1|", text) if "|" in text else text


def unescaped(text: str) -> str:
    return re.sub(r"<!(!*)\|", r"<\1|", text) if "|" in text else text


def _encoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Each turn's ids, and how many come before its text."""
    words = vocabulary(ranks)
    turn, said, end = (words.encode_single_token(mark) for mark in MARKS)

    def encode(text: str) -> list[int]:
        text = escaped(text)
        return [i for at in range(0, len(text), CUT) for i in words.encode_ordinary(text[at : at + CUT])]

    for batch in slices(batches):
        roles = {role: [turn, *encode(role), said] for role in batch["role"].unique().to_pylist()}
        ids, heads = [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(np.array([*roles[role], *encode(text), end], IDS).tobytes())
            heads.append(len(roles[role]))
        learned = pa.compute.equal(batch["role"], LEARNED)
        columns = [batch["id"], batch["turn"], batch["digest"], pa.array(ids, pa.binary()), pa.array(heads, pa.int32()), learned]
        yield pa.RecordBatch.from_arrays(columns, ["id", "turn", "digest", "ids", "head", "learned"])


def _branches(rows: pa.Table) -> pa.Table:
    """For each conversation of a sequence, how many first turns others have written, and which wrote which."""
    rows = rows.sort_by("place")
    ids, before = rows["id"].to_pylist(), rows["before"].to_numpy().astype(np.int64)
    before = np.r_[0, before[1:]]
    # the first conversation that has the last shared turn wrote it
    writer = Minima(before[1:]).reach(np.arange(len(ids)), before, -1).tolist()
    before, leading = before.tolist(), []
    for i, n in enumerate(before):
        w = writer[i]
        leading.append([*leading[w], {"id": ids[w], "first": before[w], "end": n}] if n else [])
    kind = pa.list_(pa.struct([("id", pa.int64()), ("first", pa.int64()), ("end", pa.int64())]))
    return pa.table({"id": ids, "sequence": rows["block"], "place": rows["place"], "shared": before, "leading": pa.array(leading, kind)})


def format_conversations(rows: DataFrame, ranks: str | None = None, block_turns: int = BLOCK_TURNS, **columns: str) -> DataFrame:
    """One branch for each conversation: ``id, sequence, place, position, ids, learned, attends``.

    ``ids`` are the tokens as unsigned 16-bit integers, the first at ``position`` of the conversation. ``learned`` are the positions
    (``start`` to ``end``) that count for the loss: the assistant's texts. ``attends``
    names the branches before it and the positions that each one has of this conversation.
    """
    said = turns(rows, **columns)
    paths = said.groupBy("id").agg(in_order().alias("turns")).select("id", F.col("turns.digest").alias("path"))
    near = sorted_paths(paths, "chat", block_turns)
    schema = "id long, sequence long, place long, shared long, leading array<struct<id:long,first:long,end:long>>"
    branches = stored(near.select("id", "block", "place", "before").groupBy("block").applyInArrow(_branches, schema), "chat")

    shared = rows.sparkSession.sparkContext.broadcast(ranks_file(ranks))
    schema = "id long, turn long, digest binary, ids binary, head int, learned boolean"
    encoded = stored(said.mapInArrow(lambda batches: _encoded(batches, shared.value), schema), "chat")
    # the only step that moves whole conversations; those who read the branches several times share its exchange
    talks = encoded.repartition("id").groupBy("id").agg(in_order("ids", "head", "learned").alias("turns"))
    sizes = "transform(turns, t -> octet_length(t.ids) div 2)"
    starts = f"aggregate({sizes}, array(0L), (a, n) -> a || array(element_at(a, -1) + n))"
    own = "slice(turns, int(shared) + 1, size(turns))"
    spans = "transform(turns, (t, i) -> struct(starts[i] + t.head as start, starts[i + 1] - 1 as end, t.learned as learned))"
    return (
        talks.join(branches, "id")
        .withColumn("starts", F.expr(starts))
        .select(
            "id",
            "sequence",
            "place",
            F.expr("starts[int(shared)]").alias("position"),
            F.expr(f"unhex(array_join(transform({own}, t -> hex(t.ids)), ''))").alias("ids"),
            F.expr(f"transform(filter(slice({spans}, int(shared) + 1, size(turns)), s -> s.learned), s -> struct(s.start, s.end))").alias("learned"),
            F.expr("transform(leading, w -> struct(w.id as id, starts[int(w.first)] as start, starts[int(w.end)] as end))").alias("attends"),
        )
    )


def whole_conversations(branches: DataFrame) -> DataFrame:
    """``id, ids, learned`` of each conversation, put together from its own branch and those before it.

    A stretch that very many conversations begin with is sent once to each of as many parts of them as there are partitions.
    """
    parts = int(branches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = branches.select(F.col("id").alias("reader"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), F.inline("attends").alias("id", "start", "end"))
    stretch = ["id", "start", "end", "part"]
    written = asked.select(*stretch).distinct().join(branches.select("id", "position", "ids", "learned"), "id")
    written = written.select(
        *stretch,
        F.expr("substring(ids, int(2 * (start - position) + 1), int(2 * (end - start)))").alias("ids"),
        F.expr("filter(learned, s -> s.start >= start and s.end < end)").alias("learned"),
    )
    before = asked.join(written, stretch).groupBy(F.col("reader").alias("id")).agg(F.sort_array(F.collect_list(F.struct("start", "ids", "learned"))).alias("before"))
    return branches.join(before, "id", "left").select(
        "id",
        F.expr("if(before is null, ids, unhex(array_join(transform(before, b -> hex(b.ids)), '') || hex(ids)))").alias("ids"),
        F.expr("if(before is null, learned, flatten(before.learned) || learned)").alias("learned"),
    )


def _read(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks)
    turn, said, end = (words.encode_single_token(mark) for mark in MARKS)
    text = lambda ids: words.decode_bytes(ids.tolist()).decode()
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in slices(batches, "ids"):
        formatted, talks, learned = [], [], []
        for ids, spans in zip(batch["ids"].to_pylist(), batch["learned"].to_pylist(), strict=True):
            ids = np.frombuffer(ids, IDS)
            marks = [np.flatnonzero(ids == mark).tolist() for mark in (turn, said, end)]
            formatted.append(text(ids))
            talks.append([{"role": unescaped(text(ids[a + 1 : b])), "text": unescaped(text(ids[b + 1 : c]))} for a, b, c in zip(*marks, strict=True)])
            learned.append([unescaped(text(ids[s["start"] : s["end"]])) for s in spans])
        columns = [batch["id"], pa.array(formatted, pa.string()), pa.array(talks, turns_type), pa.array(learned, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "formatted", "turns", "learned"])


def read_conversations(branches: DataFrame, ranks: str | None = None) -> DataFrame:
    """``id, formatted, turns, learned``: each conversation read back from the tokens of ``format_conversations``.

    ``formatted`` is the text with its marks, ``turns`` are its roles and texts, and ``learned`` the texts that count for the loss.
    """
    shared = branches.sparkSession.sparkContext.broadcast(ranks_file(ranks))
    return whole_conversations(branches).mapInArrow(
        lambda batches: _read(batches, shared.value), "id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>"
    )
