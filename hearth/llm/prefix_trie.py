"""The trie of all conversations: one node for each distinct sequence of first turns.

Sorted by their turns, the conversations below a node lie side by side. Any prefix of any
conversation finds them on its own: over a sparse table of the minima of the prefix lengths that neighbours
share, one binary search gives where they begin and another where they end. All numbers of a node are then
differences of running sums, and its smallest member comes from a second sparse table.

A block of the order is one task's work. Only nodes on the path at a block's edge can have
members in several blocks; their parts are added up afterwards, in order, one row of each block at a time.

Defined results: a null role or text is empty; turns with the same number are taken in the order of their digests; a
null id is the smallest long; a conversation without turns is a member of the
root alone; without any conversation there is no node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.prefixes import BLOCK_TURNS, in_order, sorted_paths, turns
from hearth.llm.rows import NO_ID, stored

NUMBERS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``node`` names a node that several blocks hold, ``parent`` such a parent; ``ends`` lists the members that end at the node.
_NODE = "block long, depth long, conv_id long, parent_conv_id long, node binary, parent binary, ends binary, " + ", ".join(f"{n} long" for n in NUMBERS)


class Minima:
    """A sparse table: the smallest of any run of values in two look-ups."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > (width := 1 << len(self.rows) - 1):
            self.rows.append(np.minimum(self.rows[-1][:-width], self.rows[-1][width:]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The smallest value of each run, none of which is empty."""
        level = np.frexp(ends - starts)[1] - 1
        result = np.empty(len(starts), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            result[at] = np.minimum(self.rows[k][starts[at]], self.rows[k][ends[at] - (1 << k)])
        return result

    def reach(self, places: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from each place, up (1) or down (-1), before a value below ``least``."""
        places = places.copy()
        for k in reversed(range(len(self.rows))):
            row, width = self.rows[k], 1 << k
            start = places if step > 0 else places - width
            fits = (start >= 0) & (start < len(row))
            fits[fits] = row[start[fits]] >= least[fits]
            places[fits] += step * width
        return places


def _prefix_names(path: list[bytes]) -> list[bytes]:
    """A name for each prefix of a path, the empty one first."""
    names, running = [b"/"], md5()
    for digest in path:
        running.update(digest)
        names.append(running.digest())
    return names


def _nodes(rows: pa.Table) -> pa.Table:
    """The nodes with a member in one block, and of those that go on in other blocks this block's part."""
    rows = rows.sort_by("place").combine_chunks()
    ids, before, after = (rows[c].to_numpy().astype(np.int64) for c in ("id", "before", "after"))
    words = rows["words"].combine_chunks()
    sizes, n = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), len(rows)
    ends_at = np.cumsum(sizes)
    sums = np.r_[0, np.cumsum(words.flatten().to_numpy(zero_copy_only=False))].astype(np.int64)
    spoken = lambda row, depth: sums[ends_at[row] - sizes[row] + depth] - sums[ends_at[row] - sizes[row]]

    # a conversation's own prefixes are those that the one before it lacks; the first one stands for all before it
    least = np.r_[-1, before[1:]]
    row = np.repeat(np.arange(n), sizes - least)
    starts = np.cumsum(sizes - least) - (sizes - least)
    depth = np.arange(len(row)) - starts[row] + least[row] + 1

    # what neighbours i and i + 1 share is at place i
    near = Minima(before[1:])
    first, end = near.reach(row, depth, -1), near.reach(row, depth, 1) + 1
    parent_row = near.reach(row, depth - 1, -1)
    parent = starts[parent_row] + depth - 1 - least[parent_row] - 1
    new = (depth > 0) & ((row > 0) | (depth > before[0]))

    total = np.r_[0, np.cumsum(spoken(np.arange(n), sizes))]
    once = np.r_[0, np.cumsum(spoken(np.arange(n), sizes) - spoken(np.arange(n), before))]
    above = np.maximum(depth - 1, 0)
    members = total[end] - total[first] - (end - first) * spoken(first, above)
    distinct = once[end] - once[first + 1] + spoken(first, sizes[first]) - spoken(first, np.maximum(above, np.where(first == 0, before[0], 0)))
    leaves = np.r_[0, np.cumsum(after < sizes)]
    goes_on = (depth == 0) | (first == 0) & (depth <= before[0]) | (end == n) & (depth <= after[-1])

    # copies of a conversation follow each other, in the order of their ids
    last_copy = np.flatnonzero(np.r_[(before[1:] < sizes[:-1]) | (sizes[1:] > sizes[:-1]), True])
    copies_end = last_copy[np.searchsorted(last_copy, first)] + 1
    ends = [b""] * len(row)
    for i in np.flatnonzero(sizes[first] == depth).tolist():
        ends[i] = ",".join(map(str, ids[first[i] : copies_end[i]].tolist())).encode()

    names: list[bytes | None] = [None] * len(row)
    edges = {r: _prefix_names(rows["path"][r].as_py()) for r in (0, n - 1)}
    for i in np.flatnonzero(goes_on).tolist():
        names[i] = edges[0 if first[i] == 0 else n - 1][depth[i]]
    smallest = Minima(ids).of(first, end)
    above_root = depth == 0
    return pa.table(
        {
            "block": np.full(len(row), rows["block"][0].as_py()),
            "depth": depth,
            "conv_id": smallest,
            "parent_conv_id": pa.array(smallest[parent], mask=above_root),
            "node": pa.array(names, pa.binary()),
            "parent": pa.array([None if d == 0 else names[p] for d, p in zip(depth.tolist(), parent.tolist(), strict=True)], pa.binary()),
            "ends": pa.array(ends, pa.binary()),
            "n_convs": end - first,
            "n_children": np.bincount(parent[new], minlength=len(row)),
            "n_leaves": leaves[end] - leaves[first],
            "saved_tokens": members - distinct,
        }
    )


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its rows in order: numbers are added up, lists of members digested as they come."""
    now, digest, found = None, None, []
    for batch in batches:
        for part in batch.to_pylist():
            if now is None or now["node"] != part["node"]:
                if now:
                    found.append(now | {"ends_sha256": digest.hexdigest()})
                now, digest, listed = part, sha256(part["ends"]), bool(part["ends"])
                continue
            if part["ends"]:
                digest.update(b"," * listed + part["ends"])
                listed = True
            now = now | {c: now[c] + part[c] for c in NUMBERS} | {"conv_id": min(now["conv_id"], part["conv_id"])}
        if found:
            yield _batch(found)
            found = []
    if now:
        yield _batch([now | {"ends_sha256": digest.hexdigest()}])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "conv_id": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([*kinds.items(), *((n, pa.int64()) for n in NUMBERS)]))


def trie(rows: DataFrame, ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS, **columns: str) -> DataFrame:
    """``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256`` of every node.

    ``rows`` has one turn a row; ``columns`` names other columns than
    ``prefixes.turns`` expects. ``ids`` (its first column) lists conversations that may have no turn. A
    node is named after its smallest member and depth. ``saved_tokens`` is what
    storing each node's words once saves in its subtree.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    said = turns(rows, **columns).select("id", "turn", "digest", words.alias("words"))
    paths = said.groupBy("id").agg(in_order("words").alias("turns"))
    paths = paths.select("id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))
    if ids is not None:
        every = ids.select(F.coalesce(F.col(ids.columns[0]).cast("long"), F.lit(NO_ID)).alias("id")).distinct()
        none = lambda kind: F.array().cast(f"array<{kind}>")
        paths = every.join(paths, "id", "full").select("id", F.coalesce("path", none("binary")).alias("path"), F.coalesce("words", none("int")).alias("words"))
    near = sorted_paths(paths, "prefix_trie", block_turns)
    nodes = stored(near.groupBy("block").applyInArrow(_nodes, _NODE), "prefix_trie")

    result = ["depth", "conv_id", *NUMBERS]
    across = nodes.filter("node is not null").repartition("node").sortWithinPartitions("node", "block")
    kinds = "depth long, conv_id long, node binary, parent binary, ends_sha256 string, " + ", ".join(f"{n} long" for n in NUMBERS)
    across = stored(across.select("node", "parent", "ends", *result).mapInArrow(_joined, kinds), "prefix_trie")
    inside = nodes.filter("node is null").select(*result, "parent_conv_id", "parent", F.sha2("ends", 256).alias("ends_sha256"))
    names = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    every = inside.unionByName(across.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long"))).join(names, "parent", "left")
    return every.select(
        "conv_id",
        "depth",
        F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
        "saved_tokens",
        "ends_sha256",
    )
