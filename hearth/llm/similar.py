"""Jaccard join of documents on word n-grams.

Two texts are linked if they share at least four fifths of their distinct
five-word shingles. Texts with equal sets of shingles are looked at once. MinHash
bands bring candidates together; within a band's bucket, signatures are
compared a few values at a time, and a pair is dropped once the posterior probability that
it reaches the threshold falls below ``TOLERANCE``. What survives connects
texts into small candidate groups, and in these every pair is checked exactly.

No list of pairs is ever written: a bucket gives one edge a text, and a group one row a text with its
number of links and its class, the texts reachable over links.

Defined results: a text of fewer than five words is one shingle; texts
without words are equal to each other; copies count as links of each other;
rows that share an id are separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.hashing import mixed, stretches, windows, word_hashes, word_spans
from hearth.llm.rows import KEY, slices, stored, texts

WORDS = 5
#: At a similarity of 0.8, some band of 5 values out of 30 agrees but for 7 pairs in a million.
BANDS, IN_BAND = 30, 5
#: Values of a signature, one byte each, and how many are compared at a time.
VALUES, STEP = 32, 8
TOLERANCE = 1e-6
#: Texts in a block of a candidate group. A task compares two blocks, so no group is too large for it.
BLOCK = 5_000
#: Slots that the texts of all candidate groups are hashed to. The slots in use are broadcast, a few MB
#: at most, and spare most other texts the shuffle.
SLOTS = 1 << 18


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as hashes in order, and where each text's begin and the last's end."""
    data, starts, ends, bounds = word_spans(texts)
    hashes = word_hashes(data, starts, ends)
    n = np.diff(bounds)
    count = np.where(n >= words, n - words + 1, 1)
    of = np.repeat(np.arange(len(texts)), count)
    at = bounds[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    size = np.minimum(n, words)[of]
    full = size == words
    result = np.zeros(len(of), np.uint64)
    result[full] = windows(hashes, words)[at[full]]
    result[~full] = stretches(hashes, at[~full], at[~full] + size[~full]) if len(hashes) else 0
    order = np.lexsort((result, of))
    of, result = of[order], result[order]
    new = np.r_[True, (np.diff(of) != 0) | (np.diff(result) != 0)][: len(of)]
    return result[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text's set of shingles, its bands and its signature."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, BANDS * IN_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in slices(batches):
        found, bounds = shingles(batch["text"].cast(pa.binary()).to_pylist())
        least = np.stack([np.minimum.reduceat(found * factor, bounds[:-1]) for factor in factors], axis=1)
        bands = np.zeros((len(batch), BANDS), np.uint64)
        for i in range(IN_BAND):
            bands = mixed(bands * np.uint64(3) + least[:, i::IN_BAND] + np.arange(BANDS, dtype=np.uint64))
        digest = mixed(np.add.reduceat(mixed(found), bounds[:-1]) + np.diff(bounds).astype(np.uint64))
        signature = (least[:, :VALUES] >> np.uint64(24)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "grams": digest.view(np.int64),
                "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                "signature": [row.tobytes() for row in signature],
            }
        )


@lru_cache(maxsize=1)
def needed() -> list[tuple[int, int]]:
    """For each number of values compared, the matches below which a pair is dropped.

    With any similarity as likely as another beforehand, m matches in n
    values leave a Beta(m + 1, n - m + 1) distribution of it.
    """
    x = np.linspace(0.0005, 0.9995, 1000)
    rules = []
    for n in range(STEP, VALUES + 1, STEP):
        density = [x**m * (1 - x) ** (n - m) for m in range(n + 1)]
        reach = [d[x >= 0.8].sum() / d.sum() for d in density]
        rules.append((n, next(m for m, p in enumerate(reach) if p >= TOLERANCE)))
    return rules


def plausible(signatures: np.ndarray, one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the pairs ``one[i], others[i]`` may still reach the threshold."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), int)
    for n, least in needed():
        part = signatures[:, n - STEP : n]
        matches[alive] += (part[one[alive]] == part[others[alive]]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def _candidates(part: pa.Table) -> pa.Table:
    """Edges that connect all plausible pairs of each bucket."""
    bucket, grams = part["bucket"].to_numpy(), part["grams"].to_numpy()
    order = np.lexsort((grams, bucket))
    bucket, grams = bucket[order], grams[order]
    signatures = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)[order]
    first = np.flatnonzero(np.r_[True, np.diff(bucket) != 0])
    size = np.diff(np.r_[first, len(bucket)])
    leader = np.repeat(first, size)
    others = np.flatnonzero(leader != np.arange(len(bucket)))
    near = others[plausible(signatures, leader[others], others)]
    edges = [(leader[near], near)]
    # texts unlike the first of their bucket may be like any other in it
    far = np.setdiff1d(others, near, assume_unique=True)
    for start in np.unique(leader[far]).tolist():
        members = np.arange(start, start + size[np.searchsorted(first, start)])
        left, queue = np.intersect1d(members, far), list(np.setdiff1d(members, far))
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            one = queue.pop()
            found = left[plausible(signatures, np.full(len(left), one), left)]
            edges.append((np.full(len(found), one), found))
            queue += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    a, b = (np.concatenate([e[i] for e in edges]) for i in (0, 1))
    pairs = np.unique(np.stack([grams[a], grams[b]], axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def linked(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set, the positions of all sets that share four fifths with it, itself included.

    Sets are kept as their differences from the items that most of them have. Two sets overlap in
    those items, less what either lacks, plus the differences they share;
    among near copies, that is a short list.
    """
    sizes = np.array([*map(len, sets)])
    items, which = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(sets)), sizes)
    usual = np.flatnonzero(np.bincount(which) * 2 > len(sets))
    place = np.full(len(items), -1)
    place[usual] = np.arange(len(usual))
    is_usual = place[which] >= 0
    lacks = np.ones((len(sets), len(usual)), bool)
    lacks[of[is_usual], place[which[is_usual]]] = False
    lacking, missing = np.nonzero(lacks)
    owner, item = np.r_[lacking, of[~is_usual]], np.r_[usual[missing], which[~is_usual]]
    by_item = np.argsort(item, kind="stable")
    holders, item_start = owner[by_item], np.searchsorted(item[by_item], np.arange(len(items) + 1))
    by_owner = np.argsort(owner, kind="stable")
    differs, owner_start = item[by_owner], np.searchsorted(owner[by_owner], np.arange(len(sets) + 1))
    n_lacks = np.bincount(lacking, minlength=len(sets))
    for row in range(len(sets)):
        shared = [holders[item_start[i] : item_start[i + 1]] for i in differs[owner_start[row] : owner_start[row + 1]].tolist()]
        overlap = len(usual) - n_lacks[row] - n_lacks
        if shared:
            overlap = overlap + np.bincount(np.concatenate(shared), minlength=len(sets))
        yield np.flatnonzero(9 * overlap >= 4 * (sizes[row] + sizes))


def _links(part: pa.Table) -> pa.Table:
    """The links of each text within a block or between two, and an edge to a text that links connect it with."""
    group, grams = part["task"].to_numpy(), part["grams"].to_numpy()
    order = np.lexsort((grams, group))
    group, grams = group[order], grams[order]
    # a text may have come twice, for rows that are equal in all
    new = np.r_[True, (np.diff(group) != 0) | (np.diff(grams) != 0)][: len(group)]
    order, group, grams = order[new], group[new], grams[new]
    copies, block, other = (part[c].to_numpy()[order] for c in ("copies", "block", "with"))
    content = part["text"].cast(pa.binary()).take(pa.array(order))
    result: dict[str, list] = {"grams": [], "links": [], "other": []}
    first = np.flatnonzero(np.r_[True, np.diff(group) != 0][: len(group)])
    for start, stop in zip(first.tolist(), [*first[1:].tolist(), len(group)], strict=True):
        found, bounds = shingles(content[start:stop].to_pylist())
        top, own = np.arange(stop - start), block[start:stop]
        between = block[start] != other[start]  # then links within a block are counted elsewhere
        for row, near in enumerate(linked(np.split(found, bounds[1:-1]))):
            least = top[near].min()
            for old in np.unique(top[near]):
                top[top == old] = least
            counted = near[own[near] != own[row]] if between else near[near != row]
            result["links"].append(int(copies[start + counted].sum()) + (0 if between else int(copies[start + row]) - 1))
        result["grams"] += grams[start:stop].tolist()
        result["other"] += grams[start + top].tolist()
    return pa.table(result, pa.schema([("grams", pa.int64()), ("links", pa.int64()), ("other", pa.int64())]))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, digest, class, class_id, n_links`` of every row.

    ``class`` is a number that the texts connected by links share, ``class_id`` the smallest id among them,
    ``n_links`` the number of other rows with a similarity of 0.8 or more.
    """
    spark = docs.sparkSession
    rows = texts(docs, id_col, text_col)
    signed = stored(
        rows.mapInArrow(_signed, "id long, digest long, grams long, bands array<long>, signature binary"), "similar"
    )
    one = F.min(F.struct(*KEY)).alias("one")
    sets = stored(
        signed.groupBy("grams").agg(one, F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "similar",
    )
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sets.count() // 20_000)
    edges = (
        sets.select("grams", "signature", F.explode("bands").alias("bucket"))
        .groupBy(F.pmod("bucket", F.lit(parts)).alias("part"))
        .applyInArrow(_candidates, "a long, b long")
    )
    groups = stored(components(edges).withColumnRenamed("node", "grams").join(sets.select("grams", "one.*", "copies"), "grams"), "similar")
    sizes = groups.groupBy("root").agg(F.floor(F.count("*") / BLOCK).cast("int").alias("last"))
    blocks = (
        groups.join(sizes, "root")
        .withColumn("block", F.pmod(F.xxhash64("grams"), F.col("last") + 1).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .withColumn("task", F.xxhash64("root", F.least("block", "with"), F.greatest("block", "with")))
    )
    slot = F.pmod(F.xxhash64(*KEY), F.lit(SLOTS)).alias("slot")
    in_use = F.broadcast(groups.select(slot).distinct())
    members = rows.select("*", slot).join(in_use, "slot", "left_semi").drop("slot")
    links = stored(
        members.join(blocks, KEY)
        .groupBy(F.pmod("task", F.lit(parts)).alias("part"))
        .applyInArrow(_links, "grams long, links long, other long"),
        "similar",
    )
    classes = components(links.select(F.col("grams").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "grams")
    of_set = (
        sets.select("grams", F.col("one.id").alias("least"), "copies")
        .join(links.groupBy("grams").agg(F.sum("links").alias("links")), "grams", "left")
        .join(classes, "grams", "left")
        .withColumn("root", F.coalesce("root", "grams"))
    )
    least = of_set.groupBy("root").agg(F.min("least").alias("class_id"))
    known = of_set.join(least, "root").select("grams", F.col("root").alias("class"), "class_id", F.coalesce("links", F.col("copies") - 1).alias("n_links"))
    return signed.select(*KEY, "grams").join(known, "grams").select(*KEY, "class", "class_id", "n_links")
