"""Finding windows of text that occur more than once in a corpus, whatever its size.

A window is a fixed number of units (words or bytes) in a row. Its minimiser,
the short gram in it with the smallest hash, depends on nothing but the
window, so equal windows have equal minimisers. Consecutive windows with the same minimiser form
a run, which travels as one packed string to a bucket of that minimiser; there
the caller's method tells which windows are equal. In a text that repeats itself, such as a ruler or padding,
a run goes on for as long as the text does. It is cut to strings of bounded size, most of which are equal.

Only minimisers found at two places or more can belong to repeated windows, so
they are counted first, and the rest of the text stays where it is.

A minimiser that very many texts share (a licence, a template) is split by
document into parts of bounded size. Windows that are single in their part
meet those of the other parts in a second count, where each part also names,
once, every window that it holds several times. There, two independent 64-bit hashes stand for a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.hashing import sliding_min
from hearth.llm.rows import KEY, slices

#: Packed strings of one minimiser that meet in one bucket; with more, they are split.
MOST = 20_000
#: Bytes of all texts for each bucket. A bucket gets the repeated part of that, a few times over.
BUCKET_BYTES = 2_000_000
#: Windows of a run; a longer one is cut.
LONGEST_RUN = 1 << 15


@dataclass
class Runs:
    """Runs of windows: the text of each, its first and last window as unit positions in that text, its minimiser, its string.

    ``places`` says at how many places of the text each run has its minimiser.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    packed: Callable[[int], bytes]
    places: Callable[[], np.ndarray]


def runs(grams: np.ndarray, bounds: np.ndarray, size: int, per_window: int, packed: Callable[[int, int], bytes]) -> Runs:
    """The runs in some texts that lie one behind another.

    ``grams`` has the hash of the gram at each unit, ``bounds`` the first unit of each text and the
    end of the last; a window has ``size`` units and ``per_window`` grams. ``packed`` gives the
    string of the windows from one unit to another.
    """
    none = np.zeros(0, np.int64)
    empty = Runs(none, none, none, none, lambda run: b"", lambda: none)
    if len(grams) < per_window:
        return empty
    least = sliding_min(grams, per_window)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    index = np.flatnonzero(np.arange(len(text)) + size <= bounds[1:][text])  # windows don't cross texts
    if not len(index):
        return empty
    base = bounds[text[index]]
    new = np.r_[True, (np.diff(least[index]) != 0) | (np.diff(text[index]) != 0)] | ((index - base) % LONGEST_RUN == 0)
    first, last = index[new], index[np.r_[new[1:], True]]

    def places() -> np.ndarray:
        bits = np.uint64(len(grams).bit_length())
        ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        at = sliding_min(ranked, per_window)[index]
        return np.add.reduceat(np.r_[True, at[1:] != at[:-1]] | new, np.flatnonzero(new), dtype=np.int64)

    return Runs(text[first], first - base[new], last - base[new], least[first].view(np.int64), lambda run: packed(first[run], last[run]), places)


def joined(parts: list[tuple[int, Runs]]) -> Runs:
    """The runs of one text from those of its stretches, each given with its first unit."""
    ends = np.cumsum([len(found.key) for _, found in parts])

    def packed(run: int) -> bytes:
        part = int(np.searchsorted(ends, run, "right"))
        return parts[part][1].packed(run - int(ends[part]) + len(parts[part][1].key))

    every = lambda take: np.concatenate([take(at, found) for at, found in parts])
    return Runs(
        every(lambda _, found: found.text),
        every(lambda at, found: found.first + at),
        every(lambda at, found: found.last + at),
        every(lambda _, found: found.key),
        packed,
        lambda: every(lambda _, found: found.places()),
    )


def _minimisers(batches: Iterator[pa.RecordBatch], find: Callable[[list[bytes]], Runs]) -> Iterator[pa.RecordBatch]:
    """How often each text has each minimiser."""
    for batch in slices(batches):
        found = find(batch["text"].cast(pa.binary()).to_pylist())
        order = np.lexsort((found.key, found.text))
        text, key, places = found.text[order], found.key[order], np.r_[0, np.cumsum(found.places()[order])]
        new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(key) != 0)][: len(key)])
        ids, digests = (batch[c].to_numpy()[text[new]] for c in KEY)
        yield pa.RecordBatch.from_pydict({"id": ids, "digest": digests, "key": key[new], "n": np.diff(places[np.r_[new, len(key)]])})


def _strings(batches: Iterator[pa.RecordBatch], find: Callable[[list[bytes]], Runs], most: int) -> Iterator[pa.RecordBatch]:
    """The packed strings of the runs whose minimiser is among the shared ones; with over ``most``, it has several parts."""
    for batch in slices(batches):
        found = find(batch["text"].cast(pa.binary()).to_pylist())
        shared, counts = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("keys", "counts"))
        shared, first = np.unique(shared, return_index=True)
        at = np.minimum(np.searchsorted(shared, found.key), len(shared) - 1)
        chosen = np.flatnonzero(shared[at] == found.key)
        text = found.text[chosen]
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch["id"].to_numpy()[text],
                "digest": batch["digest"].to_numpy()[text],
                "key": found.key[chosen],
                "parts": counts[first[at[chosen]]] // most + 1,
                "start": found.first[chosen],
                "string": pa.array([found.packed(run) for run in chosen.tolist()], pa.binary()),
            }
        )


@dataclass
class Windows:
    """All windows of some strings in order: the string, the position there, a number that equal windows share, two hashes."""

    string: np.ndarray
    at: np.ndarray
    same: np.ndarray
    hashes: np.ndarray


def _repeated(bucket: pa.Table, size: int, classify: Callable[[list[bytes]], Windows]) -> pa.Table:
    """The repeated stretches of the texts in one bucket, as units from ``start`` to ``stop``.

    Equal strings are looked at once. A window that is single in its part of a
    split minimiser is given with its hash. One that is repeated there is also
    given once with its hash and no length, for its copies in other parts.
    """
    distinct = bucket["string"].combine_chunks().dictionary_encode()
    of_row = distinct.indices.to_numpy()
    found = classify(distinct.dictionary.to_pylist())
    weights = np.bincount(of_row, minlength=len(distinct.dictionary))[found.string]
    repeated = np.bincount(found.same, weights)[found.same] > 1 if len(found.same) else np.zeros(0, bool)

    joined = repeated[1:] & repeated[:-1] & (found.string[1:] == found.string[:-1])
    begins, ends = np.flatnonzero(repeated & ~np.r_[False, joined]), np.flatnonzero(repeated & ~np.r_[joined, False])
    parts = np.zeros(len(distinct.dictionary), np.int64)
    np.maximum.at(parts, of_row, bucket["parts"].to_numpy())
    is_split = parts[found.string] > 1
    single = np.flatnonzero(~repeated & is_split)
    elsewhere = np.flatnonzero(repeated & is_split)
    elsewhere = found.hashes[elsewhere[np.unique(found.same[elsewhere], return_index=True)[1]]]
    none = np.zeros(len(elsewhere), np.int64)

    # stretches and single windows of each distinct string, then of each row with that string
    string = np.r_[found.string[begins], found.string[single]]
    start, stop = np.r_[found.at[begins], found.at[single]], np.r_[found.at[ends], found.at[single]] + size
    hashes = np.concatenate([np.zeros((len(begins), 2), np.int64), found.hashes[single]])
    is_single = np.r_[np.zeros(len(begins), bool), np.ones(len(single), bool)]
    order = np.argsort(string, kind="stable")
    per_string = np.bincount(string, minlength=len(distinct.dictionary))
    per_row = per_string[of_row]
    row = np.repeat(np.arange(len(of_row)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    which = order[(np.cumsum(per_string) - per_string)[of_row[row]] + nth]
    base = bucket["start"].to_numpy()[row]
    settled = np.r_[~is_single[which], none != 0]
    return pa.table(
        {
            "id": np.r_[bucket["id"].to_numpy()[row], none],
            "digest": np.r_[bucket["digest"].to_numpy()[row], none],
            "start": np.r_[base + start[which], none],
            "stop": np.r_[base + stop[which], none],
            "single": pa.array(np.r_[hashes[which, 0], elsewhere[:, 0]], mask=settled),
            "check": np.r_[hashes[which, 1], elsewhere[:, 1]],
        }
    )


def repeated_spans(
    rows: DataFrame, size: int, find: Callable[[list[bytes]], Runs], classify: Callable[[list[bytes]], Windows]
) -> DataFrame:
    """``id, digest, spans``: for each text with repeated windows, the stretches of units they cover.

    ``rows`` are those of ``rows.texts``; ``find`` gives the runs of some texts and ``classify``
    the windows of some packed strings.
    """
    found = rows.mapInArrow(lambda b: _minimisers(b, find), "id long, digest long, key long, n long")
    counts = found.groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1")
    shared = (
        found.select(*KEY, "key")
        .join(counts, "key")
        .groupBy(*KEY)
        .agg(F.collect_list("key").alias("keys"), F.collect_list("n").alias("counts"))
    )
    most = MOST
    strings = rows.join(shared, KEY).mapInArrow(
        lambda b: _strings(b, find, most), "id long, digest long, key long, parts long, start long, string binary"
    )
    buckets = int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    part = F.pmod(F.xxhash64(*KEY), F.col("parts"))
    spans = (
        strings.withColumn("bucket", F.pmod(F.xxhash64("key", part), F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(lambda t: _repeated(t, size, classify), "id long, digest long, start long, stop long, single long, check long")
    )
    # settled stretches only pass through: each forms a group of its own
    alone = F.xxhash64(*KEY, "start")
    group = Window.partitionBy(F.col("single").isNull(), F.coalesce("single", alone), "check")
    return (
        spans.withColumn("times", F.count("*").over(group))
        .filter("stop > start and (single is null or times > 1)")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )


def outside(spans: list[dict] | None, n: int) -> np.ndarray:
    """Which of ``n`` units no span covers."""
    change = np.zeros(n + 1, np.int32)
    for span in spans or []:
        change[span["start"]] += 1
        change[span["stop"]] -= 1
    return np.cumsum(change[:-1], dtype=np.int32) == 0
