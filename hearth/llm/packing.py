"""Packing documents into training sequences of a fixed length.

The token ids of a document, with an end id, are cut into full sequences and a rest.
How to combine the rests is a cutting-stock problem over their length
histogram, which has at most ``length / UNIT`` classes however many documents
there are. A linear program over patterns (how many rests of each class share a
sequence) is solved by column generation: a knapsack over the duals finds the
pattern that helps most, until none does. Patterns are rounded down, the few rests left over are packed by
first fit, and the rests of each class, ranked, take the places of their class in turn.

Only the histogram and the patterns, both of bounded size, pass through the driver.

Defined results: a null or empty text is one end id; rows with equal ids are
packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm.bpe import IDS, tokenizer_text
from hearth.llm.rows import slices, stored, stretches, texts

LENGTH = 4096
END = 2
#: Rests are packed as if their length were rounded up to a multiple of this.
UNIT = 16


@lru_cache(maxsize=2)
def _known(tokenizer: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """One tokenizer a Python worker, with the ids of the words it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer), {}


#: Where a word's last letter meets a full stop or comma.
STOP = re.compile(rb"(?<=[a-z])(?=[.,]\s)")


def _words(text: bytes) -> list[bytes]:
    """The words to encode. Case and a stop at the end make no difference to the ids, so fewer words are distinct."""
    if b"<|" in text:  # the names of special tokens do have case
        return text.split()
    return STOP.sub(b" ", text.lower()).split()


def _ids(texts: list[bytes], tokenizer: str, known_words: int = 1_000_000) -> Iterator[bytes]:
    """The ids of each text. No token spans white space, so each distinct word is encoded once."""
    library, known = _known(tokenizer)
    for text in texts:
        found = []
        for part in stretches(text):
            words = _words(part)
            if new := list(set(words).difference(known)):
                if len(known) > known_words:
                    known.clear()
                    new = list(set(words))
                encoded = library.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                known.update([(w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded, strict=True)])
            found.append(b"".join([known[word] for word in words]))
        yield b"".join(found)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    width, last = IDS.itemsize, np.array([end], IDS).tobytes()
    for batch in slices(batches):
        rows = []
        for i, data in zip(batch["id"].to_pylist(), _ids(batch["text"].cast(pa.binary()).to_pylist(), tokenizer), strict=True):
            data += last
            n = len(data) // width
            for start in range(0, n, length):
                piece = data[start * width : (start + length) * width]
                rows.append((i, start, len(piece) // width, crc32(piece), n, piece if with_ids else None))
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
        kinds = [pa.int64()] * 5 + [pa.binary()]
        columns = list(zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits in ``room``: an unbounded knapsack by dynamic programming."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fit = np.searchsorted(sizes, space, "right")
        best[space], choice[space] = best[space - 1], -1
        if fit:
            total = best[space - sizes[:fit]] + values[:fit]
            i = int(total.argmax())
            if total[i] > best[space] + 1e-12:
                best[space], choice[space] = total[i], i
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return best[room], pattern


def solve(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, within ``gap`` of the linear program's best.

    The simplex method with columns made on demand. ``sizes`` ascend.
    """
    patterns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    while True:
        duals = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(duals, 0), sizes, room)
        if value <= 1 + gap:
            return patterns, used
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.full(len(used), np.inf)
        ratios[rising] = used[rising] / change[rising]
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * change, 0)
        used[out] = ratios[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def places(histogram: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Where rests of each class go: ``(size, first rank, end rank, first sequence, places in each sequence)``."""
    sizes = np.array(sorted(histogram), int)
    if not len(sizes):
        return []
    left = np.array([histogram[s] for s in sizes.tolist()])
    rank, sequence, found = np.zeros(len(sizes), int), 0, []

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal sequence
        for i in np.flatnonzero(pattern):
            n = min(int(pattern[i]) * times, int(left[i]))
            if n:
                found.append((int(sizes[i]), int(rank[i]), int(rank[i]) + n, sequence, int(pattern[i])))
                rank[i] += n
                left[i] -= n
        sequence += times

    patterns, used = solve(sizes, left.astype(float), room)
    for pattern, times in zip(patterns.T, np.floor(used + 1e-9).astype(int), strict=True):
        if times:
            use(pattern, int(times))
    while left.any():  # first fit, the longest first, for the few that rounding left
        pattern, space = np.zeros(len(sizes), int), room
        for i in reversed(range(len(sizes))):
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        use(pattern, int(min(left[pattern > 0] // pattern[pattern > 0])))
    return found


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = LENGTH,
    end: int = END,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each piece of a document, with its place: ``sequence_id`` and ``offset``.

    ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if
    wanted, the piece's ``ids`` as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    cut = texts(docs, id_col, text_col).select("id", "text").mapInArrow(
        lambda batches: _pieces(batches, shared.value, length, end, with_ids), schema
    )
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(cut if with_ids else cut.drop("ids"), "packing")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / UNIT).cast("int"))
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("id", "start"), F.lit(blocks)).cast("int"))

    counts = pieces.groupBy("size", "block").count()
    histogram = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        places(histogram, -(-length // UNIT)), "size int, first_rank long, end_rank long, first_sequence long, places long"
    )
    # a class may hold a third of all pieces: it is ranked block by block
    earlier = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("size", "block").orderBy("id", "start", "length", "ids_crc32")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(in_block) - 1)
        .join(starts, ["size", "block"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("before", "block")
    )
    placed = ranked.join(
        F.broadcast(plan), (ranked["size"] == plan["size"]) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    ).withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div places"))
    ahead = Window.partitionBy("sequence_id").orderBy("rank", ranked["size"]).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids
    )
