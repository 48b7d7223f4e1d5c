"""Removal of byte strings that occur more than once anywhere in a corpus.

This is what a suffix array of the whole corpus would show, found by
bucket-pointer refinement. Suffixes start out in buckets by a short gram (the
minimiser of the window they begin, see ``minimisers``), and buckets with one
suffix are settled. Within a bucket, suffixes get the number of their first bytes, and are then
sorted by the pair of their own number and that of the suffix some bytes later. Each round reuses
the numbers of the last and doubles the length they stand for, until they tell
windows of the full size apart, without comparing any text.

Defined results: null and empty texts have no bytes; matches never cross texts;
equal texts remove each other whole if they are long enough, also when they share an id; an empty table gives
an empty result. Very long texts are hashed in stretches; a task holds some ten times the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearth.llm import hashing
from hearth.llm.minimisers import Runs, Windows, joined, outside, repeated_spans, runs
from hearth.llm.rows import KEY, slices, texts

SIZE = 200
GRAM = 48
#: Windows of a very long text that are hashed at a time.
STRETCH = 1 << 21


def _runs(texts: list[bytes], size: int, gram: int) -> Runs:
    raw = b"".join(texts)
    if len(texts) == 1 and len(raw) > STRETCH + size:  # windows over the end of a stretch belong to it
        starts = range(0, len(raw) - size + 1, STRETCH)
        return joined([(at, _runs([raw[at : at + STRETCH + size - 1]], size, gram)) for at in starts])
    grams = hashing.windows(hashing.byte_values(np.frombuffer(raw, np.uint8)), gram)
    bounds = np.cumsum([0, *map(len, texts)])
    return runs(grams, bounds, size, size - gram + 1, lambda first, last: raw[first : last + size])


def refined(numbers: np.ndarray, later: int) -> np.ndarray:
    """New bucket numbers, from those of each suffix and of the one ``later`` bytes on.

    Suffixes alone in their bucket stay alone and are not sorted again.
    """
    own, next_ = numbers[:-later], numbers[later:]
    shared = np.flatnonzero(np.bincount(own)[own] > 1)
    result = np.arange(len(own))  # any number of its own will do for the others
    pairs = own[shared] * (int(numbers.max()) + 1) + next_[shared]
    _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
    result[shared] = shared[first][which]
    return result


def numbered(data: np.ndarray, size: int) -> np.ndarray:
    """A number for each window of ``size`` bytes that exactly the equal ones share."""
    numbers, length = data.astype(np.int64), 1
    while length < 4 and length * 2 <= size:  # up to four bytes are their own number
        numbers = (numbers[:-length] << 8 * length) | numbers[length:]
        length *= 2
    numbers = np.unique(numbers, return_inverse=True)[1]
    while length < size:
        later = min(length, size - length)
        numbers, length = refined(numbers, later), length + later
    return numbers


def _windows(strings: list[bytes], size: int) -> Windows:
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([*map(len, strings)], np.int64)
    n = np.maximum(lengths - size + 1, 0)
    string = np.repeat(np.arange(len(strings)), n)
    at = np.arange(len(string)) - np.repeat(np.cumsum(n) - n, n)
    first = (np.cumsum(lengths) - lengths)[string] + at
    same = numbered(data, size)[first]
    hashes = [hashing.windows(hashing.byte_values(data, second), size)[first].view(np.int64) for second in (False, True)]
    return Windows(string, at, same, np.stack(hashes, 1))


def _left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
            if not spans:
                rows.append((len(text), 0, 0, text))
                continue
            stays = outside(spans, len(text))
            n_spans = int((~stays & np.r_[True, stays[:-1]]).sum())
            rows.append((len(text), int((~stays).sum()), n_spans, np.frombuffer(text, np.uint8)[stays].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
        own = {name: batch[name] for name in batch.schema.names if name not in ("text", "spans")}
        counts = {"n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}
        yield pa.RecordBatch.from_pydict(own | counts | {"kept": pa.array(kept, pa.binary())})


def remove_passages(
    docs: DataFrame, size: int = SIZE, gram: int = GRAM, id_col: str = "doc_id", text_col: str = "text", whole: bool = False
) -> DataFrame:
    """``id, digest, n_bytes, n_removed, n_spans, kept`` of every row, and ``doc`` as in ``rows.texts``.

    ``kept`` has the bytes outside all repeated strings. It is binary, as such a
    string can begin or end inside a character.
    """
    rows = texts(docs, id_col, text_col, whole)
    spans = repeated_spans(
        rows.select(*KEY, "text"), size, lambda found: _runs(found, size, gram), lambda strings: _windows(strings, size)
    )
    schema = rows.drop("text").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return rows.join(spans, KEY, "left").mapInArrow(_left, schema.add("kept", "binary"))
