"""Removal of word sequences that occur more than once anywhere in a corpus.

A window is ``SIZE`` consecutive words. Consecutive windows that share a minimiser
travel as one packed string of words to its bucket (see ``minimisers``), where
sorting the windows themselves, word for word, counts them exactly.

Defined results: null and empty texts have no words and stay empty; equal texts
remove each other whole if they are long enough, also when they share an id;
what is left of a text is its other words joined by single spaces; an empty
table gives an empty result. Of a very long text, a task holds the words and some numbers for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearth.llm.hashing import byte_values, stretches, windows, word_hashes, word_spans
from hearth.llm.minimisers import Runs, Windows, outside, repeated_spans, runs
from hearth.llm.rows import KEY, slices, texts

SIZE = 35
GRAM = 8


def _runs(texts: list[bytes], size: int, gram: int) -> Runs:
    data, starts, ends, bounds = word_spans([b" ".join(text.split()) for text in texts])
    grams = windows(word_hashes(data, starts, ends), gram)
    packed = lambda first, last: data[starts[first] : ends[last + size - 1]].tobytes()
    return runs(grams, bounds, size, size - gram + 1, packed)


def _windows(strings: list[bytes], size: int) -> Windows:
    """Windows are the same if their words are: they are sorted as text."""
    data, starts, ends, bounds = word_spans(strings)
    n = np.maximum(np.diff(bounds) - size + 1, 0)
    string = np.repeat(np.arange(len(strings)), n)
    at = np.arange(len(string)) - np.repeat(np.cumsum(n) - n, n)
    first = bounds[string] + at
    begins, stops = starts[first], ends[first + size - 1]
    raw = data.tobytes()
    content = [raw[a:b] for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
    order = np.array(sorted(range(len(content)), key=content.__getitem__), np.int64)
    same = np.zeros(len(order), np.int64)
    same[order] = np.cumsum([i > 0 and content[order[i]] != content[order[i - 1]] for i in range(len(order))])
    hashes = [stretches(byte_values(data, second), begins, stops).view(np.int64) for second in (False, True)]
    return Windows(string, at, same, np.stack(hashes, 1))


def _left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = text.split()
            stays = np.flatnonzero(outside(spans, len(words))).tolist() if spans else range(len(words))
            rows.append((len(words), len(words) - len(stays), b" ".join([words[i] for i in stays]).decode()))
        n_words, n_removed, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict(
            {"id": batch["id"], "digest": batch["digest"], "n_words": n_words, "n_removed": n_removed, "kept": kept}
        )


def remove_repeats(docs: DataFrame, size: int = SIZE, gram: int = GRAM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, digest, n_words, n_removed, kept`` of every row: the words outside all repeated windows."""
    rows = texts(docs, id_col, text_col)
    spans = repeated_spans(rows, size, lambda found: _runs(found, size, gram), lambda strings: _windows(strings, size))
    return rows.join(spans, KEY, "left").mapInArrow(_left, "id long, digest long, n_words long, n_removed long, kept string")
