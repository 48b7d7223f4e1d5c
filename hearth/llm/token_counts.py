"""Token counts of whole texts under a unigram vocabulary.

A pre-token (a word with the mark of a word's start) is split into the pieces whose
log-probabilities add up highest. The distinct pre-tokens of a run of documents are
walked as a trie: in sorted order, a word shares its first characters with
the one before, and the best scores up to there are kept, so each shared
prefix is scored once. The count at a word's end is what its documents add up.

Texts stay in their rows: no shuffle, and memory is bounded by a run of
documents and the words kept from earlier ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from hearth.llm.rows import slices, stretches, texts

VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # marks the start of a word in the vocabulary


def piece_scores(path: str | None = None) -> dict[str, float]:
    """The pieces of a sentencepiece file with their log-probabilities.

    The file ranks its pieces by frequency but has no probabilities; by Zipf's
    law the one of rank r is in proportion to 1 / r.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = range(model.get_piece_size())
    pieces = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(pieces, key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -log(rank) - total for rank, i in enumerate(ranked, 1)}


class Counter:
    """Counts the pieces of words; a character without a piece counts one for each of its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[bytes, int] = {}

    def count(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Each distinct word with its number of pieces, in the order of the trie."""
        get, longest, never = self.scores.get, self.longest, float("-inf")
        before, best, counts = "", [0.0], [0]
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :], counts[shared + 1 :]
            for stop in range(shared + 1, len(word) + 1):
                top, at = best[-1] + self.unknown, -1
                for start in range(stop - longest if stop > longest else 0, stop):
                    score = best[start] + get(word[start:stop], never)
                    if score > top:
                        top, at = score, start
                counts.append(counts[at] + (1 if at >= 0 else len(word[stop - 1].encode())))
                best.append(top)
            before = word
            yield word, counts[-1]

    def tokens(self, words: list[bytes], keep: int = 400_000) -> int:
        """The number of tokens of a text's words."""
        if new := set(words).difference(self.known):
            if len(self.known) > keep:
                self.known.clear()
                new = set(words)
            self.known.update((w[len(START) :].encode(), n) for w, n in self.count(START + w.decode() for w in new))
        return sum(map(self.known.__getitem__, words))


def _counted(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    counter = Counter(scores)
    for batch in slices(batches):
        split = [[part.split() for part in stretches(text)] for text in batch["text"].cast(pa.binary()).to_pylist()]
        # one trie for the new words of all these documents
        counter.tokens([word for parts in split for words in parts for word in words])
        n_words = [sum(map(len, parts)) for parts in split]
        n_tokens = [sum(map(counter.tokens, parts)) for parts in split]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "n_words": n_words, "n_tokens": n_tokens})


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_tokens`` of every row.

    Null and empty texts have no tokens; repeated rows and null ids are
    counted like any other row; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(vocabulary))
    rows = texts(docs, id_col, text_col).select("id", "text")
    return rows.mapInArrow(lambda batches: _counted(batches, shared.value), "id long, n_words long, n_tokens long")
