"""Byte-pair encoding and decoding as streaming machines.

``Encoder`` reads a tokenizer file of the ``tokenizers`` library and gives the
same ids. Text between white space is split by the file's own normaliser and
pre-tokeniser; each piece then runs through a transducer that reads one symbol at a
time and writes ids as soon as no later symbol can change them, so that a
run of characters without a space needs no more memory than a word.

``Decoder`` turns ids back into text chunk by chunk. Its whole state is the
unfinished character and whether a token came before.

Both are used inside Arrow batches: a document never leaves its row, and no
shuffle is needed.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hearth.llm.rows import slices, stretches, texts

TOKENIZER = "word_bpe_49k.json"

#: Ids are kept as little-endian unsigned 32-bit integers.
IDS = np.dtype("<u4")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


class Recent(dict):
    """The values of ``make`` for up to two times ``size`` keys used lately."""

    def __init__(self, make: Callable, size: int = 200_000):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Transducer:
    """The merges of a byte-pair vocabulary, applied from left to right.

    Whatever follows, the text up to the end of a token is encoded as if it
    stood alone, and a row of tokens is an encoding exactly if each two
    neighbours are one. So the last token of the text up to a position is all
    there is to know about it, and follows from those of the ``lookahead`` positions before.
    """

    def __init__(self, merges: Iterable[tuple[str, str]], vocab: dict[str, int], end: str = ""):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.end = end
        self.ids = {piece: np.array([i], IDS).tobytes() for piece, i in vocab.items() if self.merge(piece) == [piece]}
        self.lengths = {piece: len(piece.removesuffix(end) if end else piece) for piece in self.ids}
        #: No token is longer: a later token can't start before the last ``lookahead`` positions.
        self.lookahead = max(self.lengths.values(), default=1)
        self.fits = Recent(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])

    def merge(self, text: str) -> list[str]:
        """The encoding of one or two tokens by the merges themselves: lowest rank first, from the left."""
        ended = bool(self.end) and text.endswith(self.end)
        parts = list(text.removesuffix(self.end) if ended else text)
        if ended and parts:
            parts[-1] += self.end
        none = len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, none) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == none:
                break
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_token(self, seen: str, tokens: dict[int, str], stop: int, end: str = "") -> str | None:
        """The last token of the encoding of ``seen[:stop]``; ``tokens`` keeps what is found by position.

        None if that token began in text already written: then no later token starts at ``stop``.
        """
        for start in range(max(0, stop - self.lookahead), stop):
            piece = seen[start:stop] + end
            if piece in self.ids:
                before = tokens[start] if start in tokens else self.last_token(seen, tokens, start)
                if before == "" or before and self.fits[before, piece]:
                    tokens[stop] = piece
                    return piece
        tokens[stop] = None
        return None

    def way(self, tokens: dict[int, str], stop: int) -> bytes:
        """The ids of all tokens up to ``stop``, found backwards."""
        ids = []
        while stop > 0:
            ids.append(self.ids[tokens[stop]])
            stop -= self.lengths[tokens[stop]]
        return b"".join(reversed(ids))

    def encode(self, symbols: Iterable[str]) -> Iterator[bytes]:
        """The ids of one pre-token, written as soon as they are certain.

        Where the ways back from all positions that a later token can start at
        meet, everything before is certain: it is written and forgotten.
        """
        seen, tokens, symbols = "", {0: ""}, iter(symbols)
        while more := "".join(islice(symbols, 4 * self.lookahead)):
            if len(seen) > self.lookahead:
                live = set(range(len(seen) - self.lookahead, len(seen) + 1))
                for stop in live:
                    if stop not in tokens:
                        self.last_token(seen, tokens, stop)
                while len(live) > 1:
                    last = max(live)
                    live.remove(last)
                    live.add(max(0, last - self.lengths[tokens[last]]) if last else 0)
                (met,) = live
                if met:
                    yield self.way(tokens, met)
                    tokens = {0: tokens[met]}
                    seen = seen[met:]
            seen += more
        if seen:
            self.last_token(seen, tokens, len(seen), self.end)
            yield self.way(tokens, len(seen))


class Encoder:
    """Ids of whole texts under one tokenizer file.

    No token, and no step of the file's normaliser, spans white space, so texts are encoded word by word
    and frequent words are looked up.
    """

    def __init__(self, tokenizer: str):
        own = json.loads(tokenizer)
        library = Tokenizer.from_str(tokenizer)
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.normalize = library.normalizer.normalize_str
        self.special = {token["content"]: token["id"] for token in own["added_tokens"]}
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        model = own["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.machine = Transducer(merges, model["vocab"], model["end_of_word_suffix"] or "")
        self.pieces = Recent(lambda piece: b"".join(self.machine.encode(piece)))
        self.words = Recent(self.word)

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.apart is None or "<" not in text:
            return self.plain(text)
        return b"".join(
            np.array([self.special[part]], IDS).tobytes() if part in self.special else self.plain(part)
            for part in self.apart.split(text)
        )

    def plain(self, text: str) -> bytes:
        if text.isascii() and text.isalpha():  # the commonest words need no library call
            return self.pieces[text.lower()]
        return b"".join([self.pieces[piece] for piece, _ in self.split(self.normalize(text))])

    def ids(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8, as ``IDS``."""
        return b"".join([b"".join(map(self.words.__getitem__, part.split())) for part in stretches(text)])


class Decoder:
    """Text from ids, chunk by chunk.

    By default this is what the library's ``decode`` gives for a file without a decoder:
    the vocabulary's spelling of the tokens with a space between them. With ``plain`` it is readable
    text: the bytes behind the spelling, and a space where a word ends.
    """

    def __init__(self, tokenizer: str, plain: bool = False):
        own = json.loads(tokenizer)
        end = own["model"]["end_of_word_suffix"] or ""
        spelled = own["model"]["vocab"] | {token["content"]: token["id"] for token in own["added_tokens"]}
        self.table: list[bytes] = [b""] * (max(spelled.values()) + 1)
        behind = byte_spelling()
        for piece, i in spelled.items():
            if plain and i in own["model"]["vocab"].values():
                ended = bool(end) and piece.endswith(end)
                self.table[i] = bytes(behind[c] for c in (piece.removesuffix(end) if ended else piece)) + b" " * ended
            else:
                self.table[i] = piece.encode()
        self.between = b"" if plain else b" "
        self.start()

    def start(self) -> None:
        self.begun, self.state = False, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """The text that these ids complete; ``final`` ends the text and starts anew."""
        data = self.between.join(map(self.table.__getitem__, ids.tolist()))
        if self.begun and len(ids):
            data = self.between + data
        self.begun |= len(ids) > 0
        text = self.state.decode(data, final)
        if final:
            self.start()
        return text


def byte_spelling() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """One encoder a Python worker, with the words it has seen."""
    return Encoder(tokenizer)


CHUNK = 1 << 16  # ids decoded at a time


def _round_trips(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    machine, decoder = encoder(tokenizer), Decoder(tokenizer)
    for batch in batches:
        counts, ids_sha, text_sha = [], [], []
        for text in batch["text"].cast(pa.binary()):
            data = machine.ids(text.as_py())
            ids, decoded = np.frombuffer(data, IDS), sha256()
            for at in range(0, len(ids), CHUNK):
                decoded.update(decoder.feed(ids[at : at + CHUNK]).encode())
            decoded.update(decoder.feed(ids[:0], final=True).encode())
            counts.append(len(ids))
            ids_sha.append(sha256(data).hexdigest())
            text_sha.append(decoded.hexdigest())
        yield pa.RecordBatch.from_pydict(
            {"id": batch["id"], "n_tokens": counts, "ids_sha256": ids_sha, "decoded_sha256": text_sha}
        )


def round_trips(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256`` of every row, encoded and decoded again.

    Null texts are empty: no ids, and the digests of nothing. Repeated rows
    and null ids are encoded like any other row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    return texts(docs, id_col, text_col).select("id", "text").mapInArrow(
        lambda batches: _round_trips(batches, shared.value),
        "id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    machine = encoder(tokenizer)
    for batch in slices(batches):
        ids = [machine.ids(text.as_py()) for text in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "ids": ids})


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` of every row: the whole text's token ids as one binary of ``IDS``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    rows = texts(docs, id_col, text_col).select("id", "text")
    return rows.mapInArrow(lambda batches: _encoded(batches, shared.value), "id long, ids binary")
