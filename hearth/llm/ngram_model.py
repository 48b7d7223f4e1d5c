"""A smoothed n-gram model that scores whole texts.

Learning counts every word, pair and triple of words in all training documents, so the model grows with
the corpus. It is never in one place: documents are scored in groups, and each group asks for
the counts of what it holds. Requests travel as sorted hashes to
buckets, each a range of hashes, and the answers are the counts in the same order. Nearly all triples are distinct, so
requests outweigh the texts: hashes are only as long as the corpus needs, and their differences are packed.

The model is an automaton. A state is a context: the two words before, the word before, or none. An arc leads from it
to the next state for each successor seen in training. For all others there is a failure arc to the next shorter context,
which weighs less the more often the context was seen. Without context, every word has its discounted probability, and unknown
words share what the discount left. Tokens are read once from left to right, carrying the state. As a state forgets all but two
tokens, many stretches are read side by side, each two tokens ahead of its start.

A group's arrays take some hundred bytes a token, also if it is one very long text.

Defined results: a null or empty text is its end alone; rows with equal ids
are scored one by one; a null id is a training row; with no training rows all probabilities are those of a model
that knows no word.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.hashing import mixed, word_hashes, word_spans
from hearth.llm.rows import KEY, NO_ID, texts

#: The weight of the shorter context, in tokens, for contexts of one and of two words: a context seen as often
#: trusts its own successors by half.
PRIORS = (300, 10)
#: Text bytes of a group of documents that one task scores at a time.
GROUP_BYTES = 4_000_000
#: Text bytes for each bucket of counts.
BUCKET_BYTES = 10_000_000
WORDS, PAIRS, TRIPLES = 0, 1, 2
#: Bits of the hashes of pairs and triples in a small corpus.
LEAST_BITS = 48
#: The token at the end of each text.
END = np.uint64(1)


def tokens(texts: list[bytes], run_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts, each text's words and then its end, and where each text starts."""
    found, counts, start = [], [], 0
    sizes = np.cumsum([*map(len, texts)])
    while start < len(texts):  # hashing takes many times a text's size, so it goes run by run
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + run_bytes, "right")))
        data, starts, ends, bounds = word_spans(texts[start:stop])
        found.append(np.insert(word_hashes(data, starts, ends, lower=True), bounds[1:], END))
        counts.append(np.diff(bounds) + 1)
        start = stop
    lengths = np.concatenate(counts)
    return np.concatenate(found), np.cumsum(lengths) - lengths


def pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(3) + word)


def context(words: np.ndarray, firsts: np.ndarray, end: int = END) -> np.ndarray:
    """The token before each one; the first of a text follows an end."""
    before = np.r_[words[:1], words[:-1]]
    before[firsts] = end
    return before


def hash_bits(size: int) -> int:
    """How many bits tell the pairs and triples of ``size`` bytes of text apart.

    At most one in 65,000 that is not there is mistaken for another.
    """
    return min(max(LEAST_BITS, 16 + size.bit_length()), 64)


def grams(words: np.ndarray, firsts: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each token, of the pair and of the triple that end with it, and where the triples end.

    The first token of a text ends no triple. Of the hashes of pairs and triples, the first ``bits`` bits are kept, the others are 0.
    """
    two = pairs(context(words, firsts), words)
    later = np.ones(len(words), bool)
    later[firsts] = False
    at = np.flatnonzero(later)
    short = ~np.uint64((1 << (64 - bits)) - 1)
    return words, two & short, pairs(two[at - 1], words[at]) & short, at


@dataclass(frozen=True)
class Totals:
    """What the counts of all training tokens add up to."""

    tokens: int
    distinct: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        """The part of a count that is kept for words not seen, by how many were seen once and twice."""
        return (self.once + 1) / (self.once + 2 * self.twice + 2)

    def probability(self, count: np.ndarray) -> np.ndarray:
        """Of a word seen ``count`` times; 0: of any word that was not seen."""
        unseen = self.discount * self.distinct / self.tokens if self.tokens else 1.0
        return np.where(count > 0, (count - self.discount) / max(self.tokens, 1), unseen)


class Automaton:
    """The part of the model that some texts need.

    ``counts`` has those of the distinct words, pairs and triples, in the order of their hashes.
    States are numbered: no context, each word, each pair.
    """

    def __init__(self, words: np.ndarray, firsts: np.ndarray, counts: list[np.ndarray], totals: Totals, bits: int = 64):
        hashed, two, three, at = grams(words, firsts, bits)
        known, self.words = np.unique(hashed, return_inverse=True)
        _, some2, pair = np.unique(two, return_index=True, return_inverse=True)
        some3 = at[np.unique(three, return_index=True)[1]]
        word, end, self.size = self.words, int(np.searchsorted(known, END)), len(known)
        before, last = context(word, firsts, end)[some2], word[some2]
        n1, n2, n3 = counts
        alone = totals.probability(n1)
        after1 = (n2 + PRIORS[0] * alone[last]) / (n1[before] + PRIORS[0])
        after2 = (n3 + PRIORS[1] * after1[pair[some3]]) / (n2[pair[some3 - 1]] + PRIORS[1])

        of_word, of_pair = 1 + np.arange(self.size), 1 + self.size + np.arange(len(some2))
        of_pair_read = np.where(last == end, of_word[end], of_pair)  # each text starts anew
        self.start = of_word[end]
        self.failure = np.r_[0, np.zeros(self.size, np.int64), of_word[last]]
        self.failure_weight = np.log10(np.r_[1, PRIORS[0] / (n1 + PRIORS[0]), PRIORS[1] / (n2 + PRIORS[1])])
        seen2, seen3 = n2 > 0, n3 > 0
        arcs = np.r_[of_word - 1, (of_word[before] * self.size + last)[seen2], (of_pair[pair[some3 - 1]] * self.size + word[some3])[seen3]]
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        self.weight = np.log10(np.r_[alone, after1[seen2], after2[seen3]])[order]
        self.target = np.r_[of_word, of_pair_read[seen2], of_pair_read[pair[some3]][seen3]][order]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of a word in each state, and the state that it leads to."""
        total, arc = np.zeros(len(state)), np.zeros(len(state), np.int64)
        left = np.arange(len(state))
        while len(left):
            wanted = state[left] * self.size + word[left]
            found = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            arc[left] = found
            left = left[self.arcs[found] != wanted]
            total[left] += self.failure_weight[state[left]]
            state = state.copy()
            state[left] = self.failure[state[left]]
        return total + self.weight[arc], self.target[arc]

    def read(self, stretch: int = 512) -> np.ndarray:
        """The log10 probability of each token after those before it."""
        starts = np.arange(0, len(self.words), stretch)
        end = self.start - 1
        words = np.r_[end, end, self.words, np.full(stretch, end)]
        state, scores = np.full(len(starts), self.start), np.empty((len(starts), stretch))
        for i in range(-2, stretch):
            weight, state = self.step(state, words[starts + i + 2])
            if i >= 0:
                scores[:, i] = weight
        return scores.ravel()[: len(self.words)]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all first bytes, all second bytes and so on: neighbours are alike, so they compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    planes = [np.zeros((0, 8), np.uint8)] + [np.frombuffer(part, np.uint8).reshape(8, -1).T for part in parts]
    return np.ascontiguousarray(np.concatenate(planes)).view("<u8").ravel()


def compressed(numbers: np.ndarray) -> bytes:
    return zlib.compress(packed(numbers), 1)


def decompressed(part: bytes) -> np.ndarray:
    return unpacked([zlib.decompress(part)])


def packed_keys(keys: np.ndarray, unused: int) -> bytes:
    """Sorted hashes, whose last ``unused`` bits are 0, as the differences between neighbours."""
    return compressed(np.diff(keys >> np.uint64(unused), prepend=np.uint64(0)))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _asked(rows: pa.Table, buckets: int, bits: int) -> pa.Table:
    """The distinct words, pairs and triples of a group of documents by bucket, and how often its training documents have them.

    Each bucket of words is asked, also for none: all of them together know the totals.
    """
    words, firsts = tokens(rows["text"].cast(pa.binary()).to_pylist())
    learned = np.repeat(~rows["held_out"].to_numpy(), np.diff(np.r_[firsts, len(words)]))
    result: dict[str, list] = {"kind": [], "bucket": [], "keys": [], "counts": []}
    *found, later = grams(words, firsts, bits)
    for kind, in_training in ((WORDS, learned), (PAIRS, learned), (TRIPLES, learned[later])):
        keys, which = np.unique(found[kind], return_inverse=True)
        n = np.bincount(which[in_training], minlength=len(keys))
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        wanted = np.arange(buckets) if kind == WORDS else np.unique(bucket)
        ends = np.searchsorted(bucket, wanted, "right")[:-1]
        if not len(wanted):  # no text has two tokens
            continue
        result["bucket"] += wanted.tolist()
        result["kind"] += [kind] * len(wanted)
        result["keys"] += [packed_keys(part, 0 if kind == WORDS else 64 - bits) for part in np.split(keys, ends)]
        result["counts"] += map(compressed, np.split(n, ends))
    return pa.table({"grp": np.full(len(result["kind"]), rows["grp"][0].as_py())} | result)


def _answered(asked: pa.Table) -> pa.Table:
    """The counts over all groups, in the order in which each group asked, and the bucket's totals."""
    parts = [np.cumsum(decompressed(part), dtype=np.uint64) for part in asked["keys"].to_pylist()]
    keys, which = np.unique(_joined(parts), return_inverse=True)
    n = np.zeros(len(keys), np.int64)
    np.add.at(n, which, _joined([decompressed(part) for part in asked["counts"].to_pylist()]).view(np.int64))
    totals = {"n": n.sum(), "v": (n > 0).sum(), "n1": (n == 1).sum(), "n2": (n == 2).sum()}
    answers = {"counts": [compressed(part) for part in np.split(n[which], np.cumsum([*map(len, parts)])[:-1])]}
    return pa.table({c: asked[c] for c in ("grp", "kind", "bucket")} | answers | {c: np.full(len(asked), x) for c, x in totals.items()})


def _scored(rows: pa.Table, answers: pa.Table, bits: int) -> pa.Table:
    """Scores of one group of documents, given the counts of its words, pairs and triples."""
    words, firsts = tokens(rows["text"].cast(pa.binary()).to_pylist())
    answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    of_kind = [answers.filter(pc.equal(answers["kind"], kind)) for kind in (WORDS, PAIRS, TRIPLES)]
    counts = [_joined([decompressed(part) for part in found["counts"].to_pylist()]).view(np.int64) for found in of_kind]
    totals = Totals(*(pc.sum(of_kind[WORDS][c]).as_py() for c in ("n", "v", "n1", "n2")))
    automaton = Automaton(words, firsts, counts, totals, bits)
    n_word = counts[WORDS][automaton.words]
    base = np.log10((n_word + 0.5) / (totals.tokens + 0.5 * (totals.distinct + 1)))
    return pa.table(
        {
            "id": rows["id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(np.r_[firsts, len(words)]),
            "n_known": np.add.reduceat((n_word > 0).astype(np.int64), firsts),
            "train_tokens": np.full(len(rows), totals.tokens),
            "base_score": np.add.reduceat(base, firsts),
            "score": np.add.reduceat(automaton.read(), firsts),
        }
    )


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    Documents whose id has the remainder 1 under a fifth of its checksum are
    held out of learning; all are scored.
    """
    remainder = F.crc32(F.col("id").cast("string").cast("binary")) % 5
    rows = texts(docs, id_col, text_col)
    size = int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, buckets = (max(least, size // most + 1) for most in (group_bytes, BUCKET_BYTES))
    # ids are hashed too, so copies of one text are spread
    rows = rows.select(
        F.pmod(F.xxhash64(*KEY), F.lit(groups)).alias("grp"), "id", "text", ((F.col("id") != NO_ID) & (remainder == 1)).alias("held_out")
    )
    bits = hash_bits(size)
    asked = rows.groupBy("grp").applyInArrow(
        lambda rows: _asked(rows, buckets, bits), "grp long, kind long, bucket long, keys binary, counts binary"
    )
    answers = asked.groupBy("kind", "bucket").applyInArrow(
        _answered, "grp long, kind long, bucket long, counts binary, n long, v long, n1 long, n2 long"
    )
    # one plan, in which requests and scores read the same shuffled texts
    return (
        rows.groupBy("grp")
        .cogroup(answers.groupBy("grp"))
        .applyInArrow(
            lambda rows, answers: _scored(rows, answers, bits),
            "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
