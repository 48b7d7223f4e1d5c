"""Phrases that occur more often than their parts would suggest, by language.

Texts are parsed into chunks that end where the content says so: at each pair of words whose hash
is a multiple of ``CHUNK_WORDS``. Equal passages give equal chunks wherever they stand, so a passage
that many documents share is one entry of the dictionary with a frequency. Phrases are
counted once in each distinct chunk, weighted by it. A chunk also holds the first words of the next
one, and a phrase belongs to the chunk that it begins in.

No phrase is more frequent than any pair of words in it. So the dictionary is read twice: first all words and
pairs are counted as hashes, which can only make a count too high; then the longer phrases
made of frequent pairs alone, and those pairs and words themselves, are counted exactly by their
text. Nothing is broadcast: each group of chunks asks buckets of hashes about its own pairs.

Defined results: null texts are empty, a null language is ``und``; ids play no part, so repeated rows count
each time; ties in the score are broken by frequency, then by the phrase's bytes; an
empty table gives an empty result. Of a very long text, a task holds a few bytes for each of its own and some numbers for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.hashing import mixed, word_hashes
from hearth.llm.ngram_model import packed, pairs, unpacked
from hearth.llm.rows import slices, stored

#: The longest phrase, in words.
LONGEST = 4
#: Phrases seen less often are not looked at.
LEAST = 30
#: Words of a chunk, about.
CHUNK_WORDS = 32
#: A phrase goes if a longer one around it has this percentage of its occurrences.
CONTAINED = 80
#: Text bytes of a group of chunks that one task counts at a time: it needs some thirty times as much memory.
GROUP_BYTES = 5_000_000
#: Text bytes for each bucket of hashes.
BUCKET_BYTES = 16_000_000

#: Bytes as they count: A-Z in lower case, a tab as a space, what ends a piece of text as a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_SPACE, _STOP = 32, 10


def _hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    strings = strings.cast(pa.large_binary())
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][: len(strings) + 1]
    return word_hashes(np.frombuffer(strings.buffers()[2] or b"", np.uint8), ends[:-1], ends[1:], run=1 << 16)


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words start; the text with one byte after each, a space or a stop; and where they start and end there."""
    gap = (text == _SPACE) | (text == _STOP)
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    begins = np.flatnonzero(np.r_[True, gap[:-1]] & ~gap)
    stops = np.flatnonzero(text == _STOP)
    stopped = np.searchsorted(stops, np.r_[begins[1:], len(text)]) > np.searchsorted(stops, ends)
    text = text.copy()
    text[ends] = np.where(stopped, _STOP, _SPACE)
    gap[ends] = False
    sizes = ends - begins
    starts = np.cumsum(sizes + 1) - sizes - 1
    return begins, text[~gap], starts, starts + sizes


def _chunks(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The chunks of all texts, equal ones of a batch once: ``grp, lang, chunk, own, n``.

    ``own`` is the number of words that phrases of this chunk begin at.
    """
    for batch in slices(batches, size=1 << 21):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        begins, text, starts, ends = _words(np.frombuffer(b"\n".join([*texts, b""]).translate(_PLAIN), np.uint8))
        if not len(starts):
            continue
        firsts = np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        hashes = word_hashes(text, starts, ends, run=1 << 16)
        cuts = np.flatnonzero(pairs(hashes[:-1], hashes[1:]) % np.uint64(CHUNK_WORDS) == 0)
        cuts = np.union1d(cuts, firsts[:-1][np.diff(firsts) > 0])
        nexts = np.r_[cuts[1:], len(starts)]
        document = np.searchsorted(firsts, cuts, "right") - 1
        lasts = np.minimum(nexts + LONGEST - 1, firsts[document + 1])
        data = text.tobytes()
        spans = zip(starts[cuts].tolist(), ends[lasts - 1].tolist(), strict=True)
        found = {"lang": batch["lang"].take(pa.array(document)), "chunk": pa.array([data[a:b] for a, b in spans], pa.binary()), "own": nexts - cuts}
        once = pa.table(found).group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")]).combine_chunks()
        grp = (_hashes(once["chunk"].chunk(0)) % np.uint64(groups)).astype(np.int64)
        yield from pa.table([pa.array(grp), *once.columns], ["grp", "lang", "chunk", "own", "n"]).to_batches()


class Parsed(NamedTuple):
    """All words of a group of chunks in a row."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    #: The language's and the word's number in this group.
    langs: np.ndarray
    terms: np.ndarray
    #: How often the corpus has the word at this place; 0 if it belongs to the next chunk.
    times: np.ndarray
    #: Whether the next word is in the same piece of text.
    goes_on: np.ndarray
    #: The hashes of words, and of each word with the next.
    words: np.ndarray
    pairs: np.ndarray
    names: list[str]


def _parsed(rows: pa.Table) -> Parsed:
    rows = rows.group_by(["lang", "chunk", "own"]).aggregate([("n", "sum")])
    text = b"\n".join([*rows["chunk"].to_pylist(), b""])
    data = np.frombuffer(text, np.uint8)
    gap = (data == _SPACE) | (data == _STOP)
    ends = np.flatnonzero(gap)  # one byte after each word
    starts = np.r_[0, ends[:-1] + 1]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in rows["chunk"].to_pylist())]))
    chunk = np.repeat(np.arange(len(rows)), np.diff(bounds))
    offsets = np.r_[0, np.cumsum(ends - starts)]
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap].copy())])
    coded = values.dictionary_encode()
    terms = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lang = rows["lang"].combine_chunks().dictionary_encode()
    langs = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)[chunk]
    hashes = mixed(_hashes(coded.dictionary)[terms] + _hashes(lang.dictionary)[langs])
    own = np.arange(len(starts)) - bounds[chunk] < rows["own"].to_numpy()[chunk]
    times = np.where(own, rows["n_sum"].to_numpy()[chunk], 0)
    following = pairs(hashes, np.r_[hashes[1:], np.uint64(0)])
    return Parsed(text, starts, ends, langs, terms, times, data[ends] == _SPACE, hashes, following, lang.dictionary.to_pylist())


def _keys(parsed: Parsed) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of words and pairs, and which of them each place has: words first, then pairs."""
    return np.unique(np.concatenate([parsed.words, parsed.pairs[parsed.goes_on]]), return_inverse=True)


def _parts(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of sorted hashes, and where all runs but the first start."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    new = np.flatnonzero(np.diff(bucket)) + 1
    return bucket[np.r_[0, new]], new


def _asked(rows: pa.Table, buckets: int) -> pa.Table:
    """The words and pairs of a group of chunks and how often it has them, by bucket of hashes."""
    parsed = _parsed(rows)
    keys, which = _keys(parsed)
    times = np.bincount(which, np.r_[parsed.times, parsed.times[parsed.goes_on]], len(keys)).astype(np.int64)
    bucket, new = _parts(keys, buckets)
    # within a bucket, a part of the hash will do: what it mixes up is counted too high, and checked later
    short = keys >> np.uint64(16)
    return pa.table(
        {
            "grp": np.full(len(bucket), rows["grp"][0].as_py()),
            "bucket": bucket,
            "keys": [packed(part) for part in np.split(short, new)],
            "counts": [packed(part) for part in np.split(times, new)],
        }
    )


def _answered(asked: pa.Table, least: int) -> pa.Table:
    """For each group that asked, which of its words and pairs may be frequent, as bits in its order."""
    parts = asked["keys"].to_pylist()
    keys, which = np.unique(unpacked(parts), return_inverse=True)
    often = np.bincount(which, unpacked(asked["counts"].to_pylist()).view(np.int64), len(keys)) >= least
    ends = np.cumsum([len(part) // 8 for part in parts])
    bits = [np.packbits(part).tobytes() for part in np.split(often[which], ends[:-1])]
    return pa.table({"grp": asked["grp"], "bucket": asked["bucket"], "bits": pa.array(bits, pa.binary())})


def _counted(rows: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """``lang, phrase, size, f``: phrases of a group whose pairs may all be frequent; size 0: all words."""
    parsed = _parsed(rows)
    keys, which = _keys(parsed)
    _, new = _parts(keys, buckets)
    sizes = np.diff(np.r_[0, new, len(keys)]).tolist()
    bits = answers.sort_by("bucket")["bits"].to_pylist()
    often = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits, sizes, strict=True)]) > 0
    n = len(parsed.terms)
    frequent = often[which[:n]]
    joined = np.zeros(n + LONGEST, bool)
    joined[np.flatnonzero(parsed.goes_on)] = often[which[n:]]

    found = {"lang": [], "phrase": [], "size": [], "f": []}

    def count(places: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
        """Note the phrases of ``size`` words at these places; equal codes are equal phrases. Returns their numbers."""
        _, first, number = np.unique(codes, return_index=True, return_inverse=True)
        f = np.bincount(number, parsed.times[places], len(first)).astype(np.int64)
        first = places[first[f > 0]]
        spans = zip(parsed.starts[first].tolist(), parsed.ends[first + size - 1].tolist(), strict=True)
        found["phrase"].append(pa.array([parsed.text[a:b] for a, b in spans], pa.binary()).cast(pa.string()))
        found["lang"].append(parsed.langs[first])
        found["size"].append(np.full(len(first), size))
        found["f"].append(f[f > 0])
        return number

    places = np.flatnonzero(frequent)
    count(places, parsed.langs[places] << 32 | parsed.terms[places], 1)
    places = np.flatnonzero(joined)
    pair = np.zeros(n + LONGEST, np.int64)
    # the language and two words in one number, by way of the number of the language and the first word
    begun = np.unique(parsed.langs[places] << 32 | parsed.terms[places], return_inverse=True)[1]
    pair[places] = count(places, begun << 32 | parsed.terms[places + 1], 2)
    places = places[joined[places + 1]]
    count(places, pair[places] << 32 | parsed.terms[places + 2], 3)
    places = places[joined[places + 2]]
    count(places, pair[places] << 32 | pair[places + 2], 4)

    words = np.bincount(parsed.langs, parsed.times, len(parsed.names)).astype(np.int64)
    names = pa.array(parsed.names, pa.string())
    return pa.table(
        {
            "lang": names.take(pa.array(np.r_[np.concatenate(found["lang"]), np.arange(len(names))])),
            "phrase": pa.chunked_array([*found["phrase"], pa.array([""] * len(names))]),
            "size": np.r_[np.concatenate(found["size"]), np.zeros(len(names), np.int64)],
            "f": np.r_[np.concatenate(found["f"]), words],
        }
    )


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``lang, phrase, size, f``: all phrases of up to four words seen ``least`` times, and for size 0 all words of a language."""
    rows = docs.select(
        F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    )
    size = int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    least_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, buckets = (max(least_parts, size // most + 1) for most in (group_bytes, BUCKET_BYTES))
    chunks = rows.mapInArrow(lambda batches: _chunks(batches, groups), "grp long, lang string, chunk binary, own long, n long")
    asked = chunks.groupBy("grp").applyInArrow(lambda rows: _asked(rows, buckets), "grp long, bucket long, keys binary, counts binary")
    answers = stored(
        asked.groupBy("bucket").applyInArrow(lambda rows: _answered(rows, least), "grp long, bucket long, bits binary"), "phrases"
    )
    counted = (
        chunks.groupBy("grp")
        .cogroup(answers.groupBy("grp"))
        .applyInArrow(lambda rows, answers: _counted(rows, answers, buckets), "lang string, phrase string, size long, f long")
    )
    total = counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
    return total.filter((F.col("f") >= least) | (F.col("size") == 0))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = LEAST,
    top: int = 2000,
    contained: int = CONTAINED,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A phrase is cut in two where its parts, seen ``l`` and ``r`` times, explain it best. Its score
    is two million times its own count ``a`` by the sum of theirs.
    """
    counts = stored(phrase_counts(docs, text_col, lang_col, least, group_bytes), "phrases")
    found = counts.filter("size > 1")
    parts = lambda name: counts.filter("size > 0").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    score = F.expr("cast(a as decimal(20,0)) * 2000000BD div (cast(l as decimal(20,0)) + r)")
    cuts = (
        found.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("k"))
        .withColumn("l_part", _part(1, F.col("k")))
        .withColumn("r_part", _part(F.col("k") + 1, F.col("size").cast("int")))
        .join(parts("l"), ["lang", "l_part"])
        .join(parts("r"), ["lang", "r_part"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    spans = F.expr("flatten(transform(sequence(2, int(size) - 1), n -> transform(sequence(1, int(size) - n + 1), i -> struct(i, n))))")
    around = (
        found.filter("size > 2")
        .select("lang", "phrase", "f", F.inline(spans).alias("i", "n"))
        .select("lang", _part(F.col("i"), F.col("n")).alias("phrase"), "f")
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("around"))
    )
    free = cuts.join(around, ["lang", "phrase"], "left").filter(
        F.expr(f"around is null or 100BD * cast(around as decimal(20,0)) < {contained}BD * cast(a as decimal(20,0))")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    words = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
