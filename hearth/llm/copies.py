"""Exact de-duplication with a split for heavy hitters.

Only a digest and an id of each document move. A Misra-Gries summary of each
partition bounds how many digests can be frequent; the groups of those are
counted exactly and their winners broadcast, so the rows of a text that a
third of all documents repeat are settled where they are read. All other
digests go through an ordinary shuffle.

Defined results: null texts are empty ones and so copies of each other; a
null doc_id loses to any other and is returned as null; rows that share the winning id are all
kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.rows import stored, texts

#: Counters of a summary. A digest in over 2 / COUNTERS of the rows is found for sure, and at
#: most COUNTERS digests are called frequent, which bounds the broadcast to some 100 kB.
COUNTERS = 1000


def _summary(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries over one partition: counts that fall short of the true ones by at most rows / counters."""
    counts: dict[bytes, int] = {}
    for batch in batches:
        for pair in pa.Table.from_batches([batch]).group_by("sha").aggregate([([], "count_all")]).to_batches():
            for sha, n in zip(pair["sha"].to_pylist(), pair["count_all"].to_pylist(), strict=True):
                counts[sha] = counts.get(sha, 0) + n
        if len(counts) > counters:
            cut = sorted(counts.values(), reverse=True)[counters]
            counts = {sha: n - cut for sha, n in counts.items() if n > cut}
    yield pa.RecordBatch.from_pydict({"sha": list(counts), "n": list(counts.values())}, pa.schema([("sha", pa.binary()), ("n", pa.int64())]))


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The digests that may be in over 2 / ``counters`` of the rows: at most ``counters`` rows.

    A summary's count is never above the true one, so the sums over all
    partitions add up to at most the number of rows; so no more than
    ``counters`` of them can reach a share of 1 / ``counters``.
    """
    sums = (
        digests.select("sha")
        .mapInArrow(lambda batches: _summary(batches, counters), "sha binary, n long")
        .groupBy("sha")
        .agg(F.sum("n").alias("n"))
    )
    least = digests.agg((F.count("*") / counters).alias("least"))
    return sums.join(F.broadcast(least), F.col("n") > F.col("least")).select("sha")


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, sha, keep_id, group_size`` of every row; of equal texts the largest id stays."""
    digests = stored(texts(docs, id_col, text_col).select("id", F.unhex(F.sha2("text", 256)).alias("sha")), "copies")
    heavy = F.broadcast(frequent(digests))
    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = stored(digests.join(heavy, "sha", "left_semi").groupBy("sha").agg(*group), "copies")
    # no more winners than counters: safe to send to every task
    settled = digests.join(F.broadcast(winners), "sha")
    others = digests.join(F.broadcast(winners), "sha", "left_anti")
    rest = others.join(others.groupBy("sha").agg(*group), "sha")
    return settled.unionByName(rest)
