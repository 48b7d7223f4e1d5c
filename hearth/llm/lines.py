"""Line de-duplication across documents.

A line's key is the line without white space at its ends and with A-Z lower-cased.
A key of at least ``min_chars`` characters that several documents hold stays only in the
document with the smallest id.

Hashes of the keys are range-partitioned and sorted by document and position,
so the first row of a hash names the document that keeps it and one streaming
window marks the others. Two levels keep a line that a third of all documents
share out of one task: the first splits a hash by document into as many parts
as there are shuffle partitions and settles each part, the second looks only
at the first document of every part. What travels back to a document is
a sparse bitmap of its dropped lines, never text.

Defined results: a null or empty text is one empty line, which stays; rows
that share a doc_id count as one document; a null doc_id counts as the smallest; a key repeated inside
the document that keeps it stays each time; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.jsonv import let
from hearth.llm.rows import KEY, SPACES, texts

MIN_CHARS = 10
#: Lines per word of a bitmap: the bits of a long without its sign.
WORD = 63


def line_key(line: Column) -> Column:
    line = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(line) == F.length(line)  # lower() is the same for ASCII, and faster
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


def dropped_lines(rows: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id, digest, word, bits``: the lines that each document loses, as bitmap words.

    ``rows`` are those of ``rows.texts``. Words without a dropped line are left out.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        rows.select(*KEY, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select(*KEY, "pos", F.inline(F.array(F.struct(line_key(F.col("line")).alias("key")))))
        .filter(F.length("key") >= min_chars)
        .select(*KEY, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    )
    first = lambda *by: F.first("id").over(Window.partitionBy(*by).orderBy("id", "digest", "pos"))
    in_part = lines.repartitionByRange("h1", "h2", "part").withColumn("late", F.col("id") != first("h1", "h2", "part"))
    # a row already marked needs no second look: it goes to a group of its own part
    in_all = in_part.withColumn("part", F.when(F.col("late"), F.col("part")).otherwise(-1))
    return (
        in_all.withColumn("late", F.col("late") | (F.col("id") != first("h1", "h2", "part")))
        .filter("late")
        .groupBy(*KEY, F.expr(f"pos div {WORD}").cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD})")).alias("bits"))
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, whole: bool = False
) -> DataFrame:
    """``id, digest, n_lines, n_dropped, kept`` of every row, and ``doc`` as in ``rows.texts``."""
    rows = texts(docs, id_col, text_col, whole)
    bitmaps = (
        dropped_lines(rows, min_chars)
        .groupBy(*KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap"))
    )

    def kept(lines: Column, dense: Column) -> Column:
        stays = lambda i: F.expr("1L").bitwiseAND(
            F.call_function("shiftright", F.get(dense, (i / WORD).cast("int")), i % WORD)
        ) == 0
        return F.filter(lines, lambda x, i: stays(i))

    lines = F.split("text", "\n")
    # one lookup for each word of the bitmap, then each line finds its word by position
    dense = F.transform(
        F.sequence(F.lit(0), (F.size(lines) / WORD).cast("int")),
        lambda w: F.coalesce(F.element_at("bitmap", w), F.lit(0).cast("long")),
    )
    left = let(dense, lambda d: kept(lines, d))
    result = F.when(F.col("bitmap").isNull(), F.struct(F.size(lines).alias("n"), F.size(lines).alias("k"), F.col("text").alias("t"))).otherwise(
        let(left, lambda x: F.struct(F.size(lines).alias("n"), F.size(x).alias("k"), F.array_join(x, "\n").alias("t")))
    )
    own = [*KEY, *["doc"] * whole]
    return (
        rows.join(bitmaps, KEY, "left")
        .select(*own, F.inline(F.array(F.struct(result.alias("r")))))
        .select(*own, F.col("r.n").cast("long").alias("n_lines"), (F.col("r.n") - F.col("r.k")).cast("long").alias("n_dropped"), F.col("r.t").alias("kept"))
    )
