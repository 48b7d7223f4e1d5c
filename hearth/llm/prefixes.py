"""Conversations sorted by their turns, so that those that begin alike are neighbours.

A conversation's path is the list of its turns' digests. The paths are range-partitioned into
blocks and sorted, and each one learns how many first turns it shares with its neighbours, also across
the ends of blocks. Only digests move, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.rows import NO_ID, stored

#: Turns of a block, about: one task holds some numbers for each.
BLOCK_TURNS = 1_000_000


def turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id, turn, role, text, digest`` of every row: a null role or text is empty, a null id the smallest long."""
    role, text = (F.coalesce(rows[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    return rows.select(
        F.coalesce(rows[id_col].cast("long"), F.lit(NO_ID)).alias("id"),
        rows[turn_col].cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text))).alias("digest"),
    )


def in_order(*columns: str) -> Column:
    """The turns of a conversation: by number, null first; turns with the same number by digest."""
    return F.sort_array(F.collect_list(F.struct("turn", "digest", *columns)))


def shared(one: Column, other: Column) -> Column:
    """How many first turns two paths have in common; null if one of them is."""
    differs = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(one)).otherwise(differs - 1).cast("int")


def sorted_paths(paths: DataFrame, job: str, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The rows of ``paths`` (``id, path`` and more) with their ``block`` and their ``place`` in it.

    ``before`` and ``after`` are the numbers of first turns that a path shares
    with the one before and after it in the whole order, 0 if there is none.
    """
    paths = stored(paths, job)
    n_turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    least = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(least, n_turns // block_turns + 1)
    # the id is part of the order, so that copies of one conversation are spread over blocks too
    placed = stored(paths.repartitionByRange(blocks, "path", "id").withColumn("block", F.spark_partition_id().cast("long")), job)
    over = Window.orderBy("block")  # one row for each block
    ends = placed.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    first = ends.withColumn("first_before", F.coalesce(shared("first", F.lag("last").over(over)), F.lit(0)))
    ends = first.select("block", "first_before", F.coalesce(F.lead("first_before").over(over), F.lit(0)).alias("last_after"))
    near = Window.partitionBy("block").orderBy("path", "id")
    # two numbers for each block: safe to send to every task
    return placed.join(F.broadcast(ends), "block").select(
        *placed.columns,
        F.row_number().over(near).cast("long").alias("place"),
        F.coalesce(shared("path", F.lag("path").over(near)), "first_before").alias("before"),
        F.coalesce(shared("path", F.lead("path").over(near)), "last_after").alias("after"),
    )
