"""How the operators read a document table.

Every operator works on three columns of its own, so extra columns of the
input, whatever their names, never clash with intermediate ones:

``id``
    the document's id; a null id counts as the smallest long.
``digest``
    a 64-bit digest of the text. Rows that share an id but not a text stay
    apart; rows equal in both get equal results.
``text``
    the whole text, with null read as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import configure, run_dir

NO_ID = -(2**63)
KEY = ["id", "digest"]

#: The ASCII white space that separates words and is stripped from lines.
SPACES = " \t\n\x0b\x0c\r"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """``id, digest, text`` of every row of ``docs``; with ``whole``, also all its columns but the text as one, ``doc``."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    # a dummy field, as a struct needs one
    others = F.struct(F.lit(True).alias(""), *[docs[f"`{c}`"] for c in docs.columns if c != text_col]).alias("doc")
    return docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
        *[others] * whole,
    )


def doc_id(column: str = "id") -> Column:
    """The id as the input had it: null where it was null."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias("doc_id")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and a table
    that is read several times is computed once.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{job}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows with about ``size`` bytes of ``column``, or one longer row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


SPACE = re.compile(rb"[\x20\x09-\x0D]")


def stretches(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text cut at white space into stretches of about ``size`` bytes, so that no text's words fill the memory."""
    start = 0
    while len(text) - start > size and (space := SPACE.search(text, start + size)):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text
