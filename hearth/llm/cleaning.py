"""Operators whose result is a table of documents again.

Each function returns the columns of ``docs`` in their order, whatever they are called.
``n_chars``, if there is one, is counted anew where a text got shorter. A
text that loses all it has stays as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm import lines, passages, similar
from hearth.llm.rows import KEY, texts


def _documents(results: DataFrame, text: Column, shorter: Column, docs: DataFrame, text_col: str) -> DataFrame:
    """The columns of ``docs`` from ``doc``, with a new text."""
    columns = {c: F.col("doc")[c] for c in docs.columns if c != text_col} | {text_col: text}
    if "n_chars" in columns and text_col != "n_chars":
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(shorter, F.length(text).cast(kind)).otherwise(columns["n_chars"])
    return results.select(*[columns[c].alias(c) for c in docs.columns])


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds."""
    left = lines.drop_repeated_lines(docs, id_col, text_col, whole=True)
    return _documents(left, F.col("kept"), F.col("n_dropped") > 0, docs, text_col)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the strings that occur more than once; what is left of a character cut in two goes too."""
    left = passages.remove_passages(docs, id_col=id_col, text_col=text_col, whole=True)
    text = F.regexp_replace(F.call_function("make_valid_utf8", F.col("kept").cast("string")), "�", "")
    cut = F.col("n_removed") > 0
    return _documents(left, F.when(cut, text).otherwise(F.col("kept").cast("string")), cut, docs, text_col)


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: the one with the smallest id."""
    classes = similar.join_similar(docs, id_col, text_col)
    chosen = classes.groupBy("class").agg(F.min(F.struct(*KEY)).alias("one")).select("one.*")
    # rows that are equal in id and text are copies, too
    nth = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    rows = texts(docs, id_col, text_col, whole=True).join(chosen, KEY).withColumn("nth", nth).filter("nth = 1")
    return _documents(rows, F.col("text"), F.lit(False), docs, text_col)
