"""Each operator applied to the whole ``documents`` table of a folder.

The operators return texts and spans; these functions reduce them to counts
and digests per document, which is what a report or a comparison needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import bpe, copies, lines, ngram_model, packing, passages, phrases, quality, repeats, similar, token_counts
from hearth.llm.rows import doc_id, documents


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, and by which measures?"""
    judged = quality.judge(documents(spark, folder))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio"]
    return judged.select("doc.doc_id", *counts, "base_failed", "kept", *ratios)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines does each document lose because an earlier document holds them?"""
    left = lines.drop_repeated_lines(documents(spark, folder))
    return left.select(doc_id(), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays?"""
    found = copies.keep_one_copy(documents(spark, folder))
    return found.select(
        doc_id(),
        doc_id("keep_id").alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and do encoding and decoding give the expected bytes?"""
    return bpe.round_trips(documents(spark, folder)).select(doc_id(), "n_tokens", "ids_sha256", "decoded_sha256")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of each document lie in the training sequences?"""
    packed = packing.pack(documents(spark, folder), with_ids=False)
    return packed.select(doc_id(), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and unigram tokens has each document?"""
    return token_counts.count_tokens(documents(spark, folder)).select(doc_id(), "n_words", "n_tokens")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable is each text under an n-gram model of the corpus?"""
    scored = ngram_model.score_texts(documents(spark, folder))
    return scored.select(doc_id(), *[c for c in scored.columns if c != "id"])


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does each document lose because a sequence of 35 words occurs elsewhere?"""
    left = repeats.remove_repeats(documents(spark, folder))
    return left.select(doc_id(), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes does each document lose because a string of 200 bytes occurs elsewhere?"""
    left = passages.remove_passages(documents(spark, folder))
    return left.select(doc_id(), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and how many has each?"""
    found = similar.join_similar(documents(spark, folder))
    return found.select(doc_id(), doc_id("class_id").alias("class_id"), "n_links")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Which phrases of each language hold together most?"""
    return phrases.collocations(documents(spark, folder))
