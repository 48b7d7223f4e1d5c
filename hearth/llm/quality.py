"""Quality rules: a table of thresholds compiled into one projection.

The measures of a text (length, symbols, stop words, lines) are Spark
expressions, and ``compile_rules`` turns rows of ``Rule`` into one boolean
over them. A document costs one pass through one projection: no user
function, no shuffle, no state, so partitions of any size and any skew of
sources behave alike.

Defined results: a null or empty text has no words and fails the length rule;
null ids, repeated rows and ties are judged row by row; an empty table gives
an empty result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.jsonv import let
from hearth.llm.rows import SPACES

SYMBOLS = "#*$%&|<>"

#: The commonest function words of English, French, German and Spanish. Running prose in
#: these languages uses them all the time; lists, tables and keyword spam hardly do.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "are", "with", "be", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "est", "pour", "dans", "qui", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ein", "eine", "ist", "im", "für", "auf", "dem", "nicht",
    "el", "los", "las", "y", "del", "se", "por", "con", "no", "una", "para", "al", "como", "es", "lo", "su",
]
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
#: What may stand before or after a word without being part of it.
MARKS = string.punctuation + "¡¿«»‹›“”„‘’‚…–—"


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= measure <= high`` (an open end is None).

    With ``languages``, texts known to be in another one are not judged by it.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] = ()


#: Below these the text is rejected whatever the other rules say.
BASE_RULES = [
    Rule("enough_words", "n_words", low=50),
    Rule("few_repeats", "repeat_ratio", high=0.5),
]

RULES = [
    Rule("word_length", "mean_word_length", low=2, high=15),
    Rule("few_symbols", "symbol_ratio", high=0.05),
    Rule("stop_words", "stop_word_ratio", low=0.08, languages=STOP_WORD_LANGUAGES),
    Rule("few_repeated_lines", "dup_line_ratio", high=0.5),
]


def _windows(words: Column) -> Column:
    """The hashes of all three-word windows, in order."""
    three = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(three, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Only texts with a repeated window need positions. There, sorting whole
    hashes with their positions makes equal windows neighbours.
    """

    def covered(placed: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            same = lambda other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
            return same(F.get(placed, i + 1)) | same(F.get(placed, i - 1))

        at = F.transform(F.filter(placed, repeated), lambda x: x["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    several = let(placed, covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(several)


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as one struct column ``doc``, with the counts that the rules compare.

    Words, then their windows, are computed once a row: each step is a
    one-element ``inline``, which later expressions are not merged into.
    """
    step = lambda **cols: F.inline(F.array(F.struct(*[c.alias(name) for name, c in cols.items()])))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    count = lambda c: c.cast("long")
    return (
        docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), step(words=words, lines=lines, symbols=symbols))
        .select("doc", "words", "lines", "symbols", step(windows=_windows(F.col("words"))))
        .select(
            "doc",
            count(F.size("words")).alias("n_words"),
            count(F.length(F.array_join("words", ""))).alias("word_chars"),
            count(F.col("symbols")).alias("n_symbols"),
            count(F.size("lines")).alias("n_lines"),
            count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            count(_repeated_words(F.col("windows"))).alias("n_repeat_words"),
            count(F.size(F.filter("words", lambda w: F.lower(F.btrim(w, F.lit(MARKS))).isin(STOP_WORDS)))).alias("n_stop_words"),
        )
    )


def compile_rules(rules: list[Rule]) -> Column:
    """One boolean over the measure columns and ``language``: true if every rule holds."""
    held = F.lit(True)
    for rule in rules:
        holds = F.lit(True)
        if rule.low is not None:
            holds = holds & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            holds = holds & (F.col(rule.measure) <= rule.high)
        if rule.languages:
            holds = holds | F.coalesce(~F.col("language").isin(*rule.languages), F.lit(False))
        held = held & holds
    return held


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES, lang_col: str = "lang") -> DataFrame:
    """``docs`` as one struct column ``doc``, with its measures, ``language``, ``base_failed`` and ``kept``.

    ``language`` is the first part of a tag such as ``en-GB``; it is null if unknown or if there is no ``lang_col``.
    """
    tag = F.col(f"doc.`{lang_col}`") if lang_col in docs.columns else F.lit(None)
    language = F.nullif(F.lower(F.regexp_extract(tag.cast("string"), "^ *([A-Za-z]*)", 1)), F.lit(""))
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (
        with_measures(docs, text_col).withColumn("language", language)
        .withColumn("repeat_ratio", per("n_repeat_words", "n_words"))
        .withColumn("mean_word_length", per("word_chars", "n_words"))
        .withColumn("symbol_ratio", per("n_symbols", "word_chars"))
        .withColumn("stop_word_ratio", per("n_stop_words", "n_words"))
        .withColumn("dup_line_ratio", per("n_dup_lines", "n_lines"))
        .withColumn("base_failed", ~compile_rules(BASE_RULES))
        .withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns."""
    return judge(docs, text_col).filter("kept").select("doc.*")
