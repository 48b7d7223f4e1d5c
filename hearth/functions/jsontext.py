"""JSON text that is byte-for-byte what Python's ``json.dumps`` writes by default.

Fingerprints are SHA-256 digests of JSON text, so the text must be exact:
compact separators, sorted keys, every non-ASCII character written as
``\\uXXXX`` (UTF-16 code units, lower-case hex), and the short escapes
``\\n \\r \\t \\b \\f`` with ``\\u00xx`` for other control characters.
Spark's ``to_json`` escapes differently, so strings are quoted here with
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes Python writes for these control characters.
SHORT_ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def _escape_char(c: Column) -> Column:
    """Escape one character (one code point) as Python's ASCII-only encoder does."""
    plain = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"')
    units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    unicode_escape = F.regexp_replace(units, "(.{4})", r"\\u$1")
    out = plain
    for raw, esc in SHORT_ESCAPES.items():
        out = F.when(c == F.lit(raw), F.lit(esc)).otherwise(out)
    return F.when(c.rlike(r"^[\x00-\x07\x0b\x0e-\x1f\x7f-\x{10FFFF}]$"), unicode_escape).otherwise(out)


def quote(value: Column) -> Column:
    """``json.dumps(value)`` for a string column; ``null`` for a null value."""
    simple = F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), '"', '\\\\"')
    chars = F.split(value, "")
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    needs_chars = value.rlike(r"[^\x20-\x7e]")
    body = F.when(needs_chars, escaped).otherwise(simple)
    return F.when(value.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def object_text(fields: dict[str, Column]) -> Column:
    """Compact JSON object of string fields with keys in sorted order."""
    parts = []
    for i, key in enumerate(sorted(fields)):
        prefix = ("{" if i == 0 else ",") + '"' + key + '":'
        parts += [F.lit(prefix), quote(fields[key])]
    return F.concat(*parts, F.lit("}")) if parts else F.lit("{}")
