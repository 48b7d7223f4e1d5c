"""JSON helpers over Spark's VARIANT type.

Landed API bodies are parsed once into a variant; typed reads then go through
these helpers, which check the JSON type first. A cast alone would accept
``"1.2"`` or ``true`` as a number, and schema checks must not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parsed(body: Column, objects_only: bool = False) -> Column:
    """Variant of a text holding exactly one JSON document (an object, if ``objects_only``), else null.

    The variant parser stops after the first complete value. Text after it
    shows inside brackets: ``1 2`` breaks ``[1 2]``, ``1, 2`` gives two items,
    and ``1], [2`` breaks ``{"v": 1], [2}``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))

    def single(items: Column) -> Column:
        one = F.coalesce((F.size(F.try_variant_get(items, "$", "array<variant>")) == 1) & wrapped.isNotNull(), F.lit(False))
        value = F.variant_get(items, "$[0]", "variant")
        if objects_only:
            one = one & F.schema_of_variant(value).startswith("OBJECT")
        return F.when(one, value)

    return let(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), single)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column).

    Catalyst copies a column's whole expression into every filter it pushes
    below the projection that made it; binding through a one-element
    ``transform`` keeps an expensive value (a parsed document) computed once
    per copy instead of once per reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def materialize(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``value``, evaluated once per row even when later filters use it.

    A filter on a projected column is pushed below the projection with the
    column's expression copied in, so the value would be computed twice. A
    one-element ``inline`` is a generator, which filters are not pushed
    through, so the value is computed once and read from there.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def at(v: Column, path: str) -> Column:
    """The variant at a JSON path such as ``$.main.temp``; null when the path is absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """Type name at ``path``: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` (JSON null); null when absent."""
    return F.schema_of_variant(at(v, path))


def is_number(t: Column) -> Column:
    return t.rlike(NUMBER_TYPES)


def number(v: Column, path: str, to: str = "double") -> Column:
    """The number at ``path`` as ``to``; null when absent, null, text, boolean or other."""
    return F.when(is_number(kind(v, path)), F.try_variant_get(v, path, to))


def text(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null for any other type."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def items(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; null when it is not an array."""
    return F.when(kind(v, path).startswith("ARRAY"), F.try_variant_get(v, path, "array<variant>"))


def key_path(*keys: str) -> str:
    """A variant path for keys that may hold spaces or dots: ``$['Global Quote']['02. open']``."""
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)
