"""Landed API responses: intake triage and JSON schema checks.

Every fetch lands as one ``api_payloads`` row. Intake marks each row usable or
gives the first failure reason; the schema gate then lists every violation of
a source's declared JSON schema, one row per failing path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import jsonv
from hearth.functions.text import strip_ws

# Sources whose body is not JSON.
NON_JSON_SOURCES = ("rss", "yield_csv")
INTAKE_COLUMNS = ["payload_id", "source", "target", "fetched_at", "usable", "reason"]


def intake(payloads: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Mark every landed response usable or give the first reason it is not.

    Copies with equal source, target, fetched_at and body are one landing: the
    lowest payload_id is kept and the others are ``duplicate_landing``. The
    copy check groups digests of the bodies, partly before the shuffle, so no
    body is sorted and no source meets in one task. JSON bodies are parsed
    once; with ``keep_parsed`` the parsed document stays as column ``v`` for
    the loads.
    """
    body = F.col("body")
    status = F.col("http_status")
    json_source = ~F.col("source").isin(*NON_JSON_SOURCES)
    landing = payloads.groupBy("source", "target", "fetched_at", F.sha2("body", 256).alias("_digest"))
    first = landing.agg(F.min("payload_id").alias("payload_id")).select("payload_id", F.lit(True).alias("_first"))
    staged = payloads.join(first, "payload_id", "left")
    staged = jsonv.materialize(staged, F.when(json_source, jsonv.parsed(body)), "v")
    reason = (
        F.when(F.col("_first").isNull(), F.lit("duplicate_landing"))
        .when(status.isNull(), F.lit("transport_error"))
        .when(status != 200, F.lit("http_error"))
        .when(body.isNull() | (strip_ws(body) == ""), F.lit("empty_body"))
        .when(json_source & F.col("v").isNull(), F.lit("invalid_json"))
    )
    out = staged.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull()).drop("_first")
    return out if keep_parsed else out.drop("v")


def usable(payloads: DataFrame, *sources: str) -> DataFrame:
    """Usable landings of the given sources, with the body parsed to ``v`` for JSON sources.

    The source filter runs before the copy check (copies share a source), so
    the Parquet scan only returns the sources asked for.
    """
    picked = payloads.filter(F.col("source").isin(*sources)) if sources else payloads
    out = intake(picked, keep_parsed=True).filter("usable").drop("usable", "reason")
    if set(sources) & set(NON_JSON_SOURCES):
        out = out.drop("v")
    return out


def latest_per_target(df: DataFrame) -> DataFrame:
    """Only each target's newest landing (largest fetched_at, then payload_id).

    The newest key per target is a partial aggregation (combined before the
    shuffle, so a target with many landings costs no more than one), and the
    landings are then kept by a semi-join on the unique payload_id.
    """
    newest = df.groupBy("target").agg(F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id"))
    return df.join(newest.select("payload_id"), "payload_id", "left_semi")


# ---------------------------------------------------------------- JSON schemas


@dataclass(frozen=True)
class Node:
    """One schema node: a JSON type and, for objects, required children.

    ``kind`` is ``object``, ``array``, ``string``, ``number``, ``integer`` or ``boolean``.
    An ``array`` node may name ``first``, the schema its first item must meet,
    or ``each``, the schema of every item. An ``optional`` node may be absent or
    null. ``allowed`` lists the values that a string may have.
    """

    kind: str
    children: dict[str, "Node"] = field(default_factory=dict)
    first: "Node | None" = None
    each: "Node | None" = None
    optional: bool = False
    allowed: tuple[str, ...] = ()


def obj(**children: Node) -> Node:
    return Node("object", children)


STRING, NUMBER, INTEGER = Node("string"), Node("number"), Node("integer")

# The declared schemas of the weather, air-quality and stock-quote feeds.
WEATHER_SCHEMA = obj(
    weather=Node("array", first=obj(main=STRING, description=STRING)),
    main=obj(temp=NUMBER, feels_like=NUMBER, temp_min=NUMBER, temp_max=NUMBER, pressure=NUMBER, humidity=NUMBER),
    wind=obj(speed=NUMBER),
    dt=INTEGER,
)
AIR_QUALITY_SCHEMA = obj(list=Node("array", first=obj(components=obj(co=NUMBER, pm2_5=NUMBER, pm10=NUMBER))))
STOCK_QUOTE_SCHEMA = obj(pc=NUMBER, o=NUMBER, l=NUMBER, dp=NUMBER)
SCHEMAS = {"weather_current": WEATHER_SCHEMA, "air_quality": AIR_QUALITY_SCHEMA, "stock_quote": STOCK_QUOTE_SCHEMA}


def _nodes(schema: Node) -> list[tuple[str, str, Node, int]]:
    """Flatten a schema to (json path, shown path, node, parent index) in check order.

    Index 0 is the document root; a node is checked only when its parent has
    the right type.
    """
    out: list[tuple[str, str, Node, int]] = [("$", "$", schema, -1)]

    def visit(node: Node, path: str, shown: str, me: int) -> None:
        for name, child in node.children.items():
            out.append((f"{path}.{name}", f"{shown}.{name}" if shown else name, child, me))
            visit(child, f"{path}.{name}", f"{shown}.{name}" if shown else name, len(out) - 1)
        if node.first is not None:
            out.append((f"{path}[0]", f"{shown}[0]", node.first, me))
            visit(node.first, f"{path}[0]", f"{shown}[0]", len(out) - 1)

    visit(schema, "$", "", 0)
    return out


def violations(v: Column, schema: Node) -> Column:
    """``array<struct<path, rule>>`` of every violation of ``schema`` by the JSON in ``v``.

    Each node's type is read once into a struct that the checks share, and
    the document is bound once (``jsonv.let``), so a filter on the result
    never re-reads the document per check.
    """
    nodes = _nodes(schema)

    def rule(shown: str, name: str) -> Column:
        return F.struct(F.lit(shown).alias("path"), F.lit(name).alias("rule"))

    def checks(t: Column) -> Column:
        def ok(i: int, node: Node) -> Column:
            kind_ = t[f"t{i}"]
            if node.kind == "object":
                return kind_.startswith("OBJECT")
            if node.kind == "array":
                return kind_.startswith("ARRAY")
            if node.kind == "string":
                return kind_ == "STRING"
            if node.kind == "number":
                return jsonv.is_number(kind_)
            if node.kind == "boolean":
                return kind_ == "BOOLEAN"
            d = t[f"n{i}"]
            return jsonv.is_number(kind_) & (d == F.floor(d))

        reached: list[Column] = []
        out = []
        for i, (_, shown, node, parent) in enumerate(nodes):
            kind_ = t[f"t{i}"]
            here = F.coalesce(ok(i, node), F.lit(False))
            if parent < 0:
                reached.append(here)
                out.append(F.when(~here, rule("$", "wrong_type")))
                continue
            arrived = reached[parent]
            reached.append(arrived & here)
            out.append(
                F.when(F.lit(node.optional) & F.coalesce(kind_ == "VOID", F.lit(True)), None)
                .when(arrived & kind_.isNull(), rule(shown, "missing"))
                .when(arrived & (kind_ == "VOID"), rule(shown, "null"))
                .when(arrived & ~here, rule(shown, "wrong_type"))
                .when(arrived & F.coalesce(~t[f"a{i}"], F.lit(False)) if node.allowed else F.lit(False), rule(shown, "not_allowed"))
                .when(arrived & F.coalesce(t[f"e{i}"], F.lit(False)) if node.each else F.lit(False), rule(f"{shown}[]", "bad_item"))
            )
        return F.filter(F.array(*out), lambda x: x.isNotNull())

    def breaks(schema: Node):
        return lambda item: F.size(violations(item, schema)) > 0

    def typed(x: Column) -> Column:
        fields = [jsonv.kind(x, path).alias(f"t{i}") for i, (path, _, _, _) in enumerate(nodes)]
        fields += [F.try_variant_get(x, path, "double").alias(f"n{i}")
                   for i, (path, _, node, _) in enumerate(nodes) if node.kind == "integer"]
        fields += [F.try_variant_get(x, path, "string").isin(*node.allowed).alias(f"a{i}")
                   for i, (path, _, node, _) in enumerate(nodes) if node.allowed]
        fields += [F.exists(jsonv.items(x, path), breaks(node.each)).alias(f"e{i}")
                   for i, (path, _, node, _) in enumerate(nodes) if node.each]
        return jsonv.let(F.struct(*fields), checks)

    return jsonv.let(v, typed)


def with_violations(df: DataFrame, schema: Node, v: str = "v", out: str = "violations") -> DataFrame:
    """Add ``out``, the schema violations of the JSON in column ``v``."""
    return df.withColumn(out, violations(F.col(v), schema))


def schema_violations(payloads: DataFrame) -> DataFrame:
    """One row per (payload_id, path) that breaks the source's schema."""
    parts = [
        with_violations(usable(payloads, source), schema).select("payload_id", "source", F.inline("violations"))
        for source, schema in SCHEMAS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def passing(payloads: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Usable landings of ``source`` split into (passing the schema, rejected with a reason)."""
    checked = with_violations(usable(payloads, source), SCHEMAS[source])
    good = checked.filter(F.size("violations") == 0).drop("violations")
    bad = checked.filter(F.size("violations") > 0).select(
        "payload_id", "source", "target", "fetched_at", "body",
        F.concat_ws("; ", F.transform("violations", lambda x: F.concat(x["path"], F.lit(" "), x["rule"]))).alias("reason"),
    )
    return good, bad
