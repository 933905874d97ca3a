"""Nested JSON records checked against the shape of an example record.

The example fixes, at every level, the field names and the types: an
integer means ``bigint``, a float ``double``, text ``string``, ``True`` or
``False`` ``boolean``, a dict a struct (fields sorted by name) and a
non-empty list an array of its first element's type.  A record conforms if
it is a JSON object with exactly the example's keys at every level and
every value null or of that type; a boolean is not an integer, an integer
is accepted as a number, and empty lists conform.

Each text is parsed once into a Variant; key sets and value types are read
from it with built-in variant functions, so the check is a per-row
expression with no Python in the task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

REASONS = ("parse", "missing", "extra", "type")


def example_schema(example) -> DataType:
    """Spark type described by an example value."""
    if isinstance(example, bool):
        return BooleanType()
    if isinstance(example, int):
        return LongType()
    if isinstance(example, float):
        return DoubleType()
    if isinstance(example, str):
        return StringType()
    if isinstance(example, dict):
        return StructType(
            [StructField(k, example_schema(example[k]), True) for k in sorted(example)]
        )
    if isinstance(example, list):
        if not example:
            raise ValueError("an example list needs an element to fix its type")
        first = example_schema(example[0])
        if any(example_schema(e) != first for e in example[1:]):
            raise ValueError("an example list must hold one element type")
        return ArrayType(first, True)
    raise ValueError(f"unsupported example value {example!r}")


def _kind(node: Column) -> Column:
    return F.schema_of_variant(node)


def _is_null(node: Column) -> Column:
    return node.isNull() | F.is_variant_null(node)


def _scalar_ok(kind: Column, example) -> Column:
    if isinstance(example, bool):
        return kind == "BOOLEAN"
    if isinstance(example, int):
        return kind == "BIGINT"
    if isinstance(example, float):
        return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return kind == "STRING"


def _field(node: Column, key: str) -> Column:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(node, f"$['{escaped}']", "variant")


def _check(node: Column, example) -> tuple[Column, Column, Column]:
    """(missing, extra, wrong type) flags for a Variant ``node`` against ``example``."""
    null = _is_null(node)
    kind = _kind(node)
    false = F.lit(False)
    if isinstance(example, dict):
        is_obj = kind.startswith("OBJECT")
        keys = F.json_object_keys(F.to_json(node))
        expected = F.array(*[F.lit(k) for k in sorted(example)]).cast("array<string>")
        missing = is_obj & (F.size(F.array_except(expected, keys)) > 0)
        extra = is_obj & (F.size(F.array_except(keys, expected)) > 0)
        bad = ~null & ~is_obj
        for k in sorted(example):
            m, e, b = _check(_field(node, k), example[k])
            missing = missing | (is_obj & m)
            extra = extra | (is_obj & e)
            bad = bad | (is_obj & b)
        return (F.coalesce(missing, false), F.coalesce(extra, false), F.coalesce(bad, false))
    if isinstance(example, list):
        is_arr = kind.startswith("ARRAY")
        items = F.try_variant_get(node, "$", "array<variant>")

        def any_item(pick):
            return F.coalesce(
                F.exists(items, lambda e: pick(_check(e, example[0]))), false
            )

        missing = is_arr & any_item(lambda f: f[0])
        extra = is_arr & any_item(lambda f: f[1])
        bad = (~null & ~is_arr) | (is_arr & any_item(lambda f: f[2]))
        return (F.coalesce(missing, false), F.coalesce(extra, false), F.coalesce(bad, false))
    bad = ~null & ~_scalar_ok(kind, example)
    return false, false, F.coalesce(bad, false)


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def accept_pattern(example) -> str | None:
    """Regex over ``schema_of_variant`` text that only conforming records match.

    Null may stand anywhere (``VOID``); an empty list is ``ARRAY<VOID>``.
    Returns None when a key would need quoting in the schema text.
    """
    if isinstance(example, bool):
        return "(BOOLEAN|VOID)"
    if isinstance(example, int):
        return "(BIGINT|VOID)"
    if isinstance(example, float):
        return r"(BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|VOID)"
    if isinstance(example, str):
        return "(STRING|VOID)"
    if isinstance(example, list):
        inner = accept_pattern(example[0])
        return None if inner is None else f"(ARRAY<{inner}>|VOID)"
    parts = []
    for k in sorted(example):
        inner = accept_pattern(example[k])
        if inner is None or not _IDENTIFIER.match(k):
            return None
        parts.append(f"{k}: {inner}")
    return "(OBJECT<" + ", ".join(parts) + ">|VOID)"


def check_records(records: DataFrame, example: dict, text: str = "text", key: str = "record_no") -> DataFrame:
    """``key, accepted, reason`` per record; reason is the first of
    'parse', 'missing', 'extra', 'type' that applies, null when accepted.

    A record whose whole variant schema matches ``accept_pattern`` is
    accepted at once; only the others get the per-field checks that name
    the reason.
    """
    # Inside brackets, text after the first value is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    single = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    parsed = F.when(single, F.try_parse_json(F.col(text)))
    missing, extra, bad = _check(parsed, example)
    root_not_object = ~F.coalesce(_kind(parsed).startswith("OBJECT"), F.lit(False))
    pattern = accept_pattern(example)
    fast_accept = (
        _kind(parsed).rlike("^" + pattern[len("("):-len("|VOID)")] + "$") if pattern else F.lit(False)
    )
    reason = (
        F.when(parsed.isNull(), F.lit("parse"))
        .when(fast_accept, F.lit(None).cast("string"))
        .when(missing, F.lit("missing"))
        .when(extra, F.lit("extra"))
        .when(bad | root_not_object, F.lit("type"))
    )
    return records.select(
        F.col(key).cast("bigint").alias(key), reason.isNull().alias("accepted"), reason.alias("reason")
    )


def conform_records(
    records: DataFrame,
    example: dict,
    text: str = "text",
    key: str = "record_no",
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(report, typed table) for JSON ``records``.

    The typed table holds the accepted records parsed under the example's
    schema, one column per top-level field in name order.  With ``strict``,
    the first rejected record (lowest ``key``) raises ``ValueError``.
    """
    report = check_records(records, example, text, key)
    if strict:
        first = report.where(~F.col("accepted")).orderBy(key).limit(1).collect()
        if first:
            raise ValueError(f"record {first[0][key]} rejected: {first[0]['reason']}")
    schema = example_schema(example)
    accepted = records.join(report.where(F.col("accepted")).select(key), key, "left_semi")
    typed = accepted.select(
        F.col(key).cast("bigint").alias(key), F.from_json(F.col(text), schema).alias("__r")
    ).select(key, "__r.*")
    return report, typed
