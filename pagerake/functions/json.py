"""Column expressions over JSON response bodies, all JVM-native.

Bodies are parsed once into Spark's ``VARIANT`` type (``try_parse_json``)
and read with ``variant_get``; nothing here runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..spec import parse_json_path


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed(value: Column | str) -> Column:
    """The body as a variant; null when it is not JSON."""
    return F.try_parse_json(col_of(value))


def is_json(value: Column | str) -> Column:
    """True when the body parses as JSON (false for null)."""
    return F.coalesce(parsed(value).isNotNull(), F.lit(False))


def kind_of(v: Column) -> Column:
    """JSON kind of a (small) variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


# Record paths: object keys below the root, as ``$.a.b`` or ``$['a b']``.
_KEY_PATH = r"^\$(\.[^.\[\]]+|\['[^'?]+'\])*$"


def record_array(v: Column, path: Column, known_paths: list[str]) -> Column:
    """Records at a path: the array's elements, or the value itself when it is an object.

    ``known_paths`` are the distinct paths of the (small) spec table; each is read with a
    literal ``variant_get``.  Null for a path that is not made of object keys.
    """
    nodes = [F.when(path == p, F.try_variant_get(v, p, "variant")) for p in known_paths if re.match(_KEY_PATH, p)]
    node = F.coalesce(*nodes, F.lit(None).cast("variant"))
    as_array = F.try_variant_get(node, "$", "array<variant>")
    return F.when(path.isNull() | node.isNull(), F.lit(None)).when(
        as_array.isNotNull(), as_array
    ).when(is_object(node), F.array(node))


# Epoch microseconds of 0001-01-01 and 9999-12-31 23:59:59.999999, the range a timestamp can hold.
_MIN_MICROS = -62135596800000000
_MAX_MICROS = 253402300799999999


def epoch_micros_to_ntz(micros: Column) -> Column:
    """UTC wall time of an epoch instant as ``timestamp_ntz``, independent of the session time zone.

    Instants outside the representable range give null instead of failing the job.
    """
    in_range = micros.between(F.lit(_MIN_MICROS), F.lit(_MAX_MICROS))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = (micros - days.cast("bigint") * F.lit(86_400_000_000)) / F.lit(1_000_000)
    interval = F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
    return F.when(in_range, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + interval)


_ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def utc_time(v: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset, or epoch milliseconds, as UTC ``timestamp_ntz``."""
    kind = kind_of(v)
    text = F.try_variant_get(v, "$", "string")
    instant = F.unix_micros(text.try_cast("timestamp"))
    from_text = F.when(text.rlike(_ISO_WITH_ZONE), epoch_micros_to_ntz(instant))
    millis = F.try_variant_get(v, "$", "double")
    from_number = epoch_micros_to_ntz(F.round(millis * 1000).try_cast("bigint"))
    return F.when(kind == "string", from_text).when(kind == "number", from_number)


def number_or_numeric_text(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double; else null."""
    kind = kind_of(v)
    text = F.trim(F.try_variant_get(v, "$", "string"))
    return F.when(kind == "number", F.try_variant_get(v, "$", "double")).when(
        (kind == "string") & text.rlike(_DECIMAL_TEXT), text.try_cast("double")
    )


def _reaches_from_end(key: str) -> bool:
    """Paths that ``get_json_object`` cannot read: a length, or an item counted from the end."""
    steps, length = parse_json_path(key)
    return length or any(isinstance(step, int) and step < 0 for step in steps)


def _node_at(v: Column, steps: list) -> Column:
    """The variant at the steps of a path; items may be counted from the end (-1 is the last)."""
    for step in steps:
        if isinstance(step, int):
            items = F.try_variant_get(v, "$", "array<variant>")
            v = F.get(items, F.lit(step) if step >= 0 else F.size(items) + step)
        else:
            v = F.try_variant_get(v, "$['" + step.replace("'", "\\'") + "']", "variant")
    return v


def _token_from_end(value: Column, key: str) -> Column:
    steps, length = parse_json_path(key)
    if length:
        node = _node_at(parsed(value), steps)
        return F.when(kind_of(node) == "string", F.char_length(F.try_variant_get(node, "$", "string"))).otherwise(F.coalesce(
            F.size(F.try_variant_get(node, "$", "array<variant>")), F.size(F.try_variant_get(node, "$", "map<string,variant>")))).cast("string")
    path = F.lit("$")
    for step in steps:
        if isinstance(step, str):
            path = F.concat(path, F.lit(f"['{step}']"))
            continue
        at = F.lit(step) if step >= 0 else F.json_array_length(F.call_function("get_json_object", value, path)) + step
        path = F.when(at >= 0, F.concat(path, F.lit("["), at.cast("string"), F.lit("]")))
    return F.call_function("get_json_object", value, path)


def token(value: Column | str, key: Column | str, known_keys: Iterable[str] = ()) -> Column:
    """The continue token: text at ``key``; ``'null'`` when absent, null or unreadable.

    A literal ``key`` may also count items from the end (``$[-1].id``) or ask for a length (``$.items.length()``).
    If the key is a column, ``known_keys`` lists its values, so that such keys are read too.
    """
    body = col_of(value)
    if isinstance(key, str):
        found = _token_from_end(body, key) if _reaches_from_end(key) else F.call_function("get_json_object", body, F.lit(key))
        return F.coalesce(found, F.lit("null"))
    found = F.call_function("get_json_object", body, key)
    for one in sorted(set(known_keys)):
        if _reaches_from_end(one):
            found = F.when(key == one, _token_from_end(body, one)).otherwise(found)
    return F.coalesce(found, F.lit("null"))


def tokens_at(value: Column | str, keys: Iterable[str]) -> Column:
    """The tokens at several paths as a map from path to text, read in one pass over the body where the paths allow it."""
    keys, fields = sorted(set(keys)), {}
    for key in keys:
        steps, length = parse_json_path(key)
        if not length and steps and all(isinstance(step, str) for step in steps):
            node = fields
            for step in steps[:-1]:
                node = node.setdefault(step, {}) if node is not None else None
            if node is not None and steps[-1] not in node:
                node[steps[-1]] = None

    def schema(node: dict) -> StructType:
        return StructType([StructField(name, StringType() if below is None else schema(below)) for name, below in node.items()])

    body, found = F.from_json(col_of(value), schema(fields)) if fields else None, []
    for key in keys:
        node, at, (steps, _length) = fields, body, parse_json_path(key)
        for step in steps:
            node = node.get(step, ()) if isinstance(node, dict) else ()
            at = at.getField(step) if node != () else at
        found += [F.lit(key), F.coalesce(at, F.lit("null")) if node is None else token(value, key)]
    return F.create_map(*found) if found else F.create_map().cast("map<string,string>")
