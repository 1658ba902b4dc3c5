"""Typed records from response pages (JVM-native, through Spark's VARIANT type)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .json import parsed


def _field_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parse_records(pages: DataFrame, path: str, schema: StructType | str, *, value_col: str = "value",
                  keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One typed row per element of the JSON array at ``path`` of each page body.

    ``path`` holding an object gives that object as the one record.  A field
    absent from a record gives null, and a value that cannot be read as its
    column type gives null for that field only.  ``keep`` columns of the page
    are carried along; ``position`` names an optional 0-based element column.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    v = parsed(value_col)
    node = F.try_variant_get(v, path, "variant")
    items = F.coalesce(
        F.try_variant_get(node, "$", "array<variant>"),
        F.when(F.try_variant_get(node, "$", "map<string,variant>").isNotNull(), F.array(node)),
    )
    keep = keep or []
    exploded = pages.select(*keep, F.posexplode(items).alias("_pos", "_rec"))
    fields = [F.try_variant_get("_rec", _field_path(f.name), f.dataType.simpleString()).alias(f.name)
              for f in struct.fields]
    extra = [F.col("_pos").cast("int").alias(position)] if position else []
    return exploded.select(*keep, *extra, *fields)
