"""Flatten JSON objects whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    try_variant_get,
    when,
)

from menagerie.operators.sets import union_by_name
from menagerie.sources.workspace import materialize

# Records are rarely nested deeper than this, so one pass over the data is usually enough.
_LEVELS_PER_PASS = 3


def object_fields(value: Column | str) -> Column:
    """Return a variant's fields as a map, or null if it is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def array_elements(value: Column | str) -> Column:
    """Return a variant's elements, or null if it is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def flatten_objects(df: DataFrame, column: str) -> DataFrame:
    """Explode a variant column into one row per leaf, with a dotted ``field_path`` and a string ``field_value``.

    A leaf is a string, number or boolean nested only within objects, at any depth. Top-level values that are not
    objects produce no rows.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    pending = df.select(
        *passthrough_cols,
        lit(None).cast("string").alias("field_path"),
        object_fields(column).alias("inner"),
    )
    leaf_dfs = []
    while True:
        flattened = pending.withColumn("field_value", lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            flattened = _flatten_one_level(flattened, passthrough_cols)
        flattened = materialize(
            flattened.filter(col("field_value").isNotNull() | col("inner").isNotNull())
        )
        leaf_dfs.append(flattened.filter(col("field_value").isNotNull()).drop("inner"))
        pending = flattened.filter(col("field_value").isNull())
        if pending.isEmpty():
            return union_by_name(leaf_dfs)


def _flatten_one_level(df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode the ``inner`` objects into one row per field, passing existing leaves through."""
    fields = df.select(
        *passthrough_cols,
        "field_path",
        "field_value",
        explode_outer("inner").alias("key", "value"),
    )
    fields = fields.withColumn("inner", object_fields("value"))
    is_leaf = col("inner").isNull() & array_elements("value").isNull()
    return fields.select(
        *passthrough_cols,
        concat_ws(".", "field_path", "key").alias("field_path"),
        coalesce("field_value", when(is_leaf, col("value").cast("string"))).alias(
            "field_value"
        ),
        "inner",
    )
