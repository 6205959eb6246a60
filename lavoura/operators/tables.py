"""Small table operators: column resolution, measure coercion and top-group filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.session import checkpointed


def resolve_column(df: DataFrame, candidates: list[str]) -> str:
    """The first candidate present among the DataFrame's columns, ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    for name in candidates:
        if name.lower() in by_lower:
            return by_lower[name.lower()]
    raise ValueError(f"none of the columns {candidates} is present")


def with_mapped(df: DataFrame, column: str, out: str, of: Callable[[Column], Column]) -> DataFrame:
    """Add `of(column)` as `out`, worked out once per distinct value instead of in every row.

    For names such as crops and insurers, whose distinct values are few enough to broadcast.
    """
    values = checkpointed(df.select(F.col(column).alias("_value")).distinct().select("_value", of(F.col("_value")).alias("_mapped")))
    return df.join(F.broadcast(values), F.col(column).eqNullSafe(F.col("_value")), "left") \
        .drop("_value").withColumn(out, F.col("_mapped")).drop("_mapped")


def coerce_measures(df: DataFrame, measures: list[str], fill_zero: bool = True) -> DataFrame:
    """Make every listed measure a double column: missing ones are added as 0, text is
    read as a number (null when it is not one), and nulls become 0 when `fill_zero`."""
    out = df
    for m in measures:
        value = F.col(m).try_cast("double") if m in df.columns else F.lit(0.0)
        out = out.withColumn(m, F.coalesce(value, F.lit(0.0)) if fill_zero else value)
    return out


def keep_top_groups(df: DataFrame, key: str, value: str, n: int = 8) -> DataFrame:
    """Rows of the n groups with the largest total value (ties by key), via a semi-join.

    The top table holds at most n rows, a fixed bound, so it is broadcast.
    """
    top = (df.groupBy(key).agg(F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_total"))
           .orderBy(F.col("_total").desc(), F.col(key).asc()).limit(n).select(key))
    return df.join(F.broadcast(top), key, "left_semi")
