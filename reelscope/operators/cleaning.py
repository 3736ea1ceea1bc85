"""Cleaning steps that turn a raw catalog into the dashboards' filled view, plus the
notebook's complete view."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import CAST_ALIASES, CATALOG_SCHEMA, FILL_DEFAULTS


def reconcile_aliases(df: DataFrame, aliases: Iterable[str] = CAST_ALIASES, canonical: str = "cast_members") -> DataFrame:
    """Accept any of ``aliases`` for one column; the first alias present wins and is
    renamed to ``canonical``, the others are dropped."""
    present = [a for a in aliases if a in df.columns]
    if not present:
        return df
    keep = present[0]
    others = [a for a in present[1:] if a != canonical]
    if keep != canonical:
        df = df.drop(*[a for a in present if a == canonical]).withColumnRenamed(keep, canonical)
    return df.drop(*others)


def conform_schema(df: DataFrame, schema: T.StructType = CATALOG_SCHEMA, text_default: str | None = None) -> DataFrame:
    """One select that fixes column order and types: missing columns are added
    (``text_default`` for text, null for numbers), extra columns dropped."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            default = text_default if isinstance(field.dataType, T.StringType) else None
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = FILL_DEFAULTS) -> DataFrame:
    """The filled view: nulls in the listed columns take their default."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.na.fill(present) if present else df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """The complete view: rows with no null in any column."""
    return df.na.drop(how="any")


def exclude_missing(df: DataFrame, col: str, sentinels: Iterable[str] = ("Unknown", "")) -> DataFrame:
    """Rows whose ``col`` is neither null nor exactly one of ``sentinels``."""
    sentinels = list(sentinels)
    cond = F.col(col).isNotNull()
    if sentinels:
        cond = cond & ~F.col(col).isin(*sentinels)
    return df.where(cond)
