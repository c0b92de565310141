"""Reshaping operators: flatten nested structs, rename, filter incomplete rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_columns(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Paths and types of the leaves of ``schema``; lists count as leaves."""
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_columns(field.dataType, path))
        else:
            out.append((path, field.dataType))
    return out


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten structs at any depth into columns named by their joined paths.

    Lists are kept whole.  A null struct gives null leaves.  One projection,
    so the scan reads only the leaves that later steps use.
    """
    cols: list[Column] = []
    for path, _ in leaf_columns(df.schema):
        ref = F.col(".".join(f"`{p}`" for p in path))
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def incomplete(df: DataFrame, columns: list[str]) -> Column:
    """True when any of ``columns`` is null, or NaN for floating columns."""
    types = dict(df.dtypes)
    conds = []
    for c in columns:
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        conds.append(cond)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all).

    Empty lists and empty strings are values, not nulls.  Written as plain
    ``isNotNull`` predicates so Parquet scans can push them down.
    """
    columns = list(df.columns) if columns is None else columns
    types = dict(df.dtypes)
    keep = [F.col(c).isNotNull() for c in columns]
    keep += [~F.isnan(F.col(c)) for c in columns if types[c] in ("double", "float")]
    cond = keep[0]
    for k in keep[1:]:
        cond = cond & k
    return df.where(cond)


def columns_of_type(df: DataFrame, simple_type: str) -> list[str]:
    """Names of the columns whose simple type string is ``simple_type``."""
    return [name for name, t in df.dtypes if t == simple_type]
