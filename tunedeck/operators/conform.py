"""Conforming rows to a table: load-time coercion, renaming, assignment casts and
not-null guards. Everything is a projection, so it fuses into the surrounding
whole-stage-codegen span and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunedeck.schemas import TableSpec


def truncate_to_whole(c: Column, whole: T.DecimalType) -> Column:
    """Truncate a number toward zero and store it as a whole-number decimal.

    Works for doubles (152.92036 -> 152, -90.9 -> -90) and for numeric text, which
    is first read exactly as decimal(38,18) so that no binary rounding can carry a
    value over a whole number.
    """
    if whole.scale != 0:
        return c.cast(whole)
    return c.cast("bigint").cast(whole)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick columns and give them target names: {target: source}."""
    return df.select([F.col(src).alias(dst) for dst, src in mapping.items()])


def assignment_cast(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the table's columns in stored order, cast to their declared types.

    Casting is ANSI: an integer that overflows a smallint raises instead of
    wrapping, as an insert into the declared type would. ``keep`` carries extra
    columns along after the table's columns.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    return df.select(*cols, *keep)


def enforce_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail the job that writes this frame if a required column is null.

    The guard lives in the written projection, so it runs on the executors as
    part of the write; it cannot be pruned away as long as the column is written.
    """
    cols = set(columns)
    out = []
    for f in df.schema.fields:
        if f.name in cols:
            msg = F.lit(f"null value in required column {table}.{f.name}")
            out.append(F.coalesce(F.col(f.name), F.raise_error(msg)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(out)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Assignment cast into the table's schema, then its not-null guards."""
    return enforce_not_null(assignment_cast(df, spec), spec.required, spec.name)
