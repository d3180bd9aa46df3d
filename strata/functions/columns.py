"""Schema-driven column transforms: one ``select`` each, no data leaves the executors.

They read only ``df.schema`` on the driver and build a single projection, so
they cost nothing beyond the scan and can be chained freely.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import utc_text


def select_regex_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Columns whose whole name matches ``pattern`` (case-sensitive), in input order."""
    rx = re.compile(pattern)
    return df.select([F.col(f"`{c}`") for c in df.columns if rx.fullmatch(c)])


def suffix_columns(df: DataFrame, columns: str | Iterable[str], suffix: str) -> DataFrame:
    """Rename each listed column ``c`` to ``c_<suffix>``; a single name acts as a one-item list."""
    names = [columns] if isinstance(columns, str) else list(columns)
    return df.withColumnsRenamed({c: f"{c}_{suffix}" for c in names})


def _as_text(name: str, dtype: T.DataType):
    col = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampType):
        return utc_text(col).alias(name)
    return col.cast("string").alias(name)


def stringify_by_type(df: DataFrame, type_names: Iterable[str]) -> DataFrame:
    """Cast to text every column whose type name (``simpleString``) is listed.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` in UTC; decimals keep plain notation.
    """
    wanted = {t.strip().lower() for t in type_names}
    return df.select(
        [
            _as_text(f.name, f.dataType) if f.dataType.simpleString() in wanted else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def stringify_ints(df: DataFrame) -> DataFrame:
    """Cast 32-bit integer columns to text; 64-bit integers and others stay."""
    return stringify_by_type(df, ["int"])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.DecimalType, T.FloatType, T.DoubleType)
_PASS = (T.StringType, T.BinaryType, T.BooleanType)


def normalize_export_types(df: DataFrame) -> DataFrame:
    """Types a local data-frame tool takes without surprises.

    Integers of any width become bigint, decimals and floats double, dates and
    timestamps text (timestamps in UTC); strings, binary and booleans pass
    through.  Nested types raise ``TypeError``.
    """
    out = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        t = f.dataType
        if isinstance(t, _INTEGRAL):
            out.append(col.cast("bigint").alias(f.name))
        elif isinstance(t, _FRACTIONAL):
            out.append(col.cast("double").alias(f.name))
        elif isinstance(t, T.DateType):
            out.append(col.cast("string").alias(f.name))
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            out.append((utc_text(col) if isinstance(t, T.TimestampType) else F.date_format(col, "yyyy-MM-dd HH:mm:ss")).alias(f.name))
        elif isinstance(t, _PASS):
            out.append(col)
        else:
            raise TypeError(f"column {f.name!r} has unsupported type {t.simpleString()}")
    return df.select(out)
