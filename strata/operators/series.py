"""Group listings: distinct group labels and ordered per-group series (the data behind charts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_group_labels(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``group_cols`` with ``label`` = values joined by ``_``, quotes removed."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in group_cols]
    label = F.regexp_replace(F.concat_ws("_", *parts), "'", "")
    return df.select(*group_cols).distinct().select(*group_cols, label.alias("label"))


def ordered_group_series(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_cols: Sequence[str], block_rows: int = 100_000
) -> DataFrame:
    """Per group, every row numbered ``pos`` by ascending x (nulls last), ties by the y values.

    Rows equal in all output columns are interchangeable, so they are first
    counted (combining map-side) and only the distinct rows are ordered; each
    distinct row then expands to its copies' positions, in blocks of
    ``block_rows`` spread over tasks, so masses of repeated rows never land in
    one window or one task.
    """
    cols = [*group_cols, x_col, *y_cols]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(x_col).asc_nulls_last()] + [F.col(y).asc_nulls_last() for y in y_cols]
    w = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counted.withColumn("_first", F.sum("_n").over(w) - F.col("_n") + 1)
    blocks = starts.select(
        *cols,
        "_first",
        "_n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / block_rows))).alias("_blk"),
    ).repartition(*group_cols, "_first", "_blk")
    lo = F.col("_first") + F.col("_blk") * block_rows
    hi = F.least(lo + block_rows - 1, F.col("_first") + F.col("_n") - 1)
    expanded = blocks.select(*group_cols, F.explode(F.sequence(lo, hi)).alias("_pos"), x_col, *y_cols)
    return expanded.select(*group_cols, F.col("_pos").cast("int").alias("pos"), x_col, *y_cols)
