"""Loading the raw Parquet tables a job works on.

Every job reads its inputs through :func:`read_table`, so a data set is just
a folder holding one ``<name>.parquet`` entry per table.  Nothing is read
eagerly: the scan stays lazy so Catalyst can prune columns and push filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` of the data set lives."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of the data set in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))

