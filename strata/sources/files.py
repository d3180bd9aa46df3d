"""File sources and sinks: text lines and recursive file listings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.plans.workspace import local_path

ship_with_tasks(__name__)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``; LF, CR and CRLF all end a line."""
    return spark.read.text(path)


def write_text_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write ``column`` as text files, one line per row; a null value becomes an empty line."""
    lines.select(F.coalesce(F.col(column), F.lit("")).alias("value")).write.mode("errorifexists").text(path)


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Every file at any depth below ``root`` whose name ends with ``suffix``: relative path and size.

    Files and folders whose names start with a dot or an underscore count like any others.  Each entry
    directly below ``root`` is walked by a task of its own.
    """
    base = local_path(root).rstrip("/")
    system, top = fs.FileSystem.from_uri(base)
    entries = [(e.path,) for e in system.get_file_info(fs.FileSelector(top))]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = fs.FileSystem.from_uri(base)
        for entry in (e for batch in batches for e in batch.column("entry").to_pylist()):
            found = system.get_file_info(entry)
            below = [found] if found.is_file else system.get_file_info(fs.FileSelector(entry, recursive=True))
            files = [f for f in below if f.is_file and f.base_name.endswith(suffix)]
            yield pa.RecordBatch.from_pydict(
                {"path": pa.array([f.path[len(top) :].lstrip("/") for f in files], pa.string()), "bytes": pa.array([f.size for f in files], pa.int64())}
            )

    listed = spark.createDataFrame(entries, "entry string")
    return listed.repartition(max(1, min(len(entries), 1000))).mapInArrow(walk, "path string, bytes long")
