"""Where jobs keep the files they make: tables, checkpoints, landed inputs.

Jobs never use a machine-local temporary folder.  The root is the shared
folder the cluster names in ``spark.checkpoint.dir``; when a session has none
(a bare local session), one is set under the session's warehouse directory,
which is shared storage in any real deployment.  Every call hands out a fresh
sub-folder, so reruns never trip over each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK = "_strata_work"
#: Spark's setting for deleting a query's shuffle files as soon as the query ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """The shared scratch root: ``spark.checkpoint.dir``, or one set under the warehouse when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK}"
        # a core setting: only the context can set it once the session runs
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the scratch root for one run of ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


class WorkTables:
    """Intermediate tables of one run, written as Parquet below the scratch root.

    Reading a written table back cuts the lineage, so a lost executor costs at
    most the step at hand.  Only tables that this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = fresh_dir(spark, name)
        self._saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back.

        The shuffle files behind it go once it is written: later steps read the table instead.
        """
        before = self._spark.conf.get(_DROP_SHUFFLES)
        self._spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{self._root}/{name}")
        finally:
            self._spark.conf.set(_DROP_SHUFFLES, before)
        self._saved.add(name)
        return self._spark.read.schema(df.schema).parquet(f"{self._root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables saved earlier by this object; other names are ignored."""
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        for name in self._saved.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._saved.discard(name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code inside tasks can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
