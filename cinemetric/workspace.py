"""Where jobs write their tables and snapshots.

Every written output lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so it survives the loss of any executor and is
readable from every node. The folder is read from the session, never invented
here; set it on the cluster (or in a test) before running a job.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for this application's written tables."""
    return f"{checkpoint_root(spark)}/cinemetric/{spark.sparkContext.applicationId}"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing an earlier run) and return it read back.

    Reading back cuts the lineage, so later jobs start from the stored rows
    instead of recomputing the plan that made them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    schema = df.schema
    writer.parquet(path)
    # A declared schema keeps a table readable that got no rows, and so no files.
    return df.sparkSession.read.schema(schema).parquet(path)


def bucket_table(path: str) -> str:
    """The catalogue name of the table in buckets under ``path``."""
    return f"cinemetric_{hashlib.sha1(path.encode()).hexdigest()[:20]}"


def write_buckets(df: DataFrame, path: str, by: str, buckets: int, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table in ``buckets`` by the hash of ``by`` and return it read back.

    Whatever groups, joins or ranks its rows per ``by`` later finds them together, so
    they aren't shuffled again. ``df`` should already be dealt out that way.
    """
    name = bucket_table(path)
    writer = df.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


# Most rows of a few numbers each that are sent to every executor, about 200 MB.
BROADCAST_ROWS = 4_000_000


def lookup(table: DataFrame, n_rows: int) -> DataFrame:
    """``table`` to be joined to many rows by its key: sent to every executor if ``n_rows``, its size, allows.

    So the many rows stay where they are, and a key that most of them share gathers in no task.
    """
    return F.broadcast(table) if n_rows <= BROADCAST_ROWS else table


def table_path(base: str, name: str) -> str:
    """Path of a named table in a folder of one-file-or-folder-per-table Parquet."""
    return f"{base.rstrip('/')}/{name}.parquet"


def fingerprint(spark: SparkSession, base: str, names: tuple[str, ...]) -> tuple:
    """Size, number of files and time of the last change of each named table.

    One request per table to its file system, whatever the number of files.
    """
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            size = files.getContentSummary(path)
            found.append((name, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Size and time of the last change of a table that is one file; None for a folder, which only gains files."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(at):
        return None
    status = files.getFileStatus(at)
    return (status.getLen(), status.getModificationTime()) if status.isFile() else None


class Memo:
    """Per-application memo of derived tables, keyed by input and parameters."""

    def __init__(self) -> None:
        self._values: dict[tuple, object] = {}

    def get_or_make(self, key: tuple, make):
        with _lock:
            if key in self._values:
                return self._values[key]
        value = make()
        with _lock:
            self._values.setdefault(key, value)
            return self._values[key]


MEMO = Memo()
