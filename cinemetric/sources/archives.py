"""Zip archives of bulk exports, opened in parallel, one archive per task row.

Opening a zip file is the one step Spark has no built-in for, so a small
``mapInPandas`` helper lists each archive's ``ratings.dat`` and ``movies.dat``
members and emits their lines. All validation and typing then runs as
ordinary Spark expressions on those lines.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers to Python workers by value, so executors need
# only pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS_MEMBER = "/ratings.dat"
CATALOGUE_MEMBER = "/movies.dat"

ARCHIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)

# Lines are handed to Spark in slices of this many rows to bound task memory.
_SLICE = 50_000
# Read size while checking a member's integrity.
_CHECK_BYTES = 1 << 20


def _problem_frame(archive: str, problem: str) -> pd.DataFrame:
    return pd.DataFrame(
        {"archive": [archive], "member": [None], "line_no": [None], "value": [None], "problem": [problem]}
    )


def _lines_frame(archive: str, member: str, first: int, chunk: list[bytes]) -> pd.DataFrame:
    values = [ln.decode("utf-8", errors="replace") for ln in chunk]
    values = [v[:-1] if v.endswith("\r") else v for v in values]
    return pd.DataFrame(
        {
            "archive": archive,
            "member": member,
            "line_no": range(first, first + len(values)),
            "value": values,
            "problem": None,
        }
    )


def _member_lines(archive: str, content: bytes) -> Iterator[pd.DataFrame]:
    """Frames of (archive, member, line_no, value, problem) for one archive.

    Members are checked first (a full read that keeps nothing, so a corrupt
    member is found before any of its lines are emitted) and then streamed in
    slices of ``_SLICE`` lines: a member is never held in memory whole. An
    archive that cannot be opened or read gives a single row with a null
    member and the problem, and no lines.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            members = [m for m in zf.namelist() if m.endswith(RATINGS_MEMBER) or m.endswith(CATALOGUE_MEMBER)]
            for m in members:
                with zf.open(m) as fh:
                    while fh.read(_CHECK_BYTES):
                        pass
    # RuntimeError: encrypted members, and compression methods that zipfile lacks.
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, ValueError, KeyError, RuntimeError) as exc:
        yield _problem_frame(archive, f"unreadable: {type(exc).__name__}")
        return
    if not any(m.endswith(RATINGS_MEMBER) for m in members):
        yield _problem_frame(archive, "no ratings member")
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for member in members:
            with zf.open(member) as fh:
                # Lines split at LF only; text ending in LF (or empty text)
                # ends with one empty line, as a plain split at LF gives.
                chunk: list[bytes] = []
                first = 1
                last_ended = True
                for raw in fh:
                    last_ended = raw.endswith(b"\n")
                    chunk.append(raw[:-1] if last_ended else raw)
                    if len(chunk) == _SLICE:
                        yield _lines_frame(archive, member, first, chunk)
                        first += len(chunk)
                        chunk = []
                if last_ended:
                    chunk.append(b"")
                if chunk:
                    yield _lines_frame(archive, member, first, chunk)


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            for frame in _member_lines(name, bytes(content) if content is not None else b""):
                yield frame.astype({"line_no": "Int64"})


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per line of every ratings and catalogue member of every archive.

    Input: (name, content). Output: archive, member, line_no (1-based), value
    (LF-split, trailing CR removed) and problem, which is set only on the one
    row that reports an unreadable archive or a missing ratings member.
    Archives are dealt out by name, so that those of one file don't all wait
    for the same task.
    """
    return archives.select("name", "content").repartition("name").mapInPandas(_explode_archives, ARCHIVE_LINES_SCHEMA)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Zip files on disk as (name, content), one row per file."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(path)
        .select(F.col("path").alias("name"), "content")
    )
