"""Writing outputs without deleting anything.

Jobs never overwrite a folder they are given. A job that must "replace" its
output writes a new version folder ``<path>/version=<id>`` next to the older
ones, and readers take the newest committed version; old versions stay until
an operator's retention policy removes them. Per-batch folders of streaming
outputs are written once and only appended to when nothing visible is there.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a folder was completely written (its success marker exists)."""
    return exists(spark, f"{folder}/_SUCCESS")


def has_visible_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds any file or folder not hidden by a '_' or '.' prefix."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(p))


def new_version(path: str) -> str:
    """A fresh version folder below ``path``; names sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, path: str) -> list[str]:
    """All version folders below ``path``, oldest first, unfinished ones included."""
    p, fs = _fs(spark, path)
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    return [f"{path.rstrip('/')}/{name}" for name in names if name.startswith("version=")]


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest committed version folder below ``path``."""
    for folder in reversed(versions(spark, path)):
        if committed(spark, folder):
            return folder
    raise FileNotFoundError(f"no committed version below {path}")


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of a versioned output."""
    return spark.read.format(fmt).load(latest_version(spark, path))


def write_once(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``folder`` unless it is already committed there.

    Returns False when the folder was already committed (nothing written).
    Every attempt writes to a hidden folder of its own next to ``folder`` and
    is renamed when complete, so a stop at any time leaves either the whole
    output or none, and a later attempt never meets an earlier one's files.
    """
    if committed(spark, folder):
        return False
    if has_visible_files(spark, folder):
        raise FileExistsError(f"{folder} holds files that were not written as a whole")
    parent, name = folder.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempt-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(attempt)
    source, fs = _fs(spark, attempt)
    if not fs.rename(source, _fs(spark, folder)[0]):
        raise OSError(f"{attempt} could not be renamed to {folder}")
    return True


def put_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file as a whole; returns False if it exists already.

    The text is written beside ``path`` under a hidden name and renamed, which
    is atomic for a single file, so a reader sees all of it or nothing.
    """
    if exists(spark, path):
        return False
    parent, name = path.rsplit("/", 1)
    attempt, fs = _fs(spark, f"{parent}/_{name}-{uuid.uuid4().hex}")
    stream = fs.create(attempt)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.rename(attempt, _fs(spark, path)[0]):
        raise OSError(f"{attempt} could not be renamed to {path}")
    return True


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    return spark.read.text(path, wholetext=True).first()[0] if exists(spark, path) else None
