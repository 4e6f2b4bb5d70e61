"""Small files and file listings through Spark's own file systems, so any storage path works."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The path and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when a data file under ``path`` is added, removed or written anew; no data is read."""
    p, fs = _open(spark, path)
    files = []
    if fs.exists(p):
        listed = fs.listFiles(p, True)
        while listed.hasNext():
            f = listed.next()
            if not f.getPath().getName().startswith(("_", ".")):
                files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file from the driver. It appears under its name only when it is complete."""
    p, fs = _open(spark, path)
    part, _ = _open(spark, f"{path}.part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(part, p):  # some file systems don't rename over an existing file
        fs.delete(p, False)
        fs.rename(part, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None if there is none."""
    p, fs = _open(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
