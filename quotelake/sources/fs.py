"""Small file-system helpers on Hadoop's FileSystem, so they work for any URI Spark can write.

Only metadata goes through here: commit files of a few hundred bytes, existence checks,
listings and renames.  Table data is always read and written by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes ``text`` as a new file; fails when the file exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        size = fs.getFileStatus(p).getLen()
        buf = _jvm(spark).java.io.ByteArrayOutputStream()
        _jvm(spark).org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, max(4096, size), False)
        return bytes(buf.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Renames ``src`` to ``dst``; false when the file system refuses (e.g. ``dst`` exists)."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself has made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def data_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Full paths of the visible data files directly under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isFile()
        and not s.getPath().getName().startswith(("_", "."))
        and s.getPath().getName().endswith(suffix)
    ]
