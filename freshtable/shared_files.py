"""Small text files in shared storage, through Hadoop's file systems.

Jobs keep little notes beside their tables (which bucket versions are current,
how far an open window got).  They must be readable from any machine, so they
go wherever Spark's own readers and writers go.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when there is no such file."""
    found, files = hadoop_path(spark, path)
    if not files.exists(found):
        return None
    stream = files.open(found)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see the old text or the new one."""
    jvm = spark.sparkContext._jvm
    target, files = hadoop_path(spark, path)
    written, _ = hadoop_path(spark, path + ".new")
    out = files.create(written, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(written), files.makeQualified(target), how)
