"""Small files on whatever storage the session uses, written by the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path``, a path of any file system that Spark can open."""
    jvm, hadoop = spark._jvm, spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(hadoop).create(target)
    try:
        stream.write(data)
    finally:
        stream.close()
