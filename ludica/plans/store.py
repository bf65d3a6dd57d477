"""Stored intermediate tables, keyed by the input's fingerprint.

A job that many later jobs read (the catalog, the feature table, model
predictions) is written once under the shared folder and read back, which also
cuts the lineage. A table is committed by renaming a finished temporary folder,
so a lost executor or a crash never leaves a half-written table behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludica.session import work_path

#: Columns of the stored tables read so far. A stored table never changes, so only its first read has to look into the files for them.
_SCHEMAS: dict[str, StructType] = {}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    src_p = jvm.org.apache.hadoop.fs.Path(src)
    fs = src_p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dst_p = jvm.org.apache.hadoop.fs.Path(dst)
    parent = dst_p.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(src_p, dst_p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote itself (temporary folders of a failed commit)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def stored_table(spark: SparkSession, key: str, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
    """Read table ``name`` stored for input ``key``, building and committing it first if absent."""
    path = work_path(spark, "tables", key, name)
    if not _exists(spark, path):
        tmp = work_path(spark, "tables", key, f"_tmp-{name}-{uuid.uuid4().hex[:8]}")
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(tmp)
        if not _rename(spark, tmp, path):
            delete_own(spark, tmp)
    if path not in _SCHEMAS:
        _SCHEMAS[path] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[path]).parquet(path)


def stored_model(spark: SparkSession, key: str, name: str, fit: Callable[[], PipelineModel]) -> str:
    """Path of the pipeline ``name`` stored for input ``key``, fitting and committing it first if absent."""
    path = work_path(spark, "models", key, name)
    if not _exists(spark, f"{path}/metadata"):
        tmp = work_path(spark, "models", key, f"_tmp-{name}-{uuid.uuid4().hex[:8]}")
        fit().save(tmp)
        if not _rename(spark, tmp, path):
            delete_own(spark, tmp)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (overwrite)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
