"""Reading the raw feed tables and fingerprinting them for stored results."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("list_snapshot", "list_pages", "detail_fetches", "store_pages")


def table_path(src_dir: str, name: str) -> str:
    return f"{src_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """One raw table of a feed folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(src_dir, name))


#: Largest scan that is dealt anew, by the planner's estimate.
SPREAD_BYTES = 256 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan over the cluster's cores when it yields fewer partitions than that.

    Parsing nested text costs far more than reading it, so a small file read as one
    split would run its whole parse in one task. Scans above ``SPREAD_BYTES`` have
    splits enough and pass through without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if df.rdd.getNumPartitions() < target and size <= SPREAD_BYTES:
        return df.repartition(target)
    return df


def with_parsed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is worked out once for each row.

    A filter on an ordinary column moves below it, and even below ``spread``, and works the value out again there.
    It can't move below a generated column.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


#: Raised by hand when a stored table's content changes for the same input.
STORED_FORMAT = 2


def fingerprint(src_dir: str, names: tuple[str, ...] = FEED_TABLES) -> str:
    """Short digest of a feed folder's files (path, size, modification time), on any file system.

    Stored results are keyed by it, so a changed input never reuses an old result.
    """
    spark = SparkSession.active()
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(src_dir, name))
        fs = path.getFileSystem(conf)
        entries.append(fs.makeQualified(path).toString())
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                file = files.next()
                entries.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("\n".join([str(STORED_FORMAT), *sorted(entries)]).encode()).hexdigest()[:16]
