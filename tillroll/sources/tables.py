"""Publishing result tables as immutable versions.

A publish writes the data to a fresh version folder and only then points the
session's table name at it.  Nothing is overwritten in place, so a reader that
resolved the previous version keeps reading complete files, and a failed write
leaves the previous version in use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import checkpoint_dir


def new_version_path(root: str, name: str) -> str:
    """A fresh, time-ordered version folder for table ``name`` under ``root``."""
    version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{name}/{version}"


WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_as_stored(df: DataFrame, path: str, *folders: str) -> None:
    """Write rows that were stored by ``folders`` into such folders again, without shuffling or sorting them.

    A task reads few folders' files, so it keeps one file open for each of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(WRITERS_CONF)
    conf.set(WRITERS_CONF, "64")
    try:
        df.write.partitionBy(*folders).parquet(path)
    finally:
        conf.set(WRITERS_CONF, before)


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by=None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and register it.

    Returns the published table read back from storage, with the columns in
    the order of ``df`` (partition columns are stored in folder names).
    """
    return write_version(df, root, name, partition_by, schema)[0]


def write_version(
    df: DataFrame, root: str, name: str, partition_by=None, schema: T.StructType | None = None, as_stored: bool = False
) -> tuple[DataFrame, str]:
    """``publish_table``, returning the version's folder as well.

    ``as_stored`` tells that the rows come from a table with the same folders.
    """
    path = new_version_path(root, name)
    schema = schema or df.schema
    if as_stored:
        write_as_stored(df, path, *partition_by)
    elif partition_by:
        # Brings the rows of a folder together; adaptive execution splits large ones.
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    published = read_published(df.sparkSession, path, schema)
    published.createOrReplaceTempView(name)
    return published, path


def write_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the checkpoint folder and read it back.

    Later steps start from the files and read only the columns that they need.
    """
    path = new_version_path(checkpoint_dir(df.sparkSession), name)
    df.write.parquet(path)
    return read_published(df.sparkSession, path, df.schema)


def read_optional(spark: SparkSession, path: str, schema: T.StructType | str, file_format: str = "parquet") -> DataFrame:
    """Read ``path``, or give an empty table of the same columns where nothing has been written yet."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published version with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])
