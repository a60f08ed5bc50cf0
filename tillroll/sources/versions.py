"""A record of published tables that outlives the application.

Every publish adds one row: the table's name, the state of the source files it
was made from, and its folder.  Later jobs, also of other applications, find
the newest version that matches the files as they are now.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_optional

RECORD = "published_versions"
RECORD_SCHEMA = "name string, source string, path string, published bigint"


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and change times of all files below ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    entry = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime").cast("string"))
    return files.agg(F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list(entry))), 256)).first()[0]


def record_version(spark: SparkSession, root: str, name: str, source: str, path: str) -> None:
    """Note that ``path`` holds a finished version of table ``name``."""
    row = spark.createDataFrame([(name, source, path, time.time_ns())], RECORD_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{root}/{RECORD}")


def find_version(spark: SparkSession, root: str, name: str, source: str | None = None) -> str | None:
    """Folder of the newest version of ``name``, made from ``source`` if given; None if there is none."""
    found = read_optional(spark, f"{root}/{RECORD}", RECORD_SCHEMA, "json").where(F.col("name") == name)
    if source is not None:
        found = found.where(F.col("source") == source)
    row = found.agg(F.max_by("path", "published")).first()
    return row[0]
