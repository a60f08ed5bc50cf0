"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir, share_package
from tillroll.sources.tables import new_version_path


# Rows hold whole texts, so Arrow batches are bounded by bytes, not by rows
# alone.  Shuffles are deleted once the step that made them has ended, because
# every step that others build on is stored.
SESSION_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_session(spark: SparkSession) -> None:
    """Set what the operators on long texts need to keep memory and disk use even."""
    share_package(spark)
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier step.
    """
    path = new_version_path(checkpoint_dir(df.sparkSession), name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


# The folders of tables that this process has written.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def delete_stored(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned and that no later step reads."""
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
