"""Streaming cleaning and monthly revenue over invoice-line files as they arrive.

Both jobs read sheet files from a landing folder with Structured Streaming.
Exact repeats are dropped by a streaming de-duplication over all raw columns
with no watermark: a repeat is recognised however late it arrives, so the
de-duplication state keeps a 128-bit digest of every distinct line seen (a
RocksDB state store keeps it on disk rather than in executor memory).

Sinks are idempotent per micro-batch: a batch writes only to the folder
named by its batch id, and a batch replayed after a failure rewrites the
same folder with the same rows.  Progress lives in the checkpoint folder of
each query, so a stopped job resumes where it left off, without losing or
repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.schema import LINES_COLUMNS, LINES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, UNKNOWN_DESCRIPTION
from tillroll.sources.tables import read_published, write_version
from tillroll.sources.versions import find_version, record_version

CLEANED_TABLE = "cleaned_lines"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 64) -> DataFrame:
    """Raw lines of the parquet files under ``landing`` (a folder or glob), oldest files first.

    Results do not depend on how files are grouped into micro-batches; larger
    groups mean fewer batches and less per-batch overhead.
    """
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing)
        .select(*RAW_COLUMNS)
    )


def new_lines(stream: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """``columns`` of the lines not seen before in any batch, bad-debt lines removed.

    Two lines are the same if all raw columns are equal, whichever are returned.
    """
    # Nulls leave a hash as it is, so their places are hashed as well.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in RAW_COLUMNS))
    digest = {f"digest_{seed}": F.xxhash64(F.lit(seed), *RAW_COLUMNS, nulls) for seed in (1, 2)}
    kept = cleaning.remove_bad_debt(stream).withColumns(digest).select(*columns, *digest)
    return kept.dropDuplicates(list(digest)).select(*columns)


def _use_disk_state(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


class MonthlyRevenueStream:
    """Monthly completed revenue and distinct orders, kept current as lines stream in.

    The stream keeps one running revenue total per (month, invoice); each
    micro-batch writes the totals it changed under its batch id, partitioned by
    month, and then rebuilds only the months it touched (reading only their
    partitions), replacing those month partitions of the result table in place.  Late lines update their month whatever its age.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str, checkpoint: str):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.totals_path = f"{self.root}/invoice_totals"
        self.monthly_path = f"{self.root}/monthly_revenue"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(self.root, "invoice_totals", batch_id)
        batch.write.mode("overwrite").partitionBy("year_month").parquet(path)
        # The folder names tell the months; the batch itself is not computed again.
        months = [r["year_month"] for r in self.spark.read.parquet(path).select("year_month").distinct().collect()]
        if months:
            self._rebuild(months)

    def _rebuild(self, months) -> None:
        totals = self.spark.read.parquet(self.totals_path).where(F.col("year_month").isin(*months))
        latest = totals.groupBy("year_month", "invoice").agg(F.max_by("revenue", "batch_id").alias("revenue"))
        monthly = latest.groupBy("year_month").agg(
            F.round(F.sum("revenue"), 2).alias("monthly_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
        )
        (monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year_month").parquet(self.monthly_path))

    def run(self) -> DataFrame:
        """Process every file not processed yet, then return the per-month table."""
        _use_disk_state(self.spark)
        completed = cleaning.completed(cleaning.add_derived(line_stream(self.spark, self.landing)))
        lines = new_lines(completed, ["year_month", "invoice", "revenue"])
        per_invoice = lines.groupBy("year_month", "invoice").agg(F.sum("revenue").alias("revenue"))
        writer = per_invoice.writeStream.outputMode("update").foreachBatch(self._write_batch)
        _run(writer, f"{self.checkpoint}/monthly_revenue")
        return self.result()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.monthly_path).select(
            "year_month", "monthly_revenue", "order_count").orderBy("year_month")


class CleanLinesStream:
    """Cleaned lines kept current as sheet files arrive.

    The stream appends each batch's new lines, with their derived columns,
    under its batch id, and next to them how often each (code, description)
    occurs in the batch.  After a run, lines without a description are filled
    from the summed counts: the code's most frequent description (ties:
    smallest text) or 'UNKNOWN ITEM'.  The result is published as a new version
    of the cleaned line table.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str, checkpoint: str):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")

    def _write_lines(self, batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(self.root, "lines", batch_id)
        cleaning.add_derived(batch).write.mode("overwrite").parquet(path)
        counts = (
            self.spark.read.schema(LINES_SCHEMA).parquet(path)
            .where(F.col("description").isNotNull())
            .groupBy("stock_code", "description")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        counts.write.mode("overwrite").parquet(_batch_path(self.root, "description_counts", batch_id))

    def run(self) -> DataFrame:
        """Process every file not processed yet, publish and return the cleaned lines."""
        _use_disk_state(self.spark)
        lines = new_lines(line_stream(self.spark, self.landing))
        _run(lines.writeStream.foreachBatch(self._write_lines), f"{self.checkpoint}/lines")
        published, path = write_version(self._filled(), self.root, CLEANED_TABLE, ["year_month"], LINES_SCHEMA)
        record_version(self.spark, self.root, CLEANED_TABLE, self.checkpoint, path)
        return published

    def _filled(self) -> DataFrame:
        """All lines so far, missing descriptions filled from all counts so far."""
        counts = self.spark.read.parquet(f"{self.root}/description_counts")
        total = counts.groupBy("stock_code", "description").agg(F.sum("n").alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d")))
        modal = total.groupBy("stock_code").agg(best["d"].alias("modal_description"))
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(f"{self.root}/lines").select(*LINES_COLUMNS)
        known = F.col("description").isNotNull()
        missing = lines.where(~known).join(modal, "stock_code", "left").withColumn(
            "description", F.coalesce("modal_description", F.lit(UNKNOWN_DESCRIPTION)))
        return lines.where(known).unionByName(missing.select(*LINES_COLUMNS))

    def result(self) -> DataFrame:
        """The cleaned lines as the last finished run published them."""
        path = find_version(self.spark, self.root, CLEANED_TABLE, self.checkpoint)
        return read_published(self.spark, path, LINES_SCHEMA)
