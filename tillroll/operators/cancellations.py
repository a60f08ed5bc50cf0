"""Cancelled lines traced back to the order that they most likely reverse.

The origin of a cancellation is the latest completed line of the same customer
and product, not after it, with at least as many units.  So this is an as-of join
with a condition on the quantity.

Lines are handled in blocks, one per customer, product and month, so a customer
or product with very many lines is spread over tasks.  A block starts with what
earlier months leave behind: the lines that no later line of their month exceeds
in quantity.  Within a block, lines stream by in time order.  Only lines that are
still the latest of their quantity are remembered, so nothing is joined with
itself and memory follows the number of different quantities.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import whole_days
from tillroll.operators.cleaning import CLEANED_LINES_SQL, completed
from tillroll.session import share_package

KEY = ["customer_id", "stock_code"]
_TRACED = (
    "customer_id bigint, stock_code string, invoice string, invoice_date timestamp_ntz, quantity bigint, "
    "revenue double, origin_invoice string, origin_date timestamp_ntz"
)


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each cancellation's origin among the lines before it in its block.

    Rows come sorted by block, time, completed lines first, and falling invoice
    text, so the last line with enough units is the right one also among lines
    of the same time.
    """
    block, sizes, lines = None, [], []  # sizes: the remembered quantities, negated and rising
    for batch in batches:
        origins, kept = [], []
        columns = [batch.column(name).to_pylist() for name in ("customer_id", "stock_code", "year_month", "is_cancelled", "quantity", "invoice")]
        dates = batch.column("invoice_date").cast(pa.int64()).to_pylist()
        for row, (customer, code, month, cancelled, quantity, invoice) in enumerate(zip(*columns)):
            if (customer, code, month) != block:
                block, sizes, lines = (customer, code, month), [], []
            if cancelled:
                place = bisect_right(sizes, quantity) - 1
                origins.append(lines[place] if place >= 0 else (None, None))
                kept.append(row)
            else:
                while sizes and sizes[-1] >= -quantity:
                    sizes.pop()
                    lines.pop()
                sizes.append(-quantity)
                lines.append((invoice, dates[row]))
        if kept:
            found = batch.select(["customer_id", "stock_code", "invoice", "invoice_date", "quantity", "revenue"]).take(pa.array(kept))
            invoices = pa.array([invoice for invoice, _ in origins], pa.string())
            times = pa.array([date for _, date in origins], pa.int64()).cast(pa.timestamp("us"))
            yield pa.RecordBatch.from_arrays([*found.columns, invoices, times], [*found.schema.names, "origin_invoice", "origin_date"])


def match_cancellations(cleaned: DataFrame) -> DataFrame:
    """One row per cancelled line with a negative quantity, with its origin if there is one.

    Repeated lines stay repeated.  Lines without a customer have no origin.
    """
    share_package(cleaned.sparkSession)
    columns = [*KEY, "year_month", "is_cancelled", "invoice_date", "invoice", "quantity", "revenue"]
    cancelled = cleaned.where(F.col("is_cancelled") & (F.col("quantity") < 0)).select(*columns)
    known = cancelled.where(F.col("customer_id").isNotNull())
    blocks = known.select(*KEY, "year_month").distinct()
    lines = completed(cleaned).where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)).select(*columns)
    # The lines of a month that a later cancellation can still refer to.
    later = Window.partitionBy(*KEY, "year_month").orderBy(F.desc("invoice_date"), "invoice").rowsBetween(Window.unboundedPreceding, -1)
    candidates = lines.join(blocks.select(*KEY).distinct(), KEY, "left_semi")
    left = candidates.withColumn("_larger", F.max("quantity").over(later)).where(
        F.col("_larger").isNull() | (F.col("quantity") > F.col("_larger"))).drop("_larger")
    carried = left.withColumnRenamed("year_month", "_month").join(blocks, KEY).where(F.col("_month") < F.col("year_month"))
    same_month = candidates.join(blocks, [*KEY, "year_month"], "left_semi")
    rows = same_month.select(*columns).union(carried.select(*columns)).union(known)
    traced = (
        rows.repartition(*KEY, "year_month")
        .sortWithinPartitions(*KEY, "year_month", "invoice_date", "is_cancelled", F.desc("invoice"))
        .mapInArrow(_trace, _TRACED)
    )
    unknown = cancelled.where(F.col("customer_id").isNull()).select(
        *KEY, "invoice", "invoice_date", "quantity", "revenue",
        F.lit(None).cast("string").alias("origin_invoice"), F.lit(None).cast("timestamp_ntz").alias("origin_date"))
    return traced.union(unknown).select(
        "invoice",
        "stock_code",
        "customer_id",
        F.col("invoice_date").alias("cancelled_at"),
        (-F.col("quantity")).alias("units"),
        (-F.col("revenue")).alias("cancelled_value"),
        "origin_invoice",
        "origin_date",
        whole_days("origin_date", "invoice_date").alias("days_to_cancel"),
    )


MATCH_CANCELLATIONS_SQL = CLEANED_LINES_SQL + """
, cancelled AS (SELECT *, row_number() OVER () AS line FROM cleaned WHERE is_cancelled AND quantity < 0),
origins AS (
  SELECT c.line, o.invoice, o.invoice_date,
         row_number() OVER (PARTITION BY c.line ORDER BY o.invoice_date DESC, o.invoice) AS rn
  FROM cancelled c JOIN completed o
    ON o.customer_id = c.customer_id AND o.stock_code = c.stock_code
   AND o.invoice_date <= c.invoice_date AND o.quantity >= -c.quantity
)
SELECT c.invoice, c.stock_code, c.customer_id, c.invoice_date AS cancelled_at, -c.quantity AS units,
       -c.revenue AS cancelled_value, o.invoice AS origin_invoice, o.invoice_date AS origin_date,
       CAST(floor(epoch(c.invoice_date - o.invoice_date) / 86400) AS BIGINT) AS days_to_cancel
FROM cancelled c LEFT JOIN origins o ON o.line = c.line AND o.rn = 1
"""
