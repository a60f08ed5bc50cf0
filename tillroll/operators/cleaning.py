"""Cleaning of the raw invoice-line log.

Order matters and follows the business rules: stack the sheets, remove exact
repeats, drop bad-debt accounting lines, fill missing descriptions from the
code's most frequent description, then add calendar and revenue columns.
Purchases are the strict subset used by every model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_week, weekday_name, year_month
from tillroll.schema import (
    BAD_DEBT_DESCRIPTION,
    LINES_COLUMNS,
    NON_PRODUCT_CODES,
    RAW_COLUMNS,
    UNKNOWN_DESCRIPTION,
)


def stack_sheets(*sheets: DataFrame) -> DataFrame:
    """All rows of all sheets, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), sheets)


def remove_duplicates(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of all raw columns (null equals null).

    The hash aggregate runs map-side first, so a large group of copies is
    collapsed before it reaches the shuffle.
    """
    return raw.select(*RAW_COLUMNS).dropDuplicates()


def remove_bad_debt(df: DataFrame, marker: str = BAD_DEBT_DESCRIPTION) -> DataFrame:
    """Drop lines whose description is exactly ``marker``; null descriptions stay."""
    return df.where(~F.col("description").eqNullSafe(F.lit(marker)))


def modal_descriptions(df: DataFrame) -> DataFrame:
    """Each stock code's most frequent non-null description.

    Rows are counted, ties go to the smallest text in code-point order.  Counts
    are combined map-side per (code, description) before the shuffle.
    """
    counts = (
        df.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d")))
    return counts.groupBy("stock_code").agg(best["d"].alias("modal_description"))


def describe(missing: DataFrame, modal: DataFrame, default: str = UNKNOWN_DESCRIPTION) -> DataFrame:
    """Give lines without a description their code's one in ``modal``, else ``default``."""
    return (
        missing.join(modal, "stock_code", "left")
        .withColumn("description", F.coalesce("modal_description", F.lit(default)))
        .select(*missing.columns)
    )


def fill_descriptions(df: DataFrame, default: str = UNKNOWN_DESCRIPTION) -> DataFrame:
    """Fill null descriptions with the code's modal description, else ``default``.

    Only the lines with a missing description are joined to the per-code
    lookup; the rest pass through without a shuffle.
    """
    present = df.where(F.col("description").isNotNull())
    missing = df.where(F.col("description").isNull())
    return present.unionByName(describe(missing, modal_descriptions(df), default))


def add_derived(df: DataFrame) -> DataFrame:
    """Cancellation flag, revenue and calendar columns of each line."""
    ts = F.col("invoice_date")
    return df.select(
        *RAW_COLUMNS,
        F.coalesce(F.col("invoice").startswith("C"), F.lit(False)).alias("is_cancelled"),
        (F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        year_month(ts).alias("year_month"),
        iso_week(ts).alias("week"),
        weekday_name(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"),
    )


def clean(raw: DataFrame) -> DataFrame:
    """The whole cleaning: raw stacked sheets to cleaned lines."""
    return add_derived(fill_descriptions(remove_bad_debt(remove_duplicates(raw))))


def is_purchase(non_product_codes=NON_PRODUCT_CODES):
    """Predicate of a completed product sale with positive quantity and price by a known customer."""
    return (
        ~F.col("is_cancelled")
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("customer_id").isNotNull()
        & ~F.coalesce(F.col("stock_code").isin(*non_product_codes), F.lit(False))
    )


def purchases(cleaned: DataFrame, non_product_codes=NON_PRODUCT_CODES) -> DataFrame:
    """The strict purchase subset of the cleaned lines, all columns kept."""
    return cleaned.where(is_purchase(non_product_codes)).select(*LINES_COLUMNS)


def completed(lines: DataFrame) -> DataFrame:
    """Lines of invoices that are not cancellations."""
    return lines.where(~F.col("is_cancelled"))


def counted_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines, each with its number of ``copies``."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def clean_audit(y1: DataFrame, y2: DataFrame, distinct: DataFrame) -> DataFrame:
    """Row counts before and after each cleaning step.

    ``distinct`` holds the ``counted_lines`` of both sheets.  Several counts
    read it, so it had better be stored.
    """
    bad = F.col("description").eqNullSafe(F.lit(BAD_DEBT_DESCRIPTION))
    kept = distinct.where(~bad).drop("copies")
    modal = modal_descriptions(kept)
    missing = kept.where(F.col("description").isNull()).join(modal, "stock_code", "left")
    filled = missing.agg(F.count_if(F.col("modal_description").isNotNull()).alias("filled"))
    cleaned = add_derived(fill_descriptions(kept))
    n_purchases = cleaned.agg(F.count_if(is_purchase()).alias("purchase_rows"))
    sizes = distinct.agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(bad).alias("bad_rows"),
    )
    y1_rows = y1.agg(F.count(F.lit(1)).alias("y1_rows"))
    y2_rows = y2.agg(F.count(F.lit(1)).alias("y2_rows"))
    one = y1_rows.crossJoin(y2_rows).crossJoin(sizes).crossJoin(filled).crossJoin(n_purchases)
    kept_rows = F.col("distinct_rows") - F.col("bad_rows")

    def step(name, before, after, changed):
        return F.struct(
            F.lit(name).alias("step"),
            before.cast("bigint").alias("rows_before"),
            after.cast("bigint").alias("rows_after"),
            changed.cast("bigint").alias("changed"),
        )

    steps = F.array(
        step("stack", F.col("y1_rows"), F.col("y1_rows") + F.col("y2_rows"), F.col("y2_rows")),
        step("drop_duplicates", F.col("raw_rows"), F.col("distinct_rows"),
             F.col("raw_rows") - F.col("distinct_rows")),
        step("drop_bad_debt", F.col("distinct_rows"), kept_rows, F.col("bad_rows")),
        step("fill_description", kept_rows, kept_rows, F.col("filled")),
        step("purchases", kept_rows, F.col("purchase_rows"), kept_rows - F.col("purchase_rows")),
    )
    return one.select(F.inline(steps)).select(
        "step",
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
        F.col("changed").cast("bigint"),
    )


def data_profile(cleaned: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """One-row profile of the cleaned lines.

    Lines are added up by order first, so that distinct counts pass over orders
    and not over lines.
    """
    orders = cleaned.groupBy("invoice", "customer_id", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
    )

    def total(rows: Column | str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    stats = orders.agg(
        total("n").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("country").alias("countries"),
        F.countDistinct("invoice").alias("invoices"),
        total("cancelled").alias("cancelled_rows"),
        total(F.when(F.col("customer_id").isNull(), F.col("n"))).alias("null_customer_rows"),
    )
    products = cleaned.agg(F.countDistinct("stock_code").alias("products"))
    n_purchases = purchase_lines.agg(F.count(F.lit(1)).alias("purchase_rows"))
    return stats.crossJoin(products).crossJoin(n_purchases).select(
        "rows", "first_date", "last_date", "customers", "products", "countries", "invoices",
        "cancelled_rows", "null_customer_rows", "purchase_rows")


# DuckDB statement of the cleaned lines over views invoice_log_y1 and
# invoice_log_y2, the common prefix of the checking SQL of every query.
CLEANED_LINES_SQL = """
WITH raw AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  FROM invoice_log_y1
  UNION ALL
  SELECT invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  FROM invoice_log_y2
),
dedup AS (SELECT DISTINCT * FROM raw),
kept AS (SELECT * FROM dedup WHERE description IS DISTINCT FROM 'Adjust bad debt'),
desc_counts AS (
  SELECT stock_code, description, count(*) AS n FROM kept
  WHERE description IS NOT NULL GROUP BY stock_code, description
),
modal AS (
  SELECT stock_code, description AS modal_description FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn
    FROM desc_counts) WHERE rn = 1
),
filled AS (
  SELECT k.invoice, k.stock_code,
         coalesce(k.description, m.modal_description, 'UNKNOWN ITEM') AS description,
         k.quantity, k.invoice_date, k.unit_price, k.customer_id, k.country,
         (k.description IS NULL AND m.modal_description IS NOT NULL) AS was_filled
  FROM kept k LEFT JOIN modal m ON k.stock_code = m.stock_code
),
cleaned AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         starts_with(invoice, 'C') AS is_cancelled,
         quantity * unit_price AS revenue,
         CAST(year(invoice_date) AS INTEGER) AS year,
         CAST(month(invoice_date) AS INTEGER) AS month,
         strftime(invoice_date, '%Y-%m') AS year_month,
         CAST(weekofyear(invoice_date) AS INTEGER) AS week,
         dayname(invoice_date) AS day_of_week,
         CAST(hour(invoice_date) AS INTEGER) AS hour
  FROM filled
),
purchases AS (
  SELECT * FROM cleaned
  WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    AND stock_code NOT IN ('POST', 'DOT', 'M', 'm', 'D', 'S', 'BANK CHARGES', 'ADJUST',
      'AMAZONFEE', 'DCGSSGIRL', 'DCGSSBOY', 'PADS', 'CRUK', 'B',
      'GIFT', 'DCGSLBOY', 'DCGSLGIRL')
),
completed AS (SELECT * FROM cleaned WHERE NOT is_cancelled)
"""

LOAD_RAW_SHEETS_SQL = CLEANED_LINES_SQL + "SELECT * FROM raw"

CLEAN_DEDUPE_SQL = CLEANED_LINES_SQL + "SELECT * FROM dedup"

CLEAN_BAD_DEBT_SQL = CLEANED_LINES_SQL + "SELECT * FROM kept"

CLEAN_FILL_DESCRIPTION_SQL = CLEANED_LINES_SQL + (
    "SELECT invoice, stock_code, description, quantity, invoice_date, unit_price,"
    " customer_id, country FROM filled"
)

CLEAN_TRANSACTIONS_SQL = CLEANED_LINES_SQL + "SELECT * FROM cleaned"

BUILD_PURCHASES_SQL = CLEANED_LINES_SQL + "SELECT * FROM purchases"

CLEAN_AUDIT_SQL = CLEANED_LINES_SQL + """
SELECT * FROM (
  SELECT 'stack' AS step, (SELECT count(*) FROM invoice_log_y1) AS rows_before,
         (SELECT count(*) FROM raw) AS rows_after, (SELECT count(*) FROM invoice_log_y2) AS changed
  UNION ALL
  SELECT 'drop_duplicates', (SELECT count(*) FROM raw), (SELECT count(*) FROM dedup),
         (SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup)
  UNION ALL
  SELECT 'drop_bad_debt', (SELECT count(*) FROM dedup), (SELECT count(*) FROM kept),
         (SELECT count(*) FROM dedup) - (SELECT count(*) FROM kept)
  UNION ALL
  SELECT 'fill_description', (SELECT count(*) FROM kept), (SELECT count(*) FROM kept),
         (SELECT count(*) FROM filled WHERE was_filled)
  UNION ALL
  SELECT 'purchases', (SELECT count(*) FROM cleaned), (SELECT count(*) FROM purchases),
         (SELECT count(*) FROM cleaned) - (SELECT count(*) FROM purchases)
)
"""

DATA_PROFILE_SQL = CLEANED_LINES_SQL + """
SELECT count(*) AS rows, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
       count(DISTINCT country) AS countries, count(DISTINCT invoice) AS invoices,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       (SELECT count(*) FROM purchases) AS purchase_rows
FROM cleaned
"""
