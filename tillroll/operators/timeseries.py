"""Weekly series, leak-free lag features and chronological splits.

The sales series is one row per week, bounded by the calendar span of the log
rather than by its size.  The demand panel is partitioned by product, so its
windows run in parallel, one product per window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_week, week_start
from tillroll.functions.rows import metric_rows
from tillroll.operators.cleaning import CLEANED_LINES_SQL, completed


def drop_latest_week(df: DataFrame, col: str = "week_start") -> DataFrame:
    """Rows whose week is before the latest week present (the latest is incomplete)."""
    latest = df.agg(F.max(col).alias("_latest"))
    return df.crossJoin(latest).where(F.col(col) < F.col("_latest")).drop("_latest")


def weekly_revenue(transactions: DataFrame) -> DataFrame:
    """Completed revenue per Monday-start week, the latest week dropped."""
    weekly = (
        completed(transactions)
        .groupBy(week_start("invoice_date").alias("week_start"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    return drop_latest_week(weekly).orderBy("week_start")


def _full_mean(value: str, window: Window, k: int) -> Column:
    """Mean of the ``k`` rows before the current one, null unless all ``k`` exist."""
    frame = window.rowsBetween(-k, -1)
    return F.when(F.count(value).over(frame) == k, F.avg(value).over(frame))


def lag_features(
    df: DataFrame,
    value: str,
    lags=(1, 2, 4),
    rolls=(4, 8),
    key=(),
    order: str = "week_start",
    prefix: str = "",
) -> DataFrame:
    """Lag and trailing-mean columns from earlier rows only.

    ``lag_k`` is the value ``k`` rows earlier and ``rolling_k`` the mean of the
    ``k`` rows just before, both within ``key`` (one series when empty).
    """
    window = Window.partitionBy(*key).orderBy(order) if key else Window.orderBy(order)
    cols = {f"{prefix}lag_{k}": F.lag(value, k).over(window).cast("double") for k in lags}
    cols.update({f"{prefix}rolling_{k}": _full_mean(value, window, k) for k in rolls})
    return df.withColumns(cols)


def sales_features(weekly: DataFrame) -> DataFrame:
    """Lag, trailing-mean and calendar features of the weekly revenue series."""
    features = lag_features(weekly, "revenue", lags=(1, 2, 4), rolls=(4, 8))
    return (
        features.select(
            "week_start",
            "revenue",
            "lag_1",
            "lag_2",
            "lag_4",
            "rolling_4",
            "rolling_8",
            F.month("week_start").alias("month"),
            iso_week("week_start").alias("week_number"),
            F.col("lag_1").alias("naive_prediction"),
        )
        .dropna("any")
        .orderBy("week_start")
    )


def positional_split(df: DataFrame, test_rows: int = 15, val_rows: int = 12, order: str = "week_start") -> DataFrame:
    """Label the last ``test_rows`` rows 'test', the ``val_rows`` before 'validation', the rest 'train'.

    Fails when there are not more rows than test and validation need.  Meant
    for calendar series, which have one row per period.
    """
    needed = test_rows + val_rows + 1
    total = df.count()
    if total < needed:
        raise ValueError(f"a chronological split needs at least {needed} rows, got {total}")
    rn = F.row_number().over(Window.orderBy(F.desc(order)))
    label = (
        F.when(rn <= test_rows, F.lit("test"))
        .when(rn <= test_rows + val_rows, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return df.withColumn("split", label)


def sales_split(features: DataFrame, test_rows: int = 15, val_rows: int = 12) -> DataFrame:
    """Chronological train / validation / test labels of the weekly feature rows."""
    return positional_split(features, test_rows, val_rows).select("week_start", "split").orderBy(
        "week_start")


def error_metrics(df: DataFrame, model: str, actual: str, predicted: str, digits: int = 2) -> DataFrame:
    """MAE and RMSE rows (model, metric, value) of a prediction table."""
    err = F.col(actual).cast("double") - F.col(predicted).cast("double")
    stats = df.agg(
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
    )
    return metric_rows(stats, model, {"MAE": F.col("MAE"), "RMSE": F.col("RMSE")}, digits)


def sales_naive_metrics(features: DataFrame, split: DataFrame, model: str = "sales_forecast_baseline") -> DataFrame:
    """Error of the last-week baseline on the test weeks."""
    test = features.join(split.where(F.col("split") == "test"), "week_start")
    return error_metrics(test, model, "revenue", "naive_prediction")


# ---------------------------------------------------------------- demand panel


def demand_lines(purchases: DataFrame) -> DataFrame:
    """Purchase lines with their week, lines of the latest (incomplete) week removed."""
    lines = purchases.withColumn("week_start", week_start("invoice_date"))
    return drop_latest_week(lines)


def week_boundaries(lines: DataFrame, test_weeks: int = 10, val_weeks: int = 18) -> DataFrame:
    """One row: test_start and val_start, the ``test_weeks``-th and ``val_weeks``-th latest weeks.

    The distinct weeks are bounded by the calendar span, so ranking them in one
    window is cheap.
    """
    weeks = lines.select("week_start").distinct()
    ranked = weeks.withColumn("r", F.row_number().over(Window.orderBy(F.desc("week_start"))))
    return ranked.agg(
        F.max(F.when(F.col("r") == test_weeks, F.col("week_start"))).alias("test_start"),
        F.max(F.when(F.col("r") == val_weeks, F.col("week_start"))).alias("val_start"),
    )


def demand_top_products(lines: DataFrame, bounds: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` codes with most units before the test period; rank 1..n."""
    pre_test = lines.crossJoin(bounds.select("test_start")).where(
        F.col("week_start") < F.col("test_start"))
    top = (
        pre_test.groupBy("stock_code")
        .agg(F.sum("quantity").alias("pre_test_quantity"))
        .orderBy(F.desc("pre_test_quantity"), "stock_code")
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("pre_test_quantity"), "stock_code"))
    return top.select("stock_code", "pre_test_quantity", rank.cast("int").alias("rank"))


def modal_description_of(lines: DataFrame, key: str = "stock_code") -> DataFrame:
    """Most frequent non-null description per ``key`` (ties: smallest text)."""
    counts = (
        lines.where(F.col("description").isNotNull())
        .groupBy(key, "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d")))
    return counts.groupBy(key).agg(best["d"].alias("description"))


def demand_panel(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Zero-filled product x week panel of units, revenue and mean unit price.

    The grid runs over every Monday from the first to the last week of the
    selected products' lines taken together; ``products`` is the bounded top-n
    list, so it is broadcast and the grid is n x weeks.
    """
    codes = F.broadcast(products.select("stock_code"))
    selected = lines.join(codes, "stock_code", "left_semi")
    cells = selected.groupBy("stock_code", "week_start").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.avg("unit_price").alias("avg_price"),
    )
    span = selected.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    grid = codes.crossJoin(weeks)
    descriptions = modal_description_of(selected)
    return (
        grid.join(cells, ["stock_code", "week_start"], "left")
        .join(F.broadcast(descriptions), "stock_code", "left")
        .select(
            "stock_code",
            "week_start",
            F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"),
            "description",
        )
    )


def catalogue_panel(lines: DataFrame, span: DataFrame, coming_weeks: int = 0) -> DataFrame:
    """Zero-filled panel like ``demand_panel`` of every product, without descriptions.

    ``span`` is one row with the first and last week, ``lo`` and ``hi``.  Rows
    are bounded by products x weeks and stay partitioned by product.
    """
    cells = lines.groupBy("stock_code", "week_start").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.avg("unit_price").alias("avg_price"))
    weeks = F.sequence(F.col("lo"), F.date_add("hi", 7 * coming_weeks), F.expr("INTERVAL 7 DAYS"))
    grid = cells.select("stock_code").distinct().crossJoin(F.broadcast(span)).select("stock_code", F.explode(weeks).alias("week_start"))
    filled = grid.join(cells, ["stock_code", "week_start"], "left")
    return filled.na.fill(0, ["quantity"]).na.fill(0.0, ["revenue", "avg_price"])


def country_series(transactions: DataFrame) -> DataFrame:
    """Completed revenue of each country in every week from the first to the last complete one."""
    lines = drop_latest_week(completed(transactions).withColumn("week_start", week_start("invoice_date")))
    cells = lines.groupBy("country", "week_start").agg(F.sum("revenue").alias("revenue"))
    span = cells.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    grid = cells.select("country").distinct().crossJoin(F.broadcast(span)).select("country", weeks)
    return grid.join(cells, ["country", "week_start"], "left").na.fill(0.0, ["revenue"])


def demand_features(panel: DataFrame) -> DataFrame:
    """Per-product lags, trailing mean and previous-week revenue and price."""
    window = Window.partitionBy("stock_code").orderBy("week_start")
    features = lag_features(
        panel, "quantity", lags=(1, 2, 4), rolls=(4,), key=("stock_code",), prefix="qty_")
    return features.select(
        "stock_code",
        "week_start",
        "quantity",
        "qty_lag_1",
        "qty_lag_2",
        "qty_lag_4",
        "qty_rolling_4",
        F.lag("revenue", 1).over(window).alias("recent_revenue"),
        F.lag("avg_price", 1).over(window).alias("recent_avg_price"),
        F.month("week_start").alias("month"),
        iso_week("week_start").alias("week_number"),
        F.col("qty_lag_1").alias("naive_prediction"),
    ).dropna("any")


def demand_split(features: DataFrame, bounds: DataFrame) -> DataFrame:
    """Train / validation / test labels by the calendar boundaries."""
    b = F.broadcast(bounds)
    label = (
        F.when(F.col("week_start") < F.col("val_start"), F.lit("train"))
        .when(F.col("week_start") < F.col("test_start"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return features.crossJoin(b).select("stock_code", "week_start", label.alias("split"))


def demand_naive_metrics(features: DataFrame, split: DataFrame, model: str = "demand_baseline") -> DataFrame:
    """Error of the last-week baseline on the demand test rows."""
    test = features.join(split.where(F.col("split") == "test"), ["stock_code", "week_start"])
    return error_metrics(test, model, "quantity", "naive_prediction")


def demand_example_products(features: DataFrame, split: DataFrame, panel: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` modelled products with most training units, with their description."""
    train = features.join(split.where(F.col("split") == "train"), ["stock_code", "week_start"])
    top = (
        train.groupBy("stock_code")
        .agg(F.sum("quantity").alias("train_quantity"))
        .orderBy(F.desc("train_quantity"), "stock_code")
        .limit(n)
    )
    descriptions = panel.select("stock_code", "description").distinct()
    return (
        top.join(descriptions, "stock_code", "left")
        .select("stock_code", "description", F.col("train_quantity").cast("bigint"))
        .orderBy(F.desc("train_quantity"), "stock_code")
    )


# DuckDB statements of the weekly series and the demand panel.
WEEKLY_SQL = CLEANED_LINES_SQL + """
, weekly_all AS (
  SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, sum(revenue) AS revenue
  FROM completed GROUP BY 1
),
weekly AS (SELECT * FROM weekly_all WHERE week_start < (SELECT max(week_start) FROM weekly_all)),
sales_features_all AS (
  SELECT week_start, revenue,
    CAST(lag(revenue, 1) OVER w AS DOUBLE) AS lag_1,
    CAST(lag(revenue, 2) OVER w AS DOUBLE) AS lag_2,
    CAST(lag(revenue, 4) OVER w AS DOUBLE) AS lag_4,
    CASE WHEN count(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
         THEN avg(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS rolling_4,
    CASE WHEN count(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) = 8
         THEN avg(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) END AS rolling_8,
    CAST(month(week_start) AS INTEGER) AS month,
    CAST(weekofyear(week_start) AS INTEGER) AS week_number,
    CAST(lag(revenue, 1) OVER w AS DOUBLE) AS naive_prediction
  FROM weekly WINDOW w AS (ORDER BY week_start)
),
sales_feat AS (
  SELECT * FROM sales_features_all
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_4 IS NOT NULL
    AND rolling_4 IS NOT NULL AND rolling_8 IS NOT NULL
),
sales_split_rows AS (
  SELECT week_start,
         CASE WHEN rn <= 15 THEN 'test' WHEN rn <= 27 THEN 'validation' ELSE 'train' END AS split
  FROM (SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS rn FROM sales_feat)
)
"""

WEEKLY_REVENUE_SQL = WEEKLY_SQL + "SELECT week_start, revenue FROM weekly ORDER BY week_start"

SALES_FEATURES_SQL = WEEKLY_SQL + "SELECT * FROM sales_feat ORDER BY week_start"

SALES_SPLIT_SQL = WEEKLY_SQL + "SELECT * FROM sales_split_rows ORDER BY week_start"

SALES_NAIVE_METRICS_SQL = WEEKLY_SQL + """
, test AS (SELECT f.* FROM sales_feat f JOIN sales_split_rows s USING (week_start) WHERE s.split = 'test')
SELECT 'sales_forecast_baseline' AS model, 'MAE' AS metric,
       round(avg(abs(revenue - naive_prediction)), 2) AS value FROM test
UNION ALL
SELECT 'sales_forecast_baseline', 'RMSE', round(sqrt(avg(pow(revenue - naive_prediction, 2))), 2) FROM test
"""

DEMAND_SQL = CLEANED_LINES_SQL + """
, lines_all AS (SELECT *, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start FROM purchases),
dlines AS (SELECT * FROM lines_all WHERE week_start < (SELECT max(week_start) FROM lines_all)),
ranked_weeks AS (
  SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS r
  FROM (SELECT DISTINCT week_start FROM dlines)
),
bounds AS (
  SELECT max(CASE WHEN r = 10 THEN week_start END) AS test_start,
         max(CASE WHEN r = 18 THEN week_start END) AS val_start FROM ranked_weeks
),
top AS (
  SELECT stock_code, sum(quantity) AS pre_test_quantity
  FROM dlines, bounds WHERE week_start < test_start
  GROUP BY stock_code ORDER BY pre_test_quantity DESC, stock_code LIMIT 50
),
top_ranked AS (
  SELECT stock_code, pre_test_quantity,
         CAST(row_number() OVER (ORDER BY pre_test_quantity DESC, stock_code) AS INTEGER) AS rank
  FROM top
),
selected AS (SELECT * FROM dlines WHERE stock_code IN (SELECT stock_code FROM top)),
cells AS (
  SELECT stock_code, week_start, sum(quantity) AS quantity, sum(revenue) AS revenue,
         avg(unit_price) AS avg_price
  FROM selected GROUP BY stock_code, week_start
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM selected
),
descs AS (
  SELECT stock_code, description FROM (
    SELECT stock_code, description,
           row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) AS rn
    FROM selected WHERE description IS NOT NULL GROUP BY stock_code, description)
  WHERE rn = 1
),
panel AS (
  SELECT t.stock_code, w.week_start, coalesce(c.quantity, 0) AS quantity,
         coalesce(c.revenue, 0.0) AS revenue, coalesce(c.avg_price, 0.0) AS avg_price, d.description
  FROM top t CROSS JOIN weeks w
  LEFT JOIN cells c ON c.stock_code = t.stock_code AND c.week_start = w.week_start
  LEFT JOIN descs d ON d.stock_code = t.stock_code
),
dfeat_all AS (
  SELECT stock_code, week_start, quantity,
    CAST(lag(quantity, 1) OVER w AS DOUBLE) AS qty_lag_1,
    CAST(lag(quantity, 2) OVER w AS DOUBLE) AS qty_lag_2,
    CAST(lag(quantity, 4) OVER w AS DOUBLE) AS qty_lag_4,
    CASE WHEN count(quantity) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
         THEN avg(quantity) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS qty_rolling_4,
    lag(revenue, 1) OVER w AS recent_revenue,
    lag(avg_price, 1) OVER w AS recent_avg_price,
    CAST(month(week_start) AS INTEGER) AS month,
    CAST(weekofyear(week_start) AS INTEGER) AS week_number,
    CAST(lag(quantity, 1) OVER w AS DOUBLE) AS naive_prediction
  FROM panel WINDOW w AS (PARTITION BY stock_code ORDER BY week_start)
),
dfeat AS (
  SELECT * FROM dfeat_all
  WHERE qty_lag_1 IS NOT NULL AND qty_lag_2 IS NOT NULL AND qty_lag_4 IS NOT NULL
    AND qty_rolling_4 IS NOT NULL AND recent_revenue IS NOT NULL AND recent_avg_price IS NOT NULL
),
dsplit AS (
  SELECT stock_code, week_start,
         CASE WHEN week_start < val_start THEN 'train'
              WHEN week_start < test_start THEN 'validation' ELSE 'test' END AS split
  FROM dfeat, bounds
)
"""

DEMAND_TOP_PRODUCTS_SQL = DEMAND_SQL + "SELECT * FROM top_ranked ORDER BY rank"

DEMAND_PANEL_SQL = DEMAND_SQL + "SELECT * FROM panel"

DEMAND_FEATURES_SQL = DEMAND_SQL + "SELECT * FROM dfeat"

DEMAND_SPLIT_SQL = DEMAND_SQL + "SELECT * FROM dsplit"

DEMAND_NAIVE_METRICS_SQL = DEMAND_SQL + """
, test AS (SELECT f.* FROM dfeat f JOIN dsplit s USING (stock_code, week_start) WHERE s.split = 'test')
SELECT 'demand_baseline' AS model, 'MAE' AS metric,
       round(avg(abs(quantity - naive_prediction)), 2) AS value FROM test
UNION ALL
SELECT 'demand_baseline', 'RMSE', round(sqrt(avg(pow(quantity - naive_prediction, 2))), 2) FROM test
"""

DEMAND_EXAMPLE_PRODUCTS_SQL = DEMAND_SQL + """
SELECT f.stock_code, d.description, sum(f.quantity) AS train_quantity
FROM dfeat f JOIN dsplit s USING (stock_code, week_start) LEFT JOIN descs d ON d.stock_code = f.stock_code
WHERE s.split = 'train'
GROUP BY f.stock_code, d.description ORDER BY train_quantity DESC, f.stock_code LIMIT 8
"""
