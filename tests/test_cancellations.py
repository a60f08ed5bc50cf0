"""Cancelled lines and their origins against a nested loop."""

import datetime as dt
import random
from tillroll.operators import cancellations


def origin(row, rows):
    """Latest completed line, smallest invoice text among lines of the same time."""
    fits = [
        o for o in rows
        if not o[0].startswith("C") and row[2] is not None and o[1:3] == row[1:3] and o[3] <= row[3] and o[4] >= -row[4]
    ]
    latest = max((o[3] for o in fits), default=None)
    return min(((o[0], o[3]) for o in fits if o[3] == latest), default=(None, None))


def test_ties_repeats_and_busy_customers(spark):
    """Made-up lines: few times and quantities, so ties are common; one customer has a third of the lines."""
    rng = random.Random(3)
    rows = []
    for k in range(1500):
        when = dt.datetime(2023, rng.randrange(1, 5), rng.randrange(1, 4), rng.randrange(3))
        cancelled = rng.random() < 0.3
        rows.append((
            f"{'C' if cancelled else ''}{rng.randrange(900)}", rng.choice("AAab"), rng.choice([1, 1, 1, 2, 3, 4, None]), when,
            -rng.randrange(1, 9) if cancelled else rng.randrange(-1, 9),
        ))
    rows += rows[:100]
    lines = spark.createDataFrame(rows, "invoice string, stock_code string, customer_id bigint, invoice_date timestamp_ntz, quantity bigint")
    lines = lines.selectExpr("*", "startswith(invoice, 'C') AS is_cancelled", "quantity * 2.5D AS revenue", "date_format(invoice_date, 'yyyy-MM') AS year_month")
    got = cancellations.match_cancellations(lines.repartition(7)).collect()
    expected = []
    for row in rows:
        if row[0].startswith("C"):
            invoice, date = origin(row, rows)
            days = None if date is None else (row[3] - date) // dt.timedelta(days=1)
            expected.append((*row[:4], -row[4], -row[4] * 2.5, invoice, date, days))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert cancellations.match_cancellations(lines.limit(0)).count() == 0
