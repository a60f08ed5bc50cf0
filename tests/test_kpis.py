import pytest

from tests.compare import assert_matches_sql, data_dir
from tillroll.operators import kpis
from tillroll.plans import business

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (business.total_revenue, kpis.TOTAL_REVENUE_SQL, False),
    (business.order_count, kpis.ORDER_COUNT_SQL, False),
    (business.active_customers, kpis.ACTIVE_CUSTOMERS_SQL, False),
    (business.monthly_revenue, kpis.MONTHLY_REVENUE_SQL, True),
    (business.revenue_year_over_year, kpis.REVENUE_YEAR_OVER_YEAR_SQL, True),
    (business.average_order_value, kpis.AVERAGE_ORDER_VALUE_SQL, False),
    (business.top_products_by_quantity, kpis.TOP_PRODUCTS_BY_QUANTITY_SQL, True),
    (business.top_products_by_revenue, kpis.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (business.revenue_by_country, kpis.REVENUE_BY_COUNTRY_SQL, True),
    (business.top_customers_by_revenue, kpis.TOP_CUSTOMERS_BY_REVENUE_SQL, True),
    (business.repeat_customer_rate, kpis.REPEAT_CUSTOMER_RATE_SQL, False),
    (business.cancellation_rate, kpis.CANCELLATION_RATE_SQL, False),
    (business.revenue_by_weekday, kpis.REVENUE_BY_WEEKDAY_SQL, True),
    (business.revenue_by_hour, kpis.REVENUE_BY_HOUR_SQL, True),
    (business.monthly_active_customers, kpis.MONTHLY_ACTIVE_CUSTOMERS_SQL, True),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_business_query_matches_sql(spark, folder, job, sql, ordered):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, ordered=ordered)


def test_one_year_is_still_compared_with_the_year_before(spark):
    monthly = spark.createDataFrame(
        [("2022-03", 50.0, 2), ("2023-03", 75.0, 3), ("2023-04", 5.0, 1)],
        "year_month string, monthly_revenue double, order_count bigint")
    got = kpis.revenue_year_over_year(monthly, 2023).collect()
    assert got == [("2023-03", 75.0, 3, 50.0, 50.0), ("2023-04", 5.0, 1, None, None)]
    assert kpis.revenue_year_over_year(monthly, 2019).count() == 0
