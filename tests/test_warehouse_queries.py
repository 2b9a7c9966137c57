"""Silver, gold, marts and business queries against independent DuckDB
statements of the same results, on the sf0.01 tables and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from marketlake.jobs import warehouse as jobs
from marketlake.plans import analytics, gold, silver
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_orders": silver.SILVER_ORDERS_SQL,
    "silver_order_items": silver.SILVER_ORDER_ITEMS_SQL,
    "silver_reviews": silver.SILVER_REVIEWS_SQL,
    "silver_reviews_no_dedup": silver.SILVER_REVIEWS_NO_DEDUP_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "fact_sales": gold.FACT_SALES_SQL,
    "fact_order_items": gold.FACT_ORDER_ITEMS_SQL,
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "dim_products": gold.DIM_PRODUCTS_SQL,
    "dim_reviews": gold.dim_reviews_sql(silver.SILVER_REVIEWS_SQL),
    "dim_time": gold.DIM_TIME_SQL,
    "customer_mart": gold.CUSTOMER_MART_SQL,
    "review_mart": gold.review_mart_sql(silver.SILVER_REVIEWS_SQL),
    "product_mart": gold.PRODUCT_MART_SQL,
    "monthly_revenue": analytics.MONTHLY_REVENUE_SQL,
    "monthly_revenue_star": analytics.MONTHLY_REVENUE_SQL,
    "delivery_by_state": analytics.DELIVERY_BY_STATE_SQL,
    "satisfaction_by_category": analytics.SATISFACTION_BY_CATEGORY_SQL,
    "top_cities": analytics.TOP_CITIES_SQL,
    "seller_revenue_ranking": analytics.SELLER_REVENUE_RANKING_SQL,
    "late_delivery_rate_by_state": analytics.LATE_DELIVERY_RATE_BY_STATE_SQL,
    "order_status_by_month": analytics.ORDER_STATUS_BY_MONTH_SQL,
    "category_revenue_monthly": analytics.CATEGORY_REVENUE_MONTHLY_SQL,
    "repeat_customers": analytics.REPEAT_CUSTOMERS_SQL,
    "delivery_days_median_by_state": analytics.DELIVERY_DAYS_MEDIAN_BY_STATE_SQL,
    "review_answer_hours_by_score": analytics.REVIEW_ANSWER_HOURS_BY_SCORE_SQL,
    "basket_size_distribution": analytics.BASKET_SIZE_DISTRIBUTION_SQL,
    "seller_delivery_performance": analytics.SELLER_DELIVERY_PERFORMANCE_SQL,
    "review_delay_by_state": analytics.REVIEW_DELAY_BY_STATE_SQL,
    "customer_cohort_retention": analytics.CUSTOMER_COHORT_RETENTION_SQL,
}

# Queries whose row order is part of the result.
ORDERED = {"monthly_revenue", "monthly_revenue_star", "top_cities", "seller_revenue_ranking"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_root, name, folder):
    src = os.path.join(data_root, folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, src))
    expected = rows_of_duck(duck(src), CASES[name])
    assert_same_rows(actual, expected, ordered=name in ORDERED)
