"""Jobs for the silver and gold tables, the marts and the business queries.

Each builds its input lazily from the source folder, so one job is one Spark
plan from the Parquet scans to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import approx
from marketlake.plans import analytics, catalog, gold, insights, recommendations, reports, silver
from marketlake.session import new_work_dir, stored
from marketlake.sources.tables import SourceTables


class Layers:
    """Lazily built silver and gold tables over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.src = SourceTables(spark, source_dir)

    # silver
    @property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.src.customers)

    @property
    def orders(self) -> DataFrame:
        return silver.silver_orders(self.src.orders)

    @property
    def order_items(self) -> DataFrame:
        return silver.silver_order_items(self.src.order_items)

    @property
    def reviews(self) -> DataFrame:
        return silver.silver_reviews(self.src.reviews)

    @property
    def products(self) -> DataFrame:
        return silver.silver_products(self.src.products)

    # gold
    @property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.orders, self.order_items, self.products, self.customers)

    @property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers)

    @property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products)

    @property
    def dim_reviews(self) -> DataFrame:
        return gold.dim_reviews(self.reviews)

    @property
    def dim_time(self) -> DataFrame:
        return gold.dim_time(self.orders)


# silver tables
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).customers


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).orders


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).order_items


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).reviews


def silver_reviews_no_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_reviews(SourceTables(spark, source_dir).reviews, dedup=False)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).products


# gold tables and marts
def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_sales


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return gold.fact_order_items(w.order_items, w.orders, w.customers, w.products)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_products


def dim_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_reviews


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_time


def customer_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return gold.customer_mart(w.orders, w.customers)


def review_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.review_mart(Layers(spark, source_dir).dim_reviews)


def product_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return gold.product_mart(w.order_items, w.products)


# business queries
def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    # Revenue needs neither product nor customer attributes: lines are summed
    # per order and joined once to the orders (see monthly_revenue_from_lines).
    w = Layers(spark, source_dir)
    return analytics.monthly_revenue_from_lines(w.orders, w.order_items)


def monthly_revenue_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue in its star-schema form: the fact joined to dim_time."""
    w = Layers(spark, source_dir)
    return analytics.monthly_revenue(w.fact_sales, w.dim_time)


def delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    # Product attributes play no part, so the product join is left out.
    w = Layers(spark, source_dir)
    return analytics.delivery_by_state(w.orders, w.order_items, w.customers)


def satisfaction_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.satisfaction_by_category(w.orders, w.order_items, w.dim_products, w.dim_reviews)


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.top_cities(w.orders, w.order_items, w.dim_customers)


def seller_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_revenue_ranking(Layers(spark, source_dir).order_items)


def late_delivery_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.late_delivery_rate_by_state(w.orders, w.customers)


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_status_by_month(Layers(spark, source_dir).orders)


def category_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.category_revenue_monthly(w.orders, w.order_items, w.products)


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.repeat_customers(w.orders, w.customers)


def delivery_days_median_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.delivery_days_median_by_state(w.orders, w.customers)


def review_answer_hours_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_answer_hours_by_score(Layers(spark, source_dir).reviews)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.basket_size_distribution(w.orders, w.order_items)


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.seller_delivery_performance(w.orders, w.order_items)


def review_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.review_delay_by_state(w.reviews, w.orders, w.customers)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return analytics.customer_cohort_retention(w.orders, w.customers)


# approximate answers
def approx_distinct_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct people (customer_unique_id) per customer state."""
    return approx.approx_distinct_by(Layers(spark, source_dir).customers, ["customer_state"],
                                     "customer_unique_id", "distinct_persons")


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state,
    at order grain."""
    w = Layers(spark, source_dir)
    delivered = analytics.delivered_by_state(w.orders, w.customers)
    return (approx.approx_percentiles_by(delivered, ["customer_state"], "delivery_time_days",
                                         {"p50_days": 0.5, "p90_days": 0.9})
            .withColumnRenamed("n", "orders"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products on the most order lines, estimated in one pass."""
    return approx.approx_top_items(Layers(spark, source_dir).order_items, "product_id", 10,
                                   "est_lines")


def category_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Layers(spark, source_dir)
    return insights.category_basket_pairs(t.orders, t.order_items, t.products)


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Layers(spark, source_dir)
    return insights.freight_share_by_category(t.orders, t.order_items, t.products)


def review_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Layers(spark, source_dir)
    return insights.review_score_by_lateness(t.orders, t.dim_reviews)


def fair_seller_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Layers(spark, source_dir)
    return insights.fair_seller_ratings(t.orders, t.order_items, t.customers, t.dim_reviews)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Layers(spark, source_dir)
    forecast = insights.category_demand_forecast(t.orders, t.order_items, t.products)
    insights.backtest(forecast).write.parquet(new_work_dir(spark, "demand-backtest"))
    return forecast


def unify_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.unify_city_names(Layers(spark, source_dir).customers)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Layers(spark, source_dir)
    return reports.customer_profile(t.orders, t.order_items, t.products, t.customers, t.dim_reviews)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cube, publish it as ``gold_reports.sales_cube`` and read it by that name.

    Reports have a database of their own, so that ``gold`` holds only what one warehouse run wrote."""
    t, root = Layers(spark, source_dir), new_work_dir(spark, "sales-cube")
    reports.sales_cube(t.orders, t.order_items, t.products, t.customers).write.parquet(f"{root}/sales_cube")
    catalog.create_database(spark, "gold_reports", f"{root}/_catalog")
    catalog.publish_external(spark, "gold_reports", "sales_cube", f"{root}/sales_cube")
    return spark.table("gold_reports.sales_cube")


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_order_backlog(Layers(spark, source_dir).orders)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for everyone who has ordered; the test that chose the weight is stored beside."""
    t = Layers(spark, source_dir)
    histories = stored(recommendations.purchase_histories(t.orders, t.order_items, t.products, t.customers), "purchase-histories")
    test = stored(recommendations.hidden_purchase_test(histories), "recommendation-test")
    return recommendations.product_recommendations(histories, recommendations.best_weight(test))
