"""Queries that run the order jobs with default settings on the tables in a data directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.orders.files import keep_customer_spend, load_orders
from tallyline.jobs.orders.report import order_report
from tallyline.jobs.orders.sales import best_customers, related_books, sql_report
from tallyline.plans.lineage import new_scratch_path
from tallyline.sinks.text import write_lines
from tallyline.sources.tables import BOOK_ORDERS, ORDER_LINES
from tallyline.streaming.run import StreamRun

_REVENUE_PER_BOOK_SQL = """
    SELECT book, count(*) AS order_count, count(price) AS priced_count, sum(price) AS revenue
    FROM (SELECT book, if(abs(price) < double('infinity'), price, NULL) AS price FROM book_sales)
    GROUP BY book
"""


def job_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order lines as text files and rank customers by spend."""
    scratch_dir = new_scratch_path(spark, "order-report")
    write_lines(ORDER_LINES.read_in(spark, data_dir), f"{scratch_dir}/input")
    return order_report(
        spark,
        f"{scratch_dir}/input",
        scratch_dir,
        table=f"customer_spend_{uuid.uuid4().hex}",
    )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines as typed orders."""
    return load_orders(
        ORDER_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "orders")
    ).read()


def order_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend and file count after merging all order files."""
    return keep_customer_spend(
        ORDER_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "spend")
    ).read()


def sql_book_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, count of finite prices and revenue per book using SQL."""
    schema = "book string, order_count bigint, priced_count bigint, revenue double"
    orders = BOOK_ORDERS.read_in(spark, data_dir)
    return sql_report(orders, _REVENUE_PER_BOOK_SQL, schema, fields=["book", "price"])


def top_customers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend for each book."""
    return best_customers(BOOK_ORDERS.read_in(spark, data_dir))


def books_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top three related books by buyer overlap."""
    return related_books(BOOK_ORDERS.read_in(spark, data_dir))
