"""Reports over a folder with `purchases` and `purchase_lines`, the till receipts of the loyalty export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import purchases as ops
from feira.sources.tables import read_curated_sales, read_table


def basket_size_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per purchase for each sales channel."""
    return ops.basket_size_by_channel(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_lines"))


def customer_month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers return, and what they spend, by month since their first purchase."""
    return ops.customer_month_cohorts(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_lines"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and value scores of every known customer."""
    return ops.customer_rfm_scores(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_lines"))


def store_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without sales between a store's first and last selling day."""
    return ops.store_sales_gaps(read_curated_sales(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same purchase, with their confidence and lift."""
    return ops.products_bought_together(read_table(spark, data_dir, "purchase_lines"))
