"""Order enrichment jobs over the shop changelogs and the order log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import changelog, enrich
from tallystream.operators.ledger import duplicate_requests
from tallystream.session import run_folder
from tallystream.sources.tables import records

MIDPOINT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.latest_by_key(records(spark, folder, "shop_customers"), "customer_id", "customer")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.latest_by_key(records(spark, folder, "shop_products"), "product_id", "product")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder, "shop_orders")


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer table from the customer changelog."""
    return _customers(spark, folder).select("customer_id", F.col("customer.name").alias("name"), "updated_at")


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Current product table from the product changelog."""
    return _products(spark, folder).select("product_id", F.col("product.name").alias("name"), "updated_at")


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each order next to its current customer."""
    return enrich.orders_with_customer(_orders(spark, folder), _customers(spark, folder))


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their current customer and product."""
    return enrich.enrich_orders(_orders(spark, folder), _customers(spark, folder), _products(spark, folder))


def orders_missing_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that enrichment drops, with the missing side."""
    return enrich.orders_missing_dimension(_orders(spark, folder), _customers(spark, folder), _products(spark, folder))


def customer_product_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched order count and quantity per customer and product."""
    return enrich.customer_product_quantities(enriched_orders(spark, folder))


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five products with the largest ordered quantity."""
    return enrich.top_products_by_quantity(enriched_orders(spark, folder), k)


def order_resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids sent more than once, and whether the copies agree."""
    return duplicate_requests(_orders(spark, folder), "order_id", ["customer_id", "product_id", "quantity"])


def customer_name_history(spark: SparkSession, folder: str, cutoff: dt.datetime = MIDPOINT, table: str | None = None) -> DataFrame:
    """Versioned customer history: a kept table of the changelog's records before `cutoff`,
    which the later ones are then merged into."""
    log = records(spark, folder, "shop_customers")
    table = table or run_folder(spark, "customer-history")
    changelog.merge_history(spark, table, log.filter(F.col("ts") < F.lit(cutoff)), "customer_id", "customer", 0)
    changelog.merge_history(spark, table, log.filter(F.col("ts") >= F.lit(cutoff)), "customer_id", "customer", 1)
    return changelog.read_history(spark, table).select(
        "customer_id", "version", F.col("customer.name").alias("name"), "deleted", "valid_from", "valid_to")
