"""Order enrichment: stream-to-table lookups of each order's customer and product.

The dimension tables are the current state of their changelogs. Joins are plain
equi-joins: Spark broadcasts a dimension when its measured size is under the
broadcast threshold and otherwise shuffles both sides; adaptive execution splits
the partitions of a product that takes a large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_FIELDS = ["order_id", "customer_id", "product_id", "quantity"]


def _dimension(current: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """(key, struct(key, name)) with the struct's id taken from the changelog key."""
    return current.select(F.col(key).alias(f"__{alias}_key"),
                          F.struct(F.col(key).alias(key), F.col(f"{value}.name").alias("name")).alias(alias))


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner lookup of each order's current customer."""
    c = _dimension(customers, "customer_id", "customer", "customer")
    return (orders.join(c, orders["customer_id"] == c["__customer_key"], "inner")
            .select("partition", "offset", F.struct(*ORDER_FIELDS).alias("order"), "customer"))


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with both their current customer and product; orders lacking
    either are dropped."""
    c = _dimension(customers, "customer_id", "customer", "customer")
    p = _dimension(products, "product_id", "product", "product")
    return (orders.join(c, orders["customer_id"] == c["__customer_key"], "inner")
            .join(p, orders["product_id"] == p["__product_key"], "inner")
            .select("partition", "offset", F.struct(*ORDER_FIELDS).alias("order"), "customer", "product"))


def orders_missing_dimension(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The orders enrichment drops, with the reason: customer, product or both."""
    c = customers.select(F.col("customer_id").alias("__c"), F.lit(True).alias("__has_c"))
    p = products.select(F.col("product_id").alias("__p"), F.lit(True).alias("__has_p"))
    j = (orders.join(c, orders["customer_id"] == c["__c"], "left")
         .join(p, orders["product_id"] == p["__p"], "left"))
    hc, hp = F.coalesce("__has_c", F.lit(False)), F.coalesce("__has_p", F.lit(False))
    reason = F.when(~hc & hp, F.lit("customer")).when(hc & ~hp, F.lit("product")).otherwise(F.lit("both"))
    return j.filter(~(hc & hp)).select("order_id", "partition", "offset", reason.alias("reason"))


def customer_product_quantities(enriched: DataFrame) -> DataFrame:
    """Enriched order count and total quantity per (customer, product)."""
    return (enriched.groupBy(F.col("customer.customer_id").alias("customer_id"), F.col("product.product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order.quantity").cast("long").alias("quantity")))


def top_products_by_quantity(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the largest total ordered quantity (ties by id)."""
    per = (enriched.groupBy(F.col("product.product_id").alias("product_id"))
           .agg(F.sum("order.quantity").cast("long").alias("quantity"), F.max("product.name").alias("name"))
           .filter(F.col("quantity").isNotNull()))
    top = per.orderBy(F.desc("quantity"), F.asc("product_id")).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("quantity"), F.asc("product_id"))).cast("int"))
            .select("rank", "product_id", "name", "quantity"))
