"""The silver layer computed from the three raw sources in one lazy plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.operators.dimensions import silver_customers, silver_products
from ledgerline.operators.facts import categorised_lines, silver_orders
from ledgerline.sources.tables import SalesSources


@dataclass(frozen=True)
class SilverLayer:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame  # the order fact without customer_name and country


def build_silver(sources: SalesSources, keep_line_keys: bool = False) -> SilverLayer:
    """Silver customers, products and order lines from raw sources."""
    customers = silver_customers(sources.customers)
    products = silver_products(sources.products)
    orders = silver_orders(customers, products, sources.orders, keep_line_keys=keep_line_keys)
    lines = categorised_lines(products, sources.orders, keep_line_keys=keep_line_keys)
    return SilverLayer(customers, products, orders, lines)
