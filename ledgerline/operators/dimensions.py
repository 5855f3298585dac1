"""Silver dimensions: one cleaned row per present customer or product key.

Both dimensions keep exactly one source row per key with a top-1 window. The
window's order is total over the row's columns, so the survivor is repeatable:
every table built later from the same sources sees the same choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.rules import (
    clean_name,
    clean_phone,
    clean_price,
    normalize_postal_code,
    phone_extension,
    present_key,
    validate_email,
)

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "phone_ext",
    "address",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
]

# Position columns of the customer workbooks; the earliest worksheet row wins.
_CUSTOMER_POSITION = ["source_file", "sheet_row"]


def _tie_order(df: DataFrame, first: list[str], exclude: set[str]) -> list[Column]:
    """A total ascending order: the ``first`` columns, then every other column."""
    rest = [c for c in df.columns if c not in exclude and c not in first]
    return [F.col(c).asc_nulls_last() for c in first if c in df.columns] + [
        F.col(c).asc_nulls_last() for c in rest
    ]


def top_one_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each ``key`` (one column or several) under ``order``.

    ``row_number() == 1`` lets Spark insert a group limit before the shuffle, so
    each task ships at most one row per key and partition.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def silver_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: one cleaned row per present ``customer_id``.

    Keys are kept as they are (a tab-only or space-led key is its own customer).
    Contacts are validated to NULL rather than dropping the row; names are
    cleaned; postal codes are made five characters or NULL.
    """
    kept = customers.where(present_key("customer_id"))
    one = top_one_per_key(
        kept, "customer_id", _tie_order(kept, _CUSTOMER_POSITION, exclude={"customer_id"})
    )
    return one.select(
        "customer_id",
        clean_name("customer_name").alias("customer_name"),
        validate_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        phone_extension("phone").alias("phone_ext"),
        "address",
        "segment",
        "country",
        "city",
        "state",
        normalize_postal_code("postal_code").alias("postal_code"),
        "region",
    )


def silver_products(products: DataFrame, per: str | None = None) -> DataFrame:
    """Product dimension: per present ``product_id`` the row with the highest valid price.

    With ``per``, the name of a column that tells several catalogs apart, each catalog has its own choice.

    ``price_per_product`` becomes a double: text that reads as a number above
    zero, NaN included (it ranks above every number), else NULL. NULL prices
    rank last. All catalog columns are kept in their order.
    """
    cleaned = products.where(present_key("product_id")).withColumn(
        "price_per_product", clean_price("price_per_product")
    )
    keys = ["product_id"] if per is None else ["product_id", per]
    order = [F.col("price_per_product").desc_nulls_last()] + _tie_order(
        cleaned, [], exclude={*keys, "price_per_product"}
    )
    return top_one_per_key(cleaned, keys, order).select(*products.columns)


def categorised_products(products_silver: DataFrame) -> DataFrame:
    """Silver product keys whose chosen row has both a category and a sub-category."""
    return products_silver.where(
        F.col("category").isNotNull() & F.col("sub_category").isNotNull()
    ).select("product_id", "category", "sub_category")
