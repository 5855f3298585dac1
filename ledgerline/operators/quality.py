"""Data-quality operators: referential checks, key checks, profiles and reconciliation.

Checks that reduce to one row are written as a single aggregation pass over the
lines where possible; measures that need their own grouping (distinct rows,
distinct keys) are computed as separate aggregates and folded into the same row
by a global aggregate over a handful of (metric, value) rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import (
    clean_phone,
    clean_price,
    is_blank_key,
    normalize_postal_code,
    parse_day_first,
    phone_extension,
    utc_midnight_micros,
    validate_email,
)
from ledgerline.operators.dimensions import categorised_products
from ledgerline.session import checkpoint_root

DAY_MICROS = 86_400_000_000
FREQUENT = 1000  # a key with more than this part of the lines is frequent
KEY_MARKS = 1 << 20  # most numbers that are broadcast to tell which lines may have a chosen key


def _key_flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL keys with a constant true flag, for a left join."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _lines_of_keys(orders: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Order lines, repeats kept, of the product keys that ``choose`` leaves of a table with one row per key.

    Returned are the lines of frequent keys and those of all others; a NULL key counts as frequent.

    Keys are counted and looked up before any line moves; the counts are checkpointed, as every later step needs them.
    Keys with more than 1 / ``FREQUENT`` of the lines, so fewer than ``FREQUENT`` keys, are broadcast, and their lines
    stay where they are; only lines of other keys may be shuffled. Of those, lines whose key has a hash that no chosen
    key has are left out before.
    """
    keys = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    is_frequent = F.col("product_id").isNull() | (F.col("_lines") * FREQUENT > orders.agg(F.count(F.lit(1))).scalar())
    checkpoint_root(orders.sparkSession)
    keys = keys.withColumn("_frequent", is_frequent).drop("_lines").checkpoint()
    chosen = choose(keys).withColumnRenamed("product_id", "_key")
    same = F.col("product_id").eqNullSafe(F.col("_key"))
    frequent = keys.where("_frequent").select(F.col("product_id").alias("_key"))
    near = orders.join(F.broadcast(chosen.where("_frequent")), same, "left_semi")
    others = orders.join(F.broadcast(frequent), same, "left_anti")
    rare = chosen.where("NOT _frequent")
    marks = rare.select(_key_mark("_key").alias("_mark")).distinct()
    likely = others.join(F.broadcast(marks), _key_mark("product_id") == F.col("_mark"), "left_semi")
    # Joined by key even if the keys are few, so that equal lines end up together and needn't move again.
    return near, likely.join(rare.hint("shuffle_hash"), F.col("product_id") == F.col("_key"), "left_semi")


def _key_mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_MARKS))


def _orphans(orders: DataFrame, products_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    catalog = products_raw.select("product_id").distinct()
    return _lines_of_keys(orders, lambda keys: keys.join(catalog, "product_id", "left_anti"))


def orphan_lines(orders: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Order lines, repeats kept, whose product key equals no raw catalog key.

    Keys compare exactly; a NULL key never matches, so those lines are orphans.
    """
    frequent, others = _orphans(orders, products_raw)
    return frequent.unionByName(others)


def orphan_orders(orders: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Distinct orphan lines, all columns compared with NULLs equal."""
    # Equal lines have equal keys. Lines of other than frequent keys are already together by key, so they don't move again.
    frequent, others = _orphans(orders, products_raw)
    return frequent.distinct().unionByName(others.distinct())


def unreported_lines(orders: DataFrame, products_raw: DataFrame, products_silver: DataFrame) -> DataFrame:
    """Lines that are neither orphans nor kept in silver orders, with the reason.

    ``blank_product_key``: the key is blank, so it only matches catalog keys the
    silver dimension drops; ``uncategorised_product``: the chosen silver product
    row lacks a category or sub-category.
    """
    catalog = products_raw.select("product_id").distinct()
    kept = categorised_products(products_silver).select("product_id")
    frequent, others = _lines_of_keys(
        orders, lambda keys: keys.join(catalog, "product_id", "left_semi").join(kept, "product_id", "left_anti")
    )
    lost = frequent.unionByName(others)
    reason = F.when(is_blank_key("product_id"), "blank_product_key").otherwise("uncategorised_product")
    return lost.select("row_id", "order_id", "customer_id", "product_id", "ingested_at", reason.alias("reason"))


def layer_reconciliation(
    orders: DataFrame,
    products_raw: DataFrame,
    products_silver: DataFrame,
    customers_silver: DataFrame,
) -> DataFrame:
    """One row reconciling source lines with silver, orphan and unreported lines.

    Lines are counted per product and customer, each pair is classified with three
    key lookups, and one aggregate sums every class; ``balanced`` asserts that the classes cover the source.
    """
    raw_keys = _key_flag(products_raw, "product_id", "_in_catalog")
    silver_keys = _key_flag(categorised_products(products_silver), "product_id", "_in_silver")
    customer_keys = _key_flag(customers_silver, "customer_id", "_known_customer")
    pairs = orders.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    classed = (
        pairs.join(raw_keys, "product_id", "left")
        .join(silver_keys, "product_id", "left")
        .join(customer_keys, "customer_id", "left")
    )
    in_silver = F.col("_in_silver").isNotNull()
    orphan = F.col("_in_catalog").isNull()

    def lines_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    orphan_rows = orphan_orders(orders, products_raw).agg(F.count(F.lit(1)))
    counted = classed.agg(
        lines_where(F.lit(True)).alias("source_lines"),
        lines_where(in_silver).alias("silver_lines"),
        lines_where(orphan).alias("orphan_lines"),
        lines_where(~orphan & ~in_silver).alias("unreported"),
        lines_where(in_silver & F.col("_known_customer").isNull()).alias("unknown_customer_lines"),
    ).select(
        "source_lines",
        "silver_lines",
        "orphan_lines",
        orphan_rows.scalar().alias("orphan_rows"),
        "unreported",
        "unknown_customer_lines",
    )
    return counted.withColumn(
        "balanced",
        F.col("source_lines") == F.col("silver_lines") + F.col("orphan_lines") + F.col("unreported"),
    )


def _key_repeats(df: DataFrame, table_name: str, key: str) -> DataFrame:
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)
    # Whole rows are compared only for the few keys that repeat; a NULL key joins none.
    return (
        df.join(repeated, key)
        .groupBy(F.col(key).cast("string").alias("key_value"), "occurrences")
        .agg(F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences", "distinct_rows")
    )


def key_uniqueness_check(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Keys occurring in two or more rows of the three sources, compared exactly."""
    return (
        _key_repeats(customers, "customer_sheet", "customer_id")
        .unionByName(_key_repeats(products, "product_catalog", "product_id"))
        .unionByName(_key_repeats(orders, "order_lines", "row_id"))
    )


def source_staleness_check(
    orders: DataFrame,
    feed: DataFrame,
    as_of: dt.datetime | Column | None = None,
    max_age_hours: float = 48.0,
) -> DataFrame:
    """Age of the newest landed order line and feed file at ``as_of`` (default: now)."""
    check_time = F.current_timestamp() if as_of is None else (
        as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    )
    lines = orders.agg(
        F.max("ingested_at").alias("newest_at"),
        F.max(parse_day_first("order_date")).alias("newest_order_date"),
    ).select(F.lit("order_lines").alias("source"), "newest_at", "newest_order_date")
    files = feed.agg(F.max("arrived_at").alias("newest_at")).select(
        F.lit("order_feed").alias("source"), "newest_at", F.lit(None).cast("date").alias("newest_order_date")
    )
    age = (F.unix_micros(check_time) - F.unix_micros(F.col("newest_at"))) / F.lit(3_600_000_000.0)
    return lines.unionByName(files).select(
        "source",
        "newest_at",
        age.alias("age_hours"),
        (age > F.lit(float(max_age_hours))).alias("stale"),
        "newest_order_date",
    )


def customer_contact_quality(customers: DataFrame) -> DataFrame:
    """Per stored region: rows, keyless rows and rows with valid contact fields."""
    return customers.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank_key("customer_id")).alias("keyless"),
        F.count(validate_email("email")).alias("valid_email"),
        F.count(clean_phone("phone")).alias("valid_phone"),
        F.count(phone_extension("phone")).alias("with_extension"),
        F.count(normalize_postal_code("postal_code")).alias("valid_postal"),
    )


def duplicate_product_prices(products: DataFrame) -> DataFrame:
    """Product keys listed in several catalog rows, with the spread of valid prices."""
    price = clean_price("price_per_product")
    return (
        products.where(~is_blank_key("product_id"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(price).alias("valid_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.count_distinct("category").alias("categories"),
        )
        .where(F.col("rows") >= 2)
    )


def product_catalog_conflicts(products: DataFrame) -> DataFrame:
    """Folded product keys whose rows disagree, or that several raw spellings share."""
    folded = F.upper(F.trim(F.col("product_id")))
    counted = (
        products.where(F.col("product_id").isNotNull())
        .withColumn("folded_key", folded)
        .where(F.col("folded_key") != "")
        .groupBy("folded_key")
        .agg(
            F.count_distinct("product_id").alias("variants"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct("sub_category").alias("sub_categories"),
            F.count_distinct("product_name").alias("names"),
        )
    )
    return counted.where(
        (F.col("variants") > 1) | (F.col("categories") > 1) | (F.col("sub_categories") > 1) | (F.col("names") > 1)
    )


PROFILE_COLUMNS = [
    "lines",
    "exact_repeats",
    "repeated_row_ids",
    "unreadable_order_date",
    "null_order_date",
    "ship_before_order",
    "unknown_product",
    "unknown_customer",
    "missing_measure",
    "late_landing",
]


def _unknown_lines(orders: DataFrame, known: DataFrame, key: str, name: str) -> DataFrame:
    """One row: the number of lines whose ``key`` is NULL or missing from ``known``."""
    per_key = orders.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(known.select(key), key, "left_anti").agg(F.sum("n").alias(name))


def order_line_quality_profile(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row profiling repeats, dates, unknown references, missing measures and late landings.

    References are looked up once per key, after counting its lines, so a key
    with very many lines costs one row in the join.
    """
    od = parse_day_first("order_date")
    sd = parse_day_first("ship_date")
    late = od.isNotNull() & (
        F.unix_micros(F.col("ingested_at")) >= utc_midnight_micros(od) + F.lit(30 * DAY_MICROS)
    )
    missing = (
        F.col("quantity").isNull()
        | F.col("price").isNull()
        | F.col("discount").isNull()
        | F.col("profit").isNull()
        | F.isnan(F.col("price"))
    )
    flat = orders.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_date").isNotNull() & od.isNull()).alias("unreadable_order_date"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
        F.count_if(od.isNotNull() & sd.isNotNull() & (sd < od)).alias("ship_before_order"),
        F.count_if(missing).alias("missing_measure"),
        F.count_if(late).alias("late_landing"),
    )
    # SQL's distinct count skips NULL ids, so all lines without an id count as repeats.
    per_id = orders.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"))
    repeated_ids = per_id.agg(
        F.sum(F.when(F.col("row_id").isNull(), F.col("n")).otherwise(F.col("n") - 1)).alias("repeated_row_ids")
    )
    # Exact copies share their row_id, so whole lines are compared only where an id repeats.
    repeated = per_id.where(F.col("n") > 1).select(F.col("row_id").alias("repeated_id"))
    suspects = orders.join(repeated, F.col("row_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    copies = suspects.groupBy(*orders.columns).agg((F.count(F.lit(1)) - 1).alias("extra"))
    parts = [
        flat,
        repeated_ids,
        copies.agg(F.sum("extra").alias("exact_repeats")),
        _unknown_lines(orders, products, "product_id", "unknown_product"),
        _unknown_lines(orders, customers, "customer_id", "unknown_customer"),
    ]
    metrics = parts[0].unpivot([], parts[0].columns, "m", "v")
    for part in parts[1:]:
        metrics = metrics.unionByName(part.unpivot([], part.columns, "m", "v"))
    return metrics.agg(
        *[F.coalesce(F.max(F.when(F.col("m") == c, F.col("v"))), F.lit(0)).alias(c) for c in PROFILE_COLUMNS]
    )
