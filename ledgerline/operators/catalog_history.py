"""The product catalog over time: versions of products, prices per delivery, and profit as each delivery reported it.

A catalog arrives as whole deliveries, each with its time ``refreshed_at``. A
delivery replaces the one before, so a product that it lacks is not on sale until
a later one has it again. Deliveries are few (one row each is sorted in one
task); products and order lines are not, and are only joined by product key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import ledger_change, ledger_parts, ledger_value
from ledgerline.functions.rules import clean_price, parse_day_first, present_key, round_half_up, utc_date
from ledgerline.operators.dimensions import silver_products


def deliveries(refreshes: DataFrame) -> DataFrame:
    """``delivery`` (1 for the first), ``refreshed_at`` and ``replaced_at`` (NULL for the last) of each catalog delivery."""
    in_order = Window.orderBy("refreshed_at")
    return refreshes.select("refreshed_at").distinct().select(
        F.row_number().over(in_order).alias("delivery"), "refreshed_at", F.lead("refreshed_at").over(in_order).alias("replaced_at")
    )


def _runs(rows: DataFrame, same: list[str]) -> DataFrame:
    """Number, as ``version``, the stretches of deliveries over which a product keeps its values of ``same``."""
    by_product = Window.partitionBy("product_id").orderBy("delivery")
    goes_on = F.lag("delivery").over(by_product) == F.col("delivery") - 1
    for name in same:
        goes_on = goes_on & F.lag(name).over(by_product).eqNullSafe(F.col(name))
    begins = rows.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    return begins.withColumn("version", F.sum("begins").over(by_product)).drop("begins")


def products_by_delivery(refreshes: DataFrame) -> DataFrame:
    """The silver products of every delivery, with ``delivery`` and its times: one row per product and delivery."""
    return silver_products(refreshes, per="refreshed_at").join(deliveries(refreshes), "refreshed_at")


def product_versions(refreshes: DataFrame) -> DataFrame:
    """Every version of every product: its values, ``valid_from`` and ``valid_to`` (NULL while in force).

    A version lasts as long as deliveries in a row give the product the same class, name, price and state.
    """
    values = ["category", "sub_category", "product_name", "price_per_product", "state"]
    runs = _runs(products_by_delivery(refreshes), values)
    return runs.groupBy("product_id", "version").agg(
        *(F.first(name).alias(name) for name in values),
        F.min("refreshed_at").alias("valid_from"),
        F.max_by("replaced_at", "delivery").alias("valid_to"),
    )


def _calendar(dates: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per ``day`` of ``dates``: ``in_force``, the last delivery up to that UTC day, ``earlier``, how many deliveries came
    before it, and ``times``, those of its own.

    Sorted in one task: there is one row per calendar day, whatever the number of order lines.
    """
    known = dates.where("day IS NOT NULL").distinct().select("day", F.lit(None).cast("timestamp").alias("refreshed_at"))
    days = known.unionByName(delivered.select(utc_date("refreshed_at").alias("day"), "refreshed_at"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.groupBy("day").agg(F.sort_array(F.collect_list("refreshed_at")).alias("times")).select(
        "day",
        "times",
        F.max(F.array_max("times")).over(so_far).alias("in_force"),
        (F.sum(F.size("times")).over(so_far) - F.size("times")).alias("earlier"),
    )


def orders_as_of(orders: DataFrame, versions: DataFrame, delivered: DataFrame) -> DataFrame:
    """Order lines with the delivery in force on their order date, and the product's class and list price in it.

    ``versions`` are those of :func:`product_versions`, ``delivered`` the :func:`deliveries`. All lines are kept. A line
    meets only the versions of its own product. Lines without a readable date, or from before the first delivery, have
    no ``catalog_at``; those whose product the delivery lacks have NULL class and price.
    """
    dated = orders.select("row_id", "order_id", "product_id", "ingested_at", parse_day_first("order_date").alias("order_date"))
    calendar = _calendar(dated.select(F.col("order_date").alias("day")), delivered)
    placed = dated.join(calendar.select("day", F.col("in_force").alias("catalog_at")), F.col("order_date") == F.col("day"), "left")
    version = versions.select(
        F.col("product_id").alias("_product"), "valid_from", "valid_to", F.col("price_per_product").alias("list_price"),
        "category", "sub_category",
    )
    in_force = (F.col("catalog_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("catalog_at") < F.col("valid_to"))
    )
    return placed.join(version, (F.col("product_id") == F.col("_product")) & in_force, "left").select(
        "row_id", "order_id", "product_id", "ingested_at", "order_date", "catalog_at", "list_price", "category", "sub_category"
    )


def price_history(refreshes: DataFrame) -> DataFrame:
    """Per product and delivery that has it: its catalog rows, their valid prices, the highest, and whether that changed."""
    prices = (
        refreshes.where(present_key("product_id"))
        .groupBy("product_id", "refreshed_at")
        .agg(F.count("*").alias("rows"), F.sort_array(F.collect_list(clean_price("price_per_product"))).alias("prices"))
        .withColumn("chosen_price", F.element_at(F.when(F.size("prices") > 0, F.col("prices")), -1))
    )
    by_product = Window.partitionBy("product_id").orderBy("refreshed_at")
    change = (
        F.when(F.row_number().over(by_product) == 1, "new")
        .when(F.col("chosen_price").eqNullSafe(F.col("previous_price")), "same")
        .otherwise("changed")
    )
    return prices.withColumn("previous_price", F.lag("chosen_price").over(by_product)).withColumn("change", change)


def profit_restatement(orders: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Profit per order year and category as each delivery reports it: as before, from new lines, and by reclassification.

    A line counts from the first delivery after it landed, in the category its product has in each delivery. Instead of
    adding up all lines anew for each delivery, lines are summed once per product, year and delivery. Each such sum
    meets the stretches of deliveries over which the product keeps its category, and books what changes: it enters a
    category when it lands or when the product comes into it, and leaves when the product does. Running totals of these
    entries give every delivery's figures.
    """
    delivered = deliveries(refreshes)
    last = delivered.count()
    landed = orders.select(
        "product_id", F.year(parse_day_first("order_date")).alias("order_year"), "ingested_at",
        round_half_up("profit").alias("profit"), utc_date("ingested_at").alias("landing_day"),
    )
    calendar = _calendar(landed.select(F.col("landing_day").alias("day")), delivered)
    before = F.size(F.filter("times", lambda t: t < F.col("ingested_at")))
    summed = (
        landed.join(calendar, F.col("landing_day") == F.col("day"))
        .withColumn("landed", (F.col("earlier") + before + 1).cast("int"))
        .groupBy("product_id", "order_year", "landed")
        .agg(F.count("*").alias("lines"), *ledger_parts("profit", "profit"))
    )
    reported = products_by_delivery(refreshes).where("category IS NOT NULL AND sub_category IS NOT NULL")
    stretches = _runs(reported, ["category"]).groupBy("product_id", "version").agg(
        F.first("category").alias("category"), F.min("delivery").alias("first"), (F.max("delivery") + 1).alias("gone")
    )

    def entry(when: Column, delivery: str, sign: int, new: bool) -> Column:
        booked = F.struct(F.col(delivery).alias("delivery"), F.lit(sign).alias("sign"), F.lit(new).alias("new"))
        return F.when(when, booked)

    entries = F.array_compact(F.array(
        entry((F.col("landed") >= F.col("first")) & (F.col("landed") < F.col("gone")), "landed", 1, True),
        entry(F.col("landed") < F.col("first"), "first", 1, False),
        entry(F.col("landed") < F.col("gone"), "gone", -1, False),
    ))
    booked = summed.join(stretches, "product_id").withColumn("entry", F.explode(entries)).select("*", "entry.*")
    changes = booked.where(F.col("delivery") <= last).groupBy("order_year", "category", "delivery").agg(
        F.sum(F.col("lines") * F.col("sign")).alias("lines"),
        *ledger_change("profit", F.col("sign"), "change"),
        *ledger_change("profit", F.when(F.col("new"), F.col("sign")), "new"),
    )

    # Figures stand until the next delivery that changes something, so that is how often each row is written out.
    in_order = Window.partitionBy("order_year", "category").orderBy("delivery")
    stand = changes.select(
        "order_year", "category", "delivery",
        F.sum("lines").over(in_order).alias("now"),
        ledger_value("change", in_order).alias("total"),
        ledger_value("new").alias("new"),
        (F.coalesce(F.lead("delivery").over(in_order), F.lit(last + 1)) - 1).alias("until"),
    ).withColumns({
        "was": F.coalesce(F.lag("now").over(in_order), F.lit(0)), "before": F.coalesce(F.lag("total").over(in_order), F.lit(0.0))
    })
    changed = F.col("at") == F.col("delivery")
    reports = stand.withColumn("at", F.explode(F.sequence("delivery", "until"))).where(
        (F.col("now") > 0) | (changed & (F.col("was") > 0))
    )
    earlier, new = F.when(changed, F.col("before")).otherwise(F.col("total")), F.when(changed, F.col("new")).otherwise(0.0)
    times = delivered.select(F.col("delivery").alias("at"), "refreshed_at")
    return reports.join(times, "at").select(
        "refreshed_at", "order_year", "category",
        F.round(earlier, 2).alias("earlier_profit"),
        F.round(new, 2).alias("new_line_profit"),
        F.round(F.col("total") - earlier - new, 2).alias("catalog_effect"),
        F.round("total", 2).alias("total_profit"),
    )
