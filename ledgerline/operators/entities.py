"""Entity resolution of customer keys: connected groups of keys that share evidence.

Two keys are linked when rows of each carry the same normalised email, or when
the keys are equal after removing outer spaces and upper-casing. Each piece of
evidence is a *group* (one email, one folded key); a key belongs to the groups
of its rows. Linking every pair inside a group would grow with the square of
the group, so components are found by label propagation over memberships:

1. every key starts with itself as label;
2. each group takes the smallest label of its members, then each key takes
   the smallest label of its groups;
3. each key then takes the label of its label (pointer jumping), so a long
   chain of links needs a number of rounds that grows with its logarithm;
4. repeat until no label changes.

Both steps are aggregations with map-side combining, so a group holding a
large share of the keys costs one partial minimum per task. Labels are
checkpointed to the shared checkpoint folder every round to keep the plan short.
The final label is the smallest key of the component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import (
    EMAIL_PATTERN,
    clean_name,
    clean_phone,
    normalize_postal_code,
    present_key,
    validate_email,
)
from ledgerline.session import checkpoint_root


def link_email(c: str) -> Column:
    """Email with outer whitespace removed and lower-cased, if it is well formed; else NULL."""
    e = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def memberships(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, group) pairs for present keys."""
    rows = customers.where(present_key("customer_id"))
    by_key = rows.select("customer_id", F.concat(F.lit("k:"), F.upper(F.trim("customer_id"))).alias("grp"))
    by_email = rows.select("customer_id", F.concat(F.lit("e:"), link_email("email")).alias("grp")).where(
        F.col("grp").isNotNull()
    )
    return by_key.unionByName(by_email).distinct()


def resolve_entities(customers: DataFrame) -> DataFrame:
    """``customer_id``, ``entity_id`` (smallest key of its component) and ``entity_size``.

    Rounds continue until no label changes.
    """
    checkpoint_root(customers.sparkSession)
    links = memberships(customers).checkpoint(eager=True)
    labels = links.select("customer_id").distinct().withColumn("label", F.col("customer_id"))
    while True:
        group_label = links.join(labels, "customer_id").groupBy("grp").agg(F.min("label").alias("glabel"))
        hop = links.join(group_label, "grp").groupBy("customer_id").agg(F.min("glabel").alias("label"))
        # Pointer jumping: a key also takes the label of its label, which halves
        # the remaining chain each round.
        lookup = hop.select(F.col("customer_id").alias("label"), F.col("label").alias("_jump"))
        new = (
            hop.join(lookup, "label", "left")
            .select("customer_id", F.least("label", F.coalesce("_jump", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        previous = labels.withColumnRenamed("label", "_previous")
        changed = new.join(previous, "customer_id").where(F.col("label") != F.col("_previous")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("entity_id"), F.col("entity_size").cast("long")
    )


def golden_records(customers: DataFrame) -> DataFrame:
    """One record per resolved customer, merged from all its worksheet rows.

    Every row is cleaned by the rules of the silver dimension before rows are merged, and each field takes the largest
    value that any row gives, so a contact is only missing if no row has a valid one. ``emails`` and ``phones`` count
    the different valid values: more than one is a conflict to look into.
    """
    entities = resolve_entities(customers).select("customer_id", "entity_id")
    cleaned = customers.select(
        "customer_id",
        clean_name("customer_name").alias("customer_name"),
        validate_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        normalize_postal_code("postal_code").alias("postal_code"),
    )
    # Rows are merged by key first, so a key with very many rows brings few to the join.
    fields = ["customer_name", "email", "phone", "postal_code"]
    by_contact = cleaned.groupBy("customer_id", "email", "phone").agg(
        F.count("*").alias("rows"), F.max("customer_name").alias("customer_name"), F.max("postal_code").alias("postal_code")
    )
    return by_contact.join(entities, "customer_id").groupBy("entity_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.sum("rows").alias("rows"),
        *(F.max(name).alias(name) for name in fields),
        F.count_distinct("email").alias("emails"),
        F.count_distinct("phone").alias("phones"),
    )
