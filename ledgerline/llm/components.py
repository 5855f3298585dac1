"""Connected components of a link table that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex reachable from it, for every vertex that has a link.

    Each round, a vertex takes the smallest label among its neighbours and then the label of that label, so a chain
    of links is resolved in a number of rounds that grows with its logarithm. Minima are combined before they are
    shuffled, so a vertex with very many neighbours costs one row per task. Rounds go on until no label changes.
    """
    both = links.select(F.col(a).alias("vertex"), F.col(b).alias("other"))
    edges = cut_lineage(both.unionByName(links.select(F.col(b).alias("vertex"), F.col(a).alias("other"))))
    labels = cut_lineage(edges.groupBy("vertex").agg(F.min("other").alias("o")).select(
        "vertex", F.least("vertex", "o").alias("component")
    ))
    while True:
        known = labels.select(F.col("vertex").alias("other"), F.col("component").alias("near"))
        nearest = edges.join(known, "other").groupBy("vertex").agg(F.min("near").alias("near"))
        hop = labels.join(nearest, "vertex").select(
            "vertex", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        beyond = labels.select(F.col("vertex").alias("component"), F.col("component").alias("next"))
        new = cut_lineage(
            hop.join(beyond, "component").select("vertex", "old", F.least("component", "next").alias("component"))
        )
        changed = new.where("component <> old").limit(1).count()
        labels = new.select("vertex", "component")
        if not changed:
            return labels
