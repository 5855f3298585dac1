"""Near duplicates by SimHash fingerprints and pivot distance tables.

Documents with the same fingerprint are one class from the start, so only
distinct fingerprints are compared. A pair within ``max_bits`` differing bits
agrees in at least three of ``max_bits + 3`` bit blocks; each fingerprint is
listed under every choice of three blocks, and only fingerprints listed
together are candidates. For every fingerprint the Hamming distances to a row
of fixed reference fingerprints, the pivots, are computed once. By the triangle
inequality a pair whose distances to any pivot differ by more than ``max_bits``
is too far apart and is discarded; the survivors' bits are compared.

Blocks that very many fingerprints share are cut into cells by the distances to
the first pivots. Cells are as wide as a link can reach, so a fingerprint meets
only its own cell and the neighbours, and no task compares all of a frequent key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import cut_lineage, ship_package, stored_table

SEED = 42
CROWDED = 1_000  # fingerprints, about, from which a key is cut into cells
SAMPLED = 16  # one fingerprint in so many is counted to find these keys; any choice gives the same links
CUTS = 3  # pivots whose distances make the cells
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}", SEED) for i in range(8)]  # a table row is 8 distances of 8 bits


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, each counted as often as it occurs; zero without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words is one shingle.
    A bit is set if more than half of the shingles' XXH64 values have it.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(values), 65_536):
        part = values[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the 64 fingerprint bits as a signed number, of every row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fp long")


def _pivot_table(fp: Column) -> Column:
    """Distances to all pivots, 8 bits each, in one number."""
    signed = [p - (1 << 64) if p >> 63 else p for p in PIVOTS]
    distances = [F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("long") for p in signed]
    return reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in enumerate(distances)])


def _block_keys(fp: Column, max_bits: int) -> Column:
    """One number for every choice of three blocks: the choice and the blocks' bits."""
    count = max_bits + 3
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, 3)):
        mask = chosen[0] | chosen[1] | chosen[2]
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), fp.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _distance(table: Column, pivot: int) -> Column:
    return F.shiftright(table, 8 * pivot).bitwiseAND(F.lit(255))


def _own_cell(table: Column, max_bits: int) -> Column:
    """The cell of a row of pivot distances."""
    cells = [F.floor((_distance(table, i) + max_bits) / (max_bits + 1)) for i in range(CUTS)]
    return reduce(lambda cell, place: cell * 128 + place, cells)


def _cells_in_reach(table: Column, max_bits: int) -> Column:
    """The cells of all rows whose distances differ by ``max_bits`` or less from these."""
    width = max_bits + 1
    reach = [
        F.sequence(F.floor(_distance(table, i) / width), F.floor((_distance(table, i) + 2 * max_bits) / width))
        for i in range(CUTS)
    ]
    return reduce(
        lambda cells, places: F.flatten(F.transform(cells, lambda c: F.transform(places, lambda p: c * 128 + p))), reach
    )


def crowded_keys(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``key``: the block keys that about ``CROWDED`` or more of the ``distinct`` fingerprints share, stored as a table."""
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(SAMPLED)) == 0)
    sizes = sample.select(F.explode(_block_keys(F.col("fp"), max_bits)).alias("key")).groupBy("key").count()
    return stored_table(sizes.where(F.col("count") * SAMPLED >= CROWDED).select("key"), "crowded-keys")


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` (the ``rep`` values) of distinct fingerprints within ``max_bits`` differing bits."""
    listed = distinct.select(
        "fp", "rep", _pivot_table(F.col("fp")).alias("table"), F.explode(_block_keys(F.col("fp"), max_bits)).alias("key")
    ).join(crowded_keys(distinct, max_bits).withColumn("crowded", F.lit(True)), "key", "left")
    own = F.when(F.col("crowded"), _own_cell(F.col("table"), max_bits)).otherwise(-1)
    reach = F.when(F.col("crowded"), _cells_in_reach(F.col("table"), max_bits)).otherwise(F.array(F.lit(-1).cast("long")))
    x = listed.select("fp", "rep", "table", "key", own.alias("cell")).alias("x")
    y = listed.select("fp", "rep", "table", "key", F.explode(reach).alias("cell")).alias("y")
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.cell") == F.col("y.cell")) & (F.col("x.fp") < F.col("y.fp"))
    near = [F.abs(_distance(F.col("x.table"), i) - _distance(F.col("y.table"), i)) <= max_bits for i in range(len(PIVOTS))]
    same = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    pairs = x.join(y, met & reduce(and_, near) & same)
    return pairs.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints are linked at ``max_bits`` or fewer differing bits; ``component_id`` is the smallest id reachable over
    links. Texts without words, NULL included, have fingerprint zero and are linked like any other. Repeated rows keep
    their number, NULL ids stay NULL unless linked, other columns are ignored, and an empty table gives no rows.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n")))
    labels = connected_components(close_fingerprints(distinct, max_bits))
    # Most fingerprints have one document and no link. Only the others are looked up, from a stored table, so that
    # Spark can split the rows of a very frequent fingerprint.
    shared = cut_lineage(
        distinct.join(labels, F.col("rep") == F.col("vertex"), "left")
        .where("n > 1 OR vertex IS NOT NULL")
        .select("fp", F.coalesce("component", "rep").alias("component"))
    )
    return prints.join(shared, "fp", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )
