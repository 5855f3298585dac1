"""Near-duplicate vectors by sorted projection passes.

In each pass a vector gets a key of several random hashes written one after
another. A hash turns the vector by a random rotation and names the axis it then
points along, so close vectors often share it. All vectors are sorted by key, and
each is compared with the next ones in that order. Pairs that pass the exact test
are joined over all passes, and what hangs together forms a group.

A group may hold far more links than the windows show, so links are counted by
group. Two vectors that are both within half the allowed angle of their group's
first vector must be linked to each other; these are only counted. The others are
compared with the whole group in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.lookups import look_up
from ledgerline.llm.storage import cut_lineage, ship_package
from ledgerline.llm.vector_codes import whole_vectors

WINDOW = 128
WANTED_RECALL = 0.99  # of pairs exactly at the least cosine, expected
PASSES_AT_ONCE = 4
BLOCK_ROWS = 2000
SEED = 1


def shared_hash_chance(length: int, cosine: float, pairs: int = 20_000) -> float:
    """How often two vectors at ``cosine`` share one hash, measured on random pairs."""
    draw = np.random.default_rng(SEED)
    x, noise = draw.standard_normal((2, pairs, length))
    y = cosine * x + math.sqrt(1 - cosine**2) * noise
    return float(np.mean(_axis(x) == _axis(y)))


def _axis(turned: np.ndarray) -> np.ndarray:
    """The axis that each row points along most, with its direction."""
    axis = np.abs(turned).argmax(axis=-1)
    return axis * 2 + (np.take_along_axis(turned, axis[..., None], -1)[..., 0] < 0)


def passes_needed(rows: int, length: int, cosine: float, window: int) -> int:
    """Passes after which a pair at ``cosine`` has been neighbours with a chance of ``WANTED_RECALL``.

    Vectors that share ``m`` hashes lie in one of ``(2 * length) ** m`` buckets, anywhere in it if the next hash differs.
    The number therefore grows slowly with the table.
    """
    if length < 2:
        return 1
    shared, found, shares, bucket = shared_hash_chance(length, cosine), 0.0, 1.0, float(rows)
    while shares > 1e-9 and bucket > window:
        found += shares * (1 - shared) * (1 - (1 - window / bucket) ** 2)
        shares, bucket = shares * shared, bucket / (2 * length)
    found += shares if bucket <= window else 0.0
    return 1 if found > WANTED_RECALL else math.ceil(math.log(1 - WANTED_RECALL) / math.log(1 - found))


def _rotations(number: int, hashes: int, length: int) -> np.ndarray:
    """The random rotations of one pass."""
    draw = np.random.default_rng((SEED, number))
    return np.stack([np.linalg.qr(draw.standard_normal((length, length)))[0] for _ in range(hashes)])


def _rows_of(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def window_links(rows: np.ndarray, window: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i < j <= i + window`` of unit vectors in order with at least ``cosine``, without links that two shorter
    ones replace."""
    count, length = rows.shape
    tiles = np.pad(rows, ((0, -count % window + window), (0, 0))).reshape(-1, window, length)
    near = tiles[:-1] @ np.concatenate([tiles[:-1], tiles[1:]], axis=1).swapaxes(1, 2) >= cosine
    tile, i, j = np.nonzero(near)
    apart = j - i
    fits = (apart > 0) & (apart <= window)
    linked = np.zeros((count + 1, window + 1), bool)
    linked[(tile * window + i)[fits], apart[fits]] = True
    linked[:-1, 2:] &= ~(linked[:-1, 1:2] & linked[1:, 1:-1])
    first, apart = np.nonzero(linked)
    return first, first + apart


def _pass_links(units: DataFrame, passes: range, hashes: int, length: int, window: int, cosine: float) -> DataFrame:
    """Links ``a``, ``b`` found in some passes. Rows that a partition border parts meet in other passes."""

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = {number: _rotations(number, hashes, length) for number in passes}
        for batch in batches:
            rows = _rows_of(batch.column(1))
            for number, turn in turns.items():
                key = np.stack([_axis(rows @ t) for t in turn], axis=1).astype(">u4")
                keys = pa.array([k.tobytes() for k in key], pa.binary())
                numbers = pa.array(np.full(len(rows), number, np.int32))
                yield pa.RecordBatch.from_arrays([numbers, keys, *batch.columns], ["pass", "key", "id", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            # The last rows of the batch before are compared with the first ones of this batch.
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            held = table.slice(max(table.num_rows - window, 0))
            ids, numbers = table["id"].to_numpy(), table["pass"].to_numpy()
            i, j = window_links(_rows_of(table["unit"].combine_chunks()), window, cosine)
            real = (numbers[i] == numbers[j]) & (ids[i] != ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(ids[i[real]]), pa.array(ids[j[real]])], ["a", "b"])

    keyed = units.mapInArrow(with_keys, "pass int, key binary, id long, unit array<double>")
    # Equal vectors have equal keys; each pass puts them in another order.
    order = [F.col("pass"), F.col("key"), F.xxhash64("id", "pass")]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("pass", "id", "unit").mapInArrow(compare, "a long, b long")


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``id`` and ``n_links`` of all ``members`` (``id``, ``component``, ``unit``), counted within components."""
    firsts = members.where("id = component").groupBy("component").agg(F.first("unit").alias("centre"))
    # Far enough inside half the angle for rounding not to matter.
    inside = math.cos(math.acos(cosine) / 2) + 1e-9
    placed = cut_lineage(look_up(members, firsts, "component").withColumn("core", _dot("unit", "centre") >= inside).drop("centre"))
    sizes = placed.groupBy("component").agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("others"))
    sized = cut_lineage(look_up(placed, sizes, "component"))
    sure = sized.select("id", F.when(F.col("core"), F.col("cores") - 1).otherwise(0).alias("n_links"))

    # Each block of the vectors outside the core meets each block of the component.
    open_ones = sized.where("others > 0").withColumns({
        "outer_blocks": F.ceil(F.col("others") / BLOCK_ROWS), "all_blocks": F.ceil((F.col("cores") + F.col("others")) / BLOCK_ROWS)
    })
    own, every = "pmod(xxhash64(id), {0})", "explode(sequence(0L, {0} - 1))"
    columns = ["component", "id", "unit", "core"]
    asking = open_ones.where("NOT core").select(
        *columns, F.lit(True).alias("asks"), F.expr(own.format("outer_blocks")).alias("outer_block"),
        F.expr(every.format("all_blocks")).alias("block"),
    )
    asked = open_ones.select(
        *columns, F.lit(False).alias("asks"), F.expr(every.format("outer_blocks")).alias("outer_block"),
        F.expr(own.format("all_blocks")).alias("block"),
    )

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, core = group["id"].to_numpy(), group["core"].to_numpy()[~asks]
        rows = _rows_of(group["unit"].combine_chunks())
        near = (rows[asks] @ rows[~asks].T >= cosine) & (ids[asks][:, None] != ids[~asks])
        counted = np.concatenate([near.sum(axis=1), near.sum(axis=0)[core]])
        return pa.table({"id": np.concatenate([ids[asks], ids[~asks][core]]), "n_links": counted.astype(np.int64)})

    compared = asking.unionByName(asked).groupBy("component", "outer_block", "block").applyInArrow(compare, "id long, n_links long")
    return sure.unionByName(compared).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, window: int = WINDOW, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per row ``vec_id``, ``n_links`` (vectors with at least ``cosine``), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` tells that it is the row's own. No pair below
    ``cosine`` is linked; pairs above it are found with the chance that :func:`passes_needed` aims at, and inside a group
    all are counted. Vectors that are NULL, empty, zero or hold a component without a value have no links, nor do those of
    another length than most. Ids should be unique: rows that repeat one are all returned, with the links of all of them.
    A row without an id has no links and is kept. Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    whole = whole_vectors(source.where("vec_id IS NOT NULL"), "vector").where(F.exists("vector", lambda x: x != 0))
    rows, length = whole.agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    length = length or 1

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows_of(batch.column(1))
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            units = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * length, x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), units], ["id", "unit"])

    units = whole.where(F.size("vector") == length).mapInArrow(scale, "id long, unit array<double>")
    hashes = math.ceil(math.log(max(rows, 2)) / math.log(2 * length)) + 2 if length > 1 else 1
    needed = passes_needed(rows, length, cosine, window)
    found = []
    for at in range(0, needed, PASSES_AT_ONCE):
        passes = range(at, min(at + PASSES_AT_ONCE, needed))
        found.append(cut_lineage(_pass_links(units, passes, hashes, length, window, cosine).distinct()))
    groups = connected_components(reduce(DataFrame.unionByName, found))
    members = cut_lineage(units.join(groups.withColumnRenamed("vertex", "id"), "id"))
    links = count_links(members, cosine).join(groups.withColumnRenamed("vertex", "id"), "id")
    joined = source.select("vec_id").join(links.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
