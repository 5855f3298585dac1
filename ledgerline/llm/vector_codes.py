"""Short codes for vectors: each quarter of a vector is replaced by the number of the nearest codebook entry.

Components become whole numbers first, and everything after that is exact, so
codes don't depend on how Spark splits the table. Dot products of whole numbers
come from floating-point matrix products: numbers are broken into limbs so small
that no sum of products reaches 2**53, where a double stops being exact, and the
limbs' products are put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.llm.storage import ship_package

SCALE = 1024
ROWS_AT_ONCE = 4096


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits, lowest first, as doubles; the last one carries the sign."""
    parts = []
    while numbers.size and max(int(numbers.max()), -int(numbers.min())) > 1 << bits:
        parts.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*parts, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b``, exact if they fit in 64 bits."""
    bits = (52 - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    low, high = _limbs(a, bits), _limbs(b, bits)
    for i, x in enumerate(low):
        for j, y in enumerate(high):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the first of the nearest entries and its squared distance."""
    distance = exact_products(rows, entries)
    distance *= -2
    distance += (entries * entries).sum(axis=1)
    distance += (rows * rows).sum(axis=1)[:, None]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(rows)), best]


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are whole numbers; ``length`` is that of the vectors they code."""

    length: int
    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all numbers in order, written with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Whole numbers of a column of vectors, by part and row. A length that doesn't divide is filled up with zeros."""
        numbers = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), self.length)
        return whole_parts(numbers, len(self.entries))


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``floor(SCALE * x)`` by part and row, held within bounds that keep every squared distance below 2**63."""
    length = vectors.shape[1]
    bound = math.isqrt((1 << 62) // max(length, 1)) // 2
    numbers = np.clip(np.floor(vectors * SCALE), -bound, bound).astype(np.int64)
    filled = np.pad(numbers, ((0, 0), (0, -length % parts)))
    return np.ascontiguousarray(filled.reshape(len(vectors), parts, -1).swapaxes(0, 1))


def whole_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there, not empty, and has no NULL, NaN or infinite component."""
    limit = F.lit(float("inf"))
    # NaN counts as greater than infinity.
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit))
    return vectors.where(finite & (F.size(vector_col) > 0))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Learn codebooks from all vectors; they start as the parts of the ``entries`` vectors with the smallest ids.

    A round assigns every vector and replaces each entry by the mean of its parts, rounded down. Tasks send one row of
    sums per entry, so what is collected depends on the size of the codebooks alone. Vectors that are NULL or hold a
    component without a value are ignored, as are those of another length than the first vector's.
    """
    ship_package(vectors.sparkSession)
    rows = whole_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [r.vector for r in rows.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return Codebooks(0, np.zeros((parts, 0, 0), np.int64))
    length = len(first[0])
    start = np.array([v for v in first if len(v) == length], np.float64)
    books = Codebooks(length, whole_parts(start, parts))
    for _ in range(rounds):
        books = _moved(rows.where(F.size("vector") == length).select("vector"), books)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks after one round over ``rows``."""
    parts, entries, width = books.entries.shape
    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                numbers = books.parts_of(batch.column(0).slice(at, ROWS_AT_ONCE))
                for part in range(parts):
                    chosen, _ = nearest(numbers[part], books.entries[part])
                    order = np.argsort(chosen, kind="stable")
                    used, begin = np.unique(chosen[order], return_index=True)
                    total[part, used, 0] += np.diff(np.append(begin, len(order)))
                    total[part, used, 1:] += np.add.reduceat(numbers[part][order], begin, axis=0)
        part, entry = np.nonzero(total[:, :, 0])
        columns = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    sums = rows.mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    moved = books.entries.copy()
    for r in sums.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:])).collect():
        moved[r.part, r.entry] = np.array(r[3:], np.int64) // r.n
    return Codebooks(books.length, moved)


def encode_vectors(
    vectors: DataFrame, books: Codebooks, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``vec_id``, the columns named in ``keep``, ``code`` (two hex digits per part) and ``error``, the squared distance
    between the vector's whole numbers and what the code stands for.

    Vectors that :func:`fit_codebooks` ignores are left out; repeated rows get equal codes.
    """
    ship_package(vectors.sparkSession)
    fitting = whole_vectors(vectors, vector_col).where(F.size(vector_col) == books.length)
    rows = fitting.select(F.col(vector_col).alias("_vector"), F.col(id_col).alias("vec_id"), *keep)
    added = [StructField("code", StringType()), StructField("error", LongType())]
    schema = StructType([*rows.schema.fields[1:], *added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = [nearest(n, e) for n, e in zip(books.parts_of(part.column(0)), books.entries)]
                codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
                errors = pa.array(sum(distance for _, distance in found))
                columns = [*part.columns[1:], pa.array([code.tobytes().hex() for code in codes]), errors]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encode, schema)
