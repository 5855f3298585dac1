"""Pack documents into training sequences of one fixed length.

Texts are encoded where they are read; only the position and length of each
piece travels further. Pieces are dealt evenly over packing groups of bounded
size, and each group is packed by the sum-of-squares rule: with ``N(g)`` open
sequences that have ``g`` tokens left, a piece goes where the sum of ``N(g)**2``
becomes smallest. That keeps gaps of all sizes in stock and closes sequences
exactly. A new sequence is begun only for a piece that fits in no open one, and
what stays open at the end is a small share of a large group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import arrow_batches, cut_lineage, ship_package
from ledgerline.llm.tokens import REMEMBERED_BYTES, SLICE_BYTES, slices, text_encoder

GROUP_PIECES = 200_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to ``capacity``. Longer pieces are placed first."""
    sequence = np.empty(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    stock = np.zeros(capacity + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Change of the sum when a sequence goes from gap g to g - size; a full one (gap 0) leaves the stock.
        change = 2 * (stock[: capacity + 1 - size] - stock[size:]) + 2
        change[0] = 1 - 2 * stock[size]
        change[stock[size:] == 0] = np.iinfo(np.int64).max
        left = int(np.argmin(change))
        if left == 0 and stock[size] == 0 or change[left] == np.iinfo(np.int64).max:
            left = capacity - size  # a new sequence
        gap = left + size
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = open_by_gap[gap].pop()
            stock[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if left:
            open_by_gap[left].append(number)
            stock[left] += 1
    return sequence, offset


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    remembered_bytes: int = REMEMBERED_BYTES,
) -> DataFrame:
    """Per document the pieces of its ids and end id: one, or for more than ``capacity`` ids a first piece with the
    remainder and full ones after it."""
    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary, remembered_bytes)
        for batch in batches:
            rows = []
            for part in slices(batch, 1):
                ids, sizes = encoder.encode(part.column(1))
                ends = np.cumsum(sizes)
                data = memoryview(np.insert(ids, ends, end_id)).cast("B")
                last = 0
                for doc, total in zip(part.column(0).to_pylist(), (sizes + 1).tolist()):
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, number, a, b - a, zlib.crc32(data[(last + a) * 4 : (last + b) * 4])))
                    last += total
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            columns = list(zip(*rows)) or [[]] * 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pieces, _PIECE)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = GROUP_PIECES,
    remembered_bytes: int = REMEMBERED_BYTES,
) -> DataFrame:
    """Place the token ids of every document in sequences of at most ``capacity`` ids.

    Returns per piece ``doc_id``, ``piece``, ``start`` (ids of its document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. NULL and empty texts are one piece with the end id alone; repeated rows are packed
    as often as they occur; other columns are ignored; an empty table gives no rows. ``group_pieces`` bounds what one
    task packs, whatever the size of the corpus. ``remembered_bytes`` is what each Python worker may spend on words whose
    ids it knows: less memory takes more time, with the same result.
    """
    with arrow_batches(docs.sparkSession, SLICE_BYTES):
        pieces = cut_lineage(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col, remembered_bytes))
    groups = -(-pieces.count() // group_pieces) or 1
    stride = 1 << 40

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        first = group["grp"][0].as_py() * stride
        placed = group.drop_columns("grp").append_column("sequence_id", pa.array(sequence + first))
        return placed.append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("grp").applyInArrow(place, _PIECE + ", sequence_id long, offset long")
