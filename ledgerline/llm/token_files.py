"""A corpus as coded token files, and reading them back.

Documents are range-partitioned by id, so file order is id order and a file's
tasks see neighbouring documents. Each row of the written Parquet table is one
segment: a few million ids coded by :mod:`ledgerline.llm.rans` with their own
frequency table, and the ids and lengths of its documents. Parquet gives atomic
commits, so a task that is run again leaves no doubled or partial segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import rans
from ledgerline.llm.storage import ship_package
from ledgerline.llm.tokens import slices, text_encoder

SEGMENT_TOKENS = 2_000_000
_SEGMENT = "part int, segment int, part_start long, doc_ids array<long>, doc_tokens array<long>, coded binary"
_DOCUMENT = "part int, part_start long, doc_id long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Write the token ids of every text to ``path``, in ascending order of ``id_col``.

    ``end_id`` follows each document's ids. NULL and empty texts have the end id alone; rows with equal ids are kept,
    next to each other; NULL ids come first. Other columns are ignored. A segment holds whole documents and closes
    once it has ``segment_tokens`` ids, so memory is bounded by that and the longest text. An empty table gives a
    table without segments.
    """
    ship_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        part = TaskContext.get().partitionId()
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        number = start = size = 0

        def close() -> pa.RecordBatch:
            coded = rans.encode(np.concatenate(held))
            row = [part], [number], [start], [doc_ids], [[len(x) for x in held]], [coded]
            types = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            names = ["part", "segment", "part_start", "doc_ids", "doc_tokens", "coded"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        for batch in batches:
            for rows in slices(batch, 1):
                ids, sizes = encoder.encode(rows.column(1))
                ends = np.cumsum(sizes)
                closed = np.insert(ids, ends, end_id)
                cuts = np.split(closed, ends[:-1] + np.arange(1, len(ends)))
                for doc, tokens in zip(rows.column(0).to_pylist(), cuts):
                    doc_ids.append(doc)
                    held.append(tokens)
                    size += len(tokens)
                    if size >= segment_tokens:
                        yield close()
                        number, start, size = number + 1, start + size, 0
                        held, doc_ids = [], []
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, end id included.

    ``start`` counts the ids of all documents before it. Every block is checked against its checksum.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, sizes, coded = (batch.column(c)[row].as_py() for c in range(5))
                data = memoryview(rans.decode(coded).astype("<u4", copy=False)).cast("B")
                sizes = np.array(sizes, np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(data[(e - n) * 4 : e * 4]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), part, np.int32)),
                        pa.array(start + ends - sizes),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(sizes),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "part_start", "doc_id", "n_tokens", "ids_crc32"],
                )

    stored = spark.read.parquet(path)
    # One row for each file-writing task, so the running sum and the broadcast are bounded by the number of tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    offsets = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    decoded = stored.select("part", "part_start", "doc_ids", "doc_tokens", "coded").mapInArrow(documents, _DOCUMENT)
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
