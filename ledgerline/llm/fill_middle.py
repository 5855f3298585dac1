"""Fill-in-the-middle examples: texts cut at two line ends and reordered, so that a model learns to write the middle.

Where a text is cut is drawn from its id, as numbers of lines. To find the byte
and the code point at which a line ends, a text's bytes are divided into blocks
of one size, and a Fenwick tree holds how many line ends and code points each
run of blocks has. A descent by halving steps leads to the block of a line end,
and only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import ship_package
from ledgerline.llm.tokens import slices

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LINE_FEED = 10


class LineIndex:
    """Places of line ends in a UTF-8 text. A line ends after its line feed, the last one also at the end of the text."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self._bytes = np.frombuffer(text, np.uint8)
        self._block = block
        starts = np.arange(0, len(text), block)
        counts = np.zeros((len(starts) + 1, 2), np.int64)  # line feeds and code points, nothing before block 0
        if len(starts):
            counts[1:, 0] = np.add.reduceat(self._bytes == _LINE_FEED, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(_starts_code_point(self._bytes), starts, dtype=np.int64)
        before = counts.cumsum(axis=0)
        place = np.arange(len(before))
        self._tree = (before - before[place & (place - 1)]).tolist()
        self._line_feeds, self.chars = before[-1].tolist()
        self.lines = self._line_feeds + (len(text) > 0 and text[-1] != _LINE_FEED)

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the first ``line`` lines."""
        if line == 0:
            return 0, 0
        if line > self._line_feeds:
            return len(self._bytes), self.chars
        at, chars = 0, 0
        step = 1 << len(self._tree).bit_length()
        while step := step >> 1:
            if at + step < len(self._tree) and self._tree[at + step][0] < line:
                at += step
                line -= self._tree[at][0]
                chars += self._tree[at][1]
        start = at * self._block
        block = self._bytes[start : start + self._block]
        length = int(np.flatnonzero(block == _LINE_FEED)[line - 1]) + 1
        return start + length, chars + int(np.count_nonzero(_starts_code_point(block[:length])))


def _starts_code_point(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


@dataclass(frozen=True)
class MiddleRule:
    """How texts are cut: ``percent`` of them are reordered, ``suffix_first`` percent of those with the suffix in front."""

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50

    def example(self, doc_id: int | None, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        """Lines, form, code points of prefix and middle, and the reordered text."""
        index = LineIndex(text)
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, chosen, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
        marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        if not text or any(mark in text for mark in marks) or chosen % 100 >= self.percent:
            return index.lines, "plain", None, None, text
        first, second = sorted((one % (index.lines + 1), two % (index.lines + 1)))
        (a, before), (b, until) = index.end_of(first), index.end_of(second)
        prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
        if order % 100 < self.suffix_first:
            return index.lines, "spm", before, until - before, suffix + prefix + middle
        return index.lines, "psm", before, until - before, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame, rule: MiddleRule = MiddleRule(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One training example per row: ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the text unchanged, with
    NULL in the two counts). Empty and NULL texts and texts that hold a mark are plain. Repeated rows give equal
    examples, a NULL id is drawn for like an empty one, other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
        for batch in batches:
            for part in slices(batch, 1):
                ids, texts = (column.to_pylist() for column in part.columns)
                made = zip(*(rule.example(i, t or b"") for i, t in zip(ids, texts)))
                columns = [pa.array(values, kind) for values, kind in zip(made, types)]
                names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInArrow(make, schema).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.get(parts, F.when(form == "psm", 1).otherwise(2)), F.get(parts, F.when(form == "psm", 2).otherwise(1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
