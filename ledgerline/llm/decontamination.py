"""Find passages of test questions and answers in a corpus.

Texts are reduced to lower-case words. Every run of ``window`` consecutive words
of an item is a pattern, and one Aho-Corasick automaton whose letters are words
finds all of them in one pass over a document. Word positions map back to
character positions in the original text.

The automaton is sent to every executor. Its patterns are counted first: a
larger benchmark is cut into blocks of items of bounded size, each with its own
automaton, and the findings of all blocks are joined per row. The rows are
stored with a key for that, as ids may be missing or repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import cut_lineage, ship_package

BLOCK_WORDS = 200_000
# One byte to one byte: letters to lower case, all other ASCII but digits to a space; other bytes stay.
_FOLD = bytes(c if c > 127 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_FOUND = (
    "doc_id long, n_words long, hit_words array<int>, item_ids array<string>, "
    "spans array<struct<start: int, end: int>>"
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII letters and digits and of all other non-ASCII characters."""
    return text.encode().translate(_FOLD).split() if text else []


def item_windows(items: list[tuple[str, str | None]], window: int) -> dict[tuple[bytes, ...], list[str]]:
    """Patterns and the items that have them; an item shorter than ``window`` is one pattern, an empty one none."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[at : at + window]), set()).add(item)
    return {k: sorted(v) for k, v in found.items()}


class PassageScanner:
    """An automaton over the patterns; builds itself where it is first used."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]]):
        import ahocorasick

        self._number = {w: i for i, w in enumerate(sorted({w for k in windows for w in k}), 1)}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, items in windows.items():
            self._automaton.add_word(tuple(self._number[w] for w in pattern), (len(pattern), items))
        self._automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[int], list[str], list[dict[str, int]]]:
        """Number of words, positions of hit words, items found, and the character spans that hits cover."""
        words = words_of(text)
        hits: set[int] = set()
        items: set[str] = set()
        if words and self._number:
            number = self._number.get
            for last, (length, owners) in self._automaton.iter(tuple([number(w, 0) for w in words])):
                hits.update(range(last - length + 1, last + 1))
                items.update(owners)
        order = sorted(hits)
        return len(words), order, sorted(items), _spans(text, order) if order else []


def _spans(text: str, hits: list[int]) -> list[dict[str, int]]:
    """Character spans, end exclusive, of runs of consecutive hit words in the original text."""
    data = text.encode()
    at = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
    # Characters before each byte: every byte but UTF-8 continuation bytes starts one.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(chars[at[hits[a]][0]]), "end": int(chars[at[hits[b]][1]])} for a, b in zip(*_run_edges(hits))]


def _run_edges(hits: list[int]) -> tuple[list[int], list[int]]:
    """Where runs of consecutive numbers begin in a sorted list, and where they end."""
    breaks = [i for i in range(1, len(hits)) if hits[i] != hits[i - 1] + 1]
    return ([0, *breaks], [*(i - 1 for i in breaks), len(hits) - 1]) if hits else ([], [])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Findings of all blocks in each row as one; spans of overlapping or neighbouring words are joined."""
    for batch in batches:
        joined = []
        for parts in batch.column(2).to_pylist():
            starts: dict[int, int] = {}  # character where a span begins, by its first word
            ends: dict[int, int] = {}
            for part in parts:
                hits = part["hit_words"]
                firsts, lasts = _run_edges(hits)
                starts.update((hits[a], s["start"]) for a, s in zip(firsts, part["spans"]))
                ends.update((hits[b], s["end"]) for b, s in zip(lasts, part["spans"]))
            hits = sorted({h for p in parts for h in p["hit_words"]})
            spans = [{"start": starts[hits[a]], "end": ends[hits[b]]} for a, b in zip(*_run_edges(hits))]
            joined.append((hits, sorted({i for p in parts for i in p["item_ids"]}), spans))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        types = pa.list_(pa.int32()), pa.list_(pa.string()), span
        columns = [pa.array(c, t) for c, t in zip(list(zip(*joined)) or [[]] * 3, types)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], *columns], names=["doc_id", "n_words", "hit_words", "item_ids", "spans"]
        )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``hit_words`` (positions, ascending), ``item_ids`` and ``spans``.

    Every row of ``docs`` gives a row, in any order; NULL and empty texts have no words. Items without words or with a
    NULL id find nothing; rows of one item id count as one item. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL"
    )
    # Words are at least one character and a separator, so half the characters bound their number.
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = int(size // block_words) + 1
    block_of = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if blocks > 1:
        rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))

    def scanned(block: int) -> DataFrame:
        patterns = item_windows([tuple(r) for r in items.where(block_of == block).collect()], window)
        shared = spark.sparkContext.broadcast(patterns)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = PassageScanner(shared.value)
            for batch in batches:
                found = list(zip(*map(scanner.scan, batch.column(1).to_pylist()))) or [[]] * 4
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                types = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), span
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(v, t) for v, t in zip(found, types)), *batch.columns[2:]],
                    names=["doc_id", "n_words", "hit_words", "item_ids", "spans", "row"][: batch.num_columns + 3],
                )

        return rows.mapInArrow(scan, _FOUND + (", row long" if blocks > 1 else ""))

    if blocks == 1:
        return scanned(0)
    found = cut_lineage(reduce(DataFrame.unionByName, map(scanned, range(blocks))))
    parts = F.collect_list(F.struct("hit_words", "item_ids", "spans")).alias("parts")
    merged = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), parts)
    return merged.select("doc_id", "n_words", "parts").mapInArrow(_join_blocks, _FOUND)


def contamination_report(found: DataFrame) -> DataFrame:
    """Counts of ``find_passages``: ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted ids) and ``contaminated``."""
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
