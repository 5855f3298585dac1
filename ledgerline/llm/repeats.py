"""Remove passages that already occur earlier in the corpus, byte by byte.

A *window* is any string of ``MATCH`` bytes inside a document. A byte goes if it
lies in a window that also starts earlier: in a document with a smaller id, or
earlier in the same one.

1. Every window has an *anchor*: of the 32-byte strings inside it, the one with
   the smallest hash. Equal windows have equal anchors at the same place, and
   neighbouring windows share theirs, so a document becomes a short list of
   *runs* of windows. Runs whose anchor occurs once in the corpus can't repeat
   anything and are dropped; nothing else is lost.
2. The text of the other runs goes to shards by anchor, so all copies of a window
   meet in one shard. Equal runs are combined before that. An anchor with very
   many different texts around it is split: its windows go by more and more of
   the text that they have around the anchor, in the end by all of it.
3. A shard puts its runs in a suffix array in bounded blocks. Windows that share
   ``MATCH`` bytes with a neighbour are equal, and the first one stays. If the
   runs of one anchor fill several blocks, each block's windows are looked up in
   those before it by binary search.

An anchor that is everywhere is combined in every task before it is shuffled.
Which ones to split is learned from a sample; any choice gives the same result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Collection, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import ship_package, stored_table
from ledgerline.llm.suffixes import common_prefixes, suffix_array

MATCH = 100
ANCHOR = 32
BLOCK_BYTES = 1_000_000
SAMPLED = 64  # one byte in so many is read to find the anchors to split
OFTEN = 64  # different runs in the sample from which an anchor is split, so about 4,000 in the corpus
_U = np.uint64
_STEP = 1 << 20
_COMPARED = _U(0xFFFFFFFFFF000000)  # bits of a hash that choose the anchor
_random = np.random.default_rng(100)
_BYTE = _random.integers(1 << 62, size=256, dtype=np.uint64) * _U(2) + _U(1)
_FACTORS = _random.integers(1 << 62, size=8, dtype=np.uint64) * _U(2) + _U(1)


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every string of ``ANCHOR`` bytes."""
    hashed, size, level = _BYTE[data], 1, 0
    while size < ANCHOR:
        hashed = hashed[:-size] * _FACTORS[level] + hashed[size:]
        size, level = size * 2, level + 1
    hashed ^= hashed >> _U(31)
    hashed *= _U(0x9E3779B97F4A7C15)
    hashed ^= hashed >> _U(29)
    return hashed


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of every run in texts that lie one after another in ``data``."""
    found = []
    last_start = len(data) - MATCH
    end_at = np.repeat(ends, np.diff(ends, prepend=0))
    for base in range(0, last_start + 1, _STEP):
        hashed = _string_hashes(data[base : base + _STEP + MATCH - 1])
        # The smallest hash in each window, its place in the low bits: the leftmost of equal ones wins.
        least = (hashed & _COMPARED) | np.arange(len(hashed), dtype=np.uint64)
        width, size = MATCH - ANCHOR + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        anchor = (least & _U(0xFFFFFF)).astype(np.int64)
        start = np.arange(base, base + len(anchor))
        inside = start + MATCH <= end_at[base : base + len(anchor)]
        start, anchor = start[inside], anchor[inside]
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        found.append((start[first], np.diff(np.append(first, len(anchor))), (hashed[anchor[first]] >> _U(16)).view(np.int64)))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


def split_run(run: bytes, anchor: int, nodes: Collection[int] | None) -> Iterator[tuple[int, int, int, bytes]]:
    """Parts of a run: node, key, first window and text of each; equal windows of all runs get equal keys.

    The windows are halved by their distance to the anchor, as in a binary tree whose root is node 1 and whose node
    ``n`` has the halves ``2n`` and ``2n + 1``; only ``nodes`` are halved. The key of a part is the text that all windows
    at these distances have, in the end a whole window. Without ``nodes``, the parts of every level are given.
    """
    last_window = len(run) - MATCH
    at = last_window + int(np.argmin(_string_hashes(np.frombuffer(run, np.uint8)[last_window:]) & _COMPARED))
    parts = [(1, anchor, 0, MATCH - ANCHOR + 1)]
    while parts:
        node, key, near, far = parts.pop()
        first, last = max(at - far + 1, 0), min(at - near, last_window)
        if first > last:
            continue
        split = far - near > 1 and (nodes is None or node in nodes)
        if nodes is None or not split:
            yield node, key, first, run[first : last + MATCH]
        if split:
            middle = (near + far) // 2
            for half, a, b in (2 * node, near, middle), (2 * node + 1, middle, far):
                common = bytes([a, b]) + run[max(at - a, 0) : at - b + 1 + MATCH]
                digest = hashlib.blake2b(common, digest_size=8).digest()
                parts.append((half, int.from_bytes(digest, "big", signed=True), a, b))


def _all_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of every level of each run, with a checksum of their text."""
    for batch in batches:
        found = {
            (anchor, node, key, zlib.crc32(part))
            for anchor, run in zip(*(c.to_pylist() for c in batch.columns))
            for node, key, _, part in split_run(run, anchor, None)
        }
        yield _batch(list(found), ["anchor", "node", "key", "text"])


def anchors_to_split(docs: DataFrame) -> DataFrame:
    """``anchor`` and ``nodes``: which parts to halve of the runs of anchors with very many different texts around them.

    A part is halved if ``OFTEN`` or more different texts in a sample of ``docs`` share its key. The table grows with the
    corpus, so it is stored and joined, not collected; Spark broadcasts it only while its files are small.
    """
    step, often = 4096 * SAMPLED, OFTEN

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
            ends = ends[1:] - ends[0]
            found = set()
            # Pieces of all texts, so that a long text counts like many short ones.
            for at in range(int(np.random.default_rng(len(data)).integers(step)) - step, len(data), step):
                piece = data[max(at, 0) : max(at + 4096, 0)]
                inside = np.unique(np.append(np.clip(ends - max(at, 0), 0, len(piece)), len(piece)))
                for start, count, anchor in zip(*(c.tolist() for c in anchored_runs(piece, inside[inside > 0]))):
                    found.add((anchor, piece[start : start + count + MATCH - 1].tobytes()))
            yield _batch(list(found), ["anchor", "run"])

    runs = docs.select("text").mapInArrow(sample, "anchor long, run binary")
    different = runs.select("anchor", F.xxhash64("run").alias("text")).distinct()
    crowded = stored_table(different.groupBy("anchor").count().where(F.col("count") >= often).select("anchor"), "anchors")
    if crowded.isEmpty():
        return crowded.withColumn("nodes", F.array().cast("array<long>"))
    parts = runs.join(crowded, "anchor", "left_semi").mapInArrow(_all_parts, "anchor long, node long, key long, text long")
    shared = parts.distinct().groupBy("anchor", "node", "key").count().where(F.col("count") >= often)
    return stored_table(shared.groupBy("anchor").agg(F.collect_set("node").alias("nodes")), "anchors")


_RUN_NAMES = ["doc_id", "place", "anchor"]
_RUN = "doc_id long, place long, anchor long"


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of every document; ``place`` has the first window and, in the last seven bits, the number of windows.

    An anchor that a batch has more than once is known to repeat, and its runs have a ``salt`` other than zero: -1 for
    the first, which tells other batches, and different positive numbers that spread the others evenly.
    """
    for batch in batches:
        parts = []
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts = [t.encode() for t in rows.column(1).to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            ends = np.cumsum(sizes)
            start, count, anchor = anchored_runs(np.frombuffer(b"".join(texts), np.uint8), ends)
            doc = np.searchsorted(ends, start, side="right")
            ids = rows.column(0).to_numpy(zero_copy_only=False)
            parts.append((ids[doc], (start - (ends - sizes)[doc]) * 128 + count, anchor))
        if not parts:
            continue
        ids, place, anchor = (np.concatenate(c) for c in zip(*parts))
        _, first, times = np.unique(anchor, return_index=True, return_counts=True)
        salt = np.arange(1, len(anchor) + 1)
        salt[first] = np.where(times > 1, -1, 0)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, place, anchor, salt))], names=_RUN_NAMES + ["salt"])


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs, ordered by anchor, that are known to repeat or have a neighbour with the same anchor."""
    held: pa.RecordBatch | None = None
    before: int | None = None

    def chosen(rows: pa.RecordBatch, after: int | None) -> pa.RecordBatch:
        anchor = rows.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        keep = rows.column("salt").to_numpy() != 0
        keep[1:] |= same
        keep[:-1] |= same
        keep[0] |= before is not None and anchor[0] == before
        keep[-1] |= after is not None and anchor[-1] == after
        return rows.filter(pa.array(keep)).select(_RUN_NAMES)

    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield chosen(held, batch.column("anchor")[0].as_py())
                before = held.column("anchor")[held.num_rows - 1].as_py()
            held = batch
    if held is not None:
        yield chosen(held, None)


_TEXT_RUN = "doc_id long, size long, start long, length long, anchor long, run binary"
_SPAN = "doc_id long, size long, start long, length long"


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    types = [pa.binary() if n == "run" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of each different run of a batch, at its first place; its other places are spans to remove, without text.

    Negative places are nodes at which the runs of their anchor are split; ``anchor`` is then the key of the part. Runs
    with text have no ``length``, as the text tells it.
    """
    names = ["doc_id", "size", "start", "length", "anchor", "run"]
    for batch in batches:
        places: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        whole: dict[bytes, tuple[int, int, int]] = {}  # runs that were split
        later: dict[tuple[int, int], list[tuple[int, int]]] = {}
        rows = pa.Table.from_batches([batch]).filter(pc.is_valid(batch.column("places"))).sort_by("doc_id")
        for doc, text, starts, anchors in zip(*(c.to_pylist() for c in rows.columns)):
            nodes: dict[int, set[int]] = {}
            data = text.encode()
            size = len(data)
            for place, anchor in sorted(zip(starts, anchors)):
                if place < 0:
                    nodes.setdefault(anchor, set()).add(-place)
                    continue
                start = place >> 7
                end = start + (place & 127) + MATCH - 1
                here = doc, size, start
                run = data[start:end]
                if anchor not in nodes:
                    if places.setdefault((anchor, run), here) != here:
                        later.setdefault((doc, size), []).append((start, end))
                elif whole.setdefault(run, here) != here:
                    later.setdefault((doc, size), []).append((start, end))
                else:
                    for _, key, first, part in split_run(run, anchor, nodes[anchor]):
                        here = doc, size, start + first
                        if places.setdefault((key, part), here) != here:
                            later.setdefault((doc, size), []).append((start + first, start + first + len(part)))
        rows = [(*at, 0, anchor, run) for (anchor, run), at in places.items()]
        for (doc, size), spans in later.items():
            rows += [(doc, size, a, b - a, doc * 31 + a, None) for a, b in merged_spans(spans)]
        for at in range(0, len(rows), 50_000):
            yield _batch(rows[at : at + 50_000], names)


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same positions; touching ones are joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            if b > out[-1][1]:
                out[-1] = out[-1][0], b
        else:
            out.append((a, b))
    return out


Run = tuple[int, int, int, bytes]  # document, its size, start in it, text


def later_windows(
    runs: list[Run], seen: list[np.ndarray], more: bool = False
) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
    """Spans of windows that repeat an earlier one of ``runs`` or one of the sorted arrays ``seen``; and, if ``more``
    runs follow, the windows that don't, sorted. Runs come in order of document and start."""
    text = np.frombuffer(b"".join(r[3] for r in runs), np.uint8)
    sizes = np.array([len(r[3]) for r in runs])
    offsets = np.cumsum(sizes) - sizes
    at = np.arange(len(text))
    starts = at + MATCH <= np.repeat(offsets + sizes, sizes)
    order = suffix_array(text)
    group = np.flatnonzero(common_prefixes(text, order)[order] < MATCH)
    first = np.minimum.reduceat(np.where(starts[order], order, len(text)), group)
    first = np.repeat(first, np.diff(np.append(group, len(text))))
    removed = np.zeros(len(text), bool)
    removed[order] = starts[order] & (first < order)
    kept = order[starts[order] & ~removed[order]]
    windows = np.empty(0, f"S{MATCH}")
    if seen or more:
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, MATCH)[kept])
        windows = windows.reshape(-1).view(f"S{MATCH}")
        new = np.ones(len(kept), bool)
        for known in seen:
            place = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            new &= known[place] != windows
        # Copies of a window that is known from before are later ones already; its first place here is too.
        removed[kept[~new]] = True
        windows = windows[new]
    edge = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    spans = []
    for a, b in edge.reshape(-1, 2).tolist():
        i = int(np.searchsorted(offsets, a, side="right")) - 1
        doc, size, start, _ = runs[i]
        spans.append((doc, size, start + a - int(offsets[i]), b - a + MATCH - 1))
    return spans, windows


def _find_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from runs in order of anchor, document and start."""
    names = ["doc_id", "size", "start", "length"]
    spans: list[tuple[int, int, int, int]] = []
    block: list[Run] = []  # runs of anchors that have different texts around them
    group: dict[bytes, Run] = {}  # different runs of the current anchor, each at its first place
    seen: list[np.ndarray] = []
    block_size = group_size = 0
    current: int | None = None

    def close_group() -> None:
        nonlocal block_size, group_size
        if seen:
            spans.extend(later_windows([*group.values()], seen)[0])
        elif len(group) > 1:
            block.extend(group.values())
            block_size += group_size
        group.clear()
        seen.clear()
        group_size = 0

    for batch in batches:
        for doc, size, start, length, anchor, run in zip(*(batch.column(c).to_pylist() for c in range(6))):
            if run is None:
                spans.append((doc, size, start, length))
                continue
            if anchor != current:
                if group:
                    close_group()
                current = anchor
                if block_size > BLOCK_BYTES:
                    spans.extend(later_windows(block, [])[0])
                    block.clear()
                    block_size = 0
            first = group.setdefault(run, (doc, size, start, run))
            if first[:3] != (doc, size, start):
                spans.append((doc, size, start, len(run)))
            elif first[3] is run:
                group_size += len(run)
            if group_size > BLOCK_BYTES:
                found, windows = later_windows([*group.values()], seen, more=True)
                spans.extend(found)
                if len(windows):
                    seen.append(windows)
                group.clear()
                group_size = 0
        if len(spans) > 50_000:
            yield _batch(spans, names)
            spans = []
    if group:
        close_group()
    if block:
        spans.extend(later_windows(block, [])[0])
    yield _batch(spans, names)


def with_repeats(
    docs: DataFrame, use: Callable[[str, list[tuple[int, int]]], tuple], schema: str, types: list[Any]
) -> DataFrame:
    """``use(text, spans)`` for every document (``doc_id``, ``text``), with the byte spans to remove from it."""
    ship_package(docs.sparkSession)
    names = [f.split()[0] for f in schema.split(", ")]
    comparable = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= MATCH))
    runs = (
        comparable.mapInArrow(_list_runs, _RUN + ", salt long")
        .repartition("anchor", F.greatest("salt", F.lit(0)))
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeated_anchors, _RUN)
    )
    # A node to split comes as a negative place of its anchor, which takes less room than a column of its own.
    marked = F.concat(F.array("place"), F.transform("nodes", lambda n: -n))
    by_doc = (
        runs.join(anchors_to_split(comparable), "anchor", "left")
        .select("doc_id", "anchor", F.explode(F.coalesce(marked, F.array("place"))).alias("place"))
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"), F.collect_list("anchor").alias("anchors"))
    )
    # Both joins keep all texts, so that they can read the same shuffled copy of them.
    shared = docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "places", "anchors")
    sharded = (
        shared.mapInArrow(_cut_runs, _TEXT_RUN)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
    )
    spans = sharded.mapInArrow(_find_later, _SPAN)
    cuts = spans.groupBy("doc_id").agg(F.collect_list(F.struct("size", "start", "length")).alias("spans"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                size = len(text.encode()) if found else 0
                own = [(s["start"], s["start"] + s["length"]) for s in found or [] if s["size"] == size]
                rows.append(use(text, merged_spans(own)))
            columns = list(zip(*rows)) or [[]] * len(types)
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["doc_id", *names])

    joined = docs.join(cuts, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(apply, "doc_id long, " + schema)


def _kept(text: str, spans: list[tuple[int, int]]) -> tuple[bytes, bytes]:
    data = text.encode()
    edges = [0, *(x for s in spans for x in s), len(data)]
    return data, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes that stay.

    NULL texts are empty, and texts shorter than ``MATCH`` bytes stay whole, as do those with a NULL id. Ids should be
    unique: rows that repeat an id and its text are one document that is listed several times, and don't remove each
    other. Other columns are ignored; an empty table gives no rows.
    """

    def report(text: str, spans: list[tuple[int, int]]) -> tuple:
        data, kept = _kept(text, spans)
        return len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return with_repeats(_texts(docs, id_col, text_col), report, schema, [pa.int64(), pa.int64(), pa.int64(), pa.string()])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shortened texts and all other columns as they are; ids must be unique.

    Where a cut leaves part of a character at its edge, that part goes too. Texts of which nothing is left are empty.
    """

    def shorten(text: str, spans: list[tuple[int, int]]) -> tuple:
        return ((_kept(text, spans)[1].decode(errors="ignore") if spans else text),)

    cut = with_repeats(_texts(docs, id_col, text_col), shorten, "kept_text string", [pa.string()])
    renamed = cut.select(F.col("doc_id").alias("_id"), F.col("kept_text").alias("_text"))
    joined = docs.drop(text_col).join(renamed, F.col(id_col).eqNullSafe(F.col("_id")))
    return joined.select(*(F.col("_text").alias(c) if c == text_col else F.col(c) for c in docs.columns))
