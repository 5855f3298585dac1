"""Range asymmetric numeral coding of token ids, vectorised over interleaved lanes.

One *segment* of ids is coded with one static frequency table. The ids are cut
into blocks of equal length; a block is dealt over ``LANES`` coder states whose
32-bit words go to one stream. Layout of a coded segment (little-endian):

=============  =======================================================
field          content
=============  =======================================================
header         magic ``TRNS``, version, ids, blocks, steps per lane, symbols, table bytes
table          compressed: used ids, then their frequencies (sum ``2**PRECISION``)
directory      per block: first word of its stream, CRC-32 of its ids
checkpoints    per block: the ``LANES`` states to start decoding from
words          the streams of all blocks, one after another
=============  =======================================================

A reader needs the table and one directory entry to decode any block alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 64
BLOCK = 65_536
PRECISION = 20
LOW = np.uint64(1 << 31)
_MASK = np.uint64((1 << PRECISION) - 1)
_P, _WORD = np.uint64(PRECISION), np.uint64(32)
_HEADER = struct.Struct("<4sHQIIII")
_MAGIC, _VERSION = b"TRNS", 1


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts of used symbols scaled to sum to ``2**PRECISION``, each at least 1."""
    total = 1 << PRECISION
    if len(counts) > total // 2:
        raise ValueError(f"{len(counts)} distinct ids are too many for {PRECISION}-bit frequencies")
    scaled = np.maximum(1, (counts.astype(np.float64) * (total - len(counts)) / counts.sum()).astype(np.int64))
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled.astype(np.uint64)


def encode(ids: np.ndarray) -> bytes:
    """Code a segment of unsigned 32-bit ids; an empty segment is a header alone."""
    n = len(ids)
    if n == 0:
        return _HEADER.pack(_MAGIC, _VERSION, 0, 0, 0, 0, 0)
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    freq = frequencies(counts[used])
    cum = np.cumsum(freq) - freq
    symbol_of = np.zeros(len(counts), np.uint32)
    symbol_of[used] = np.arange(len(used), dtype=np.uint32)
    blocks = -(-n // BLOCK)
    steps = -(-n // (blocks * LANES))
    grid = np.full(blocks * steps * LANES, np.argmax(freq), np.uint32)
    grid[:n] = symbol_of[ids]
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    words = np.empty(grid.shape, np.uint32)
    sent = np.empty(grid.shape, bool)
    state = np.full((blocks, LANES), LOW, np.uint64)
    room = np.uint64(63 - PRECISION)
    for t in range(steps - 1, -1, -1):
        f = freq[grid[t]]
        full = state >= (f << room)
        words[t] = state
        sent[t] = full
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << _P) + (state - whole * f) + cum[grid[t]]
    in_order = sent.transpose(1, 0, 2)
    stream = words.transpose(1, 0, 2)[in_order]
    sizes = in_order.sum(axis=(1, 2))
    size = steps * LANES
    sums = [zlib.crc32(ids[b * size : (b + 1) * size].astype("<u4").tobytes()) for b in range(blocks)]
    table = zlib.compress(np.concatenate([np.diff(used, prepend=0), freq]).astype("<u4").tobytes(), 6)
    return b"".join(
        [
            _HEADER.pack(_MAGIC, _VERSION, n, blocks, steps, len(used), len(table)),
            table,
            np.column_stack([np.cumsum(sizes) - sizes, sums]).astype("<u4").tobytes(),
            state.astype("<u8").tobytes(),
            stream.astype("<u4").tobytes(),
        ]
    )


def decode(coded: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` to ``last`` (exclusive; all by default) of a coded segment.

    Raises ``ValueError`` when the data is not a coded segment or a block's checksum differs.
    """
    magic, version, n, blocks, steps, symbols, table_size = _HEADER.unpack_from(coded)
    if (magic, version) != (_MAGIC, _VERSION):
        raise ValueError("not a coded token segment")
    last = blocks if last is None else min(last, blocks)
    if n == 0 or first >= last:
        return np.empty(0, np.uint32)
    at = _HEADER.size
    table = np.frombuffer(zlib.decompress(coded[at : at + table_size]), "<u4")
    used, freq = np.cumsum(table[:symbols]).astype(np.uint32), table[symbols:].astype(np.uint64)
    cum = np.cumsum(freq) - freq
    symbol_at = np.repeat(np.arange(symbols, dtype=np.uint32), freq.astype(np.int64))
    at += table_size
    directory = np.frombuffer(coded, "<u4", blocks * 2, at).reshape(blocks, 2)
    at += directory.nbytes
    state = np.frombuffer(coded, "<u8", blocks * LANES, at).reshape(blocks, LANES)[first:last].astype(np.uint64)
    words = np.frombuffer(coded, "<u4", offset=at + blocks * LANES * 8)
    words = np.append(words, np.uint32(0)).astype(np.uint64)  # a last word for lanes that read none
    position = directory[first:last, 0].astype(np.int64)
    out = np.empty((steps, last - first, LANES), np.uint32)
    for t in range(steps):
        slot = state & _MASK
        symbol = symbol_at[slot]
        out[t] = symbol
        state = freq[symbol] * (state >> _P) + slot - cum[symbol]
        short = state < LOW
        rank = np.cumsum(short, axis=1)
        source = np.where(short, position[:, None] + rank - 1, len(words) - 1)
        state = np.where(short, (state << _WORD) | words[source], state)
        position += rank[:, -1]
    if (state != LOW).any():  # where every encoder state began
        raise ValueError("a coded token segment is damaged")
    size = steps * LANES
    ids = used[out.transpose(1, 0, 2).reshape(-1)][: n - first * size]
    for b in range(last - first):
        if zlib.crc32(ids[b * size : (b + 1) * size].astype("<u4").tobytes()) != directory[first + b, 1]:
            raise ValueError(f"block {first + b} of a coded token segment is damaged")
    return ids
