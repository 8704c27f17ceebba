"""Fingerprints of words and windows, computed over whole blocks of text at once.

A text column arrives as Arrow batches. Its UTF-8 bytes lie in one buffer, so words,
lines and windows of every text in a block are found and hashed with a few array
operations instead of a loop over strings.

The hash of a span is a polynomial in a fixed odd factor, modulo 2**64, taken from
running sums: any span of any length costs the same. Equal spans have equal hashes;
different ones collide with a chance of about 2**-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Text handled at once in a task; a longer text is a block of its own."""

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(length: int) -> None:
    global _powers, _inverses
    if len(_powers) <= length:
        steps = np.full(length + 1, _FACTOR, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``values``."""
    _grow(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``, whatever stands around it."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over bytes."""
    return running_sums(_BYTE_VALUES[data])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes one after another, and where each text starts (and the last ends). Null: empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``block_bytes``, one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        numbers = (np.cumsum(sizes) - sizes) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class Words:
    """The words of a block of texts: runs of bytes that ``separators`` doesn't mark.

    ``starts`` and ``ends`` are byte positions, ``texts`` the number of the text that a
    word stands in, ``first`` the number of each text's first word (and of the end).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(data))]
        opens[borders] = inside[1:-1][borders]
        closes[borders - 1] = inside[1:-1][borders - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.texts = np.repeat(np.arange(len(offsets) - 1), self.counts)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return span_hashes(byte_sums(data), self.starts, self.ends)

    def joined(self, data: np.ndarray, stay: np.ndarray) -> list[bytes]:
        """Each text's words that ``stay`` marks, joined by one space."""
        kept = np.flatnonzero(stay)
        lengths = self.ends[kept] - self.starts[kept]
        begin = np.cumsum(lengths + 1) - lengths - 1
        out = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
        shift = np.repeat(self.starts[kept] - begin, lengths)
        to = np.arange(len(shift)) + np.repeat(np.arange(len(kept)), lengths)
        out[to] = data[to + shift]
        cuts = np.append(begin, len(out))[np.searchsorted(kept, self.first)].tolist()
        whole = out.tobytes()
        return [whole[start:max(start, end - 1)] for start, end in zip(cuts, cuts[1:])]
