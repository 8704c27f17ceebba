"""Removal of lines that a document shares, in order, with an earlier one.

Documents that overlap are found through the blocks they share: the shortest runs of
lines that are long enough to go. Each block names one partner, the first document that
holds it, so a block in very many documents costs no more than a row for each, and none
is missed. The two documents' shared lines are aligned by patience diff: lines that are
rare in both (found once in each) anchor the alignment, and the gaps between anchors are
aligned in the same way; a gap without anchors is aligned by a longest common subsequence.
Runs of aligned lines that follow each other in both documents are common blocks, and
blocks long enough go from the later document. An alignment keeps one order, so blocks
that stand in another order are then looked up by their hashes.

Earlier means a smaller doc_id. Blank lines are neither compared nor removed. A null text
stays null, a text without shared lines as it is; a text of which all lines go is empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from solarfleet.llm.fingerprints import Words, blocks, running_sums, span_hashes, text_bytes

LEAST_BYTES = 100
"""Bytes of text that a common block holds at least."""

_LINE_END = np.zeros(256, dtype=bool)
_LINE_END[ord("\n")] = True


def _lines(documents: DataFrame) -> DataFrame:
    """A row for each non-blank line: hash, document, number among its non-blank lines and length in bytes."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            found = Words(data, offsets, _LINE_END)
            number = np.arange(len(found.starts)) - found.first[found.texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hashes(data).view(np.int64)), block.column("doc_id").take(pa.array(found.texts)),
                 pa.array(number.astype(np.int32)), pa.array((found.ends - found.starts).astype(np.int32))], ["line", "doc_id", "number", "size"])

    return documents.select("doc_id", "text").mapInArrow(lines, "line long, doc_id long, number int, size int")


def least_blocks(lines: np.ndarray, sizes: np.ndarray, runs: np.ndarray, least_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first place and end of the shortest blocks of ``least_bytes`` that start or end at each line.

    ``runs`` numbers the runs of lines that a block can't leave. Every line of a longer
    block lies in one of these, and equal longer blocks consist of equal ones.
    """
    least_bytes = max(least_bytes, 1)
    here, total = np.arange(len(lines)), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    starts = np.concatenate([here, np.searchsorted(total, total[1:] - least_bytes, "right") - 1])
    ends = np.concatenate([np.searchsorted(total, total[:-1] + least_bytes), here + 1])
    inside = np.flatnonzero((starts >= 0) & (ends <= len(lines)))
    inside = inside[runs[starts[inside]] == runs[ends[inside] - 1]]
    starts, ends = np.divmod(np.unique(starts[inside] * (len(lines) + 1) + ends[inside]), len(lines) + 1)
    return span_hashes(running_sums(lines), starts, ends), starts, ends


def _blocks(documents: DataFrame, least_bytes: int) -> DataFrame:
    """A row for each of the ``least_blocks`` of a document: hash and document."""

    def found_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            found = Words(data, offsets, _LINE_END)
            hashes, starts, _ = least_blocks(found.hashes(data), found.ends - found.starts, found.texts, least_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), block.column("doc_id").take(pa.array(found.texts[starts]))], ["block", "doc_id"])

    return documents.select("doc_id", "text").mapInArrow(found_blocks, "block long, doc_id long")


def _longest_rising(values: list[int]) -> list[int]:
    """Places of a longest rising subsequence."""
    tails, places, before = [], [], []
    for place, value in enumerate(values):
        pile = bisect_left(tails, value)
        before.append(places[pile - 1] if pile else -1)
        tails[pile:pile + 1], places[pile:pile + 1] = [value], [place]
    out, place = [], places[-1] if places else -1
    while place >= 0:
        out.append(place)
        place = before[place]
    return out[::-1]


def _common_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Length of a longest common subsequence of ``left`` and the first n items of ``right``, for each n.

    A row of the usual table is one integer: bit n is 0 where item n makes the length grow.
    """
    places: dict[int, int] = {}
    for n, item in enumerate(right):
        places[item] = places.get(item, 0) | 1 << n
    every = row = (1 << len(right)) - 1
    for item in left:
        same = row & places.get(item, 0)
        row = (row + same | row - same) & every
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(right) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[:len(right)].astype(np.int64))])


def longest_common(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, found by halving ``left`` so that memory stays linear."""
    pairs, waiting = [], [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        if a == b or c == d:
            continue
        if b - a == 1:
            pairs += [(a, right.index(left[a], c, d))] if left[a] in right[c:d] else []
            continue
        half = (a + b) // 2
        lengths = _common_lengths(left[a:half], right[c:d]) + _common_lengths(left[half:b][::-1], right[c:d][::-1])[::-1]
        cut = c + int(np.argmax(lengths))
        waiting += [(a, half, c, cut), (half, b, cut, d)]
    return sorted(pairs)


def patience_pairs(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Places of equal items that patience diff aligns, in order."""
    pairs, waiting = [], [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and left[a] == right[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        counts, others = Counter(left[a:b]), Counter(right[c:d])
        place = {right[n]: n for n in range(c, d) if others[right[n]] == 1}
        anchors = [(n, place[left[n]]) for n in range(a, b) if counts[left[n]] == 1 and left[n] in place]
        anchors = [anchors[n] for n in _longest_rising([y for _, y in anchors])]
        if anchors:
            pairs += anchors
            for (x, y), (z, w) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
                waiting.append((x + 1, z, y + 1, w))
        else:
            pairs += [(a + x, c + y) for x, y in longest_common(left[a:b], right[c:d])]
    return sorted(pairs)


def _numbered_blocks(lines: list[dict], least_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``least_blocks`` of some of a document's lines; a missing number ends a run."""
    line, number, size = (np.array([x[name] for x in lines], dtype=np.int64) for name in ("line", "number", "size"))
    return least_blocks(line.view(np.uint64), size, number - np.arange(len(lines)), least_bytes)


def common_lines(early: list[dict], late: list[dict], least_bytes: int) -> list[int]:
    """Numbers of the later document's lines that lie in a common block of ``least_bytes`` or more."""
    held, wanted = {x["line"] for x in early}, {x["line"] for x in late}
    early, late = [x for x in early if x["line"] in wanted], [x for x in late if x["line"] in held]
    out, block, size, last = [], [], 0, (-2, -2)
    for a, b in [*patience_pairs([x["line"] for x in early], [x["line"] for x in late]), (None, None)]:
        here = (early[a]["number"], late[b]["number"]) if a is not None else (-9, -9)
        if here != (last[0] + 1, last[1] + 1):
            out += block if size >= least_bytes else []
            block, size = [], 0
        if a is not None:
            block.append(here[1])
            size += late[b]["size"]
        last = here
    if len(out) < len(late):
        (known, _, _), (hashes, starts, ends) = (_numbered_blocks(x, least_bytes) for x in (early, late))
        same = np.isin(hashes, known)
        out += [late[n]["number"] for start, end in zip(starts[same], ends[same]) for n in range(start, end)]
    return sorted(set(out))


def shared_blocks(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """doc_id and ``removed``, numbers of the non-blank lines that an earlier document has in the same order."""
    lines = _lines(documents)
    holders = lines.groupBy("line").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    shared = lines.join(holders.select("line", "holder"), "line")
    found = _blocks(documents, least_bytes)
    firsts = found.groupBy("block").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    pairs = found.join(firsts.select("block", "holder"), "block").where("doc_id > holder").select("holder", "doc_id").distinct()
    outlines = shared.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "line", "size"))).alias("lines"))
    both = (pairs.join(outlines, "doc_id").withColumnRenamed("lines", "late")
            .join(outlines.select(F.col("doc_id").alias("holder"), F.col("lines").alias("early")), "holder").select("doc_id", "early", "late"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [common_lines(a.as_py(), b.as_py(), least_bytes) for a, b in zip(part.column("early"), part.column("late"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "removed"])

    return (both.mapInArrow(align, "doc_id long, removed array<int>").where(F.size("removed") > 0)
            .groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed")))


def without_shared_lines(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Documents with shared blocks gone from ``text``, and ``n_lines`` (non-blank, before) and ``n_removed``."""
    documents = documents.drop("n_lines", "n_removed")
    removed = shared_blocks(documents, least_bytes).select(F.col("doc_id").alias("_of"), F.col("removed").alias("_removed"))
    kept = documents.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            texts, counts = block.column("text"), Words(data, offsets, _LINE_END).counts
            out, gone = texts.to_pylist(), np.zeros(len(texts), dtype=np.int64)
            for n, numbers in enumerate(block.column("_removed").to_pylist()):
                if numbers:
                    leave, number, lines = set(numbers), -1, []
                    for line in out[n].split("\n"):
                        number += bool(line)
                        if not line or number not in leave:
                            lines.append(line)
                    out[n], gone[n] = "\n".join(lines) if any(lines) else "", len(leave)
            columns = [pa.array(out, texts.type) if name == "text" else block.column(name) for name in kept.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(gone)], [*kept.names, "n_lines", "n_removed"])

    marked = documents.join(removed, documents["doc_id"] == removed["_of"], "left").drop("_of")
    return marked.mapInArrow(cut, StructType([*kept, StructField("n_lines", LongType()), StructField("n_removed", LongType())]))
