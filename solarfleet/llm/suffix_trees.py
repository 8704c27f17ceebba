"""Removal of word passages that occur more than once, from subtrees of a suffix tree.

A passage of ``window`` words that starts at two places makes an inner node of the
corpus's suffix tree, at least that deep, with two leaves or more. The tree is never
built whole. Suffixes, cut after ``window`` words, are split by their first words: few
where many suffixes begin alike, so the prefixes that bound a group have whatever length
keeps the group small. Each group is sorted, which lays out its subtree's leaves in order,
and suffixes that share a deep node with a neighbour are repeated. Edges carry runs of
words as hashes, so a suffix costs a few bytes whatever its length.

Suffixes that can't be repeated never leave their task. Each passage picks the smallest
hash of its short word runs; equal passages pick equal ones, so a passage whose pick is
found once in the corpus is found once itself.

Null and empty texts have no words and lose none; passages never cross texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.fingerprints import Words, blocks, running_sums, span_hashes, text_bytes
from solarfleet.llm.storage import keyed_texts, own_id

RUN = 8
"""Words in the short runs that passages pick from, and on the first edge of the tree."""

_LAST = np.uint64((1 << 64) - 1)


def sliding(values: np.ndarray, width: int, pick: Callable = np.minimum) -> np.ndarray:
    """``pick`` of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class Passages:
    """All windows of a block of texts, by the word that each starts at."""

    def __init__(self, texts: pa.Array, window: int):
        self.window, self.runs = window, window - RUN + 1
        self.data, offsets = text_bytes(texts)
        self.words = Words(self.data, offsets)
        total = len(self.words.starts)
        self.sums = running_sums(self.words.hashes(self.data))
        end = self.words.first[self.words.texts + 1] if total else np.zeros(0, dtype=np.int64)
        left = end - np.arange(total)
        self.whole = left >= window
        self.run_hashes = np.full(total, _LAST)
        at = np.flatnonzero(left >= RUN)
        self.run_hashes[at] = span_hashes(self.sums, at, at + RUN) >> np.uint64(1)
        self.picks = self._over_windows(self.run_hashes)

    def _over_windows(self, values: np.ndarray) -> np.ndarray:
        return sliding(np.concatenate([values, np.full(self.runs - 1, _LAST)]), self.runs) if len(values) else values

    def picked(self) -> np.ndarray:
        """Words at which a run starts that some window picks."""
        picks = np.concatenate([np.zeros(self.runs - 1, dtype=np.uint64), np.where(self.whole, self.picks, 0)])
        return np.flatnonzero(sliding(picks, self.runs, np.maximum) == self.run_hashes) if len(self.whole) else np.zeros(0, dtype=np.int64)

    def holding(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows whose pick is the run at one of the words ``shared``."""
        marked = np.full(len(self.whole), _LAST)
        marked[shared] = self.run_hashes[shared]
        return np.flatnonzero(self.whole & (self._over_windows(marked) == self.picks))


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a span of ``length`` from one of ``starts``."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:-1]) > 0


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each."""
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists], dtype=np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values, np.repeat(np.arange(len(lists)), sizes)


def _picked_runs(documents: DataFrame, window: int) -> DataFrame:
    """A row for each picked run: its hash, document and place."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = Passages(block.column("text"), window)
            at = found.picked()
            text = found.words.texts[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.run_hashes[at].astype(np.int64)), block.column("doc_id").take(pa.array(text)),
                 pa.array((at - found.words.first[text]).astype(np.int32))], ["run", "doc_id", "at"])

    return documents.mapInArrow(runs, "run long, doc_id long, at int")


def _suffixes(marked: DataFrame, window: int) -> DataFrame:
    """Suffixes that may be repeated: hashes of their first words and of the rest, document and place."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = Passages(block.column("text"), window)
            at, text = list_values(block.column("shared"))
            starts = found.holding(found.words.first[text] + at)
            text = found.words.texts[starts]
            first, rest = span_hashes(found.sums, starts, starts + RUN), span_hashes(found.sums, starts + RUN, starts + window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64)), pa.array(rest.view(np.int64)), block.column("doc_id").take(pa.array(text)),
                 pa.array((starts - found.words.first[text]).astype(np.int32))], ["first", "rest", "doc_id", "at"])

    return marked.mapInArrow(suffixes, "first long, rest long, doc_id long, at int")


def repeated_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes in order, those that share a node of full depth with the one before or after."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        first, rest = (table.column(name).to_numpy() for name in ("first", "rest"))
        same = (first[1:] == first[:-1]) & (rest[1:] == rest[:-1])
        repeated = np.zeros(len(first), dtype=bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        new = 0 if held is None else 1
        if new and len(same):  # the row held back was returned already unless only the new rows repeat it
            repeated[0] &= not held_repeated
        at = pa.array(np.flatnonzero(repeated))
        yield pa.RecordBatch.from_arrays([table.column(name).take(at).combine_chunks() for name in ("doc_id", "at")], ["doc_id", "at"])
        held_repeated = bool(len(same) and same[-1])
        held = table.slice(len(first) - 1).to_batches()[0]


def without_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept_text`` of every document, without repeated passages.

    A word goes when it lies in a run of ``window`` words that also starts elsewhere in
    the corpus, in the same text or another one. Each row is a text of its own, also where its
    doc_id is null or repeated. Kept words are joined by one space.
    """
    texts = keyed_texts(documents)  # both joins below share one shuffle of the texts
    runs = _picked_runs(texts, window)
    shared = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    shared = runs.join(shared, "run").groupBy("doc_id").agg(F.collect_list("at").alias("shared"))
    marked = texts.join(shared, "doc_id")
    suffixes = _suffixes(marked, window).repartitionByRange("first", "rest").sortWithinPartitions("first", "rest")
    repeats = suffixes.mapInArrow(repeated_leaves, "doc_id long, at int").groupBy("doc_id").agg(F.collect_list("at").alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            words = Words(data, offsets)
            at, text = list_values(block.column("repeats"))
            gone = covered(words.first[text] + at, window, len(words.starts))
            bytes_, kept = data.tobytes(), []
            for first, last in zip(words.first, words.first[1:]):
                stay = np.flatnonzero(~gone[first:last]) + first
                kept.append(b" ".join([bytes_[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            removed = np.bincount(words.texts[gone], minlength=len(kept))
            yield pa.RecordBatch.from_arrays(
                [block.column("own_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return texts.join(repeats, "doc_id", "left").select(own_id(texts), "text", "repeats").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_digests(cleaned: DataFrame) -> DataFrame:
    """The result with SHA-256 of the kept text in place of the text."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
