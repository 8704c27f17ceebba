"""Runs of repeated words: stretches of a text that say the same few words again and again.

A run is a stretch of consecutive words with a smallest period q (words q apart are
equal) that no neighbouring word continues. Only runs that repeat their period four
times and hold six words or more are reported.

Runs come from classes of equal beginnings. Neighbours in a text's suffix order are
joined by falling length of their common beginning, as Kruskal's method joins edges by
weight, with the positions of each class kept in order. Two positions p < r that become
neighbours in their class when ``common`` words are equal start a stretch of period r - p;
it is a run when the word before p doesn't continue it. The first such neighbours are the
smallest period apart, so no run is found under a multiple of its period.

Most of a text can't lie in a run and is set aside first, by whole arrays: each five words
of a run stand in it twice, so only stretches where every five words come again are sorted.

Null and empty texts have no words and no runs. Runs never cross texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.fingerprints import Words, blocks, mix, running_sums, span_hashes, text_bytes
from solarfleet.llm.suffix_trees import covered

LEAST_WORDS, LEAST_REPEATS = 6, 4
"""Words that a run holds at least, and how often it repeats its period at least."""

COMMON = 5
"""Words that the beginnings of a run's first two periods share, at least, under these limits."""

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _twice(keys: np.ndarray) -> np.ndarray:
    """Which values stand in ``keys`` more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def repetitive_stretches(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, and the number of the stretch that each belongs to.

    Keeps the places whose next words come again, first in the text, then in what is left around them.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(texts[:-COMMON + 1] == texts[COMMON - 1:])
    hashes = span_hashes(running_sums(words), at, at + COMMON)
    stretch = texts[at]
    for _ in range(3):
        again = _twice(mix(hashes ^ mix(stretch.astype(np.uint64) + np.uint64(1))))
        at, hashes = at[again], hashes[again]
        stretch = np.cumsum(np.diff(at, prepend=-9) != 1)  # places end five words before their text, so stretches do too
    places = np.flatnonzero(covered(at, COMMON, len(words)))
    new = (np.diff(places, prepend=-9) != 1) | (np.diff(texts[places], prepend=-1) != 0)
    return places, np.cumsum(new)


def suffix_order(words: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """Suffixes of all stretches in order, those of one stretch together, by doubling their compared length."""
    _, rank = np.unique(words, return_inverse=True)
    _, rank = np.unique(stretches * (len(words) + 1) + rank, return_inverse=True)
    ends = np.searchsorted(stretches, stretches, side="right")
    step, places = 1, np.arange(len(words))
    while True:
        after = np.where(places + step < ends, rank[np.minimum(places + step, len(words) - 1)] + 1, 0)
        key = rank * (len(words) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if rank[order[-1]] == len(words) - 1:
            return order
        step *= 2


def common_lengths(words: np.ndarray, left: np.ndarray, right: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """How many words are equal from ``left`` and ``right`` on, up to ``longest``."""
    sums = running_sums(words)
    least, most = np.zeros(len(left), dtype=np.int64), longest.copy()
    while (least < most).any():
        middle = (least + most + 1) // 2
        same = span_hashes(sums, left, left + middle) == span_hashes(sums, right, right + middle)
        least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
    return least


def runs_of(words: np.ndarray, stretches: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in the given stretches of words."""
    if not len(words):
        return []
    order = suffix_order(words, stretches)
    left, right = order[:-1], order[1:]
    together = stretches[left] == stretches[right]
    left, right = left[together], right[together]
    ends = np.searchsorted(stretches, stretches, side="right")
    common = common_lengths(words, left, right, np.minimum(ends[left] - left, ends[right] - right))
    falling = np.argsort(-common, kind="stable")
    falling = falling[common[falling] >= COMMON]
    first = np.diff(stretches, prepend=stretches[0] - 1) != 0
    value, first = words.tolist(), first.tolist()
    owner, classes, found = list(range(len(words))), {}, []

    def root(place: int) -> int:
        while owner[place] != place:
            owner[place] = owner[owner[place]]
            place = owner[place]
        return place

    def meet(p: int, r: int, equal: int) -> None:
        period = r - p
        length = period + equal
        if length >= LEAST_REPEATS * period and length >= LEAST_WORDS and (first[p] or value[p - 1] != value[r - 1]):
            found.append((p, length, period))

    for a, b, equal in zip(left[falling].tolist(), right[falling].tolist(), common[falling].tolist()):
        a, b = root(a), root(b)
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        owner[b] = a
        slots = [bisect_left(large, p) for p in small]
        last = len(small) - 1
        for n, (p, slot) in enumerate(zip(small, slots)):
            if slot and (not n or slots[n - 1] != slot):
                meet(large[slot - 1], p, equal)
            if slot < len(large) and (n == last or slots[n + 1] != slot):
                meet(p, large[slot], equal)
        for p, slot in zip(reversed(small), reversed(slots)):
            large.insert(slot, p)
        classes[a] = large
    return found


def with_runs(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, ``runs`` and ``collapsed`` of every document.

    ``runs`` holds start (number of a word, from 0), length and period, by start, then
    period. ``collapsed`` is the text with each run cut to its first period: a word goes
    when any run holds it after that run's first period; the others are joined by one space.
    Each row is handled by itself, so null and repeated ids stay as they are.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            words = Words(data, offsets)
            hashes = words.hashes(data)
            places, stretches = repetitive_stretches(hashes, words.texts)
            found = np.array(runs_of(hashes[places], stretches), dtype=np.int64).reshape(-1, 3)
            start, length, period = places[found[:, 0]], found[:, 1], found[:, 2]
            order = np.lexsort((period, start))
            start, length, period = start[order], length[order], period[order]
            change = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            stay = np.cumsum(change[:-1]) == 0
            text = words.texts[start]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], length, period)], ["start", "length", "period"])
            first_run = np.searchsorted(text, np.arange(len(block) + 1))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(first_run, pa.int32()), runs),
                 pa.array(words.joined(data, stay), pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: first, then smallest period) and digests.

    ``runs_sha256`` is over a line ``start,length,period`` for each run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws("", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
