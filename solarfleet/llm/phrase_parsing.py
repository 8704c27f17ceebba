"""Removal of byte strings that occur more than once, by prefix-free parsing.

Where the hash of a few bytes meets a condition, a phrase ends, so equal passages are cut
into equal phrases wherever they stand. The corpus order of suffixes follows from two
smaller ones: suffixes are equal as far as needed when the rest of their phrase (an entry
of the dictionary) is equal, and what follows it (the parse). Repetitive text has few
distinct phrases with few distinct surroundings, so most of it is settled per phrase:

* What follows a phrase is found once in the corpus: no string that starts in the phrase
  is repeated.
* A phrase with everything that strings from it reach is found again: all are repeated.
* Else, at the edges of repeated passages, the phrase is cut into cells of a few bytes, and
  the same two questions are asked for each cell.
* The suffixes that start in cells still open are sorted by the rest of the phrase, then
  by what follows, and compared with their neighbours.

Of phrases and cells that look alike in all that strings from them reach, one stands for
all in the next step.

Strings without a phrase end nearby, as in runs of one character, are always sorted. The
orders are those of hashes, which keep equal suffixes together as the order of bytes does.

Null and empty texts lose nothing; strings never cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.fingerprints import blocks, byte_sums, span_hashes, text_bytes
from solarfleet.llm.storage import keyed_texts, own_id, written
from solarfleet.llm.suffix_trees import list_values, repeated_leaves

TRIGGER, PHRASE, CELL = 16, 64, 16
"""Bytes whose hash decides where phrases end, the mean length of a phrase, and that of a cell."""

_PLACE = "follows long, reach long, doc_id long, start int, stop int"


class Parse:
    """The phrases of a block of texts.

    ``ends`` holds where each phrase's trigger starts, ``first`` and ``last`` the outermost
    places in the phrase at which a string of ``length`` bytes starts. ``loose`` holds the
    places of strings with no phrase end in their first three quarters.
    """

    def __init__(self, texts: pa.Array, length: int):
        data, self.offsets = text_bytes(texts)
        self.length, self.follow = length, length // 4
        self.sums = byte_sums(data)
        places = np.arange(max(len(data) - TRIGGER + 1, 0))
        ends = np.flatnonzero(span_hashes(self.sums, places, places + TRIGGER) % np.uint64(PHRASE) == 0)
        text = np.searchsorted(self.offsets, ends, side="right") - 1
        inside = ends + TRIGGER <= self.offsets[text + 1]
        ends, text = ends[inside], text[inside]
        before = np.concatenate([[-1], ends[:-1]])[:len(ends)]
        first = np.maximum(np.maximum(before + 1, self.offsets[text]), ends - (length - self.follow))
        last = np.minimum(ends, self.offsets[text + 1] - length)
        used = first <= last
        self.ends, self.texts, self.first, self.last = ends[used], text[used], first[used], last[used]
        free = np.zeros(len(data) + 1, dtype=np.int64)
        sizes = np.diff(self.offsets)
        np.add.at(free, self.offsets[:-1][sizes >= length], 1)
        np.add.at(free, (self.offsets[1:] - length + 1)[sizes >= length], -1)
        np.add.at(free, self.first, -1)
        np.add.at(free, self.last + 1, 1)
        self.loose = np.flatnonzero(np.cumsum(free[:-1]) > 0)


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    """Each phrase's place, with hashes of what follows it and of all that strings from it reach."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            parse = Parse(block.column("text"), length)
            yield _place_rows(block, parse, span_hashes(parse.sums, parse.ends, parse.ends + parse.follow), parse.first, parse.last)

    return texts.mapInArrow(phrases, _PLACE)


def _suffix_rows(block: pa.RecordBatch, parse: Parse, at: np.ndarray, border: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(parse.offsets, at, side="right") - 1
    columns = [span_hashes(parse.sums, at, border).view(np.int64), span_hashes(parse.sums, border, at + parse.length).view(np.int64)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), block.column("doc_id").take(pa.array(text)),
                                       pa.array((at - parse.offsets[text]).astype(np.int32))], ["first", "rest", "doc_id", "at"])


_SUFFIX = "first long, rest long, doc_id long, at int"


def _loose_suffixes(texts: DataFrame, length: int) -> DataFrame:
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            parse = Parse(block.column("text"), length)
            yield _suffix_rows(block, parse, parse.loose, parse.loose + length // 2)

    return texts.mapInArrow(suffixes, _SUFFIX)


def _steps(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from ``first`` to ``last``, and the range of each."""
    sizes = last - first + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owner)), owner


def _place_rows(block: pa.RecordBatch, parse: Parse, follows: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(parse.offsets, first, side="right") - 1
    reach = span_hashes(parse.sums, first, last + parse.length)
    places = [(x - parse.offsets[text]).astype(np.int32) for x in (first, last)]
    return pa.RecordBatch.from_arrays([pa.array(follows.view(np.int64)), pa.array(reach.view(np.int64)), block.column("doc_id").take(pa.array(text)),
                                       *map(pa.array, places)], ["follows", "reach", "doc_id", "start", "stop"])


def _cells(marked: DataFrame, length: int) -> DataFrame:
    """The cells of the phrases listed in ``edges`` by their last places, counted back from each phrase's end."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            parse = Parse(block.column("text"), length)
            stop, text = list_values(block.column("edges"))
            chosen = np.flatnonzero(np.isin(parse.last, stop + parse.offsets[text]))
            ends, first, last = parse.ends[chosen], parse.first[chosen], parse.last[chosen]
            number, owner = _steps((ends - last) // CELL, (ends - first) // CELL)
            high = ends[owner] - number * CELL
            low = high - CELL + 1
            yield _place_rows(block, parse, span_hashes(parse.sums, high, low + length), np.maximum(low, first[owner]), np.minimum(high, last[owner]))

    return marked.mapInArrow(cells, _PLACE)


def _edge_suffixes(marked: DataFrame, length: int) -> DataFrame:
    """The suffixes that start in the cells listed in ``edges`` by their last places."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            parse = Parse(block.column("text"), length)
            stop, text = list_values(block.column("edges"))
            stop = stop + parse.offsets[text]
            phrase = np.searchsorted(parse.last, stop)
            low = parse.ends[phrase] - (parse.ends[phrase] - stop) // CELL * CELL - CELL + 1
            at, owner = _steps(np.maximum(low, parse.first[phrase]), stop)
            yield _suffix_rows(block, parse, at, parse.ends[phrase][owner])

    return marked.mapInArrow(suffixes, _SUFFIX)


def _settle(places: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of places (phrases or cells) whose strings are all repeated, and the places still open, by document."""
    alike = places.groupBy("follows", "reach").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "stop")).alias("one"))
    various = alike.groupBy("follows").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = alike.join(various, "follows").select("one.*").groupBy("doc_id").agg(F.collect_list("stop").alias("edges"))
    whole = places.join(alike.where("copies > 1").select("follows", "reach"), ["follows", "reach"])
    return whole.select("doc_id", "start", (F.col("stop") + length).alias("end")), edges


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (binary) of every document, without repeated strings.

    A byte goes when a string of ``length`` bytes covers it that also starts elsewhere in
    the corpus, in the same text or another one. Each row is a text of its own, also where its
    doc_id is null or repeated. Copies may overlap.
    """
    texts = keyed_texts(documents)  # the joins below share one shuffle of the texts
    phrases = _phrases(texts, length)
    shared = phrases.groupBy("follows").agg(F.count("*").alias("n")).where("n > 1").select("follows")
    phrases = written(phrases.join(shared, "follows"), "phrases")
    whole, edges = _settle(phrases, length)
    more, edges = _settle(_cells(texts.join(edges, "doc_id"), length), length)
    suffixes = _edge_suffixes(texts.join(edges, "doc_id"), length).unionByName(_loose_suffixes(texts, length))
    ordered = suffixes.repartition("first", "rest").sortWithinPartitions("first", "rest")
    single = ordered.mapInArrow(repeated_leaves, "doc_id long, at int").select("doc_id", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    spans = whole.unionByName(more).unionByName(single).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            change = np.zeros(len(data) + 1, dtype=np.int64)
            for name, step in (("starts", 1), ("ends", -1)):
                at, text = list_values(block.column(name))
                np.add.at(change, at + offsets[text], step)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            borders = offsets[:-1][offsets[:-1] < len(data)]
            opens[borders] = gone[borders]
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
            kept = [data[s:e][~gone[s:e]].tobytes() for s, e in zip(offsets, offsets[1:])]
            counts = [np.diff(offsets), removed[offsets[1:]] - removed[offsets[:-1]], spans[offsets[1:]] - spans[offsets[:-1]]]
            yield pa.RecordBatch.from_arrays([block.column("own_id"), *(pa.array(x, pa.int64()) for x in counts), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc_id", "left").select(own_id(texts), "text", "starts", "ends").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def kept_digests(cleaned: DataFrame) -> DataFrame:
    """The result with SHA-256 of the kept bytes in their place."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
