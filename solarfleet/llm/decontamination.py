"""Benchmark items inside training documents, through a BM25 index of the items.

The items are indexed, not the documents: each word points to the items that hold it, with
its BM25 impact as a share of the item's own total, so a passage that holds a whole item
scores 1 for it. Every passage of every document is a query. Block-max WAND finds all
items above the threshold: it skips items whose bound, from the highest impacts of the
passage's words, stays below. A first bound for all passages of a block at once leaves
few to search one by one. Found items are verified by their word triples: enough of the
question, and enough of the answer (the item's last sentence), must stand in the passage.

The index is built in shards of a fixed number of items, each small enough for every task;
the documents are read once for each shard. Items longer than half a passage are indexed
in parts. Null and empty texts and items match nothing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.fingerprints import Words, blocks, running_sums, span_hashes, text_bytes

STEP = 64
"""Words between the starts of passages; a passage has twice as many."""

SHARD_ITEMS = 2_000
"""Items in an index, at most."""

LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.5
K1, B, BLOCK, RARE = 1.2, 0.75, 8, 8

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[:0x80] = True
_SEPARATOR[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = False

LEAK = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    words = Words(data, offsets, _SEPARATOR)
    return words, words.hashes(data)


def _triples(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all word triples, or of the whole when it is shorter."""
    starts = np.arange(max(len(hashes) - 2, 1 if len(hashes) else 0))
    return span_hashes(running_sums(hashes), starts, np.minimum(starts + 3, len(hashes)))


def split_item(text: str) -> tuple[str, str]:
    """An item's question and its answer: the last sentences with five words together, and all before them.

    An item that has no more than an answer is both.
    """
    parts = re.split(r"(?<=[.!?:])\s+|\n+", text.strip())
    for cut in range(len(parts) - 1, 0, -1):
        question, answer = " ".join(parts[:cut]), " ".join(parts[cut:])
        if len(re.findall(r"\w+", answer)) >= 5:
            return (question, answer) if len(re.findall(r"\w+", question)) >= 5 else (text, text)
    return text, text


class Index:
    """Impacts by word, in order of item, with the highest impact of each block of postings."""

    def __init__(self, items: list[tuple[int, str]], held_by: dict[int, int], count: int, mean_length: float):
        self.items, self.triples, parts = [], [], []
        for item_id, text in items:
            question, answer = (_words(pa.array([x]))[1] for x in split_item(text))
            hashes = _words(pa.array([text]))[1]
            for start in range(0, len(hashes), STEP):
                part = hashes[max(0, min(start, len(hashes) - STEP)):][:STEP]
                parts.append(part)
                self.items.append(item_id)
                inside = np.isin(_triples(question), _triples(part)) if len(hashes) > STEP else slice(None)
                ending = np.isin(_triples(answer), _triples(part)) if len(hashes) > STEP else slice(None)
                self.triples.append((np.unique(_triples(question)[inside]), np.unique(_triples(answer)[ending])))
        postings = defaultdict(list)
        for number, part in enumerate(parts):
            times = Counter(part.tolist())
            impact = {word: np.log(1 + (count - held_by[word] + 0.5) / (held_by[word] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(part) / mean_length)) for word, n in times.items()}
            total = sum(impact.values())
            for word, value in impact.items():
                postings[word].append((number, value / total))
        self.words = np.array(sorted(postings), dtype=np.uint64)
        self.postings = [postings[int(word)] for word in self.words]
        self.blocks = [[(row[min(n + BLOCK, len(row)) - 1][0], max(x for _, x in row[n:n + BLOCK])) for n in range(0, len(row), BLOCK)]
                       for row in self.postings]
        self.highest = np.array([max(x for _, x in row) for row in self.postings])
        self.rare = np.array([len(row) <= RARE for row in self.postings], dtype=bool)
        self.tops = np.zeros((len(self.postings), len(self.items) // BLOCK + 1), dtype=np.float32)
        for number in np.flatnonzero(~self.rare):
            for item, impact in self.postings[number]:
                self.tops[number, item // BLOCK] = max(self.tops[number, item // BLOCK], impact)
        self.tops = self.tops[~self.rare]
        self.common = np.cumsum(~self.rare) - 1
        sizes = np.where(self.rare, [*map(len, self.postings)], 0).astype(np.int64) if len(self.postings) else np.zeros(0, dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        flat = [x for row, rare in zip(self.postings, self.rare) if rare for x in row]
        self.flat_items = np.array([x for x, _ in flat], dtype=np.int64)
        self.flat_impacts = np.array([x for _, x in flat])

    def search(self, words: list[int], least: float) -> list[tuple[int, float]]:
        """All parts of items that score ``least`` or more for a set of words, by block-max WAND."""
        lists, found = [[0, 0, word] for word in words], []  # place in the postings, in the blocks, and the word
        item = lambda x: self.postings[x[2]][x[0]][0]

        def forward(x: list[int], to: int) -> bool:
            row, ends = self.postings[x[2]], self.blocks[x[2]]
            while x[1] < len(ends) and ends[x[1]][0] < to:
                x[1] += 1
                x[0] = x[1] * BLOCK
            while x[0] < len(row) and row[x[0]][0] < to:
                x[0] += 1
            return x[0] < len(row)

        while lists:
            lists.sort(key=item)
            bound, pivot = 0.0, -1
            for pivot, x in enumerate(lists):
                bound += self.highest[x[2]]
                if bound >= least:
                    break
            if bound < least:
                break
            at = item(lists[pivot])
            while pivot + 1 < len(lists) and item(lists[pivot + 1]) == at:
                pivot += 1
            near, rest = lists[:pivot + 1], lists[pivot + 1:]
            tops = []
            for x in near:
                ends, place = self.blocks[x[2]], x[1]
                while place < len(ends) and ends[place][0] < at:
                    place += 1
                tops.append(ends[place] if place < len(ends) else (np.inf, 0.0))
            if sum(top for _, top in tops) < least:
                to = min([end + 1 for end, _ in tops] + [item(x) for x in rest[:1]])
                if to == np.inf:
                    lists = rest
                    continue
            elif item(near[0]) == at:
                score = sum(self.postings[x[2]][x[0]][1] for x in near)
                if score >= least:
                    found.append((at, score))
                to = at + 1
            else:
                to = at
            lists = [x for x in near if forward(x, max(to, at))] + rest
        return found

    def leaks(self, block: pa.RecordBatch, least: float, overlap: float) -> Iterator[tuple]:
        """Verified items in the documents of a block, for each passage that holds them."""
        words, hashes = _words(block.column("text"))
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hits = np.flatnonzero(self.words[place] == hashes)
        most = words.counts // STEP + 1
        begin = np.concatenate([[0], np.cumsum(most)])
        text = words.texts[hits]
        passage = (hits - words.first[text]) // STEP
        number = begin[text] + passage
        both = np.concatenate([number, number[passage > 0] - 1]) * len(self.words) + np.concatenate([place[hits], place[hits][passage > 0]])
        passage, word = np.divmod(np.unique(both), len(self.words))
        often = ~self.rare[word]
        held = np.zeros((begin[-1], len(self.tops)), dtype=np.float32)
        held[passage[often], self.common[word[often]]] = 1
        common = held @ self.tops * np.float32(1.0001)
        rare = np.flatnonzero(self.rare[word])
        sizes = np.diff(self.first)[word[rare]]
        entry = np.repeat(self.first[word[rare]], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        key = np.repeat(passage[rare], sizes) * len(self.items) + self.flat_items[entry]
        keys, at = np.unique(key, return_inverse=True)
        reach = np.bincount(at, self.flat_impacts[entry], minlength=len(keys)) + common[keys // len(self.items), keys % len(self.items) // BLOCK]
        chosen = np.union1d(keys[reach >= least] // len(self.items), np.flatnonzero(common.max(axis=1, initial=0) >= least))
        for number in chosen.tolist():
            held = word[np.searchsorted(passage, number):np.searchsorted(passage, number, side="right")]
            for part, score in self.search(held.tolist(), least):
                n = int(np.searchsorted(begin, number, side="right") - 1)
                start = words.first[n] + (number - begin[n]) * STEP
                triples = _triples(hashes[start:min(start + 2 * STEP, words.first[n + 1])])
                shares = [float(np.isin(x, triples).mean()) if len(x) else 1.0 for x in self.triples[part]]
                if min(shares) >= overlap:
                    yield block.column("doc_id")[n].as_py(), self.items[part], float(score), *shares


def _item_words(items: DataFrame) -> DataFrame:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, hashes = _words(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("item_id").take(pa.array(found.texts)), pa.array(hashes.view(np.int64))], ["item_id", "word"])

    return items.mapInArrow(words, "item_id long, word long")


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE, overlap: float = LEAST_OVERLAP) -> DataFrame:
    """doc_id, item_id and best score and overlaps of each benchmark item that a document holds."""
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    words = _item_words(items)
    count, total = items.count(), words.count()
    found = spark.createDataFrame([], LEAK)
    shards = -(-count // SHARD_ITEMS)
    for number in range(shards if total else 0):
        inside = F.pmod(F.xxhash64("item_id"), F.lit(shards)) == number
        mine = words.where(inside).select("word").distinct()
        held_by = {row["word"] % (1 << 64): row["n"] for row in words.distinct().groupBy("word").agg(F.count("*").alias("n")).join(mine, "word").collect()}
        index = Index([tuple(row) for row in items.where(inside).orderBy("item_id", "text").collect()], held_by, count, total / count)
        if not len(index.words):
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                rows = [*shared.value.leaks(block, least, overlap)]
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], pa.int64() if n < 2 else pa.float64()) for n in range(5)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(search, LEAK))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaking = find_leaks(documents, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return documents.join(leaking, documents["doc_id"] == leaking["_leaking"], "left_anti")
