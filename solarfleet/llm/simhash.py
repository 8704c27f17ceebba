"""Documents whose SimHash fingerprints differ in a few bits, and the groups they form.

Each bit of a fingerprint is the majority among the hashes of the text's word shingles.
Near fingerprints are found by joining a binary trie with itself: pairs of nodes are
walked down together, each pair carries the bits that already differ, and a pair with more
than the allowed number goes with all that lies below it.

The trie is cut into groups that tasks walk on their own. Fingerprints that differ in three
bits are equal in one of four quarters at least, so each stands in four tries, each with
another quarter in front, and a group is what shares that quarter. A group that is too
large for a task is cut again in the same way by its other bits, as often as it takes;
after three cuts no more than 2**27 different fingerprints can be left in one.

Equal fingerprints are one row from the start. A task returns no more links than connect
what is connected, so links grow with fingerprints, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.components import connected_components
from solarfleet.llm.fingerprints import Words, blocks, text_bytes
from solarfleet.llm.forest import Forest, pairs_between
from solarfleet.llm.grouping import group_starts, whole_groups
from solarfleet.llm.hot_keys import with_facts
from solarfleet.llm.jaccard_join import lower_case
from solarfleet.llm.storage import written

NEAR = 3
"""Bits in which linked fingerprints may differ; the cut into quarters holds for this number."""

GROUP_ROWS = 500_000
"""Fingerprints that one task walks as a group, if cutting can bring it down to that."""

WIDTHS = (64, 48, 36, 27)
"""Bits that are still open before each cut and after the last."""

SEED = 42
PAIRS = 500_000
"""Pairs of nodes, or of fingerprints, that are held at once."""


def fingerprint(text: bytes, starts: list[int], ends: list[int]) -> int:
    """Majority of each bit among the XXH64 values of the given spans; a tie is 0."""
    ones = np.zeros(64, dtype=np.int64)
    for n in range(0, len(starts), 1 << 16):
        spans = zip(starts[n:n + (1 << 16)], ends[n:n + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and ``fingerprint`` (a long) of every document; 0 for texts that are null or have no words.

    Shingles are ``words`` neighbouring words with a single space between them, repeats
    included, A-Z in lower case; a text with fewer words is one shingle.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            data = lower_case(data)
            found = Words(data, offsets)
            lengths, prints = found.ends - found.starts, []
            for text, first, last in zip(found.joined(data, np.ones(len(lengths), dtype=bool)), found.first, found.first[1:]):
                ends = np.cumsum(lengths[first:last] + 1) - 1
                starts = ends - lengths[first:last]
                shingles = max(last - first - words + 1, min(last - first, 1))
                prints.append(fingerprint(text, starts[:shingles].tolist(), ends[min(words, last - first) - 1:].tolist() if shingles else []))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, fingerprint long")


def near_in_trie(prints: np.ndarray, open_bits: int, near: int = NEAR, small: int = 16) -> np.ndarray:
    """For sorted 64-bit fingerprints, the first row that each is connected with.

    Only fingerprints that agree in all but their last ``open_bits`` bits are compared. A
    node is a range of rows; small ones are compared row by row. Pairs whose rows are all
    connected already are left out.
    """
    forest = Forest(len(prints))
    if len(prints) < 2:
        return forest.root
    close = np.flatnonzero((np.bitwise_count(prints[1:] ^ prints[:-1]) <= near) & ((prints[1:] ^ prints[:-1]) >> np.uint64(open_bits - 1) <= 1))
    forest.link(close, close + 1)
    tops = prints >> np.uint64(open_bits - 1) >> np.uint64(1)
    start = np.flatnonzero(np.append(True, tops[1:] != tops[:-1]))
    end = np.append(start[1:], len(prints))
    waiting = [(open_bits, np.stack([start, end, start, end, np.zeros(len(start), dtype=np.int64)]))]
    while waiting:
        bits, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            waiting += [(bits, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        changes = np.append(0, np.cumsum(forest.root[1:] != forest.root[:-1]))
        a, a_end, b, b_end, _ = pairs
        joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (forest.root[a] == forest.root[b])
        pairs = pairs[:, ~joined]
        a, a_end, b, b_end, _ = pairs
        few = (a_end - a) * (b_end - b) <= (small if bits else PAIRS)
        left, right = pairs_between(a[few], b[few], (a_end - a)[few], (b_end - b)[few])
        hit = np.bitwise_count(prints[left] ^ prints[right]) <= near
        forest.link(left[hit], right[hit])
        a, a_end, b, b_end, differ = pairs = pairs[:, ~few]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(1) << np.uint64(bits - 1)
        a_cut, b_cut = (np.clip(np.searchsorted(prints, (prints[x] | bit) & ~(bit - np.uint64(1))), x, y) for x, y in ((a, a_end), (b, b_end)))
        apart = a != b
        below = np.concatenate([np.stack([a, a_cut, b, b_cut, differ]), np.stack([a_cut, a_end, b_cut, b_end, differ]),
                                np.stack([a, a_cut, b_cut, b_end, differ + 1]),
                                np.stack([a_cut, a_end, b, b_cut, differ + 1])[:, apart]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= near)]
        if below.shape[1]:
            waiting.append((bits - 1, below))
    return forest.root


def _cut(rows: DataFrame, level: int) -> DataFrame:
    """Each row four times, once with each quarter of its open bits in front: trie, bits, fingerprint."""
    width, quarter = WIDTHS[level], WIDTHS[level] // 4
    mask = (1 << width) - 1 if width < 64 else -1
    turned = F.expr(f"(shiftleft(bits & {mask}L, turn * {quarter}) | shiftrightunsigned(bits & {mask}L, {width} - turn * {quarter})) & {mask}L | (bits & {~mask}L)")
    return (rows.withColumn("turn", F.explode(F.array(*map(F.lit, range(4)))))
            .select((F.col("trie") * 4 + F.col("turn")).alias("trie"), turned.alias("bits"), "fingerprint"))


def _walk(open_bits: int):
    """Walk the groups of a sorted partition, whole groups at a time."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["trie", "front"]):
            cuts = [*group_starts(table, ["trie"]), table.num_rows]
            bits, prints = (table.column(c).to_numpy() for c in ("bits", "fingerprint"))
            for start, end in zip(cuts, cuts[1:]):
                order = start + np.argsort(bits[start:end].view(np.uint64))
                root = near_in_trie(bits[order].view(np.uint64), open_bits)
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(prints[order[linked]]), pa.array(prints[order[root[linked]]])], ["a", "b"])

    return walk


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the given distinct fingerprints that differ in three bits or fewer."""
    rows, found = prints.select(F.lit(0).cast("long").alias("trie"), F.col("fingerprint").alias("bits"), "fingerprint"), []
    for level in range(3):
        left = WIDTHS[level + 1]
        rows = _cut(rows, level).withColumn("front", F.shiftrightunsigned("bits", left))
        sizes = rows.groupBy("trie", "front").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS)
        large = written(sizes.select("trie", "front"), "large_trie_groups") if level < 2 else None
        more = large is not None and bool(large.take(1))
        small = rows.join(large, ["trie", "front"], "left_anti") if more else rows
        found.append(small.repartition("trie", "front").sortWithinPartitions("trie", "front").mapInArrow(_walk(left), "a long, b long"))
        if not more:
            break
        rows = rows.join(large, ["trie", "front"], "left_semi").drop("front")
    links = found[0]
    for more_links in found[1:]:
        links = links.unionByName(more_links)
    return links


def near_documents(documents: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included; rows with a null doc_id link others and get theirs, or null if all are null.
    """
    prints = written(with_fingerprints(documents, words), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "fingerprint_classes")
    found = connected_components(near_links(classes.select("fingerprint"))).withColumnRenamed("id", "fingerprint")
    placed = classes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    facts = written(placed.join(smallest, "component").select("fingerprint", "component_id", "n"), "fingerprint_components")
    return with_facts(prints, facts, "fingerprint", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
