"""Documents whose sets of word shingles overlap almost wholly, and the groups they form.

A grouped prefix join. Each set's rarest shingles are its prefix, and two sets can only be
similar enough when their prefixes meet. Sets with the same prefix and size are one group,
which stands for its members while groups are looked up by the shingles of their prefixes;
most shingles belong to one group only and end there. Where groups meet, their members are
compared by size and by a small sketch that can rule a pair out but never wrongly. What is
left hangs together in clusters, and within a cluster the sets themselves are compared.

Meetings and clusters of any size are split into blocks, and each pair of blocks is handled
by itself, so no task grows with a group. A task returns only as many links as it takes to
connect what is connected.

Null texts and texts without words have no shingles and are linked with nothing. Texts
with fewer words than a shingle have their whole sequence as the only one. Rows that repeat
a doc_id are one document: what one of them is linked with, all are. Rows with a null doc_id
get their number of shingles and the component of equal sets, and link nothing themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.components import connected_components
from solarfleet.llm.fingerprints import Words, blocks, mix, running_sums, span_hashes, text_bytes
from solarfleet.llm.forest import Forest, pairs_between
from solarfleet.llm.grouping import group_starts, whole_groups
from solarfleet.llm.hot_keys import with_facts
from solarfleet.llm.storage import written

COUNTERS = 1 << 20
"""Counters for how many documents hold a shingle; their number is fixed, so they fit every task."""

SKETCH = 128
"""Bytes of a set's sketch: how many of its shingles fall on each of as many places, modulo 256."""

BLOCK_SETS = 4_096
"""Sets in a block of a large meeting."""

_SLICES = 16
BLOCK_SHINGLES = 1_500_000
"""Shingles in a block of a large group; a pair of blocks is compared in one task."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each text's begin (and end)."""
    data, offsets = text_bytes(texts)
    data = lower_case(data)
    found = Words(data, offsets)
    sums = running_sums(found.hashes(data))
    counts = np.where(found.counts > 0, np.maximum(found.counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = found.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = span_hashes(sums, start, np.minimum(start + words, found.first[owner + 1]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(counts)))])


def commonness(counts: np.ndarray) -> np.ndarray:
    """Numbers of documents as bytes that rise with them, by an eighth of a doubling each; the last stands for all from 4 billion on."""
    return np.minimum(8 * np.log2(1 + counts), 255).astype(np.uint8)


def shingle_counts(documents: DataFrame, words: int) -> np.ndarray:
    """For each counter, how common the shingles are that fall on it; over all documents.

    One byte each, on a scale of ``commonness``, as the driver and every task hold them all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for block in blocks(batches):
            total += np.bincount((shingle_sets(block.column("text"), words)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array([x.tobytes() for x in np.split(total, _SLICES)], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                total[number] = total.get(number, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([commonness(x).tobytes() for x in total.values()], pa.binary())], ["slice", "counts"])

    kind = "slice int, counts binary"
    rows = documents.select("text").mapInArrow(count, kind).repartition(_SLICES, "slice").mapInArrow(add, kind).collect()
    total = np.zeros((_SLICES, COUNTERS // _SLICES), dtype=np.uint8)
    for row in rows:
        total[row["slice"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return total.ravel()


def set_prefixes(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit ``digest`` of the set, its ``sketch`` and ``prefix``, its rarest shingles."""
    counts = documents.sparkSession.sparkContext.broadcast(shingle_counts(documents, words))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, first = shingle_sets(block.column("text"), words)
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((hashes, counts.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)], owner))
            length = np.where(sizes > 0, sizes + (-percent * sizes // 100) + 1, 0)
            kept = np.arange(len(owner)) - np.repeat(first[:-1], sizes) < np.repeat(length, sizes)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (hashes, mix(hashes + np.uint64(1)))]
            digest = np.stack([x[first[1:]] - x[first[:-1]] for x in sums], axis=1)
            sketch = np.bincount(owner * SKETCH + (hashes >> np.uint64(57)).astype(np.int64), minlength=len(sizes) * SKETCH).astype(np.uint8).reshape(-1, SKETCH)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([x.tobytes() for x in digest], pa.binary()),
                 pa.array([x.tobytes() for x in sketch], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(hashes[order][kept].view(np.int64)))],
                ["doc_id", "n_shingles", "digest", "sketch", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(prefixes, "doc_id long, n_shingles long, digest binary, sketch binary, prefix array<bigint>")


def _meetings(groups: DataFrame) -> DataFrame:
    """(meeting, group) of groups whose prefixes share a shingle; the same groups meet once, however many they share."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shingle"]):
            starts = group_starts(table, ["shingle"])
            ids = table.column("group").to_numpy()
            sizes = np.diff(np.append(starts, len(ids)))
            name = np.repeat(np.add.reduceat(mix(ids.view(np.uint64)), starts), sizes).view(np.int64)
            met = np.repeat(sizes > 1, sizes)
            rows = np.unique(np.stack([name[met], ids[met]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["meeting", "group"])

    entries = groups.select(F.explode("prefix").alias("shingle"), "group")
    met = entries.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(shared, "meeting long, group long").distinct()
    return met.unionByName(groups.where("members > 1").select(F.col("group").alias("meeting"), "group"))


def _in_blocks(rows: DataFrame, key: str, size: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks (first, second) that its own block belongs to.

    ``size`` has the number of ``blocks`` of each key.
    """
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (rows.join(size, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn("other", other)
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("blocks", "other"))


def _possible_pairs(sizes: np.ndarray, sketches: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of rows can be similar: similar sets differ in few shingles, and in no more on any place of their sketches."""
    away = sketches[a] - sketches[b]
    differ = np.minimum(away, -away).sum(axis=-1, dtype=np.int64)
    differ = np.maximum(differ, np.abs(sizes[a] - sizes[b]))
    return (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """id and component of sets that may be similar to others of their cluster, by sizes and sketches."""
    keyed = sets.withColumn("group", F.xxhash64("prefix", "n_shingles"))
    members = written(keyed.select(F.col("group").alias("key"), "id", "n_shingles", "sketch"), "group_members")
    groups = written(keyed.groupBy("group").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members")), "prefix_groups")
    meetings = written(_meetings(groups), "meetings")
    there = meetings.join(members, F.col("group") == F.col("key")).select("meeting", "id", "n_shingles", "sketch")
    sizes = meetings.join(groups.select("group", "members"), "group").groupBy("meeting").agg(F.ceil(F.sum("members") / BLOCK_SETS).alias("blocks"))
    keys = ["meeting", "first", "second"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 20_000):
            starts = group_starts(table, keys)
            counts = np.diff(np.append(starts, table.num_rows))
            ids, row = np.unique(table.column("id").to_numpy(), return_inverse=True)
            held = table.column("n_shingles").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)
            forest = Forest(len(ids))
            few = counts <= 32
            for part in np.array_split(np.flatnonzero(few), 1 + int((counts[few] ** 2).sum()) // 200_000):
                a, b = pairs_between(starts[part], starts[part], counts[part], counts[part])
                a, b = a[a < b], b[a < b]
                possible = _possible_pairs(held, sketches, a, b, percent)
                forest.link(row[a[possible]], row[b[possible]])
            for start, count in zip(starts[~few], counts[~few]):
                rows = np.arange(start, start + count)
                for one in rows:
                    apart = rows[forest.root[row[rows]] != forest.root[row[one]]]
                    if not len(apart):
                        if (forest.root[row[rows]] == forest.root[row[one]]).all():
                            break
                        continue
                    near = apart[_possible_pairs(held, sketches, apart, np.full(len(apart), one), percent)]
                    forest.link(row[near], np.full(len(near), row[one]))
            linked = np.flatnonzero(forest.root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[forest.root[linked]])], ["a", "b"])

    found = _in_blocks(there, "meeting", sizes).select(*keys, "id", "n_shingles", "sketch")
    return connected_components(found.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "a long, b long"))


def _links_between(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two blocks, as few as it takes."""
    rows = pd.concat([left, right]) if left is not right else left
    ids = rows["id"].to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"]]
    sizes = np.array([*map(len, sets)])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    group, links, held = np.arange(len(ids)), [], np.zeros(len(values), dtype=np.int64)
    for n in range(len(left) if left is not right else len(ids)):
        if (group == group[n]).all():
            continue
        mine = places[begin[n]:begin[n + 1]]
        held[mine] = 1
        common = np.add.reduceat(held[places], begin[:-1])
        held[mine] = 0
        similar = (100 * common >= percent * (sizes[n] + sizes - common)) & (group != group[n])
        for other in np.flatnonzero(similar):
            if group[other] != group[n]:
                links.append((int(ids[n]), int(ids[other])))
                group[group == group[other]] = group[n]
    return links


def similar_documents(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their common shingles are ``percent`` of all theirs or
    more; ``component_id`` is the smallest doc_id reachable over links.
    """
    prefixes = written(set_prefixes(documents, words, percent), "shingle_prefixes")
    same = prefixes.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    sets = prefixes.join(same.select("id"), F.col("doc_id") == F.col("id"), "left_semi").where("n_shingles > 0").withColumnRenamed("doc_id", "id")
    clusters = _clusters(sets.select("id", "n_shingles", "sketch", "prefix"), percent)
    members = written(clusters.join(sets.select("id", "n_shingles"), "id"), "clusters")
    blocks_of = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, first = shingle_sets(block.column("text"), words)
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("component"), pa.array([hashes[s:e].tobytes() for s, e in zip(first, first[1:])], pa.binary())],
                                             ["id", "component", "shingles"])

    texts = documents.select(F.col("doc_id").alias("id"), "text").join(members.select("id", "component").distinct(), "id")
    pairs = _in_blocks(texts.select("id", "component", "text").mapInArrow(shingles, "id long, component long, shingles binary"), "component", blocks_of)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["first"].iloc[0], rows["second"].iloc[0]
        left, right = rows[rows["block"] == first], rows[rows["block"] == second]
        found = _links_between(left, left if first == second else right, percent) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = pairs.groupBy("component", "first", "second").applyInPandas(compare, "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "linked")
    classes = written(same.join(found, F.col("id") == F.col("linked"), "left").select("digest", F.coalesce("component", "id").alias("component_id"), "n"), "set_classes")
    return with_facts(prefixes.select("doc_id", "digest", "n_shingles"), classes, "digest", "n").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
