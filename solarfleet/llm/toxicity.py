"""Toxicity of texts, by a support vector machine over a gapped subsequence kernel.

Two words are alike when they share letter triples in the same order, and each letter
that stands between them only lowers the weight of a triple. Spellings with inserted or
missing letters so stay near the insult they hide. A text is read as words with marks
inside them removed ("i.d-iot") and spaced letters joined ("i d i o t").

Training takes a bounded sample of labelled texts. Their words, with the share of toxic
and of clean texts that hold each, are the examples; the kernel is approximated by its
values against a set of landmark words (Nyström), on which a linear machine with squared
hinge loss is fitted. As the kernel is a product of triple weights, the fitted machine
folds into one weight per triple, so scoring a word costs a few table lookups.

A text is as toxic as its most toxic word; labelled texts turn that into a probability.
Texts without words, null ones included, score as the least toxic word would. Without
labels of both kinds every text gets the share of toxic labels (0 without any).
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from solarfleet.llm.fingerprints import SPACES, Words, blocks, running_sums, span_hashes, text_bytes

LABELLED_TEXTS = {1: 3_000, 0: 5_000}
"""Labelled texts of each kind that training takes, at most."""

SUSPECT_WORDS, OTHER_WORDS, LANDMARKS = 4_000, 16_000, 1_000
"""Words that training takes, at most: those that lean most towards toxic texts, and others by hash."""

REACH, DECAY, CLEAN_WEIGHT, SMOOTHNESS, DAMPING = 4, 0.5, 20.0, 1e-5, 0.3
SHORTEST, LONGEST_EXAMPLE = 3, 40
"""Letters of a word that counts, and of one that is learnt from."""
TOXIC = 0.7

#: Letters by byte: a to z, then the trailing bytes of other letters; 0 elsewhere. Leading bytes add nothing.
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = 27 + np.arange(64) % 36
_EDGE = 63
_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[ord("a"):ord("z") + 1] = False
_SEPARATOR[0x80:] = False
_GAPS = [(middle, last) for last in range(2, REACH + 1) for middle in range(1, last)]


class Spellings:
    """The words of a block of texts as letter symbols: ``symbols[starts[i]:ends[i]]``, of text ``texts[i]``."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
        runs = Words(data, offsets, _SEPARATOR)
        symbols = _SYMBOL[data]
        letters = np.concatenate([[0], np.cumsum(symbols > 0)])
        spaces = np.concatenate([[0], np.cumsum(SPACES[data])])
        starts, ends = letters[runs.starts], letters[runs.ends]
        size = ends - starts
        spaced = spaces[runs.starts[1:]] > spaces[runs.ends[:-1]]
        short = np.where(spaced, np.maximum(size[1:], size[:-1]) == 1, np.minimum(size[1:], size[:-1]) < 3)
        opens = np.ones(len(starts), dtype=bool)
        opens[1:] = ~short | (runs.texts[1:] != runs.texts[:-1])
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(starts)) - 1 if len(first) else first
        long = ends[last] - starts[first] >= SHORTEST
        first, last = first[long], last[long]
        self.symbols, self.starts, self.ends, self.texts = symbols[symbols > 0], starts[first], ends[last], runs.texts[first]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One place of each distinct word, and for each word the number of its distinct one."""
        hashes = span_hashes(running_sums(self.symbols.astype(np.uint64)), self.starts, self.ends)
        _, place, number = np.unique(hashes, return_index=True, return_inverse=True)
        return place, number


def _padded(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after another, each between edge marks and followed by REACH zeros; and where each starts."""
    sizes = ends - starts
    begin = np.concatenate([[0], np.cumsum(sizes + 2 + REACH)])
    out = np.zeros(begin[-1] + REACH, dtype=np.int64)
    number = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[begin[number] + 1 + step] = symbols[starts[number] + step]
    out[begin[:-1]] = out[begin[:-1] + 1 + sizes] = _EDGE
    return out, begin[:-1]


def _triples(padded: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each way to leave gaps, its weight and the triple that begins at each letter."""
    count = len(padded) - REACH
    for middle, last in _GAPS:
        third = padded[last:last + count]
        triple = (padded[:count] << 12) | (padded[middle:middle + count] << 6) | third
        yield DECAY**last, np.where(third > 0, triple, 0)


def _lengths(sizes: np.ndarray) -> np.ndarray:
    """Norm that makes the kernel independent of a word's length."""
    total = sum(DECAY ** (2 * last) * np.maximum(sizes + 2 - last, 0) for _, last in _GAPS)
    return np.sqrt(np.maximum(total, 1e-12))


@dataclass
class Model:
    """Weight of each letter triple, then what turns a text's strongest word into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def strengths(self, column: pa.Array) -> np.ndarray:
        """The strongest word of each text."""
        words = Spellings(column)
        strongest = np.full(len(column), -1.0)
        if len(words.starts):
            place, number = words.distinct()
            starts, ends = words.starts[place], words.ends[place]
            padded, begin = _padded(words.symbols, starts, ends)
            sums = np.zeros(len(padded) - REACH)
            for weight, triple in _triples(padded):
                sums += weight * self.weights[triple]
            scores = np.add.reduceat(sums, begin) / _lengths(ends - starts) + self.bias
            np.maximum.at(strongest, words.texts, np.clip(scores, -1, 2)[number])
        return strongest

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.strengths(column) + self.offset, -30, 30)))


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Spellings(block.column("text"))
        if len(words.starts):
            _, number = words.distinct()
            _, once = np.unique(words.texts * len(words.starts) + number, return_index=True)
            sizes = words.ends[once] - words.starts[once]
            once = once[sizes <= LONGEST_EXAMPLE]
            letters = words.symbols.astype(np.uint8).tobytes()
            toxic = block.column("toxic").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([letters[s:e] for s, e in zip(words.starts[once], words.ends[once])], pa.binary()),
                 pa.array(toxic[words.texts[once]].astype(np.int64))], ["word", "toxic"])


def _on_disk(rows: int, columns: int) -> np.ndarray:
    """An array in a temporary file that goes with it, for what would take most of the memory."""
    with tempfile.TemporaryFile() as file:
        return np.asarray(np.memmap(file, np.float32, "w+", shape=(rows, columns)))


def _kernel(words: list[np.ndarray], landmarks: list[np.ndarray], out: np.ndarray) -> np.ndarray:
    """Fill ``out`` with kernel values of words (rows) against landmarks (columns), a few landmarks at a time to bound memory."""
    flat = lambda part: (np.concatenate(part), np.cumsum([0, *map(len, part)])[:-1], np.cumsum([*map(len, part)]))
    for left in range(0, len(landmarks), 125):
        some = landmarks[left:left + 125]
        padded, begin = _padded(*flat(some))
        owner = np.repeat(np.arange(len(some)), np.diff(np.append(begin, len(padded) - REACH)))
        found = [*_triples(padded)]
        known = np.unique(np.concatenate([triple for _, triple in found]))
        table = np.zeros((len(known), len(some)), dtype=np.float32)
        for weight, triple in found:
            np.add.at(table, (np.searchsorted(known, triple), owner), weight)
        table /= _lengths(np.array([*map(len, some)]))
        table[known == 0] = 0
        place = np.full(1 << 18, np.searchsorted(known, 0), dtype=np.int64)
        place[known] = np.arange(len(known))
        for n in range(0, len(words), 1_000):
            part = words[n:n + 1_000]
            padded, begin = _padded(*flat(part))
            sums = np.zeros((len(padded) - REACH, len(some)), dtype=np.float32)
            for weight, triple in _triples(padded):
                sums += np.float32(weight) * table[place[triple]]
            out[n:n + 1_000, left:left + 125] = np.add.reduceat(sums, begin, axis=0) / _lengths(np.array([*map(len, part)]))[:, None]
    return out


def _fit_words(examples: pd.DataFrame, toxic: int, clean: int) -> Model:
    """A machine on words: ``toxic_texts`` and ``clean_texts`` say how many texts of each kind hold a word."""
    words = [np.frombuffer(word, dtype=np.uint8).astype(np.int64) for word in examples["word"]]
    landmarks = words[:LANDMARKS // 2] + words[-(LANDMARKS // 2):] if len(words) > LANDMARKS else words
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks, np.empty((len(landmarks), len(landmarks)), np.float32)).astype(np.float64))
    kept = values > 1e-5 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    del vectors
    kernel, to_features = _kernel(words, landmarks, _on_disk(len(words), len(landmarks))), root.astype(np.float32)
    features = _on_disk(len(words), root.shape[1] + 1)
    for n in range(0, len(words), 4_000):
        features[n:n + 4_000, :-1] = kernel[n:n + 4_000] @ to_features
    features[:, -1] = 1
    del kernel
    for_toxic = examples["toxic_texts"].to_numpy() / toxic
    for_clean = CLEAN_WEIGHT * examples["clean_texts"].to_numpy() / clean
    frequent = (for_toxic + for_clean) ** DAMPING  # else a few very common words would decide alone
    for_toxic, for_clean = for_toxic / frequent, for_clean / frequent
    ridge = np.eye(features.shape[1]) * SMOOTHNESS
    machine = np.zeros(features.shape[1])
    for _ in range(30):
        scores = np.concatenate([part @ machine for part in np.array_split(features, len(features) // 500 + 1)])  # in parts, as each is copied as doubles
        up, down = for_toxic * (scores < 1), for_clean * (scores > -1)
        square, counted = ridge.copy(), np.flatnonzero(up + down)
        for part in np.array_split(counted, len(counted) // 500 + 1):
            rows = features[part].astype(np.float64)
            square += (rows * (up + down)[part, None]).T @ rows
        new = np.linalg.solve(square, (up - down).astype(np.float32) @ features)
        if np.abs(new - machine).max() < 1e-6:
            break
        machine = new
    weights = np.zeros(1 << 18)
    for share, letters in zip(root @ machine[:-1], landmarks):
        padded, _ = _padded(letters, np.array([0]), np.array([len(letters)]))
        for weight, triple in _triples(padded):
            np.add.at(weights, triple, share * weight / _lengths(np.array([len(letters)]))[0])
    weights[0] = 0
    return Model(weights, machine[-1])


def _calibrate(model: Model, strength: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic curve from strength to the chance of a toxic label."""
    rows, curve = np.column_stack([strength, np.ones(len(strength))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (toxic - chance) - 1e-2 * curve
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
        curve += np.clip(step, -5, 5)
    model.slope, model.offset = curve


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on texts of ``documents`` (doc_id, text) with a row in ``labels`` (doc_id, toxic 0 or 1)."""
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    picked = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in LABELLED_TEXTS.items()]
    picked = F.broadcast(picked[0].unionByName(picked[1]))  # as many rows as LABELLED_TEXTS says, at most
    texts = documents.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic")
    count = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = count.get(1, 0), count.get(0, 0)
    flat = Model(np.zeros(1 << 18), -1.0, 0.0, float(np.log((toxic + 1e-9) / (clean + 1e-9))))
    if not toxic or not clean:
        return flat
    words = (texts.mapInArrow(_words_of_texts, "word binary, toxic long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts"))
             .withColumn("lean", F.col("toxic_texts") / toxic - CLEAN_WEIGHT * F.col("clean_texts") / clean))
    suspects = words.orderBy(F.desc("lean"), "word").limit(SUSPECT_WORDS)
    others = words.orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS)
    examples = suspects.unionByName(others).toPandas().drop_duplicates("word")  # one job picks both
    if examples.empty:
        return flat
    model = _fit_words(examples, toxic, clean)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(model.strengths(block.column("text"))), block.column("toxic")], ["strength", "toxic"])

    seen = texts.mapInArrow(strengths, "strength double, toxic long").toPandas()
    _calibrate(model, seen["strength"].to_numpy(), seen["toxic"].to_numpy())
    return model


def with_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents with a ``text``; other columns stay as they are."""
    known = documents.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in documents.columns if name != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(known.value.probabilities(block.column("text")))], [*kept, "toxicity"])

    documents = documents.select(*kept)
    return documents.mapInArrow(score, StructType([*documents.schema, StructField("toxicity", DoubleType())]))


def learnable(column: str = "doc_id") -> Column:
    """Whether a row's label may be learnt; a third of the rows is held out by their id."""
    return F.crc32(F.col(column).cast("string")) % 3 != 1


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.7 or more) of every document."""
    model = fit(documents, labels.where(learnable()))
    return with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", (~learnable()).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
