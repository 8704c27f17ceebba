"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are split by a pattern, and each task encodes its distinct words: a fold joins, step by
step, the neighbouring pair of the lowest rank. The texts' ids then are those of their words in order. Decoding looks up the binary piece of each id and concatenates the pieces.

There are two folds, with the same result:

* Words of up to ``SHORT_WORD`` bytes: over the pieces that stand anywhere in the word, by
  rank. A piece is joined if just two parts make it up at its turn. The borders between parts
  are the bits of one number. This takes ranks by which no join makes an earlier one possible,
  which holds for trained tables and is checked.
* Other words: over the word's byte array, where pairs are looked up in a literal map from pairs
  of ids to the joined id. This copies the word at each step. Words beyond ``LONGEST_FOLD`` bytes,
  which are rare, are joined in order of rank from a queue instead.

Null and empty texts have no ids. Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from solarfleet.llm.fingerprints import blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 1 << 20
"""Text that is split at once; a longer text is a block of its own."""

STRETCHES = re.compile("[{0}]*[^{0}]+|[{0}]+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
"""White space with what follows it. No match of a split pattern may go on from other characters to white space,
so that each stretch is split by itself, and once if it repeats."""

MOST_STRETCHES, MOST_WORDS = 200_000, 500_000
"""Stretches, and words in them, that a task remembers, to bound its memory. Stretches are then split again; words are also encoded again."""

BATCH_BYTES = 8 << 20
"""Rows that Spark hands to a Python worker at once; both hold them in memory, so a large batch counts several times."""

WORDS_PER_ROW, WORDS_AT_ONCE = 1_000, 16_000
"""Words in a row that Spark folds, and words that are made ready for it at once."""

SHORT_WORD, LONGEST_FOLD = 20, 200

_BORDERS = SHORT_WORD + 1
"""Places at which a short word can have a border."""

_SHIFT = 1 << 20
"""A pair of ids is one number: the left id times this, plus the right one."""

_NO_RANK = 1 << 19
"""Stands for the joined id of a pair that has none; ids are below this."""

_PLACE_AND_ID = (1 << 40) - 1

_MOST = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from a file with a base64 piece and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@dataclass
class PairMap:
    """Joined id by pair of ids, as a hash table without collisions in two arrays.

    A pair's number modulo ``len(shifts)`` gives a shift; its number modulo ``size``, plus
    that shift, the slot. A slot holds the pair and the joined id in one number.
    """

    shifts: np.ndarray
    slots: np.ndarray
    size: int

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> PairMap:
        found = {ranks[piece[:cut]] * _SHIFT + ranks[piece[cut:]]: rank for piece, rank in ranks.items()
                 for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks}
        pairs = np.fromiter(found, dtype=np.int64, count=len(found))
        joined = np.fromiter(found.values(), dtype=np.int64, count=len(found))
        groups, size = len(pairs) // 2 + 1 | 1, len(pairs) * 2 + 11 | 1
        while len(np.unique(pairs % groups * size + pairs % size)) < len(pairs):
            size += 2
        group, home = pairs % groups, pairs % size
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
        shifts, taken = np.zeros(groups, dtype=np.int64), {}
        for part in sorted(parts, key=len, reverse=True):
            homes, shift = home[part].tolist(), 0
            while any(h + shift in taken for h in homes):
                shift += 1
            shifts[group[part[0]]] = shift
            taken.update((h + shift, n) for h, n in zip(homes, part.tolist()))
        slots = np.full(size + int(shifts.max(initial=0)), -_SHIFT**3)
        for slot, n in taken.items():
            slots[slot] = pairs[n] * _SHIFT + joined[n]
        return cls(shifts, slots, size)


def _literal(values: np.ndarray) -> Column:
    """A literal array; written as one string, which Spark turns into an array once."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<bigint>")


def _offsets(sizes: Iterable[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(np.array(sizes, dtype=np.int64))]), pa.int32())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def joined_in_order(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a long word: a queue holds every pair that has a rank, the lowest first, then the leftmost."""
    end = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < len(piece):
            stop = end[end[start]]
            if (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(queue, (rank, start, stop))

    for start in range(len(piece)):
        offer(start)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if middle and middle < stop and end[middle] == stop:  # both halves are still as they were offered
            end[start], end[middle] = stop, 0
            if stop < len(piece):
                before[stop] = start
            offer(start)
            offer(before[start])
    ids, start = [], 0
    while start < len(piece):
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


def joins_by_rank(ranks: dict[bytes, int]) -> bool:
    """Whether lower ranks join each piece to just two parts, so that any word's pairs are joined by rising rank."""
    lower = {piece: rank for piece, rank in ranks.items() if len(piece) == 1}
    for piece in sorted(ranks, key=ranks.__getitem__):
        if len(piece) > 1 and len(joined_in_order(piece, lower)) != 2:
            return False
        lower[piece] = ranks[piece]
    return True


class PieceFinder:
    """Finds all pieces in short words, by a hash that grows byte by byte for as long as a piece may begin so."""

    _BEGINS, _ENDS, _SHIFT = 1, 2, np.uint64(44)

    def __init__(self, ranks: dict[bytes, int]):
        pieces = [piece for piece in ranks if len(piece) <= SHORT_WORD]
        data, sizes = np.frombuffer(b"".join(pieces), dtype=np.uint8), np.array([*map(len, pieces)])
        starts, hashes = np.cumsum(sizes) - sizes, np.zeros(len(pieces), dtype=np.uint64)
        self.marks = np.zeros(1 << 20, dtype=np.uint8)  # by a hash's highest bits
        for length in range(1, SHORT_WORD + 1):
            long = np.flatnonzero(sizes >= length)
            hashes[long] = self._longer(hashes[long], data[starts[long] + length - 1])
            self.marks[hashes[long] >> self._SHIFT] |= self._BEGINS
        self.marks[hashes >> self._SHIFT] |= self._ENDS
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([*map(ranks.__getitem__, pieces)])[order]

    @staticmethod
    def _longer(hashes: np.ndarray, data: np.ndarray) -> np.ndarray:
        return (hashes + data + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, words: list[bytes]) -> pa.ListArray:
        """For each word -1, then its pieces by rank and place.

        A piece's number holds, from its highest bits on, its id, its two borders, and the places between them.
        """
        data, sizes = np.frombuffer(b"".join(words), dtype=np.uint8), np.array([*map(len, words)], dtype=np.int64)
        word, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        at = np.arange(len(data))
        left, place = ends[word] - at, at - (ends - sizes)[word]
        found = [word << 30 | self.single[data] << 10 | place << 5 | 1]
        at = at[left > 1]
        hashes = self._longer(np.zeros(len(at), dtype=np.uint64), data[at])
        for length in range(2, SHORT_WORD + 1):
            hashes = self._longer(hashes, data[at + length - 1])
            marks = self.marks[hashes >> self._SHIFT]
            some = np.flatnonzero(marks & self._ENDS)
            number = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            equal = self.hashes[number] == hashes[some]
            some, number = at[some[equal]], number[equal]
            found.append(word[some] << 30 | self.ids[number] << 10 | place[some] << 5 | length)
            on = np.flatnonzero((marks & self._BEGINS > 0) & (left[at] > length))
            at, hashes = at[on], hashes[on]
        pieces = np.sort(np.concatenate(found))
        word, start = pieces >> 30, pieces >> 5 & 31
        end = start + (pieces & 31)
        out = np.full(len(pieces) + len(words), -1)
        out[np.arange(len(pieces)) + word + 1] = (
            (pieces >> 10 & _SHIFT - 1) << 2 * _BORDERS | (1 << start | 1 << end) << _BORDERS | (1 << end) - (2 << start))
        return pa.ListArray.from_arrays(_offsets(np.bincount(word, minlength=len(words)) + 1), pa.array(out))


class WordCodes(dict):
    """Codes of the words in a stretch of text, as 32-bit integers.

    The code of a word that is one token is its id, else ``_SHIFT`` plus the word's number, in
    order of appearance.
    """

    def __init__(self, ranks: dict[bytes, int], split: regex.Pattern):
        super().__init__()
        self.ranks, self.split, self.numbers, self.new = ranks, split, {}, []

    def __missing__(self, stretch: str) -> bytes:
        codes = array("i")
        for word in self.split.findall(stretch):
            piece = word.encode()
            code = self.ranks.get(piece)
            if code is None:
                code = self.numbers.get(piece)
                if code is None:
                    code = self.numbers[piece] = _SHIFT + len(self.numbers)
                    self.new.append(piece)
            codes.append(code)
        self[stretch] = found = codes.tobytes()
        return found


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with ``size`` places at least; it grows by doubling, so that many small additions stay cheap."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size - len(values), len(values)), values.dtype)])


class WordIds:
    """Token ids of numbered words, one after the other in one array: word ``n`` has ``flat[ends[n]:ends[n + 1]]``."""

    def __init__(self) -> None:
        self.flat, self.ends, self.count = np.zeros(1 << 12, np.int32), np.zeros(1 << 10, np.int64), 0

    def add(self, first: int, words: pa.ListArray) -> None:
        """Take in the ids of the words from number ``first`` on; number 0 starts anew."""
        if first == 0:
            self.count = 0
        ends, ids = words.offsets.to_numpy().astype(np.int64), words.flatten().to_numpy()
        filled, count = self.ends[self.count], self.count + len(words)
        self.flat, self.ends = _with_room(self.flat, filled + len(ids)), _with_room(self.ends, count + 1)
        self.flat[filled:filled + len(ids)] = ids
        self.ends[self.count + 1:count + 1] = ends[1:] - ends[0] + filled
        self.count = count

    def ids(self, texts: list[np.ndarray]) -> pa.ListArray:
        """Token ids of texts given as codes."""
        codes = np.concatenate(texts)
        single = codes < _SHIFT
        number = np.where(single, 0, codes - _SHIFT)
        starts = self.ends[number]
        sizes = np.where(single, 1, self.ends[number + 1] - starts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = self.flat[np.where(np.repeat(single, sizes), 0, np.arange(ends[-1]) - np.repeat(ends[:-1] - starts, sizes))]
        found[ends[:-1][single]] = codes[single]
        rows = np.concatenate([[0], np.cumsum([*map(len, texts)])])
        return pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(found, pa.int32()))


class BytePairCodec:
    """Encodes and decodes by a table of ranks, in which every single byte has one."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.table = PairMap.of(ranks)
        self.finder = PieceFinder(ranks) if joins_by_rank(ranks) else None
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), _NO_RANK) for b in range(256)] for a in range(256)], dtype=np.int64)

    def with_tables(self, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
        """``body`` of a function that gives the joined id of a pair, ``_NO_RANK`` where no rank joins it."""
        table = self.table

        def lookup(shifts: Column, slots: Column) -> Callable[[Column], Column]:
            def joined(pair: Column) -> Column:
                slot = pair % table.size + F.get(shifts, (pair % len(table.shifts)).cast("int"))
                # a slot of this pair differs from it by the joined id alone, any other slot by more
                return F.least(F.abs(F.get(slots, slot.cast("int")) - F.shiftleft(pair, 20)), F.lit(_NO_RANK).cast("long"))

            return joined

        return _let(_literal(table.shifts), lambda shifts: _let(_literal(table.slots), lambda slots: body(lookup(shifts, slots))))

    def encode_word(self, word: Column, joined: Callable[[Column], Column]) -> Column:
        """Ids of a word from ``unfolded``: join the pair of lowest rank, the leftmost of equals, until none is left."""
        return F.when(F.get(word, F.lit(0)) < 0, self.encode_short(word)).otherwise(self.encode_long(word, joined))

    def encode_short(self, word: Column) -> Column:
        """Ids of a word that is given by its pieces.

        The lower half of the state has a bit for each border that there is, the upper one for each
        that is gone. What it shares with a piece is one lower bit if two parts make up the piece, and
        nothing if the piece is a part.
        """

        def join(state: Column, piece: Column) -> Column:
            shared = state.bitwiseAND(piece)
            return F.call_function("if", (shared < 1 << _BORDERS) & (F.bit_count(shared) == 1),
                                   state.bitwiseXOR(shared.bitwiseOR(F.shiftleft(shared, _BORDERS))), state)

        def parts(state: Column) -> Column:
            found = F.filter(word, lambda piece: state.bitwiseAND(piece) == 0)
            placed = F.transform(found, lambda piece: F.shiftleft(F.shiftright(piece, _BORDERS).bitwiseAND((1 << _BORDERS) - 1), 20)
                                 .bitwiseOR(F.shiftright(piece, 2 * _BORDERS)))
            return F.transform(F.sort_array(placed), lambda part: part.bitwiseAND(_SHIFT - 1).cast("int"))

        return F.aggregate(word, F.lit((1 << _BORDERS) - 1).cast("long"), join, parts)

    def encode_long(self, word: Column, joined: Callable[[Column], Column]) -> Column:
        """Ids of a word that is given by its bytes."""

        def join(parts: Column, _: Column) -> Column:
            def at(lowest: Column, place: Column) -> Column:
                new, before = F.shiftright(lowest, 40), F.get(parts, place - 2)
                pairs = F.array(F.shiftleft(before.bitwiseAND(_SHIFT - 1), 20).bitwiseOR(new),
                                F.shiftleft(new, 20).bitwiseOR(F.get(parts, place + 1).bitwiseAND(_SHIFT - 1)))
                rest = F.array(before.bitwiseAND(_PLACE_AND_ID), lowest.bitwiseAND(_PLACE_AND_ID - _SHIFT + 1).bitwiseOR(new))
                return F.flatten(F.array(
                    F.slice(parts, 1, place - 2),
                    F.zip_with(pairs, rest, lambda pair, low: F.shiftleft(joined(pair), 40).bitwiseOR(low)),
                    F.slice(parts, place + 2, _MOST)))

            return _let(F.array_min(parts), lambda lowest: F.call_function(
                "if", lowest >= _NO_RANK << 40, parts, _let(F.array_position(parts, lowest).cast("int"), lambda place: at(lowest, place))))

        steps = F.when(F.array_min(word) < _NO_RANK << 40, F.size(word) - 3).otherwise(0)
        return F.aggregate(F.slice(word, 1, steps), word, join, lambda parts: F.transform(
            F.slice(parts, 2, F.size(parts) - 2), lambda part: part.bitwiseAND(_SHIFT - 1).cast("int")))

    def unfolded(self, words: list[bytes]) -> pa.ListArray:
        """Each word as an array of numbers for ``encode_word``: short ones by their pieces, others by their bytes."""
        if self.finder is None:
            return self.unfolded_bytes(words)
        is_short = np.array([len(word) <= SHORT_WORD for word in words], dtype=bool)
        if is_short.all():
            return self.finder.find(words)
        kinds = [self.finder.find([word for word in words if len(word) <= SHORT_WORD]),
                 self.unfolded_bytes([word for word in words if len(word) > SHORT_WORD])]
        place = np.where(is_short, np.cumsum(is_short) - 1, len(kinds[0]) + np.cumsum(~is_short) - 1)
        return pa.concat_arrays(kinds).take(pa.array(place))

    def unfolded_bytes(self, pieces: list[bytes]) -> pa.ListArray:
        """Each word as an array with one number per byte, between two edges that nothing joins.

        A number holds, from its highest bits on, the id that joins the byte with the next one,
        the byte's place in the word, and its id. So the least number is the pair to join first.
        Words beyond ``LONGEST_FOLD`` come joined, with one number per token.
        """
        if any(len(piece) > LONGEST_FOLD for piece in pieces):
            edge = (_NO_RANK << 40) + _SHIFT - 1
            words = [[edge, *((_NO_RANK << 40) + i for i in joined_in_order(piece, self.ranks)), edge] if len(piece) > LONGEST_FOLD
                     else self.unfolded_bytes([piece])[0].as_py() for piece in pieces]
            return pa.array(words, pa.list_(pa.int64()))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.array([*map(len, pieces)], dtype=np.int64)
        word = np.repeat(np.arange(len(pieces)), sizes)
        place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ranks = np.full(len(data), _NO_RANK, dtype=np.int64)
        ranks[:-1] = np.where(word[1:] == word[:-1], self.byte_pairs[data[:-1], data[1:]], _NO_RANK)
        parts = np.full(len(data) + 2 * len(pieces), (_NO_RANK << 40) + _SHIFT - 1)
        parts[np.arange(len(data)) + 2 * word + 1] = (ranks << 40) + (place << 20) + self.single[data]
        return pa.ListArray.from_arrays(_offsets(sizes + 2), pa.array(parts))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``ids``, the array of token ids of ``text``; other columns stay as they are.

        The rows of a partition stay in order, so that new words can go ahead of the texts that
        have them: the words are folded on their way, and the texts then find them encoded.
        The session's Arrow batches are set to ``BATCH_BYTES``, as texts and their words are large rows.
        """
        documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        documents = documents.drop("ids")
        columns = documents.columns
        longest = max(columns, key=len)
        words, codes = longest + "_words", longest + "_codes"  # names that no column has
        pattern, ranks, unfolded = self.pattern, self.ranks, self.unfolded

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each text as codes of its words; before it, rows with the words that weren't met yet."""
            split = regex.compile(pattern)
            known = WordCodes(ranks, split)
            for block in blocks(batches, block_bytes=BLOCK_BYTES):
                if len(known.numbers) > MOST_WORDS:
                    known = WordCodes(ranks, split)
                elif len(known) > MOST_STRETCHES:
                    known.clear()  # the words keep their numbers
                first = len(known.numbers)
                texts = pa.array([b"".join(map(known.__getitem__, STRETCHES.findall(text or "")))
                                  for text in block.column("text").to_pylist()], pa.binary())
                new, known.new = known.new, []
                for start in range(0, len(new), WORDS_PER_ROW):
                    if start % WORDS_AT_ONCE == 0:
                        ready = unfolded(new[start:start + WORDS_AT_ONCE])
                    some = ready.slice(start % WORDS_AT_ONCE, WORDS_PER_ROW)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.nulls(1, column.type) for column in block.columns), pa.ListArray.from_arrays(_offsets([len(some)]), some),
                         pa.array([np.int32(first + start).tobytes()], pa.binary())], [*columns, words, codes])
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.nulls(len(block), pa.list_(pa.list_(pa.int64()))), texts], [*columns, words, codes])

        def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = WordIds()
            for batch in batches:
                is_text = batch.column(words).is_null().to_numpy(zero_copy_only=False)
                bounds = [0, *(np.flatnonzero(np.diff(is_text)) + 1).tolist(), len(batch)]
                for start, stop in zip(bounds, bounds[1:]):
                    rows = batch.slice(start, stop - start)
                    numbers = [np.frombuffer(code.as_buffer(), np.int32) for code in rows.column(codes)]
                    if stop > start and is_text[start]:
                        yield pa.RecordBatch.from_arrays([*map(rows.column, columns), known.ids(numbers)], [*columns, "ids"])
                    else:
                        known.add(int(numbers[0][0]), rows.column(words).flatten())

        nullable = [StructField(field.name, field.dataType) for field in documents.schema]
        parts = documents.mapInArrow(numbered, StructType([
            *nullable, StructField(words, ArrayType(ArrayType(LongType()))), StructField(codes, BinaryType())]))
        folded = self.with_tables(lambda joined: F.transform(words, lambda word: self.encode_word(word, joined)))
        return parts.withColumn(words, folded).mapInArrow(
            assembled, StructType([*nullable, StructField("ids", ArrayType(IntegerType()))]))

    def decoded(self, ids: Column) -> Column:
        """The bytes that an array of ids stands for: the ids' pieces, concatenated."""
        pieces: list[str] = [""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = piece.hex()
        table = F.split(F.lit(",".join(pieces)), ",")
        return F.unhex(F.array_join(_let(table, lambda known: F.transform(ids, lambda i: F.get(known, i.cast("int")))), ""))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids, and SHA-256 of the ids (little-endian, 4 bytes each) and of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, decoded = [], [], []
            for row, data in zip(batch.column("ids"), batch.column("decoded")):
                numbers = row.values.to_numpy(zero_copy_only=False).astype("<u4") if row.is_valid else np.zeros(0, "<u4")
                counts.append(len(numbers))
                ids.append(hashlib.sha256(numbers.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(data.as_buffer() or b"").hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids", "decoded").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
