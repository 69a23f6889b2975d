"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for packing, so the plan is made from the histogram of
lengths, which has one entry for each possible length however many documents
there are:

1. Patterns of a few length classes that fill a sequence are enumerated.
   Non-negative least squares finds how often to repeat each, so that together
   they use up the histogram; the repeats are rounded down.
2. A pattern is repeated with lengths of its classes that fill the sequence to
   the last token.
3. Pieces left over go, longest first, where the least room is left for them.

Pieces of one length are interchangeable.  Each gets its number among them, and
the plan says for every stretch of numbers in which sequences they stand.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duelens.llm.flat import WHITE_SPACE, flat_bytes, pieces, slices, split_words
from duelens.llm.licenses import LOWER
from duelens.llm.token_files import share_tokenizer, tokenizer_path
from duelens.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
CLASSES = 64  # length classes of the patterns
PATTERN_PIECES = 4
SHORTEST_CLASS = 4  # shorter pieces fill the room that patterns leave
KNOWN_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids array<int>, part int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordEncoder:
    """Ids of texts for a tokenizer that drops white space and case, remembering up to KNOWN_WORDS words.

    Such a tokenizer never joins what white space parts, nor a letter and the full stop or comma after it.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known, self.ids, self.first = pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [word.decode("utf-8", "replace") for word in words.to_pylist()]
        ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for part in ids for i in part), np.int32, int(sizes.sum())), np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin (with the total at the end)."""
        data, bounds = flat_bytes(texts)
        special = bool(((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any())  # special tokens keep their case and stops
        data = data if special else LOWER[data]
        starts, ends, first = split_words(data, bounds, WHITE_SPACE)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        if not special:
            letter = (data >= ord("a")) & (data <= ord("z"))
            stop = (data == ord(".")) | (data == ord(","))
            cut = np.flatnonzero(letter[:-1] & stop[1:]) + 1
            cut = cut[~np.isin(cut, bounds)]
            starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
            first = np.searchsorted(starts, bounds)
        words = pieces(data, starts, ends).dictionary_encode()
        at = pc.index_in(words.dictionary, value_set=self.known)
        unknown = at.is_null()
        new = words.dictionary.filter(unknown)
        ids, begins = self._encode(new)
        place = at.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[unknown.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        pool, begins = np.concatenate([self.ids, ids]), np.concatenate([self.first[:-1], len(self.ids) + begins])
        if len(self.known) + len(new) <= KNOWN_WORDS:
            self.known, self.ids, self.first = pa.concat_arrays([self.known, new]), pool, begins
        word = place[words.indices.to_numpy(zero_copy_only=False)]
        sizes = begins[word + 1] - begins[word]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return pool[np.arange(total[-1]) + np.repeat(begins[word] - total[:-1], sizes)], total[first]


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids, END_ID last, in pieces of at most `tokens`; `nth` counts pieces of one length within a `part`.

    A null or empty text has END_ID alone.  The numbering holds for one run, so the result is to be written before use.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = _worker_encoder(definition.value), TaskContext.get().partitionId(), np.zeros(tokens + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, first = encoder.encode(rows.column(1))
                flat, ends = np.insert(ids, first[1:], END_ID), first[1:] + np.arange(1, len(first))
                sizes = np.diff(ends, prepend=0)
                counts = -(-sizes // tokens)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * tokens
                length = np.minimum(sizes[doc] - start, tokens)
                order = np.argsort(length, kind="stable")
                runs = np.bincount(length, minlength=tokens + 1)
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(seen, runs)
                seen += runs
                offsets = np.concatenate([[0], np.cumsum(length)])
                little = flat.astype("<u4", copy=False)
                sums = [zlib.crc32(little[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()), pa.array(sums, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)), pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)],
                    names=[column.split()[0] for column in PIECES.split(", ")],
                )

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(cut, PIECES)


def least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Non-negative weights of the columns whose sum comes nearest to the target (active sets)."""
    weights, active = np.zeros(columns.shape[1]), np.zeros(columns.shape[1], bool)
    for _ in range(10 * len(target)):
        gain = columns.T @ (target - columns @ weights)
        gain[active] = -np.inf
        if active.all() or gain.max() <= 1e-9 * max(1.0, np.abs(target).max()):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(weights)
            trial[active] = np.linalg.lstsq(columns[:, active], target, rcond=None)[0]
            if (trial[active] > 0).all():
                weights = trial
                break
            falling = active & (trial <= 0)
            step = (weights[falling] / np.maximum(weights[falling] - trial[falling], 1e-300)).min()
            weights = weights + step * (trial - weights)
            active &= weights > 1e-12
            weights[~active] = 0
            if not active.any():
                break
    return weights


def full_patterns(classes: int, most: int, least: int) -> list[tuple[int, ...]]:
    """All falling tuples of two to `most` numbers of at least `least` that add up to `classes`."""

    def fill(room: int, highest: int, places: int) -> Iterator[tuple[int, ...]]:
        if least <= room <= highest:
            yield (room,)
        if places > 1:
            for first in range(min(highest, room - least), least - 1, -1):
                yield from ((first, *rest) for rest in fill(room - first, first, places - 1))

    return [pattern for pattern in fill(classes, classes, most) if len(pattern) > 1]


class Plan(NamedTuple):
    """Where pieces stand: those of `length` numbered from `nth` on, `each` to a sequence, from `sequence` and `offset` on."""

    length: np.ndarray
    nth: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


class Packer:
    """Fills sequences from a histogram of lengths, many equal ones at a time."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.tokens = len(histogram) - 1
        self.left, self.used = histogram.copy(), np.zeros_like(histogram)
        self.sequences = 0
        self.entries: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # runs of sequences by their free room
        self.has_room = np.zeros(self.tokens + 1, bool)

    def leave_open(self, free: int, first: int, count: int) -> None:
        if count and free:
            self.open.setdefault(free, []).append((first, count))
            self.has_room[free] = True

    def put(self, length: int, each: int, first: int, count: int, free: int) -> int:
        """Put `each` pieces of a length into each of `count` sequences; returns the room left in them."""
        self.entries.append((length, int(self.used[length]), each, first, self.tokens - free))
        self.used[length] += each * count
        self.left[length] -= each * count
        return free - each * length

    def repeat(self, pattern: tuple[int, ...], times: int, width: int) -> None:
        """Fill up to `times` sequences by the pattern, as long as its last two places can fill them to the last token."""
        while times > 0:
            lengths: list[int] = []
            for place in pattern[:-2]:
                low = (place - 1) * width + 1
                there = np.flatnonzero(self.left[low : place * width + 1] > [lengths.count(low + i) for i in range(width)])
                if not len(there):
                    return
                lengths.append(low + int(there[-1]))
            room, low = self.tokens - sum(lengths), (pattern[-2] - 1) * width + 1
            free = self.left.copy()
            np.subtract.at(free, lengths, 1)
            pairs = [(x, room - x) for x in range(low + width - 1, low - 1, -1) if x < room and free[x] > 0 and free[room - x] > (2 * x == room)]
            if not pairs:
                return
            lengths += pairs[0]
            count = min(times, *(int(self.left[x]) // lengths.count(x) for x in lengths))
            first, free = self.sequences, self.tokens
            self.sequences += count
            for length in sorted(set(lengths)):
                free = self.put(length, lengths.count(length), first, count, free)
            self.leave_open(free, first, count)
            times -= count

    def fill(self) -> None:
        """Put what is left, longest first, where the least room is left for it."""
        for length in range(self.tokens, 0, -1):
            while left := int(self.left[length]):
                if self.has_room[length:].any():
                    free = length + int(self.has_room[length:].argmax())
                    first, count = self.open[free].pop()
                    if not self.open[free]:
                        self.has_room[free] = False
                else:
                    free, first, count = self.tokens, self.sequences, -(-left // (self.tokens // length))
                    self.sequences += count
                each = min(free // length, left)
                filled = min(count, left // each)
                self.leave_open(self.put(length, each, first, filled, free), first, filled)
                if free == self.tokens and filled < count:  # the last new sequence isn't full
                    rest = left - each * filled
                    self.leave_open(self.put(length, rest, first + filled, 1, free), first + filled, 1)
                else:
                    self.leave_open(free, first + filled, count - filled)

    def plan(self) -> Plan:
        table = np.array(self.entries, np.int64).reshape(-1, 5)
        return Plan(*table[np.lexsort([table[:, 1], table[:, 0]])].T)


def plan_sequences(histogram: np.ndarray) -> tuple[Plan, int]:
    """A packing of pieces given how many there are of each length, and its number of sequences."""
    packer = Packer(histogram)
    width = packer.tokens // CLASSES
    if width and width * CLASSES == packer.tokens:
        by_class = np.add.reduceat(histogram[1:], np.arange(0, packer.tokens, width)).astype(float)
        patterns = full_patterns(CLASSES, PATTERN_PIECES, SHORTEST_CLASS)
        uses = np.zeros((CLASSES, len(patterns)))
        for number, pattern in enumerate(patterns):
            np.add.at(uses[:, number], np.array(pattern) - 1, 1)
        by_class[: SHORTEST_CLASS - 1] = 0
        repeats = least_squares(uses, by_class)
        for number in np.argsort(-repeats, kind="stable"):
            packer.repeat(patterns[number], int(repeats[number]), width)
    packer.fill()
    return packer.plan(), packer.sequences


def pack(parts: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece: its sequence and offset there.  `parts` are written `token_pieces`."""
    spark = parts.sparkSession
    rows = parts.drop("ids")
    counts = rows.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part")
    counts = counts.withColumn("before", F.sum("n").over(before) - F.col("n"))
    histogram = np.zeros(tokens + 1, np.int64)
    for length, n in rows.groupBy("length").agg(F.count(F.lit(1))).collect():  # one row a length
        histogram[length] = n
    sent = spark.sparkContext.broadcast(plan_sequences(histogram)[0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = sent.value
        key = plan.length << 48 | plan.nth
        for batch in batches:
            length, number = batch["length"].to_numpy().astype(np.int64), batch["number"].to_numpy()
            entry = np.searchsorted(key, length << 48 | number, "right") - 1
            row, at = np.divmod(number - plan.nth[entry], plan.each[entry])
            columns = [batch["doc_id"], batch["piece"], batch["start"], pa.array(length), batch["ids_crc32"]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(plan.sequence[entry] + row), pa.array(plan.offset[entry] + at * length)],
                names=[column.split()[0] for column in PLACED.split(", ")],
            )

    numbered = rows.join(counts.drop("n"), ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    return numbered.drop("part", "nth", "before").mapInArrow(place, PLACED)


def packed_sequences(parts: DataFrame, places: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves."""
    joined = parts.select("doc_id", "piece", "ids_crc32", "ids").join(places, ["doc_id", "piece", "ids_crc32"])
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document and pack all of them into sequences."""
    path = scratch_path(spark, "token-pieces")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    token_pieces(docs, os.path.join(os.path.dirname(tokenizer_path()), TOKENIZER_FILE)).write.option("compression", "zstd").parquet(path)
    return pack(spark.read.parquet(path))
