"""Token ids of documents in ORC files, in document order.

Files are written in ascending document id.  ORC stores the ids with integer
run-length encoding in stripes that tasks read in parallel; row indexes and a
Bloom filter on the document id let a lookup skip stripes that can't hold it.

A text is tokenised piece by piece: before a single space between two other
characters the tokenizer always begins a new token, so texts are cut there,
each different piece of a slice is encoded once, and the ids are put together
again.  The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duelens.llm.flat import WHITE_SPACE, flat_bytes, pieces, slices
from duelens.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
END_ID = 2
SLICE_BYTES = 8 << 20
KNOWN_PIECES = 600_000
ENCODE_BYTES = 32_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text on every executor; refused above MAX_TOKENIZER_BYTES."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} exceeds {MAX_TOKENIZER_BYTES} bytes")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes that each id stands for (a byte-level vocabulary has one character per byte)."""
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        lengths[number] = len(token)
    return lengths


class PieceEncoder:
    """Encodes columns of texts, remembering the pieces seen first, up to KNOWN_PIECES."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.lengths = _byte_lengths(self.tokenizer)
        self.known = pa.array([], pa.large_binary())
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after another, and where each piece's ids begin.

        Pieces that begin and end like a cut are encoded many at a time, joined; the few others one by one.
        """
        data, offsets = np.frombuffer(new.buffers()[2] or b"", np.uint8), np.frombuffer(new.buffers()[1], np.int64)
        offsets = offsets[new.offset : new.offset + len(new) + 1]
        begins, ends = _letters(data)
        size = np.diff(offsets)
        joins = size > 1
        at, to = offsets[:-1][joins], offsets[1:][joins]
        joins[joins] = (data[at] == 0x20) & begins[at + 1] & ends[to - 1]
        # a group ends before a piece that can't be joined to the one before it, and at ENCODE_BYTES
        alone = ~joins
        fresh = alone.copy()
        fresh[:1] = True
        fresh[1:] |= alone[:-1]
        fresh[1:] |= (offsets[1:-1] // ENCODE_BYTES) != (offsets[:-2] // ENCODE_BYTES)
        cuts = np.append(offsets[:-1][fresh], offsets[-1])
        raw = data.tobytes()
        encoded = self.tokenizer.encode_batch_fast(
            [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], add_special_tokens=False
        )
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(e.ids, np.int32) for e in encoded)])
        reached = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return ids, np.searchsorted(reached, offsets - offsets[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin (with the total at the end)."""
        data, bounds = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        begins, ends = _letters(data)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & ends[:-2] & begins[2:]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        parts = pieces(data, starts, np.append(starts[1:], len(data))).dictionary_encode()
        distinct = parts.dictionary
        at = pc.index_in(distinct, value_set=self.known)
        unknown = at.is_null()
        new = distinct.filter(unknown)
        ids, first = self._encode(pa.concat_arrays([new, new[:0]]))
        # known pieces first, then this slice's new ones
        place = at.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[unknown.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        pool = np.concatenate([self.ids, ids])
        begins = np.concatenate([self.first[:-1], len(self.ids) + first])
        if len(self.known) + len(new) <= KNOWN_PIECES:
            self.known, self.ids, self.first = pa.concat_arrays([self.known, new]), pool, begins
        piece = place[parts.indices.to_numpy(zero_copy_only=False)]
        sizes = begins[piece + 1] - begins[piece]
        total = np.concatenate([[0], np.cumsum(sizes)])
        out = pool[np.arange(total[-1]) + np.repeat(begins[piece] - total[:-1], sizes)]
        return out, total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(definition)


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that begin, and bytes that end, a character that surely isn't white space.

    These are ASCII and the two-byte characters, without their white space
    (U+0085, U+00A0); longer characters count as unsure, which only makes pieces longer.
    """
    plain = (data < 0x80) & ~WHITE_SPACE[data]
    two = (data >= 0xC2) & (data < 0xE0)
    two[:-1] &= (data[:-1] != 0xC2) | ((data[1:] != 0x85) & (data[1:] != 0xA0))
    ends = plain.copy()
    ends[1:] |= two[:-1]
    return plain | two, ends


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of each row; the ids end with END_ID, which is all that a null or empty text has."""
    definition = share_tokenizer(docs.sparkSession, tokenizer_file)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, first = encoder.encode(part.column(1))
                flat = np.insert(ids, first[1:], END_ID)
                offsets = (first + np.arange(len(first))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), lists], names=["doc_id", "n_tokens", "ids"]
                )

    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, n_tokens int, ids array<int>")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise `docs` and write the ids as ORC under `path`, files and rows in ascending doc_id, null first.

    Repeated ids stay as rows of their own, side by side, ordered by text.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    # short texts move instead of long id lists; equal ids are kept in one order by their text
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode_documents(in_order, tokenizer_file).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids); a filter on doc_id skips stripes by their row index and Bloom filter."""
    return spark.read.schema("doc_id long, n_tokens int, ids array<int>").orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in document order), n_tokens and crc32 of its ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, offsets = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            rest = [batch.column(name) for name in ("file", "block", "doc_id", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sums, pa.int64())], names=["file", "block", "doc_id", "n_tokens", "ids_crc32"])

    files = read_token_files(spark, path)
    place = (F.input_file_name().alias("file"), F.input_file_block_start().alias("block"))
    # one row per stripe range, from the counts alone; ids aren't read for it
    totals = files.select(*place, "doc_id", "n_tokens").groupBy("file", "block").agg(
        F.sum("n_tokens").alias("n"), F.min(F.struct("doc_id", "file", "block")).alias("place")
    )
    before = totals.select("file", "block", (F.sum("n").over(Window.orderBy("place")) - F.col("n")).alias("before"))
    rows = files.select(*place, "doc_id", "n_tokens", "ids").mapInArrow(
        checksums, "file string, block long, doc_id long, n_tokens int, ids_crc32 long"
    )
    within = Window.partitionBy("file", "block").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("own", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(before, ["file", "block"])
        .select("doc_id", (F.col("before") + F.col("own")).alias("start"), F.col("n_tokens").cast("long"), "ids_crc32")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids and report where each document stands in the files."""
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path())
    return token_positions(spark, path)
