"""Remove every stretch of 100 bytes that already stands earlier in the corpus, keeping its first place.

A full suffix array of a large corpus doesn't fit anywhere, so suffixes are
sorted only where a repeat is possible.  Each window of 100 bytes has an anchor,
the phrase inside it with the smallest hash; equal windows have equal anchors.

1. Runs of windows on one anchor meet by the anchor's hash.  Most anchors occur
   once and are done.  Runs with the same bytes as an earlier run are repeats.
2. The runs left that share an anchor but differ around it are put in suffix
   order to a depth of 100 bytes (prefix doubling), ties by position.  The
   previous and next smaller positions in that order give each suffix its longest
   previous factor; where that reaches 100 bytes, the window is a later copy.
   A passage in very many texts has an anchor with a run of its own for each of
   them.  Windows of such anchors are dealt by their own bytes instead, each
   reduced to its first place before it moves, so no task gets them all.
3. The repeated windows of each text are merged and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelens.llm.flat import flat_bytes, scramble, slices
from duelens.session import scratch_path

SPAN = 100
ANCHOR = 24  # bytes of an anchor phrase
REACH = SPAN - ANCHOR + 1  # anchor phrases in a window
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = scramble(np.arange(256))
BYTES_PER_BLOCK = 32 << 20
HOT_RUNS = 20_000  # runs on one anchor from which on its windows are dealt singly
RUN_FIELDS = ("anchor", "content", "doc", "start", "length")


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(n, base)
    steps[:1] = 1
    return np.cumprod(steps)


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows on one anchor: its hash, a hash of the run's bytes, the text, first window and number of windows."""
    if len(data) < SPAN:
        return {name: np.zeros(0, np.int64) for name in RUN_FIELDS}
    values = BYTE_VALUES[data]
    with np.errstate(over="ignore"):
        hashed, size, power, eight = values, 1, BASE, None
        while size < 16:
            hashed = hashed[:-size] * power + hashed[size:]
            size, power = 2 * size, power * power
            eight = hashed if size == 8 else eight
        n = len(data) - ANCHOR + 1
        phrase = scramble(hashed[:n] * np.uint64(pow(int(BASE), 8, 1 << 64)) + eight[16 : 16 + n])
        place = (phrase & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
        least = _window_minima(place, REACH)
        windows = np.maximum(np.diff(bounds) - SPAN + 1, 0)
        text = np.repeat(np.arange(len(windows)), windows)
        start = np.arange(windows.sum()) + np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows)
        least = least[start]
        first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[: len(least)])
        length = np.diff(np.append(first, len(least)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE, len(data)), dtype=np.uint64)])
        begin, end = start[first], start[first] + length + SPAN - 1
        # divided by the power of its place, so that equal bytes give equal sums wherever they stand
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        content = scramble((total[end] - total[begin]) * _powers(inverse, len(data))[begin] + length.astype(np.uint64))
    return {
        "anchor": phrase[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64),
        "content": content.view(np.int64), "doc": text[first], "start": begin - bounds[text[first]], "length": length,
    }


def _keep_first(runs: dict[str, np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first run of each anchor and content, and of the later ones; `place` orders the texts."""
    order = np.lexsort((runs["start"], place, runs["content"], runs["anchor"]))
    anchor, content = runs["anchor"][order], runs["content"][order]
    again = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]))[: len(order)]
    return order[~again], order[again]


def _order_of(doc_id: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Rank of each text by id, then by its own key."""
    order = np.lexsort((row, doc_id))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the index of the nearest earlier one that is smaller, or -1.

    Searched in a tree of minima over pairs: up until a left neighbour holds a smaller value, then down to the last one.
    """
    tree = [values]
    while len(tree[-1]) > 1:
        level = tree[-1]
        even = np.append(level, np.iinfo(level.dtype).max) if len(level) % 2 else level
        tree.append(np.minimum(even[::2], even[1::2]))
    found = np.full(len(values), -1)
    node = open_ = np.arange(len(values))
    turned: list[np.ndarray] = []
    for level in tree:
        hit = (node % 2 == 1) & (level[node - 1] < values[open_])
        found[open_[hit]] = node[hit] - 1
        turned.append(open_[hit])
        node, open_ = node[~hit] // 2, open_[~hit]
    below = np.zeros(0, np.int64)
    for level, here in zip(tree[-2::-1], turned[:0:-1], strict=True):
        below = np.concatenate([below, here])
        right = np.minimum(2 * found[below] + 1, len(level) - 1)
        found[below] = np.where(level[right] < values[below], right, 2 * found[below])
    return found


def _common_prefix(words: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many of the SPAN bytes from two places on agree before the first that differs; `words` holds 8 bytes from each place."""
    length = np.zeros(len(one), np.int64)
    same = np.arange(len(one))
    for at in range(0, SPAN, 8):
        differ = words[one[same] + at] ^ words[other[same] + at]
        # leading zero bytes of the difference
        length[same] += sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(8))
        same = same[differ == 0]
    return np.minimum(length, SPAN)


def longest_previous_factors(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of `starts` (ascending) the longest match with an earlier one, in bytes, up to SPAN.

    Suffixes are put in order by their first SPAN bytes, ranked by 8 bytes and
    then by twice as many each step; equal ones stand by place.  In that order
    the earlier start that agrees longest is the nearest earlier one before or
    after the suffix.
    """
    padded = np.concatenate([data, np.zeros(SPAN + 12, np.uint8)])
    words = np.zeros(len(data) + SPAN + 4, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(words)]
    rank, size = words[: len(data)], 8
    while size < SPAN:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        step = min(size, SPAN - size)
        after = np.zeros(len(rank), np.uint64)
        after[:-step] = rank[step:]
        rank, size = (rank << np.uint64(32)) | after, size + step
    order = np.argsort(rank[starts], kind="stable")
    del rank
    factors = np.zeros(len(starts), np.int64)
    for places in (order, order[::-1]):
        nearest = previous_smaller(places)
        known = nearest >= 0
        own = places[known]
        factors[own] = np.maximum(factors[own], _common_prefix(words, starts[own], starts[places[nearest[known]]]))
    return factors


def _merge(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each row joined where they touch or overlap; ends must ascend with starts."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    fresh = np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1]))[: len(row)]
    last = np.append(fresh[1:], True)[: len(row)]
    return row[fresh], start[fresh], end[last]


def _find_candidates(texts: DataFrame, n_blocks: int) -> DataFrame:
    """(row, doc_id, start, end, anchor): repeated spans (anchor null), and runs still to be compared around their anchor."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = flat_bytes(part.column(2))
                runs = anchored_runs(data, bounds)
                if not len(runs["doc"]):
                    continue
                doc_id, row = part.column(0).to_numpy(), part.column(1).to_numpy()
                first, later = _keep_first(runs, _order_of(doc_id, row)[runs["doc"]])
                spans = _merge(row[runs["doc"][later]], runs["start"][later], (runs["start"] + runs["length"])[later] + SPAN - 1)
                block = (scramble(runs["anchor"][first]) % np.uint64(n_blocks)).astype(np.int64)
                own = first[np.lexsort((first, block))]
                cuts = np.searchsorted(np.sort(block), np.arange(n_blocks + 1))
                rows = []
                for k in np.flatnonzero(np.diff(cuts)):
                    at = own[cuts[k] : cuts[k + 1]]
                    docs, place = np.unique(runs["doc"][at], return_inverse=True)
                    rows.append([int(k), runs["anchor"][at].tobytes(), runs["content"][at].tobytes(),
                                 place.astype(np.int32).tobytes(), runs["start"][at].astype(np.int32).tobytes(),
                                 runs["length"][at].astype(np.uint8).tobytes(), doc_id[docs].tobytes(), row[docs].tobytes(), b""])
                # spans known already only pass through, in any block
                turn += 1
                rows[turn % len(rows)][-1] = np.stack(spans).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows, strict=True))],
                    ["block", *RUN_FIELDS, "doc_id", "row", "spans"],
                )

    def meet(table: pa.Table) -> pa.Table:
        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(x.as_py(), kind) for x in table[name]]

        ids, rows = read("doc_id", np.int64), np.concatenate(read("row", np.int64))
        shift = np.cumsum([0, *map(len, ids)])
        ids = np.concatenate(ids)
        runs = {n: np.concatenate(read(n, k)) for n, k in (("anchor", np.int64), ("content", np.int64), ("start", np.int32), ("length", np.uint8))}
        runs["doc"] = np.concatenate([d + s for d, s in zip(read("doc", np.int32), shift, strict=False)])
        first, later = _keep_first(runs, _order_of(ids, rows)[runs["doc"]])
        start, end = runs["start"].astype(np.int64), runs["start"].astype(np.int64) + runs["length"] + SPAN - 1
        anchors = runs["anchor"][first]
        shared = np.append(False, anchors[1:] == anchors[:-1])[: len(anchors)]
        shared |= np.append(shared[1:], False)[: len(anchors)]
        open_ = first[shared]
        done = [np.frombuffer(x.as_py(), np.int64).reshape(3, -1) for x in table["spans"] if len(x.as_py())]
        spans = _merge(rows[runs["doc"][later]], start[later], end[later])
        row, begin, stop = (np.concatenate([s, *(d[i] for d in done)]) for i, s in enumerate(spans))
        none = pa.nulls(len(row), pa.int64())
        return pa.table({
            "row": np.concatenate([row, rows[runs["doc"][open_]]]),
            "doc_id": pa.chunked_array([none, pa.array(ids[runs["doc"][open_]])]),
            "start": np.concatenate([begin, start[open_]]), "end": np.concatenate([stop, end[open_]]),
            "anchor": pa.chunked_array([none, pa.array(runs["anchor"][open_])]),
        })

    fields = ", ".join(f"{name} binary" for name in (*RUN_FIELDS, "doc_id", "row", "spans"))
    dealt = texts.mapInArrow(deal, f"block int, {fields}")
    return dealt.groupBy("block").applyInArrow(meet, "row long, doc_id long, start long, end long, anchor long")


def _flat_context(context: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, which may cut characters, and the offsets of its rows."""
    context = context.cast(pa.large_binary())
    context = context.combine_chunks() if isinstance(context, pa.ChunkedArray) else context
    offsets = np.frombuffer(context.buffers()[1], np.int64)[context.offset : context.offset + len(context) + 1]
    return np.frombuffer(context.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _compare_around(table: pa.Table) -> pa.Table:
    """Repeated spans (row, start, end) among runs that share anchors, found in suffix order."""
    table = table.sort_by([("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")])
    data, offsets = _flat_context(table["context"].combine_chunks())
    windows = np.diff(offsets) - SPAN + 1
    run = np.repeat(np.arange(len(windows)), windows)
    inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    found = np.flatnonzero(longest_previous_factors(data, offsets[run] + inside) == SPAN)
    begin = table["start"].to_numpy()[run[found]] + inside[found]
    row, start, end = _merge(table["row"].to_numpy()[run[found]], begin, begin + SPAN)
    return pa.table({"row": row, "start": start, "end": end})


def window_contents(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the SPAN bytes from each of `starts` on."""
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), dtype=np.uint64)])
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        return scramble((total[starts + SPAN] - total[starts]) * _powers(inverse, len(data))[starts]).view(np.int64)


def _first_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (content, doc_id, row, start) that are the first of their content, and the later ones."""
    windows = windows[np.lexsort(windows.T[::-1])]
    again = np.append(False, windows[1:, 0] == windows[:-1, 0])[: len(windows)]
    return windows[~again], windows[again]


def _deal_hot(runs: pa.RecordBatch, n_blocks: int) -> pa.Table:
    """Windows of runs on hot anchors, packed by block of their content; those known to be repeated pass through in any."""
    data, bounds = _flat_context(runs["context"])
    n = np.diff(bounds) - SPAN + 1
    run = np.repeat(np.arange(len(n)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    doc_id, row, start = (runs[name].to_numpy()[run] for name in ("doc_id", "row", "start"))
    first, again = _first_windows(np.stack([window_contents(data, bounds[run] + inside), doc_id, row, start + inside], 1))
    block = first[:, 0] % n_blocks
    first, block = first[np.argsort(block, kind="stable")], np.sort(block)
    blocks, cuts = np.unique(block, return_index=True)
    packed = [part.tobytes() for part in np.split(first, cuts[1:])]
    return pa.table({"block": blocks, "windows": packed, "known": [again.tobytes(), *[b""] * (len(blocks) - 1)]})


def _compare_dealt(table: pa.Table) -> pa.Table:
    """Repeated spans among runs compared around their anchors and windows dealt singly."""
    single = pc.is_null(table["context"])
    parts = [_compare_around(table.filter(pc.invert(single)))] if pc.any(pc.invert(single)).as_py() else []
    if len(parts) == 0 or pc.any(single).as_py():
        windows, known = (
            np.frombuffer(b"".join(table.filter(single)[name].to_pylist()), np.int64).reshape(-1, 4) for name in ("windows", "known")
        )
        again = np.concatenate([_first_windows(windows)[1], known])
        parts.append(pa.table(dict(zip(("row", "start", "end"), _merge(again[:, 2], again[:, 3], again[:, 3] + SPAN), strict=True))))
    return pa.concat_tables(parts)


def _compare_runs(runs: DataFrame, hot: list[int], n_blocks: int) -> DataFrame:
    """Repeated spans (row, start, end) among runs (anchor, doc_id, row, start, context); `hot` anchors have very many."""
    spans = "row long, start long, end long"
    if not hot:
        return runs.withColumn("block", F.pmod("anchor", F.lit(n_blocks))).drop("anchor").groupBy("block").applyInArrow(_compare_around, spans)
    names = ("block", "doc_id", "row", "start", "context", "windows", "known")
    schema = pa.schema([(name, pa.int64() if i < 4 else pa.binary()) for i, name in enumerate(names)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_hot = np.isin(batch["anchor"].to_numpy(), hot)
            cold = batch.filter(pa.array(~is_hot))
            dealt = [pa.table({"block": cold["anchor"].to_numpy() % n_blocks, **{name: cold[name] for name in names[1:5]}})]
            if is_hot.any():
                dealt.append(_deal_hot(batch.filter(pa.array(is_hot)), n_blocks))
            for part in dealt:
                columns = [part[f.name].cast(f.type) if f.name in part.column_names else pa.nulls(len(part), f.type) for f in schema]
                yield from pa.table(columns, schema=schema).to_batches()

    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)
    return runs.mapInArrow(deal, kinds).groupBy("block").applyInArrow(_compare_dealt, spans)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = False) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for, the kept bytes.

    Texts count as UTF-8 bytes, a null as empty.  Earlier means a smaller id,
    or an earlier place in the same text; null ids come last.  Rows that share
    an id are ordered by a hash of their text, and wholly equal rows count as
    one text, so they all keep what it keeps.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "repeated-spans")
    texts = docs.select(
        F.coalesce(docs[id_col], F.lit((1 << 63) - 1)).cast("long").alias("doc_id"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    rows, distinct, size = texts.agg(F.count(F.lit(1)), F.countDistinct("row"), F.sum(F.octet_length("text"))).first()
    once = texts if rows == distinct else texts.dropDuplicates(["doc_id", "row"])
    n_blocks = (size or 0) // BYTES_PER_BLOCK + 1
    _find_candidates(once, n_blocks).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")

    runs = found.where("anchor IS NOT NULL").withColumnRenamed("doc_id", "of").withColumnRenamed("row", "run_row")
    context = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int"))
    open_runs = once.join(runs, (F.col("row") == F.col("run_row")) & (F.col("doc_id") == F.col("of"))).select(
        "anchor", "doc_id", "row", F.col("start").cast("long").alias("start"), context.alias("context")
    )
    hot = [r.anchor for r in runs.groupBy("anchor").count().where(F.col("count") > HOT_RUNS).select("anchor").collect()]
    compared = _compare_runs(open_runs, hot, 64 * n_blocks)
    compared.write.parquet(f"{folder}/compared")
    spans = found.where("anchor IS NULL").select("row", "start", "end").union(spark.read.parquet(f"{folder}/compared"))
    per_row = spans.groupBy(F.col("row").alias("of")).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc, text, starts, ends in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    raw = text.encode()
                    removed = sorted(zip(starts or (), ends or (), strict=True))
                    kept, at, n_spans, n_removed = [], 0, 0, 0
                    for start, end in removed:
                        if start > at or not n_spans:
                            n_spans += 1
                            kept.append(raw[at:start])
                        n_removed += max(0, end - max(start, at))
                        at = max(at, end)
                    kept = b"".join([*kept, raw[at:]])
                    out.append((doc, len(raw), n_removed, n_spans, hashlib.sha256(kept).hexdigest(), kept if with_kept else None))
                kinds = (part.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    whole = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[id_col], docs[text_col]).alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    result = whole.join(per_row, F.col("row") == F.col("of"), "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result if with_kept else result.drop("kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once repeated spans are cut."""
    return cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
