"""Hard negatives: rows of other labels that an anchor finds almost as similar as its own kind.

Scores are inner products of vectors scaled to whole numbers.  The anchors are
dealt into groups of one label, and each group is tied into a minimum spanning
tree.  Along an edge, a candidate's score changes by no more than the edge's
length times the candidate's norm, so the score at an anchor's parent, plus or
minus that, bounds the score at the anchor.  Only candidates whose bounds reach
into the window that the anchor asks for are scored; for the others the bounds
are handed on, wider by each edge.

Anchors are asked in rounds of bounded size against all rows: first for their
positives, then for the negatives in the windows that the positives set.

Rows without an id, a label or a vector, or with a component that is null or
not finite, take no part.  Vectors of different lengths compare as if the
shorter ended in zeros.  Of rows that share an id, the first by label and vector
counts.  Scores are exact while they fit in 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelens.session import scratch_path

SCALE = 256
ANCHOR_EVERY = 50
POSITIVES, NEGATIVES = 5, 3
LOW_PCT, HIGH_PCT = 50, 95  # a negative's score as a share of the positive's
TREE_ANCHORS = 512
ROUND_TREES = 32  # a round's anchors are sent to every task: at most about 16,000 vectors
ROWS_AT_ONCE = 8_192
EXACT = 2**53

VECTOR_ROWS = "vec_id long, label int, vector array<long>"
TREE_ROWS = "tree long, place int, parent int, edge double, vec_id long, label int, vector array<long>"
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


class Tree(NamedTuple):
    """Anchors of one label, parents before children; a root's parent is -1."""

    parents: np.ndarray
    edges: np.ndarray
    ids: np.ndarray
    label: int
    vectors: np.ndarray


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, components scaled and rounded down."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    picked = rows.select(
        rows[id_col].cast("long").alias("vec_id"), rows[label_col].cast("int").alias("label"),
        rows[vector_col].cast("array<double>").alias("vector"),
    )
    whole = picked.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite).select(
        "vec_id", "label", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector")
    )
    first = F.min(F.struct("label", "vector")).alias("row")
    return whole.groupBy("vec_id").agg(first).select("vec_id", "row.*")


def matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of one matrix, cut or filled with zeros to `width` (by default the longest)."""
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    lengths = np.diff(ends, prepend=0)
    width = int(lengths.max(initial=0)) if width is None else width
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    within = np.arange(len(flat)) - np.repeat(ends - lengths, lengths)
    kept = within < width
    out[np.repeat(np.arange(len(lengths)), lengths)[kept], within[kept]] = flat[kept]
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parents (places in that order) and edge lengths of a minimum spanning tree, grown from the first vector."""
    points = vectors.astype(float)
    n = len(points)
    order, parents, edges = np.zeros(n, int), np.full(n, -1), np.zeros(n)
    nearest, through = np.linalg.norm(points - points[0], axis=1), np.zeros(n, int)
    nearest[0] = np.inf
    for place in range(1, n):
        new = int(nearest.argmin())
        order[place], parents[place], edges[place] = new, through[new], nearest[new]
        away = np.linalg.norm(points - points[new], axis=1)
        closer = (away < nearest) & np.isfinite(nearest)
        nearest[closer], through[closer] = away[closer], place
        nearest[new] = np.inf
    return order, parents, edges


def plant_trees(anchors: DataFrame) -> DataFrame:
    """The anchors in groups of one label, each group as a spanning tree."""
    sizes = anchors.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / TREE_ANCHORS).alias("trees"))
    before = F.sum("trees").over(Window.orderBy("label")) - F.col("trees")
    numbered = anchors.join(sizes.withColumn("before", before), "label").select(
        (F.col("before") + F.pmod(F.xxhash64("vec_id"), "trees")).cast("long").alias("tree"), "vec_id", "label", "vector"
    )

    def grow(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id").combine_chunks()
        order, parents, edges = spanning_tree(matrix(group["vector"].combine_chunks()))
        rest = group.take(pa.array(order))
        columns = {"tree": rest["tree"], "place": pa.array(np.arange(len(order)), pa.int32()), "parent": pa.array(parents, pa.int32()), "edge": pa.array(edges)}
        return pa.table(columns | {name: rest[name] for name in ("vec_id", "label", "vector")})

    return numbered.groupBy("tree").applyInArrow(grow, TREE_ROWS)


def dot(rows: np.ndarray, anchor: np.ndarray, reach: float) -> np.ndarray:
    """Exact whole-number products; floating point is faster and exact below 2**53."""
    return rows[1] @ anchor.astype(float) if reach < EXACT else rows[0] @ anchor


class Search:
    """Goes through rows for the anchors of one round, keeping the best for each question.

    A question is (lowest, highest) score and how many rows to keep; questions
    of an anchor share its scores.  Best are high scores, then small ids.
    """

    def __init__(self, trees: list[Tree], same_label: bool, questions: dict[int, np.ndarray], keep: int) -> None:
        self.trees, self.same_label, self.questions, self.keep = trees, same_label, questions, keep
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def lowest(self, anchor: int) -> float:
        """The least score that can still change an answer."""
        needed = []
        for number, (low, _) in enumerate(self.questions[anchor]):
            scores, _ = self.best.get((anchor, number), ((), ()))
            needed.append(max(low, scores[-1]) if len(scores) == self.keep else low)
        return min(needed)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for tree in self.trees:
            rows = (labels == tree.label) == self.same_label
            if rows.any():
                self._descend(tree, ids[rows], vectors[rows])

    def _descend(self, tree: Tree, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = tree.vectors.shape[1]
        vectors = vectors[:, :width] if vectors.shape[1] >= width else np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        real = vectors.astype(float)
        norms = np.linalg.norm(real, axis=1)
        reach = norms.max(initial=0) * np.linalg.norm(tree.vectors.astype(float), axis=1).max(initial=0)
        slack = 1 + 1e-9 * reach
        lower, upper = {}, {}
        last_child = {int(parent): place for place, parent in enumerate(tree.parents)}
        for place, anchor in enumerate(tree.ids.tolist()):
            parent = int(tree.parents[place])
            asked = self.questions.get(anchor)
            if parent < 0:
                low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
            else:
                change = tree.edges[place] * norms + slack
                low, high = lower[parent] - change, upper[parent] + change
                if last_child[parent] == place:
                    del lower[parent], upper[parent]
            if asked is not None and len(asked):
                hit = np.flatnonzero((high >= self.lowest(anchor)) & (low <= asked[:, 1].max()))
            else:
                hit = np.zeros(0, int) if parent >= 0 else np.arange(len(ids))
            if len(hit):
                some = len(hit) < len(ids)
                scores = dot((vectors[hit], real[hit]) if some else (vectors, real), tree.vectors[place], reach)
                low[hit] = high[hit] = scores
                if asked is not None:
                    self._answer(anchor, asked, ids[hit], scores)
            if place in last_child:
                lower[place], upper[place] = low, high

    def _answer(self, anchor: int, asked: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for number, (low, high) in enumerate(asked):
            fits = (scores >= low) & (scores <= high) & (ids != anchor)
            if not fits.any():
                continue
            old_scores, old_ids = self.best.get((anchor, number), (scores[:0], ids[:0]))
            all_scores, all_ids = np.concatenate([old_scores, scores[fits]]), np.concatenate([old_ids, ids[fits]])
            if len(all_scores) > self.keep:
                in_reach = all_scores >= np.partition(all_scores, -self.keep)[-self.keep]
                all_scores, all_ids = all_scores[in_reach], all_ids[in_reach]
            top = np.lexsort([all_ids, -all_scores])[: self.keep]
            self.best[anchor, number] = all_scores[top], all_ids[top]


def search(rows: DataFrame, trees: list[Tree], same_label: bool, questions: dict[int, np.ndarray], names: dict[int, list], keep: int) -> DataFrame:
    """The best answers that each task finds among its rows; `names` are the (positive_id, positive_score) of the questions."""
    sent = rows.sparkSession.sparkContext.broadcast((trees, questions, names))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, questions, names = sent.value
        found = Search(trees, same_label, questions, keep)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found.add(part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(2)))
        out = [
            (anchor, *names[anchor][number], int(i), int(score))
            for (anchor, number), (scores, ids) in found.best.items()
            for score, i in zip(scores, ids, strict=True)
        ]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=[f.split()[0] for f in FOUND.split(", ")])

    return rows.mapInArrow(look, FOUND)


def ranked(found: DataFrame, question: list[str], keep: int) -> DataFrame:
    order = Window.partitionBy(*question).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, anchor_every: int = ANCHOR_EVERY) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` are `whole_vectors`.  Anchors are those whose id `anchor_every`
    divides; their positives are the POSITIVES most similar rows of their label.
    For each, the NEGATIVES most similar rows of other labels follow whose
    score is between LOW_PCT and HIGH_PCT of the positive's.
    """
    spark, folder = rows.sparkSession, scratch_path(rows.sparkSession, "hard-negatives")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(VECTOR_ROWS).parquet(f"{folder}/rows")
    plant_trees(rows.where(F.col("vec_id") % anchor_every == 0)).write.parquet(f"{folder}/trees")
    planted = spark.read.schema(TREE_ROWS).parquet(f"{folder}/trees")
    trees = planted.agg(F.max("tree")).first()[0]
    result = spark.createDataFrame([], FOUND + ", rank int")
    for number, first in enumerate(range(0, 0 if trees is None else trees + 1, ROUND_TREES)):
        own = planted.where(F.col("tree").between(first, first + ROUND_TREES - 1)).orderBy("tree", "place").toArrow()
        result_path = f"{folder}/found-{number}"
        _ask(rows, _trees(own), f"{folder}/positives-{number}").write.parquet(result_path)
        result = result.unionByName(spark.read.parquet(result_path))
    return result.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _trees(rows: pa.Table) -> list[Tree]:
    """The spanning trees in sorted rows of `plant_trees`."""
    numbers = rows["tree"].to_numpy()
    cuts = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1)) if len(numbers) else []
    out = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        part = rows.slice(start, end - start).combine_chunks()
        plain = (part[name].to_numpy() for name in ("parent", "edge", "vec_id"))
        out.append(Tree(*plain, part["label"][0].as_py(), matrix(part["vector"].combine_chunks())))
    return out


def _ask(rows: DataFrame, trees: list[Tree], path: str) -> DataFrame:
    """Ranked negatives of one round's anchors; their positives are written to `path` on the way."""
    anchors = [int(i) for tree in trees for i in tree.ids]
    any_score = np.array([[-np.inf, np.inf]])
    positives = search(rows, trees, True, dict.fromkeys(anchors, any_score), dict.fromkeys(anchors, [(0, 0)]), POSITIVES)
    ranked(positives, ["anchor_id"], POSITIVES).select("anchor_id", "other_id", "score").write.parquet(path)
    windows: dict[int, list] = {}
    names: dict[int, list] = {}
    for anchor, positive, score in rows.sparkSession.read.parquet(path).collect():  # POSITIVES rows an anchor at most
        low, high = -(-LOW_PCT * score // 100), HIGH_PCT * score // 100
        if low <= high:
            windows.setdefault(anchor, []).append((low, high))
            names.setdefault(anchor, []).append((positive, score))
    questions = {anchor: np.array(found, float) for anchor, found in windows.items()}
    return ranked(search(rows, trees, False, questions, names, NEGATIVES), ["anchor_id", "positive_id"], NEGATIVES)
