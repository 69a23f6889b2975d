"""Hard negatives against scoring every row for every anchor."""

from __future__ import annotations

import math
import random

import pytest

from duelens.llm import hard_negatives
from duelens.llm.hard_negatives import mine_hard_negatives, whole_vectors
from tests.conftest import data_dir

ROWS = "embedding array<float>, vec_id long, label int, rank string"


def by_hand(rows: list[tuple], every: int) -> list[tuple]:
    """All scores of all pairs, sorted."""
    known = {}
    for vector, i, label, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        known[i] = min(known.get(i, row), row)
    out = []
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, (other, v) in known.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out += [(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    """Vectors around a few centres, many of them equal, with odd rows of every kind."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(600):
        centre = draw.choice(centres)
        spread = draw.choice([0, 0.1, 0.5])
        rows.append(([float(round(c + draw.gauss(0, spread), 3)) for c in centre], i - 50, draw.randrange(4), "x"))
    vector = rows[0][0]
    odd = [(None, 1000, 1, None), (vector, None, 1, ""), (vector, 1010, None, ""), ([1.0, None], 1020, 1, ""), ([math.nan], 1030, 1, ""),
           ([math.inf] * 6, 1040, 1, ""), (vector[:3], 1050, 1, ""), ([], 1060, 2, ""), (vector, 5, 0, ""), (vector + [3.0], 1070, 3, ""), rows[7], ([0.0] * 6, 1080, 9, "")]
    return [([float(x) if x is not None else None for x in r[0]] if r[0] is not None else None, *r[1:]) for r in rows + odd]


@pytest.mark.parametrize("in_tree, trees", [(512, 32), (7, 3)])
def test_equals_full_comparison(spark, made_up, monkeypatch, in_tree, trees):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", in_tree)
    monkeypatch.setattr(hard_negatives, "ROUND_TREES", trees)
    frame = spark.createDataFrame(made_up, ROWS)
    stored = [(list(r[0]) if r[0] is not None else None, *r[1:]) for r in frame.collect()]
    found = sorted(map(tuple, mine_hard_negatives(whole_vectors(frame), 10).collect()))
    assert found == by_hand(stored, 10)
    assert len(found) > 300


def test_large_components_stay_exact(spark):
    rows = [([float(2**20 + i), 2.0**21], i * 10, i % 2, "") for i in range(30)]
    found = sorted(map(tuple, mine_hard_negatives(whole_vectors(spark.createDataFrame(rows, ROWS)), 10).collect()))
    assert found == by_hand(rows, 10)


def test_bounds_spare_most_scores(spark):
    """Far from the window nothing is scored again along a tree of near anchors."""
    import numpy as np

    draw = np.random.default_rng(1)
    anchors = np.round(draw.normal(0, 2, (40, 8)) + 500).astype(np.int64)
    order, parents, edges = hard_negatives.spanning_tree(anchors)
    ids = np.arange(40)
    tree = hard_negatives.Tree(parents, edges, ids, 0, anchors[order])
    window = {int(i): np.array([[1e9, 2e9]]) for i in ids}
    asked = hard_negatives.Search([tree], False, window, 3)
    scored = []
    original, hard_negatives.dot = hard_negatives.dot, lambda rows, *a: scored.append(len(rows[0])) or original(rows, *a)
    try:
        asked.add(np.arange(100, 1100), np.ones(1000, np.int64), draw.integers(-50, 50, (1000, 8)))
    finally:
        hard_negatives.dot = original
    assert sum(scored) <= 1000 and not asked.best


def test_no_rows(spark):
    assert mine_hard_negatives(whole_vectors(spark.createDataFrame([], ROWS))).count() == 0


def test_embedding_table(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").select("embedding", "vec_id", "label")
    rows = [(*r, "") for r in table.collect()]
    assert sorted(map(tuple, mine_hard_negatives(whole_vectors(table)).collect())) == by_hand(rows, 50)
