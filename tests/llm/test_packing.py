"""Packing: every token has one place, sequences are full, and ids are the tokenizer's own."""

from __future__ import annotations

import os
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from duelens.llm import packing
from duelens.llm.packing import document_packing, full_patterns, pack, packed_sequences, plan_sequences, token_pieces
from duelens.llm.token_files import tokenizer_path
from tests.conftest import data_dir

ROWS = "text string, doc_id long, length string, part string"
FILE = os.path.join(os.path.dirname(tokenizer_path()), packing.TOKENIZER_FILE)


TOKENIZER = Tokenizer.from_file(FILE)


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def check_places(placed: list, tokens: int) -> int:
    """Sequences are filled from 0 on without gaps or overlaps; returns how many there are."""
    by_sequence: dict[int, list] = {}
    for row in placed:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in by_sequence.values():
        reached = 0
        for offset, length in sorted(spans):
            assert offset == reached
            reached += length
        assert reached <= tokens
    return len(by_sequence)


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", "  \n", "It's<|endoftext|>done. <|ENDOFTEXT|> A,b.", "don't.'s 12.5,x y ÉCOLE. Ünder z", "word, " * 9000, "a." * 70, "Σας ΣΑΣ.", "\x00."]
    return odd + [f"Text {i}. " * (i % 37) for i in range(300)] + ["same text"] * 40


@pytest.mark.parametrize("tokens", [4096, 100])
def test_round_trip(spark, scratch, texts, tokens):
    rows = spark.createDataFrame([(text, i // 2 * 2 if i > 330 else i, "", "") for i, text in enumerate(texts)], ROWS).repartition(5)
    token_pieces(rows, FILE, tokens=tokens).write.parquet(f"{scratch}/pieces")
    parts = spark.read.parquet(f"{scratch}/pieces")
    placed = pack(parts, tokens).collect()
    expected = sorted(
        (i // 2 * 2 if i > 330 else i, start // tokens, start, len(ids[start : start + tokens]), zlib.crc32(np.array(ids[start : start + tokens], "<u4")))
        for i, ids in enumerate(map(ids_of, texts)) for start in range(0, len(ids), tokens)
    )
    assert sorted(tuple(r)[:5] for r in placed) == expected
    total = sum(r.length for r in placed)
    assert check_places(placed, tokens) <= -(-total // tokens) * 1.1 + 1


def test_sequences_hold_their_pieces(spark, scratch, texts):
    rows = spark.createDataFrame([(text, i, "", "") for i, text in enumerate(texts)], ROWS)
    token_pieces(rows, FILE).write.parquet(f"{scratch}/pieces")
    parts = spark.read.parquet(f"{scratch}/pieces")
    places = pack(parts).checkpoint()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(parts, places).collect()}
    for row in places.filter("piece = 0").collect():
        assert sequences[row.sequence_id][row.offset : row.offset + row.length] == ids_of(texts[row.doc_id])[:4096]


def test_patterns_are_complete():
    assert sorted(full_patterns(12, 3, 2)) == sorted(
        tuple(sorted(c, reverse=True)) for n in (2, 3) for c in combinations_with_replacement(range(2, 13), n) if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(4))
def test_nearly_no_room_is_wasted(seed):
    draw = np.random.default_rng(seed)
    lengths = np.minimum(draw.lognormal([6, 4, 7, 5][seed], 1, 40_000).astype(int) + 1, 4096)
    histogram = np.bincount(lengths, minlength=4097)
    plan, sequences = plan_sequences(histogram)
    assert sequences <= -(-lengths.sum() // 4096) * 1.002 + 1
    assert len(plan.length) < 20_000


def test_large_pieces_alone_and_nothing():
    assert plan_sequences(np.bincount([3000] * 50, minlength=4097))[1] == 50
    assert plan_sequences(np.zeros(4097, np.int64))[1] == 0


def test_no_documents(spark, scratch):
    token_pieces(spark.createDataFrame([], ROWS), FILE).write.parquet(f"{scratch}/pieces")
    assert pack(spark.read.parquet(f"{scratch}/pieces")).count() == 0


def test_documents_table(spark):
    placed = document_packing(spark, data_dir("odd")).collect()
    assert len({r.doc_id for r in placed}) == spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id").distinct().count()
    assert check_places(placed, 4096) <= -(-sum(r.length for r in placed) // 4096) + 2
