"""Text operators against plain record-at-a-time versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from duelens.llm import decontamination, licenses, mixing, repeated_spans, repetition, token_files

SPACE = r"[^\x20\x09-\x0D]+"
PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, reproducible."""
    return [f"w{x}é" if x % 7 == 0 else f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    base, long = prose(1, 120), prose(2, 3000)
    near = [*base[:60], "changed", *base[61:]]
    half = [*base[:60], *prose(3, 60)]
    texts = [
        None, "", " \n\t", "one", "one two", "One  two", " ".join(base), " ".join(base), " ".join(near), " ".join(half),
        " ".join(long), " ".join([*long[:1500], "x", *long[1500:]]), "same line here\n" * 40, "ab" * 200,
        "Released under the MIT License. " + " ".join(prose(4, 60)), "tab\x1c é  ü\u0085 日 本  <|endoftext|> #a",
    ]
    return [*enumerate(texts), (6, " ".join(base)), (None, " ".join(near)), (None, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a" if (i or 0) % 2 else None, 7, True) for i, text in ROWS]
    # columns that share names with those the operators add
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, kept boolean").repartition(3)


def same(frame, expected) -> None:
    assert sorted((tuple(r) for r in frame.collect()), key=str) == sorted(expected, key=str)


def test_repetition_counts(docs):
    def count(text):
        text = text or ""
        words, seen, again = re.findall(SPACE, text), set(), 0
        for line in text.split("\n"):
            if re.search(SPACE, line):
                again += line in seen
                seen.add(line)
        phrases = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(phrases)
        inside = {j for i, p in enumerate(phrases) if times[p] > 1 for j in range(i, i + 3)}
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside), failed

    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    same(repetition.repetition_report(docs).select(*columns), [(i, *count(t)) for i, t in ROWS])
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 6, 7, 8, 9, 10, 11, 14}


def test_repeated_spans(docs):
    seen, expected = set(), {}
    for i, text in sorted(set(ROWS), key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        raw = (text or "").encode()
        cover = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 99):
            window = raw[k : k + 100]
            cover[k : k + 100] |= window in seen
            seen.add(window)
        kept = bytes(b for b, gone in zip(raw, cover, strict=False) if not gone)
        runs = int((np.diff(np.append(False, cover).astype(int)) == 1).sum())
        expected[i, text] = (i, len(raw), int(cover.sum()), runs, hashlib.sha256(kept).hexdigest())
    same(repeated_spans.cut_repeats(docs), [expected[row] for row in ROWS])


def test_longest_previous_factors():
    draw = np.random.default_rng(5)
    for values in (np.arange(0), np.zeros(1, int), np.arange(9), np.arange(70)[::-1], draw.permutation(1000), draw.integers(0, 9, 333)):
        nearest = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
        assert repeated_spans.previous_smaller(values).tolist() == nearest
    # made-up bytes: copies with single changes, zeros and the highest values included
    piece = draw.choice([0, 1, 97, 255], 160).astype(np.uint8)
    changed = piece.copy()
    changed[[40, 150]] ^= 1
    data = np.concatenate([piece, changed, piece[:130], np.zeros(140, np.uint8)])
    starts = np.arange(0, len(data) - 99)
    raw, expected = data.tobytes(), []
    for i in starts:
        agree = [next((k for k in range(100) if raw[i + k] != raw[j + k]), 100) for j in range(i)]
        expected.append(max(agree, default=0))
    assert repeated_spans.longest_previous_factors(data, starts).tolist() == expected


def test_passage_shared_by_very_many_texts(spark, monkeypatch):
    footer = " ".join(prose(7, 60))
    texts = [" ".join(prose(100 + k, 30)) + " " + footer + " " + " ".join(prose(500 + k // 2, 30)) for k in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    largest = []
    compare = repeated_spans._compare_runs

    def watch(runs, hot, n_blocks):
        largest.append(len(hot))
        return compare(runs, hot, n_blocks)

    monkeypatch.setattr(repeated_spans, "_compare_runs", watch)
    together = [tuple(r) for r in repeated_spans.cut_repeats(frame).collect()]
    monkeypatch.setattr(repeated_spans, "HOT_RUNS", 50)
    same(repeated_spans.cut_repeats(frame), together)
    assert largest[0] == 0 < largest[1]
    seen, expected = set(), []
    for k, text in enumerate(texts):
        raw, removed = text.encode(), set()
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                removed |= set(range(at, at + 100))
            seen.add(raw[at : at + 100])
        expected.append((k, len(removed)))
    assert sorted((r[0], r[2]) for r in together) == expected


def test_hot_windows_are_reduced_before_they_move():
    footer = b"0123456789" * 3 + bytes(range(60, 160))
    runs = pa.RecordBatch.from_pydict({
        "doc_id": list(range(1000)), "row": list(range(1000)), "start": [0] * 1000,
        "context": pa.array([b"%04d" % k + footer for k in range(1000)], pa.binary()),
    })
    dealt = repeated_spans._deal_hot(runs, 64)
    sizes = [len(x.as_py()) // 32 for x in dealt["windows"]]
    assert sum(sizes) < 4 * 1000 + 40 and max(sizes) < 200  # of 35,000 windows


def test_benchmark_passages(spark, docs):
    items = [(1, " ".join(prose(1, 120)[20:45]).upper().replace("É", "é")), (2, "one two"), (2, "one two"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def find(text):
        words, hit, found = re.findall(PLAIN, lower(text)), set(), set()
        for item, passage in items:
            wanted = re.findall(PLAIN, lower(passage))
            for k in range(max(1, len(wanted) - 9)):
                window = wanted[k : k + 10]
                for at in range(len(words)):
                    if window and words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        return len(words), len(hit), len(found), digest, bool(hit)

    same(decontamination.contamination_report(docs, benchmark).drop("n_near"), [(i, *find(t)) for i, t in ROWS])
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    same(clean.select("doc_id", "text"), [(i, t) for i, t in ROWS if not find(t)[-1]])


def test_benchmark_passages_with_changed_words(spark):
    passage, common = prose(5, 14), prose(6, 40)
    items = [(1, " ".join(passage)), (2, " ".join(passage[:9])), (3, "alone"), (4, " ".join(passage[3:11]))]
    texts = [" ".join(passage)]
    for changed in ([0], [4], [9], [4, 5], [3, 8], [0, 13], [2, 5, 8], [1, 4, 7, 10], [6, 7, 8], [3, 4, 12]):
        texts.append(" ".join([*common, *("other" if k in changed else w for k, w in enumerate(passage)), *common]))
    # all words but the fifth are common, so the fifth is the rarest of every window that has it
    texts += [" ".join(w for w in passage if w != passage[4])] * 5 + ["It stood ALONE."]

    def near(text):
        words, n = re.findall(PLAIN, lower(text)), 0
        for _, item in items:
            wanted, best = item.split(), 0
            size = min(10, len(wanted))
            for k in range(len(wanted) - size + 1):
                for at in range(1 - size, len(words)):
                    same_words = sum(0 <= at + i < len(words) and words[at + i] == wanted[k + i] for i in range(size))
                    best = max(best, same_words if same_words >= min(8, size) else 0)
            n += 0 < best < size
        return n

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    report = decontamination.contamination_report(frame, spark.createDataFrame(items, "item_id long, text string"))
    expected = [(i, near(t)) for i, t in enumerate(texts)]
    assert sum(n for _, n in expected) > 8
    same(report.select("doc_id", "n_near"), expected)
    assert {r.doc_id for r in report.where("contaminated").collect()} >= {0, len(texts) - 1}


def test_license_phrases():
    texts = ["cc by nc cc by nc", "Apache License, Version 2.0, under the MIT license", "under the mit", None, "the GNU General Public License"]
    scanner = licenses.LicenseScanner(licenses.NOTICES, licenses.PHRASES)
    found = licenses.scan_texts(scanner, pa.array(texts))
    assert found["n_base"] == [2, 2, 0, 0, 0]
    assert found["first_word"] == [0, 0, None, None, None]
    assert found["last_word"] == [3, 5, None, None, None]
    assert found["base_labels"] == ["cc-by-nc", "apache-2,mit", "", "", ""]


def test_licenses_of_one_family_are_told_apart():
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by"
        " the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = {
        gnu.format("General Public License", 2): "gpl-2",
        gnu.format("General Public License", 3): "gpl-3",
        gnu.format("Lesser General Public License", "2.1"): "lgpl-2.1",
        gnu.format("Affero General Public License", 3): "agpl-3",
        gnu.format("General Public License", 9): "",
        "Licensed under the GNU General Public License, version 2": "gpl-2",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted"
        " to copy and distribute verbatim copies of this license document, but changing it is not allowed.": "gpl-3",
        commons.format("Attribution"): "cc-by",
        commons.format("Attribution-ShareAlike"): "cc-by-sa",
        commons.format("Attribution-NoDerivatives"): "cc-by-nd",
        commons.format("Attribution-NonCommercial"): "cc-by-nc",
        commons.format("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
        "Licensed under CC BY-SA 4.0, code under the MIT License": "cc-by-sa,mit",
    }
    scanner = licenses.LicenseScanner(licenses.NOTICES, licenses.PHRASES)
    assert licenses.scan_texts(scanner, pa.array(list(texts)))["labels"] == list(texts.values())


def test_license_spans_say_where_notices_stand(spark):
    text = "One two. Licensed under CC BY-SA 4.0, three; redistribution and use in source and binary forms, with or without" \
        " modification, are permitted provided that the following conditions are met: four. Under the MIT License."
    rows = licenses.license_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(span) for span in rows[0].spans] == [("cc-by-sa", 2, 8, 1.0), ("bsd", 10, 30, 1.0), ("mit", 32, 35, 1.0)]
    assert rows[1].spans == []


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    path, start, expected = f"{scratch}/tokens", 0, []
    token_files.write_token_files(docs, path, token_files.tokenizer_path())
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_files.token_positions(spark, path).orderBy("start").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(expected, key=str)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found if r.doc_id is not None] == sorted(i for i, _ in ROWS if i is not None)


def test_special_tokens_in_a_text():
    text = "a <|endoftext|> b<|endoftext|>c <| d"
    encoder = token_files.PieceEncoder(open(token_files.tokenizer_path(), encoding="utf-8").read())
    found, _ = encoder.encode(pa.array([text]))
    assert found.tolist() == Tokenizer.from_file(token_files.tokenizer_path()).encode(text, add_special_tokens=False).ids


def test_base_labels_against_a_search_for_each_phrase(spark):
    """Texts dealt from the words of the phrases and of longer notices around them."""
    draw = random.Random(9)
    parts = ["under the mit license", "Apache License", "version 2", "licensed under", "CC BY-NC", "SA 4.0", "CC, by; nc", "é", "the", "mit"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(400)]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rows = licenses.license_report(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        base = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(base))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(base) <= set(row.labels.split(","))


def test_mix_meets_targets_under_the_cap(docs):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(ROWS)
    words = sum(r.size for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * words)
    assert all(target <= 2 * size + 1e-6 for size, target in targets.items())
    assert all(r.taken <= 2 * r.size for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(SPACE, r.text or "")) for r in mixed.collect()) == sum(r.taken for r in rows)
