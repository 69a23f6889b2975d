"""Find licence notices: matching statistics against known notices, chained into covered spans.

One generalised suffix automaton holds every word sequence of the known
notices.  A text is streamed through it word by word; the automaton gives, at
each word, the longest run ending there that some notice contains.  Runs of a
few words or more are chained along each notice, allowing small gaps.  A notice
whose words are mostly covered labels the text, if the words that tell its licence
from others stand unbroken; of notices on the same words the one with most words
counts.  Fixed short phrases are read off the same stream.  Only stretches of words that the notices use at all
can match, so the rest of a text is skipped with numpy.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from duelens.llm.flat import flat_bytes, pieces, slices, split_words

# Phrases that label a text wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

GNU = (
    ("gpl-2", "GNU General Public License", "2"), ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2", "GNU Library General Public License", "2"), ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"), ("agpl-3", "GNU Affero General Public License", "3"),
)
GNU_WORDING = (
    "you can redistribute it and/or modify it under the terms of the {NAME} as published by the Free Software Foundation,"
    " either {version V of the License}, or (at your option) any later version",
    "you can redistribute it and/or modify it under the terms of the {NAME} as published by the Free Software Foundation,"
    " {version V}",
    "under the terms of the {NAME, version V}",
    "licensed under the {NAME, version V}",
    "licensed under the {NAME vV}",
    # the head of the licence itself
    "{NAME Version V} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this"
    " license document, but changing it is not allowed",
)
CREATIVE_COMMONS = {
    "by": ("Attribution",), "nc": ("NonCommercial", "Non-Commercial"), "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "NoDerivs"),
}
CREATIVE_COMMONS_WORDING = (
    "licensed under a Creative Commons {NAME 4.0} International License",
    "licensed under a Creative Commons {NAME 3.0} Unported License",
    "licensed under a {Creative Commons NAME License}",
)


def family_notices() -> Iterator[tuple[str, str]]:
    """Notices of the GNU and Creative Commons licences, which share their wording."""
    for (label, name, version), wording in product(GNU, GNU_WORDING):
        yield label, wording.replace("NAME", name).replace("V}", version + "}").replace("V of", f"{version} of")
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        for version in ("4.0", "3.0"):
            yield f"cc-{kind}", f"Licensed under {{CC {kind} {version}}}"
        for names, wording in product(product(*(CREATIVE_COMMONS[part] for part in kind.split("-"))), CREATIVE_COMMONS_WORDING):
            yield f"cc-{kind}", wording.replace("NAME", "-".join(names))


# Usual wording of licence notices, by label; words in braces must stand unbroken.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("mit", "Released under the {MIT License}"),
    (
        "apache-2",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at",
    ),
    ("apache-2", "Licensed under the {Apache License, Version 2.0}"),
    (
        "apache-2",
        "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,"
        " REPRODUCTION, AND DISTRIBUTION",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    *family_notices(),
)

MIN_RUN = 4  # words in a run that counts towards a notice
MAX_GAP = 12  # words that may stand between two runs of one notice
MIN_COVER = 0.8  # share of a notice's words that must be covered

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
NOT_WORD = np.zeros(256, bool)
NOT_WORD[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def notice_words(text: str) -> list[str]:
    """Words as the scan sees them: A-Z lower-cased, cut at ASCII other than letters and digits."""
    raw = LOWER[np.frombuffer(text.encode(), np.uint8)]
    words = split_words(raw, np.array([0, len(raw)]), NOT_WORD)
    return [raw[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends, strict=True)]


class Run(NamedTuple):
    """Words of a text, from `start` to before `end`, that one notice has up to before its word `place`."""

    notice: int
    start: int
    end: int
    place: int


class Span(NamedTuple):
    """Words of a text that a notice or phrase covers: how many, the share of the notice, and the runs they make."""

    words: int
    share: float
    label: str
    runs: tuple[tuple[int, int], ...]


class SuffixAutomaton:
    """All word runs of several word sequences; per state, where in which sequence its runs end."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, sequence in enumerate(sequences):
            last = 0
            for i, word in enumerate(sequence):
                last = self._extend(last, word)
                own[last].append((k, i + 1))
        self.places: list[set[tuple[int, int]]] = [set(own[v]) for v in range(len(self.next))]
        for v in sorted(range(1, len(self.next)), key=lambda v: -self.length[v]):
            self.places[self.link[v]] |= self.places[v]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state after `word` from `before`, of exactly one word more (cloned if it also holds longer runs)."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        clone = self._new(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = clone
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """(length, state) of the longest known run that ends at each word."""
        state = length = 0
        for word in words:
            while word not in self.next[state] and state:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state


class LicenseScanner:
    """Known notices and phrases, ready to scan texts."""

    def __init__(self, notices: tuple[tuple[str, str], ...], phrases: dict[str, str]) -> None:
        self.labels = [label for label, _ in notices]
        sequences = [notice_words(text) for _, text in notices]
        # first and last word + 1 of the words in braces
        self.fixed = [
            [(len(notice_words(text[: m.start()])), len(notice_words(text[: m.end()]))) for m in re.finditer(r"\{.*?\}", text)]
            for _, text in notices
        ]
        self.sizes = [len(x) for x in sequences]
        self.phrases = [(notice_words(text), label) for text, label in phrases.items()]
        everything = sequences + [words for words, _ in self.phrases]
        vocabulary = sorted({word for words in everything for word in words})
        number = {word: i for i, word in enumerate(vocabulary)}
        self.vocabulary = pa.array([word.encode() for word in vocabulary], pa.large_binary())
        self.automaton = SuffixAutomaton([[number[w] for w in words] for words in everything])
        # a long run of one notice can hide a shorter one of another, so stretches with runs are matched with each alone
        self.alone = [SuffixAutomaton([[number[w] for w in words]]) for words in sequences]
        self.runs = lru_cache(10_000)(self._runs)  # the same notices stand in many texts
        self.least = min([MIN_RUN, *(len(words) for words, _ in self.phrases)])
        # phrases that end wherever a run of this state ends, if the run is as long; shorter suffixes have more
        self.endings: list[set[tuple[int, str]]] = [set() for _ in self.automaton.places]
        for state in sorted(range(1, len(self.endings)), key=self.automaton.length.__getitem__):
            places, suffix = self.automaton.places[state], self.automaton.link[state]
            self.endings[state] = self.endings[suffix] | {
                (len(words), label) for p, (words, label) in enumerate(self.phrases)
                if (len(notices) + p, len(words)) in places
                and self.automaton.length[suffix] < len(words) <= self.automaton.length[state]
            }

    def scan(self, ids: list[int], offset: int) -> tuple[list[tuple[int, int, str]], list[Run]]:
        """Phrases (first word, words, label) and runs in a stretch of known words that begins at `offset`."""
        found, longest = [], 0
        for i, (length, state) in enumerate(self.automaton.stream(ids), offset + 1):
            found += [(i - size, size, label) for size, label in self.endings[state] if size <= length]
            longest = max(longest, length)
        if longest < MIN_RUN:
            return found, []
        return found, [Run(k, start + offset, end + offset, place) for k, start, end, place in self.runs(tuple(ids))]

    def _runs(self, ids: tuple[int, ...]) -> list[Run]:
        """The longest runs of each notice in a stretch of words."""
        runs = []
        for k, automaton in enumerate(self.alone):
            end = length = state = 0
            for i, (longer, following) in enumerate([*automaton.stream(ids), (0, 0)], 1):
                if longer <= length and length >= MIN_RUN:
                    runs += [Run(k, end - length, end, place) for _, place in sorted(automaton.places[state])]
                end, length, state = i, longer, following
        return runs

    def chain(self, runs: list[Run]) -> tuple[list[Span], float]:
        """Spans of notices that chains of runs cover well enough, and the largest share of any notice covered."""
        chains: dict[int, list[tuple]] = defaultdict(list)  # per notice: end in text, in notice, words, fixed words met, runs
        spans, best = [], 0.0
        for notice, start, end, place in runs:
            begin = place - (end - start)
            met = frozenset(k for k, (a, b) in enumerate(self.fixed[notice]) if begin <= a and b <= place)
            open_ = chains[notice] = [c for c in chains[notice] if start - c[0] <= MAX_GAP]
            longer = [
                (c[2] - max(0, c[1] - begin, c[0] - start) + end - start, met | c[3], (*c[4], (start, end)))
                for c in open_ if c[1] < place and c[0] < end
            ]
            words, met, path = max([(end - start, met, ((start, end),)), *longer], key=lambda c: (len(c[1]), c[0]))
            open_.append((end, place, words, met, path))
            share = min(1.0, words / self.sizes[notice])
            best = max(best, share)
            if share >= MIN_COVER and len(met) == len(self.fixed[notice]):
                spans.append(Span(words, share, self.labels[notice], path))
        return spans, best


def winners(spans: list[Span]) -> list[Span]:
    """Spans in order of place, each word counted for the span with most words alone."""
    taken: set[int] = set()
    kept = []
    for span in sorted(spans, key=lambda s: (-s.words, -s.share, s.runs, s.label)):
        words = {i for start, end in span.runs for i in range(start, end)}
        if taken.isdisjoint(words):
            taken |= words
            kept.append(span)
    return sorted(kept, key=lambda s: s.runs)


def scan_texts(scanner: LicenseScanner, texts: pa.Array) -> dict[str, list]:
    """The report's columns for each text."""
    data, bounds = flat_bytes(texts)
    data = LOWER[data]
    words = split_words(data, bounds, NOT_WORD)
    ids = pc.index_in(pieces(data, words.starts, words.ends), value_set=scanner.vocabulary)
    ids = ids.fill_null(-1).to_numpy(zero_copy_only=False)
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(words.first))
    known = ids >= 0
    fresh = np.ones(len(ids), bool)
    fresh[1:] = ~known[:-1] | (row[1:] != row[:-1])
    starts = np.flatnonzero(known & fresh)
    stops = np.flatnonzero(known & np.append(fresh[1:] | ~known[1:], True)) + 1
    long_enough = stops - starts >= scanner.least
    found: dict[int, list[tuple[int, int, str]]] = defaultdict(list)
    runs: dict[int, list[Run]] = defaultdict(list)
    for start, stop in zip(starts[long_enough].tolist(), stops[long_enough].tolist(), strict=True):
        at = int(row[start])
        phrases, matches = scanner.scan(ids[start:stop].tolist(), start - int(words.first[at]))
        found[at] += phrases
        runs[at] += matches
    out: dict[str, list] = {name: [] for name in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
    for at, n_words in enumerate(np.diff(words.first).tolist()):
        places = found.get(at, [])
        spans, best = scanner.chain(sorted(runs.get(at, []), key=lambda r: r.end))
        spans = winners([*spans, *(Span(size, 1.0, label, ((i, i + size),)) for i, size, label in places)])
        out["n_words"].append(n_words)
        out["n_base"].append(len(places))
        out["first_word"].append(min((i for i, _, _ in places), default=None))
        out["last_word"].append(max((i for i, _, _ in places), default=None))
        base = {label for *_, label in places}
        out["base_labels"].append(",".join(sorted(base)))
        out["labels"].append(",".join(sorted(base | {span.label for span in spans})))
        out["score"].append(1.0 if places else best)
        out["spans"].append([(span.label, span.runs[0][0], span.runs[-1][1] - 1, span.share) for span in spans])
    return out


REPORT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
SPANS = "spans array<struct<label: string, first_word: bigint, last_word: bigint, share: double>>"
SPAN_FIELDS = {"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "share": pa.float64()}


def license_report(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of `docs`: words, places of the phrases, labels, and how fully a notice is covered.

    `spans` lists the notices and phrases behind `labels` in order of place, with
    the first and last word of each and the share of its words that the text has;
    a phrase inside a longer notice has a label but no span of its own.
    A null or empty text has no words, empty labels and score 0.  Repeated rows
    are scanned each on its own.  Other columns are ignored, whatever their names.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, phrases)
        for batch in batches:
            for part in slices(batch, "text"):
                found = scan_texts(scanner, part.column(1))
                kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
                columns = [pa.array(found[n], kinds[k]) for n, k in (c.split() for c in REPORT.split(", "))]
                spans = [[dict(zip(SPAN_FIELDS, span, strict=True)) for span in row] for row in found["spans"]]
                columns.append(pa.array(spans, pa.list_(pa.struct(SPAN_FIELDS.items()))))
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[id_col, *found])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(report, f"`{id_col}` {kind}, {REPORT}, {SPANS}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
