"""Quality rules on repetition: how much of a text stands in repeated phrases and lines.

For several phrase lengths, rolling hashes over word numbers find the phrases
that occur again in the same text; the rules look at the share of characters
that later copies of such phrases and lines cover.  One limit holds for all,
high enough that a short text with one repeated heading stays.  Everything is computed inside the scan: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duelens.llm.flat import WHITE_SPACE, Words, flat_bytes, piece_ids, row_sums, scramble, slices, split_words

# Phrases of so many words, and the largest share of characters that later copies of them, or of lines, may hold.
PHRASE_WORDS = (5, 6, 7, 8, 9, 10)
MAX_REPEATED_CHARS = 0.20
MIN_WORDS = 50
MAX_REPEATED_WORDS_PCT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "dup_line_chars": "double",
    **{f"dup_{n}gram_chars": "double" for n in PHRASE_WORDS},
}


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the keys that occur twice or more, and which of them aren't the first of their kind."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    members = np.flatnonzero(twice[at] == keys)
    members = members[np.argsort(keys[members], kind="stable")]
    later = np.concatenate([[False], keys[members[1:]] == keys[members[:-1]]])
    return members, later


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Words inside any window of `length` words that begins at `starts` (each at most once)."""
    steps = np.zeros(n_words + 1, np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def measure_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of MEASURES for each text; a null or blank text has no words and fails."""
    data, bounds = flat_bytes(texts)
    words = split_words(data, bounds, WHITE_SPACE)
    n, rows = len(words.starts), len(bounds) - 1
    n_words = np.diff(words.first)
    row = np.repeat(np.arange(rows), n_words)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    chars = lead[words.ends] - lead[words.starts]
    word_chars = row_sums(chars, words.first)

    out = {"n_words": n_words, "word_chars": word_chars, "n_symbols": row_sums(SYMBOLS[data], bounds)}
    out["n_dup_lines"], line_chars = _repeated_lines(data, bounds, words, lead)
    out["dup_line_chars"] = _share(line_chars, word_chars)

    ids = scramble(piece_ids(data, words.starts, words.ends))
    seeds = scramble(row + (1 << 40))
    rolling, base = np.zeros(n, np.uint64), np.uint64(0x100000001B3)
    good = out["dup_line_chars"] <= MAX_REPEATED_CHARS
    whole = np.arange(max(n - 2, 0))
    whole = whole[row[whole] == row[whole + 2]]
    for length in range(1, max(PHRASE_WORDS) + 1):
        m = max(n - length + 1, 0)
        with np.errstate(over="ignore"):
            rolling = rolling[:m] * base + ids[length - 1 :]
        if length != 3 and length not in PHRASE_WORDS:
            continue
        # a phrase can only occur again where its first words do
        whole = whole[whole < m]
        whole = whole[row[whole] == row[whole + length - 1]]
        members, later = repeated(scramble(rolling[whole]) ^ seeds[whole])
        if length == 3:
            out["n_repeat_words"] = row_sums(_covered(whole[members], 3, n), words.first)
        else:
            inside = _covered(whole[members[later]], length, n)
            share = _share(row_sums(chars * inside, words.first), word_chars)
            out[f"dup_{length}gram_chars"] = share
            good &= share <= MAX_REPEATED_CHARS
        whole = np.sort(whole[members])
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_WORDS_PCT * n_words)
    out["kept"] = good & ~out["base_failed"]
    return out


def _repeated_lines(
    data: np.ndarray, bounds: np.ndarray, words: Words, lead: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per text: how many lines with a word equal an earlier one, and the characters of their words."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - (data[ends - 1] == 0x0A) if len(ends) else ends
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_row = np.searchsorted(bounds, starts, "right") - 1
    members, later = repeated(piece_ids(data, starts, ends) * len(bounds) + line_row)
    again = members[later]
    rows = len(bounds) - 1
    total = np.concatenate([[0], np.cumsum(lead[words.ends] - lead[words.starts], dtype=np.int64)])
    inside = total[np.searchsorted(words.starts, ends)] - total[np.searchsorted(words.starts, starts)]
    return (
        np.bincount(line_row[again], minlength=rows),
        np.bincount(line_row[again], weights=inside[again], minlength=rows),
    )


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and the columns of MEASURES.

    Null and blank texts have no words and aren't kept.  Repeated rows are
    judged each on its own; an empty table gives an empty report.  Other
    columns are ignored, whatever their names.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure_repetition(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(found[name]) for name in MEASURES)], names=[id_col, *MEASURES]
                )

    columns = ", ".join([f"`{id_col}` {kind}", *(f"{name} {kind}" for name, kind in MEASURES.items())])
    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(report, columns)


def keep_where(docs: DataFrame, text_col: str, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text `keep` accepts."""
    at = docs.columns.index(text_col)
    names = [f"c{i}" for i in range(len(docs.columns))]

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, names[at]):
                yield part.filter(pa.array(keep(part.column(at))))

    plain = docs.toDF(*names)
    return plain.mapInArrow(chosen, plain.schema).toDF(*docs.columns)


def drop_repetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without the rows that the quality rules reject; see `repetition_report` for odd rows."""
    return keep_where(docs, text_col, lambda texts: measure_repetition(texts)["kept"])


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
