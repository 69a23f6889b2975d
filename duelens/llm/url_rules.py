"""URL filter: allow and block rules in one trie, the longest fitting rule decides.

A rule is `host/path`.  It fits its host and all subdomains when the url's
path begins with the rule's path.  The trie descends the host's labels from
the right (`org`, `example`, ...) and then the path segments; the last segment
of a rule may be cut short (`/en/1` fits `/en/17`).  A rule on more host labels
is longer than any on fewer; on equal hosts the longer path wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The trie is copied to every executor, so the rules must stay small.
MAX_RULE_BYTES = 64 << 20

SAMPLE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


class Rule(NamedTuple):
    verdict: str
    text: str


class Node:
    """A step of the trie: children by label or segment, and the rules that end here.

    `tails` holds the rules whose last path segment is only begun, by that beginning.
    """

    __slots__ = ("hosts", "segments", "tails")

    def __init__(self) -> None:
        self.hosts: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.tails: dict[str, Rule] = {}


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """The trie of (verdict, `host/path`) rules.

    For one rule given as both allow and block, block holds.  Rules of more
    than MAX_RULE_BYTES in all are refused, as they would not fit executors.
    """
    root, total = Node(), 0
    for verdict, text in rules:
        total += len(text.encode())
        if total > MAX_RULE_BYTES:
            raise ValueError(f"url rules exceed {MAX_RULE_BYTES} bytes; filter by a join on the host instead")
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict {verdict!r} is neither allow nor block")
        host, slash, path = text.partition("/")
        node = root
        for label in reversed(host.lower().split(".")) if host else ():
            node = node.hosts.setdefault(label, Node())
        *whole, tail = (slash + path).split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if tail not in node.tails or verdict == "block":
            node.tails[tail] = Rule(verdict, text)
    return root


def longest_rule(root: Node, host: str, path: str) -> Rule | None:
    """The longest rule that fits, or None."""
    node, best = root, _longest_path(root, path)
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        best = _longest_path(node, path) or best
    return best


def _longest_path(node: Node, path: str) -> Rule | None:
    best = None
    segments = path.split("/")
    for i, segment in enumerate(segments):
        if node.tails:
            fits = [tail for tail in node.tails if segment.startswith(tail)] if len(node.tails) <= len(segment) else [
                segment[:k] for k in range(len(segment) + 1) if segment[:k] in node.tails
            ]
            if fits:
                best = node.tails[max(fits, key=len)]
        if i + 1 == len(segments) or segment not in node.segments:
            break
        node = node.segments[segment]
    return best


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """One row per row of `pages`: id, host, path, the deciding rule (else null) and the verdict.

    A null url, or one without `://`, has an empty host and path; such urls,
    and all that no rule fits, get `default`.  Repeated rows are judged alike.
    Other columns are ignored, whatever their names.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        root = trie.value
        for hosts, paths in parts:
            found = [longest_rule(root, host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {"rule": [r and r.text for r in found], "verdict": [r.verdict if r else default for r in found]}
            )

    url = pages[url_col]
    split = pages.select(pages[id_col], url_host(url).alias("host"), url_path(url).alias("path"))
    return split.withColumn("_judged", decide("host", "path")).select(
        id_col, "host", "path", F.col("_judged.rule").alias("rule"), F.col("_judged.verdict").alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the url rules on every crawled page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SAMPLE_RULES)
