"""Allow and block lists for URLs in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from .tables import schema_with

#: Rules that fit in every task's memory as a trie.
MOST_RULES = 5_000_000


@dataclass
class Node:
    """A host label or path segment, with the rules that end here by the start of the next segment."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = (url or "").partition("://")[2]
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """A trie of (verdict, rule), where a rule is a host with a path, like ``example.com/en/``.

    Of two rules for the same host and path, ``block`` holds.
    """
    root = Node()
    for n, (verdict, rule) in enumerate(rules):
        if n == MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if node.rules.get(last, ("", ""))[1] != "block":
            node.rules[last] = rule, verdict
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The (rule, verdict) with the longest host that fits and, for that host, the longest path."""
    hosts, node = [], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")
    for node in reversed(hosts):
        found = None
        for segment in segments:
            starts = [end for end in node.rules if segment.startswith(end)]
            found = node.rules[max(starts, key=len)] if starts else found
            node = node.segments.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    A rule fits its host and all subdomains where the path starts with the rule's. The most
    specific host wins, then the longest path. Without a rule the verdict is ``default``.
    Columns named like the results are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch[url_col].to_pylist()]
            found = [longest_match(trie.value, host, path) or (None, default) for host, path in parts]
            results = [pa.array(list(values), pa.string()) for values in zip(*[p + f for p, f in zip(parts, found)])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(results or [pa.array([], pa.string())] * 4)],
                                             names=[*batch.schema.names, "host", "path", "rule", "verdict"])

    pages = pages.drop("host", "path", "rule", "verdict")
    return pages.mapInArrow(judge, schema_with(pages, host="string", path="string", rule="string", verdict="string"))
