"""Allow and block lists for web pages, by host and path."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.shared import ASCII_LOWER, ASCII_UPPER

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000
_RULE = None  # key of a node's own rules, which no label or segment equals


class UrlRule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested dicts over reversed host labels; each host's node holds one over path segments.

    A rule's last path segment may be cut anywhere (``/en`` fits ``/english``),
    so a node keeps such ends as a dict of their own.  Of two rules with the
    same host and path, the one that blocks wins.
    """
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_RULE, {})
        *segments, end = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        ends = node.setdefault(_RULE, {})
        if ends.get(end, ("", ALLOW))[1] == ALLOW:
            ends[end] = (rule.host + rule.path, rule.verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule string and verdict that fit with most host labels, then most of the path."""
    node, paths = trie, []
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _RULE in node:
            paths.append(node[_RULE])
    segments = path.split("/")
    for node in reversed(paths):
        best = None
        for segment in segments:
            ends = node.get(_RULE, {})
            fits = [end for end in ends if segment.startswith(end)]
            if fits:
                best = ends[max(fits, key=len)]
            node = node.get(segment)
            if node is None:
                break
        if best:
            return best
    return None


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each url.

    The rule with the longest host, then the longest path, decides; without one
    ``rule`` is null and ``verdict`` is ``default``.  A null url, or one without
    ``://``, has an empty host and path and meets no rule.  Columns of ``pages``
    with these names are replaced.  The trie goes to every task, so more than
    ``MAX_RULES`` rules are refused.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in one trie")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype="object")

    link = F.col(url)
    judged = judge(host_of(link), path_of(link))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host_of(link).alias("host"), path_of(link).alias("path"),
                         judged.alias("_judged"))
            .select(*kept, "host", "path", "_judged.rule", "_judged.verdict"))
