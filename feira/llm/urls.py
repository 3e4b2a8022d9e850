"""Allows or blocks urls by rules on host and path.

The rules form a trie over the host's labels, last label first, and below each
host over the segments of its path. A url walks down the trie once and the rule
with the longest host and path that fits decides, whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
VERDICT = "struct<host: string, path: string, rule: string, verdict: string>"


class RuleTrie:
    """Rules (verdict, host, path); a path begins with `/`. Of two verdicts for one rule, `block` wins."""

    def __init__(self, rules: Iterable[tuple[str, str, str]], default: str = "allow"):
        self.default = default
        self.hosts: dict = {}
        for verdict, host, path in rules:
            node = self.hosts
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            # "" holds the path trie of this host; in it None maps the start of a last segment to its rule.
            node = node.setdefault("", {})
            *segments, last = path.split("/")[1:]
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})
            if ends.get(last, ("", ""))[1] != "block":
                ends[last] = (host.lower() + path, verdict)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """(rule, verdict) of the longest rule that fits, or (None, default)."""
        best = ("", None, self.default)
        node = self.hosts
        segments = path.split("/")[1:]
        for label in reversed(host.split(".")):
            node = node.get(label) if label else None
            if node is None:
                break
            paths = node.get("")
            for segment in segments if paths else []:
                for start, (rule, verdict) in paths.get(None, {}).items():
                    if segment.startswith(start) and len(rule) > len(best[0]):
                        best = (rule, rule, verdict)
                paths = paths.get(segment)
                if paths is None:
                    break
        return best[1], best[2]


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), (slash + path) if found else ""


def url_verdict(url: Column, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> Column:
    """A struct (host, path, rule, verdict) for a url column.

    `rules` are (allow or block, host, path). Every Python worker gets the whole
    trie, so at most MAX_RULES rules are taken and more are an error. A null
    url, or one without `://`, has an empty host and path and the default verdict.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a trie held by every worker takes {MAX_RULES} at most")
    trie = RuleTrie(rules, default)

    @F.arrow_udf(VERDICT)
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for value in urls.to_pylist():
            host, path = split_url(value)
            rule, verdict = trie.judge(host, path)
            rows.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
        kind = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])
        return pa.array(rows, kind)

    return judge(url)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_column: str = "url") -> DataFrame:
    """`pages` with the columns host, path, rule and verdict; columns of these names are replaced."""
    verdict = url_verdict(F.col(url_column), rules)
    taken = {"host", "path", "rule", "verdict"}
    others = [pages[c] for c in pages.columns if c.lower() not in taken]
    return pages.select(*others, verdict.alias("_verdict")).select("*", "_verdict.*").drop("_verdict")
