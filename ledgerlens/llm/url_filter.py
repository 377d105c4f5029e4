"""Allow and block lists for URLs.

The rules form a trie over reversed host labels (``org``, ``example``) and then path
segments. One walk down the trie finds every rule that fits a URL: a rule holds for its
host, all hosts below it and all paths that start with its own. The longest rule decides.
The trie is small next to the pages, so every worker gets a copy and no row is moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
RESULTS = ("host", "path", "rule", "verdict")
_RULE = "struct<verdict:string,host:string,path:string>"


class UrlRule(NamedTuple):
    """``verdict`` for ``host`` and the hosts below it, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Node:
    """A place in the trie: what comes next, and the rules whose last path segment starts here.

    ``labels`` lead to longer hosts and ``segments`` to longer paths. ``ends`` maps the start
    that a rule asks of the next path segment to the rule; ``any_path`` is the rule that asks
    for no path at all.
    """

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, UrlRule] = field(default_factory=dict)
    longest_end: int = 0
    any_path: UrlRule | None = None


def build_trie(rules: Iterable[UrlRule]) -> Node:
    """The trie of all rules. Of rules for the same host and path, a blocking one stays."""
    root = Node()
    for rule in sorted(rules, key=lambda r: r.verdict == BLOCK):
        node = root
        for label in reversed(rule.host.split(".")) if rule.host else ():
            node = node.labels.setdefault(label, Node())
        if not rule.path:
            node.any_path = rule
            continue
        *whole, start = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends[start] = rule
        node.longest_end = max(node.longest_end, len(start))
    return root


def _along_path(node: Node, path: str) -> Iterator[UrlRule]:
    """Rules of one host whose path starts ``path``."""
    if node.any_path:
        yield node.any_path
    if not node.segments and not node.ends:
        return
    for segment in path.split("/"):
        if node.ends:
            for n in range(min(len(segment), node.longest_end) + 1):
                if segment[:n] in node.ends:
                    yield node.ends[segment[:n]]
        node = node.segments.get(segment)
        if node is None:
            return


def fitting_rule(root: Node, host: str, path: str) -> UrlRule | None:
    """The longest rule that fits, counting the characters of host and path; of equals, the longer host."""
    best, node = None, root
    for label in [None, *reversed(host.split("."))]:
        node = node if label is None else node.labels.get(label)
        if node is None:
            break
        for rule in _along_path(node, path):
            if best is None or len(rule.host) + len(rule.path) >= len(best.host) + len(best.path):
                best = rule
    return best


def filter_urls(pages: DataFrame, rules: Iterable[UrlRule], url_col: str = "url", default: str = ALLOW,
                rules_at_once: int = 500_000) -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the deciding rule's host and path, or null where none fits; such URLs get
    ``default``. Every row is judged on its own, so repeated rows get equal verdicts, and an
    empty table stays empty. A null URL, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with the name of a result column are replaced.

    Workers hold at most ``rules_at_once`` rules. A longer list is applied in parts, one after
    the other, and the longest rule of all parts decides.
    """
    url = F.col(f"`{url_col}`")
    judged = pages.select(
        *[F.col(f"`{c}`") for c in pages.columns if c not in RESULTS],
        url_host(url).alias("host"), url_path(url).alias("path"), F.lit(None).cast(_RULE).alias("rule"))
    for i, part in enumerate(batched(rules, rules_at_once)):
        judge = _judge(pages.sparkSession, part)
        judged = (stored(judged, "judged-urls") if i else judged).withColumn("rule", judge("host", "path", "rule"))
    return judged.withColumns({
        "verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.concat("rule.host", "rule.path")})


def _judge(spark: SparkSession, rules: tuple[UrlRule, ...]):
    """A function of host, path and the rule found so far: that rule, or a longer one of ``rules``."""
    shared = spark.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf(_RULE)
    def judge(hosts: pa.Array, paths: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for host, path, old in zip(hosts.to_pylist(), paths.to_pylist(), before.to_pylist()):
            fitting = [r for r in (old and UrlRule(**old), fitting_rule(shared.value, host, path)) if r]
            best = max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == BLOCK), default=None)
            found.append(best and best._asdict())
        return pa.array(found, pa.struct([(name, pa.string()) for name in UrlRule._fields]))

    return judge
