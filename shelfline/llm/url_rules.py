"""Allow and block rules for page addresses.

A rule is a host and the start of a path, such as ``example.org/en/``. It fits its host and
all subdomains when the address's path starts with the rule's path. Of all rules that fit,
the longest decides; of an allow and a block rule of equal text, the block rule does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.tables import map_arrow, read

MAX_RULES = 1_000_000
ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def _node() -> dict:
    return {"next": {}, "paths": None}


def _path_node() -> dict:
    return {"next": {}, "starts": {}}


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Trie over reversed host labels; each host node holds a trie over path segments.

    The last segment of a rule's path may be the beginning of a segment, so it is kept
    in ``starts`` of the node before it.
    """
    root = _node()
    for verdict, rule in rules:
        host, slash, rest = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node["next"].setdefault(label, _node())
        node["paths"] = node["paths"] or _path_node()
        *whole, last = (slash + rest).split("/")
        at = node["paths"]
        for segment in whole:
            at = at["next"].setdefault(segment, _path_node())
        if at["starts"].get(last, (ALLOW,))[0] == ALLOW:
            at["starts"][last] = (verdict, rule)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(65, 91)}


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(verdict, rule) of the longest rule that fits, or None."""
    best, segments, node = None, path.split("/"), trie
    for label in reversed(host.split(".")):
        node = node["next"].get(label)
        if node is None:
            break
        at = node["paths"]
        for segment in segments:
            if at is None:
                break
            for start, found in at["starts"].items():
                if segment.startswith(start) and (best is None or len(found[1]) > len(best[1])):
                    best = found
            at = at["next"].get(segment)
    return best


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, default: str = ALLOW
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    A null address, or one without ``://``, has an empty host and path. Where no rule fits,
    ``rule`` is null and ``verdict`` is ``default``. Rows with equal ids are judged one by
    one. Only ``page_id`` and ``url`` are read. The trie is broadcast; it may hold up to
    ``MAX_RULES`` rules.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(batch):
        parts = [split_url(u) for u in batch.column("url").to_pylist()]
        found = [longest_rule(trie.value, *p) or (default, None) for p in parts]
        return {
            "page_id": batch.column("page_id"),
            "host": [p[0] for p in parts],
            "path": [p[1] for p in parts],
            "rule": [f[1] for f in found],
            "verdict": [f[0] for f in found],
        }

    schema = "page_id long, host string, path string, rule string, verdict string"
    return map_arrow(pages.selectExpr("cast(page_id as long) page_id", "url"), judge, schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page by the standing rules."""
    return judge_urls(read(spark, folder, "pages"))
