"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule is a pattern over host and path. Running thousands of patterns on every URL would be
slow, so each rule is filed under one literal token that every URL it fits must contain,
the one rarest in the URLs at hand. A URL's own tokens then fetch the few rules that can
fit, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, which stands for its subdomains too, and the start of a path,
    as in ``example.org/news/``. ``*`` stands for any characters."""

    pattern: str
    verdict: str

    @property
    def regex(self) -> str:
        return r"(?:[^/]*\.)?" + ".*".join(re.escape(x) for x in self.pattern.split("*"))

    @property
    def tokens(self) -> set[str]:
        """Tokens that stand whole in every URL the rule fits: those that end before the
        pattern does and touch no ``*``."""
        return {m[0] for m in re.finditer(rf"(?<![a-z0-9*]){TOKEN}(?=[^a-z0-9*])", self.pattern.lower())}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class RuleIndex:
    def __init__(self, rules: list[UrlRule], frequency: dict[str, int]):
        self.by_token, self.always = defaultdict(list), []
        for rule in sorted(set(rules), key=lambda r: (-len(r.pattern), r.pattern, r.verdict)):
            entry = (-len(rule.pattern), rule.pattern, rule.verdict, re.compile(rule.regex, re.DOTALL))
            token = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default=None)
            (self.always if token is None else self.by_token[token]).append(entry)

    def best(self, host: str, path: str) -> tuple[str, str] | None:
        """Pattern and verdict of the longest rule that fits."""
        url = host + path
        candidates = self.always + [r for t in set(re.findall(TOKEN, url.lower())) for r in self.by_token.get(t, ())]
        for _, pattern, verdict, regex in sorted(candidates, key=lambda r: r[:3]):
            if regex.match(url):
                return pattern, verdict
        return None


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting pattern decides, between equally long ones the first in code-point
    order, and ``block`` only after ``allow``. Where none fits, ``rule`` is null and the
    verdict is ``default``; that includes URLs that are null or have no ``://``. Repeated
    rows are judged each; other columns are not read. The rules are a list in the caller's
    memory and travel with the tasks; counting tokens returns one number for each of theirs.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    literals = sorted({t for r in rules for t in r.tokens})
    found = F.array_intersect(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(f"({TOKEN})")), F.array(*[F.lit(t) for t in literals]).cast("array<string>"))
    frequency = {r[0]: r[1] for r in parts.select(F.explode(found).alias("token")).groupBy("token").count().collect()}

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        index = RuleIndex(rules, frequency)
        for hosts, paths in columns:
            best = [index.best(h, p) or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.array([{"rule": r, "verdict": v} for r, v in best], pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    return parts.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")
