"""URL filtering: path rules first, then an exact host blocklist held in a Bloom filter cascade.

A single Bloom filter lets some unlisted hosts through as false positives. The
cascade removes them for every host of the corpus: its first level encodes the
listed hosts, the second the unlisted hosts that the first wrongly accepts, the
third the listed hosts that the second wrongly accepts, and so on until a level
accepts nothing wrongly. Over the hosts it was built from, the answer is exact,
and judging a page needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.bloom import BloomFilter, build_filter
from lakeloader.llm.frames import stored, without

BITS_PER_KEY = 10
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Path rules as (verdict, host, path): the longest fitting rule decides.
PATH_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Parts of a host label, between hyphens, that mark a host as advertising or adult content.
UNWANTED_LABEL_PARTS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


@dataclass(frozen=True)
class Cascade:
    """Filters in order; odd levels hold listed keys, even levels unlisted ones."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether the key is listed: the first level that rejects it decides."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels), 0, -1):
            verdict = F.when(~self.levels[depth - 1].contains(key), F.lit(depth % 2 == 0)).otherwise(verdict)
        return verdict


def build_cascade(universe: DataFrame, key: str, listed: str, bits_per_key: int = BITS_PER_KEY) -> Cascade:
    """A cascade that answers membership exactly for every key of ``universe``.

    ``universe`` holds each key once, with a boolean column saying whether it is
    listed. The driver receives ``bits_per_key`` bits per listed key, a blocklist's
    worth, and nothing else. NULL keys are ignored; without listed keys the cascade is empty.
    """
    keys = stored(universe.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(listed).alias("listed")), "url-universe")
    own, other = keys.where("listed"), keys.where("not coalesce(listed, false)")
    levels: list[BloomFilter] = []
    while (count := own.count()) > 0:
        level = build_filter(own, "key", count * bits_per_key, seed=len(levels))
        levels.append(level)
        own, other = other.where(level.contains(F.col("key"))), own
    return Cascade(tuple(levels))


def unwanted_hosts(hosts: DataFrame, host: str = "host") -> DataFrame:
    """The hosts, each with ``listed``: whether a part of one of its labels is unwanted."""
    parts = F.split(F.col(host), r"[.-]")
    return hosts.select(host, F.arrays_overlap(parts, F.array(*map(F.lit, UNWANTED_LABEL_PARTS))).alias("listed"))


def judge_urls(pages: DataFrame, cascade: Cascade, rules: list[tuple[str, str, str]] = PATH_RULES) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict`` added or replaced.

    A rule fits its host and all subdomains when the path starts with the
    rule's; the longest wins and its verdict holds. Other pages are blocked when
    the cascade lists their host and allowed otherwise. A NULL url, or one
    without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.when(cascade.contains(host), "block").otherwise("allow")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, f"{rule_host}{rule_path}").otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    url = pages["url"]
    return (
        without(pages, ["host", "path", "rule", "verdict"])
        .withColumns({"host": F.coalesce(url_host(url), F.lit("")), "path": F.coalesce(url_path(url), F.lit(""))})
        .withColumns({"rule": rule, "verdict": verdict})
    )
