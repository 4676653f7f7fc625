"""The classification rules, taken from the small rule tables.

Rules are data: brand needles, broker keyword patterns, broker domains, the report order of
buckets and the agency aliases all come from tables with an explicit ``priority`` or
``position``.  They are fixed-size configuration, so they are collected once (with a hard size
check) and turned into JVM-side expression chains; message data is never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Routing headers whose values may name the brand a message was sent to.
ROUTING_HEADERS = ("to", "cc", "bcc", "delivered-to", "x-original-to", "x-envelope-to",
                   "x-forwarded-to", "return-path")

# Brand source recorded when the brand came from routing headers: the header names, sorted.
HEADER_SOURCE = "Headers(" + ",".join(sorted(ROUTING_HEADERS)) + ")"
RECIPIENT_SOURCE = "To/Cc/Bcc"
UNMAPPED = "Unmapped"
OTHERS = "Others"
TOTAL = "Total"

# Skip reasons, in the order they are tested.
SKIP_CHAT = "Reply in Chat"
SKIP_REPLY = "Reply"
SKIP_FORWARD = "Forward (disabled)"

MAX_RULE_ROWS = 10_000


def _collect_small(df: DataFrame, name: str) -> list:
    rows = df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"rule table {name} has more than {MAX_RULE_ROWS} rows")
    return rows


@dataclass(frozen=True)
class RuleSet:
    brands: tuple[tuple[str, bool], ...]
    needles: tuple[tuple[int, str, str], ...]
    keywords: tuple[tuple[int, str, str], ...]
    domains: tuple[tuple[int, str, str], ...]
    buckets: tuple[tuple[int, str], ...]
    aliases: tuple[tuple[str, str], ...]
    agency_keywords: tuple[tuple[int, str, tuple[str, ...]], ...]

    @classmethod
    def from_tables(cls, mb) -> "RuleSet":
        brands = tuple((r.brand, bool(r.has_roster)) for r in _collect_small(mb.brands, "brands"))
        needles = tuple(sorted((r.priority, r.brand, r.needle)
                               for r in _collect_small(mb.brand_needles, "brand_needles")))
        keywords = tuple(sorted((r.priority, r.bucket, r.pattern)
                                for r in _collect_small(mb.broker_keywords, "broker_keywords")))
        domains = tuple(sorted((r.priority, r.bucket, r.domain)
                               for r in _collect_small(mb.broker_domains, "broker_domains")))
        buckets = tuple(sorted((r.position, r.bucket)
                               for r in _collect_small(mb.buckets, "buckets")))
        aliases = tuple(sorted((r.alias, r.bucket)
                               for r in _collect_small(mb.agency_aliases, "agency_aliases")))
        agency_keywords = tuple(sorted((r.priority, r.bucket, tuple(r.terms or ()))
                                       for r in _collect_small(mb.agency_keywords, "agency_keywords")))
        return cls(brands, needles, keywords, domains, buckets, aliases, agency_keywords)

    @property
    def brand_names(self) -> list[str]:
        return [b for b, _ in self.brands]

    @property
    def roster_brands(self) -> list[str]:
        return [b for b, has in self.brands if has]

    @property
    def bucket_names(self) -> list[str]:
        return [b for _, b in self.buckets]

    @property
    def max_position(self) -> int:
        return max((p for p, _ in self.buckets), default=0)
