"""Which brand a message was addressed to: recipients first, then routing headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules import HEADER_SOURCE, RECIPIENT_SOURCE, ROUTING_HEADERS, UNMAPPED, RuleSet
from .envelope import recipient_addresses


def needle_pattern(needle: str) -> str:
    """Address needles need a word boundary on both sides; domain needles need no ASCII letter
    or digit before them (so subdomains and hyphenated prefixes match) and a boundary after."""
    tok = needle.lower()
    quoted = r"\Q" + tok + r"\E"
    if "@" in tok:
        return r"(?U)\b" + quoted + r"\b"
    return r"(?U)(?<![a-z0-9])" + quoted + r"\b"


def has_needle(text: Column, needle: str) -> Column:
    """Whether the text holds a needle with its boundaries; these are looked at only where it occurs."""
    return text.contains(F.lit(needle.lower())) & text.rlike(needle_pattern(needle))


def match_brand(text: Column, rules: RuleSet) -> Column:
    """Brand of the lowest-priority needle found in the (lower-cased) text, else null."""
    chain = None
    for _prio, brand, needle in rules.needles:
        cond = has_needle(text, needle)
        chain = F.when(cond, F.lit(brand)) if chain is None else chain.when(cond, F.lit(brand))
    return F.lit(None).cast("string") if chain is None else chain


def brand_tags(text: Column, rules: RuleSet) -> Column:
    """Every brand with a matching needle, with the smallest matching priority (array of structs)."""
    per_brand: dict[str, list[Column]] = {}
    for prio, brand, needle in rules.needles:
        per_brand.setdefault(brand, []).append(
            F.when(has_needle(text, needle), F.lit(prio)))
    tags = [F.struct(F.lit(b).alias("brand_name"),
                     (F.least(*c) if len(c) > 1 else c[0]).alias("priority"))
            for b, c in per_brand.items()]
    return F.filter(F.array(*tags), lambda t: t["priority"].isNotNull())


def recipient_text() -> Column:
    return F.array_join(recipient_addresses(), " ")


def header_text() -> Column:
    """Routing header values joined by spaces and lower-cased; null when there are none."""
    routing = F.filter(F.col("internetMessageHeaders"),
                       lambda h: F.lower(F.coalesce(h["name"], F.lit(""))).isin(*ROUTING_HEADERS))
    values = F.transform(routing, lambda h: F.coalesce(h["value"], F.lit("")))
    return F.when(F.size(values) > 0, F.lower(F.array_join(values, " ")))


def with_brand(df: DataFrame, rules: RuleSet) -> DataFrame:
    """brand_to (recipients), brand_hdr (headers), brand_name and brand_source.

    The searched texts are projected once, so each needle rule reads a column instead of
    rebuilding the text."""
    df = df.withColumn("_rcpt_text", F.lower(recipient_text()))
    df = df.withColumn("brand_to", match_brand(F.col("_rcpt_text"), rules))
    df = df.withColumn("_hdr_text", F.when(F.col("brand_to").isNull(), header_text()))
    df = df.withColumn("brand_hdr", match_brand(F.col("_hdr_text"), rules))
    return df.withColumns({
        "brand_name": F.coalesce(F.col("brand_to"), F.col("brand_hdr"), F.lit(UNMAPPED)),
        "brand_source": F.when(F.col("brand_to").isNotNull(), F.lit(RECIPIENT_SOURCE))
        .when(F.col("brand_hdr").isNotNull(), F.lit(HEADER_SOURCE))
        .otherwise(F.lit(UNMAPPED)),
    }).drop("_rcpt_text", "_hdr_text")
