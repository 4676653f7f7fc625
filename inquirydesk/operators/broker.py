"""Which broker network sent a message: keyword, forwarded-sender and sender-domain rules."""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.text import strip_ws, title_case
from ..functions.udfs import let
from ..rules import OTHERS, RuleSet


# A pattern of plain words with boundaries, gaps and dots between them.
_PLAIN_PATTERN = r"(?:[A-Za-z0-9]|\\b|\\[sW][*+]?|\\\.\??| )+"


def needed_words(pattern: str) -> list[str]:
    """Words of which every text that the pattern matches contains at least one.

    They are the longest word of each alternative, with and without its optional dots; none are given
    for patterns with other syntax.
    """
    alternatives = pattern.split("|")
    if not all(re.fullmatch(_PLAIN_PATTERN, a) for a in alternatives):
        return []
    words = []
    for alternative in alternatives:
        # Dots belong to a word; boundaries, gaps and spaces part words.
        longest = max(re.split(r"\\[bsW][*+?]?| ", alternative), key=lambda w: len(re.sub(r"\\\.\??", "", w)))
        choices = [("", ".") if part == r"\.?" else (part.replace(r"\.", "."),) for part in re.split(r"(\\\.\?)", longest)]
        words += ["".join(choice) for choice in product(*choices)]
    # A word that holds another one tells nothing more.
    return [w for w in dict.fromkeys(words) if not any(v in w for v in words if v != w)]


def matches_keyword(text: Column, pattern: str) -> Column:
    """Whether a keyword pattern is found.  Most texts lack its words, which is far quicker to see."""
    found = text.rlike("(?U)" + pattern)
    words = needed_words(pattern)
    return reduce(or_, [text.contains(F.lit(w)) for w in words]) & found if words else found


def keyword_bucket(text: Column, rules: RuleSet) -> Column:
    """Bucket of the lowest-priority keyword pattern found in the text, else null."""
    chain = None
    for _prio, bucket, pattern in rules.keywords:
        cond = matches_keyword(text, pattern)
        chain = F.when(cond, F.lit(bucket)) if chain is None else chain.when(cond, F.lit(bucket))
    return F.lit(None).cast("string") if chain is None else chain


def domain_bucket(domain: Column, rules: RuleSet) -> Column:
    """Bucket of the lowest-priority domain rule that is a substring of the domain, else null."""
    chain = None
    for _prio, bucket, dom in rules.domains:
        cond = domain.contains(F.lit(dom))
        chain = F.when(cond, F.lit(bucket)) if chain is None else chain.when(cond, F.lit(bucket))
    return F.lit(None).cast("string") if chain is None else chain


def sender_domain(address: Column) -> Column:
    """Stripped, lower-cased text after the last '@' (all of it when there is none)."""
    return F.substring_index(F.lower(F.coalesce(strip_ws(address), F.lit(""))), "@", -1)


def sender_bucket(address: Column, rules: RuleSet) -> Column:
    return F.coalesce(domain_bucket(sender_domain(address), rules), F.lit(OTHERS))


def forwarded_email(text: Column) -> Column:
    """Address of the first line-initial 'From: Name <email>', else of the first 'From: email'.

    Texts without an at sign aren't searched."""
    def found(t: Column) -> Column:
        angle = F.nullif(F.regexp_extract(t, P.FORWARD_FROM_ANGLE, 1), F.lit(""))
        bare = F.nullif(F.regexp_extract(t, P.FORWARD_FROM_BARE, 1), F.lit(""))
        return F.when(t.contains("@"), F.lower(F.coalesce(angle, bare)))

    return let(text, found)


def forward_bucket(text: Column, rules: RuleSet) -> Column:
    """Broker of forwarded text: the forwarded sender's domain, else keywords anywhere; null for ''.

    Column form for small inputs; ``with_forward_bucket`` evaluates the extraction only once."""
    email = forwarded_email(text)
    by_domain = domain_bucket(F.substring_index(email, "@", -1), rules)
    by_keyword = keyword_bucket(F.lower(text), rules)
    return F.when(F.coalesce(text, F.lit("")) != F.lit(""), F.coalesce(by_domain, by_keyword))


def with_forward_bucket(df: DataFrame, text_col: str, out: str, rules: RuleSet,
                        when: Column | None = None) -> DataFrame:
    """``forward_bucket`` as a projection: the forwarded address and the lower-cased text are
    computed once per row and shared by every rule, instead of once per rule branch."""
    text = F.col(text_col)
    applies = F.coalesce(text, F.lit("")) != F.lit("")
    if when is not None:
        applies = applies & when
    df = df.withColumns({
        f"_{out}_dom": F.when(applies, F.substring_index(forwarded_email(text), "@", -1)),
        f"_{out}_low": F.when(applies, F.lower(text)),
    })
    by_domain = domain_bucket(F.col(f"_{out}_dom"), rules)
    by_keyword = keyword_bucket(F.col(f"_{out}_low"), rules)
    return df.withColumn(out, F.when(applies, F.coalesce(by_domain, by_keyword))) \
        .drop(f"_{out}_dom", f"_{out}_low")


def others_label(address: Column) -> Column:
    """Readable sender-domain label X of 'Others | X'."""
    domain = F.substring_index(F.lower(F.coalesce(strip_ws(address), F.lit(""))), "@", -1)
    core = F.substring_index(domain, ".", 1)
    chunks = F.filter(F.split(core, r"(?U)[\W_]+"), lambda c: c != F.lit(""))
    pretty = F.transform(chunks, lambda c: F.when(F.length(c) <= 3, F.upper(c))
                         .otherwise(title_case(c)))
    label = F.when(F.size(chunks) == 0, title_case(core)).otherwise(F.array_join(pretty, " "))
    return F.when((domain == F.lit("")) | ~domain.contains("."), F.lit("Unknown")).otherwise(label)


def broker_label(bucket: Column, address: Column) -> Column:
    """The bucket, except that 'Others' gains the sender-domain suffix."""
    return F.when(bucket == F.lit(OTHERS),
                  F.concat(F.lit(OTHERS + " | "), others_label(address))).otherwise(bucket)
