"""Broker rosters: canonical agencies, email and name indexes, and candidate matching.

Matching a message's candidates against its brand's roster is three equi-joins:

* email: on ``(brand, email)``;
* exact name: on ``(brand, name_key)``;
* partial name (either key contains the other): substring enumeration turns containment into an
  equi-join.  Candidate keys are cut into every substring whose length is a roster-key length of
  that brand, and roster keys into every substring whose length is a candidate-key length; both
  sides then join on equal strings.  This is exact and never compares all candidate/roster pairs
  of a brand.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.text import name_key, normalize_text, strip_ws
from ..rules import RuleSet


def normalize_literal(text: str) -> str:
    """Driver-side twin of ``normalize_text`` for rule constants."""
    t = unicodedata.normalize("NFKC", text or "").lower()
    t = "".join(" " if (c == "\u00a0" or "\u2000" <= c <= "\u200b" or c == "\u2060") else c
                for c in t)
    return " ".join(t.split())


def canonical_agency(agency: Column, rules: RuleSet) -> Column:
    """Bucket of a free-text agency: exact alias, then keyword rule, then a bucket's own name."""
    a = normalize_text(strip_ws(agency))
    alias_map = F.create_map(*[F.lit(x) for pair in rules.aliases for x in pair]) if rules.aliases else None
    by_alias = F.try_element_at(alias_map, a) if alias_map is not None else F.lit(None).cast("string")
    chain = None
    for _prio, bucket, terms in rules.agency_keywords:
        cond = F.lit(True)
        for term in terms:
            cond = cond & a.contains(F.lit(term))
        chain = F.when(cond, F.lit(bucket)) if chain is None else chain.when(cond, F.lit(bucket))
    by_keyword = chain if chain is not None else F.lit(None).cast("string")
    name_chain = None
    for _pos, bucket in rules.buckets:
        cond = a == F.lit(normalize_literal(bucket))
        name_chain = F.when(cond, F.lit(bucket)) if name_chain is None else name_chain.when(cond, F.lit(bucket))
    by_name = name_chain if name_chain is not None else F.lit(None).cast("string")
    return F.when(a != F.lit(""), F.coalesce(by_alias, by_keyword, by_name))


def roster_with_agency(roster: DataFrame, rules: RuleSet) -> DataFrame:
    return roster.withColumn("bucket", canonical_agency(F.col("agency"), rules))


def email_index(roster: DataFrame, rules: RuleSet) -> DataFrame:
    """brand, email, agency (bucket of the last row with that email), last_row_no."""
    r = roster_with_agency(roster, rules).where(F.col("bucket").isNotNull())
    r = r.withColumn("email_key", F.lower(strip_ws(F.col("email")))).where(
        F.col("email_key").contains("@"))
    return r.groupBy("brand", F.col("email_key").alias("email")).agg(
        F.max_by("bucket", "row_no").alias("agency"), F.max("row_no").alias("last_row_no"))


def name_index(roster: DataFrame, rules: RuleSet) -> DataFrame:
    """brand, name_key, agency (last row's bucket), first_row_no (first kept row)."""
    r = roster_with_agency(roster, rules).where(F.col("bucket").isNotNull())
    r = r.withColumn("name_key", name_key(F.col("broker_name"))).where(F.col("name_key") != F.lit(""))
    return r.groupBy("brand", "name_key").agg(
        F.max_by("bucket", "row_no").alias("agency"), F.min("row_no").alias("first_row_no"))


CANDIDATES_TYPE = "array<struct<email:string,name:string>>"


def body_candidates(text: Column) -> Column:
    """Ordered (email, name) pairs offered by a body text (repeats still in; see first_per_email)."""
    t = F.coalesce(text, F.lit(""))
    names = F.regexp_extract_all(t, F.lit(P.FROM_LINE), 1)
    emails = F.regexp_extract_all(t, F.lit(P.FROM_LINE), 2)
    primary = F.zip_with(emails, names, lambda e, n: F.struct(
        F.lower(e).alias("email"), F.btrim(strip_ws(n), F.lit("'\"")).alias("name")))
    lines = F.split(t, P.LINE_BREAK)
    context = F.filter(lines, lambda ln: ln.contains("@") & ln.rlike(P.CONTEXT_LINE))
    found = F.flatten(F.transform(context, lambda ln: F.regexp_extract_all(ln, F.lit(P.ANY_EMAIL), 0)))
    fallback = F.transform(F.slice(found, 1, 6), lambda e: F.struct(
        F.lower(e).alias("email"), F.lit("").alias("name")))
    cands = F.when(F.size(primary) > 0, primary).otherwise(fallback)
    return F.when(t.contains("@"), cands).otherwise(F.array().cast(CANDIDATES_TYPE))


def first_per_email(cands: Column) -> Column:
    """Keep the first candidate of each email.  Pass a column reference, not an expression."""
    emails = F.transform(cands, lambda d: d["email"])
    return F.filter(cands, lambda c, i: (F.array_position(emails, c["email"]) == i + 1)
                    & (c["email"] != F.lit("")))


def with_sender(cands: Column, from_email: Column, from_name: Column) -> Column:
    """Append the sender (lower-cased address, display name) when its address has '@'."""
    base = F.coalesce(cands, F.array().cast(CANDIDATES_TYPE))
    sender = F.array(F.struct(F.lower(from_email).alias("email"), from_name.alias("name")))
    return F.when(from_email.contains("@"), F.concat(base, sender)).otherwise(base)


def explode_candidates(df: DataFrame, cands_col: str = "candidates") -> DataFrame:
    """id, brand, pos (1-based), email, name, name_key: one row per candidate."""
    e = df.select("id", "brand", F.posexplode(cands_col).alias("p", "c"))
    return e.select("id", "brand", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("c.email").alias("email"), F.col("c.name").alias("name"),
                    name_key(F.col("c.name")).alias("name_key"))


#: Tasks over which the candidates with one key are dealt.
COPIES = 16


def _looked_up(cands: DataFrame, entries: DataFrame, keys: list[str]) -> DataFrame:
    """``cands`` joined with ``entries``, which has one row per ``keys``.

    A sender may hold a large share of all mail.  So each key's candidates are dealt over ``COPIES``
    tasks, and its one short entry is sent to all of these.
    """
    dealt = cands.withColumn("_copy", F.pmod(F.xxhash64("id"), F.lit(COPIES)).cast("int"))
    copies = entries.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return dealt.join(copies, [*keys, "_copy"]).drop("_copy")


def match_email(cands: DataFrame, emails: DataFrame) -> DataFrame:
    c = cands.withColumn("email_key", F.lower(strip_ws(F.col("email")))).where(
        F.col("email_key") != F.lit(""))
    return _looked_up(c, emails.withColumnRenamed("email", "email_key"), ["brand", "email_key"]).select(
        "id", "pos", "agency")


def match_name(cands: DataFrame, names: DataFrame) -> DataFrame:
    c = cands.where(F.col("name_key") != F.lit(""))
    return _looked_up(c, names, ["brand", "name_key"]).select("id", "pos", "agency", "first_row_no")


def _substrings(key: Column, lengths: Column) -> Column:
    """Every substring of ``key`` whose length is in ``lengths``."""
    usable = F.filter(lengths, lambda n: (n >= 1) & (n <= F.length(key)))
    return F.flatten(F.transform(usable, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(key) - n + 1), lambda i: F.substring(key, i, n))))


def partial_key_matches(cand_keys: DataFrame, names: DataFrame) -> DataFrame:
    """For distinct (brand, name_key) of candidates: the roster entry with the smallest
    first_row_no whose key contains, or is contained in, the candidate key."""
    keys = cand_keys.select("brand", F.col("name_key").alias("ckey")).distinct()
    roster_lengths = names.groupBy("brand").agg(F.collect_set(F.length("name_key")).alias("lens"))
    cand_lengths = keys.groupBy("brand").agg(F.collect_set(F.length("ckey")).alias("lens"))
    # Roster key inside the candidate key.
    inner = keys.join(roster_lengths, "brand").select(
        "brand", "ckey", F.explode(_substrings(F.col("ckey"), F.col("lens"))).alias("name_key"))
    inner = inner.distinct().join(names, ["brand", "name_key"]).select(
        "brand", "ckey", "agency", "first_row_no")
    # Candidate key inside the roster key.
    outer = names.join(cand_lengths, "brand").select(
        "brand", "agency", "first_row_no",
        F.explode(F.array_distinct(_substrings(F.col("name_key"), F.col("lens")))).alias("ckey"))
    outer = outer.join(keys, ["brand", "ckey"]).select("brand", "ckey", "agency", "first_row_no")
    hits = inner.unionByName(outer)
    best = hits.groupBy("brand", "ckey").agg(
        F.min(F.struct("first_row_no", "agency")).alias("b"))
    return best.select("brand", F.col("ckey").alias("name_key"),
                       F.col("b.agency").alias("agency"), F.col("b.first_row_no").alias("first_row_no"))


def match_partial(cands: DataFrame, names: DataFrame) -> DataFrame:
    c = cands.where(F.col("name_key") != F.lit(""))
    best = partial_key_matches(c, names)
    return _looked_up(c, best, ["brand", "name_key"]).select("id", "pos", "agency", "first_row_no")


def resolve(cands: DataFrame, emails: DataFrame, names: DataFrame) -> DataFrame:
    """id, agency, method: any email match (smallest pos) beats every name match; among names,
    candidate order first, an exact name before a partial one on the same candidate."""
    e = match_email(cands, emails).select("id", "agency", F.lit(0).alias("tier"), "pos",
                                          F.lit(0).alias("kind"), F.lit("email").alias("method"))
    n = match_name(cands, names).select("id", "agency", F.lit(1).alias("tier"), "pos",
                                        F.lit(0).alias("kind"), F.lit("name").alias("method"))
    p = match_partial(cands, names).select("id", "agency", F.lit(1).alias("tier"), "pos",
                                           F.lit(1).alias("kind"), F.lit("partial").alias("method"))
    allm = e.unionByName(n).unionByName(p)
    best = allm.groupBy("id").agg(F.min(F.struct("tier", "pos", "kind", "agency", "method")).alias("b"))
    return best.select("id", F.col("b.agency").alias("agency"), F.col("b.method").alias("method"))


def conflicts(roster: DataFrame, rules: RuleSet) -> DataFrame:
    """Emails and names pointing to more than one canonical agency within a brand."""
    r = roster_with_agency(roster, rules).where(F.col("bucket").isNotNull())
    by_email = r.select("brand", F.lit("email").alias("kind"),
                        F.lower(strip_ws(F.col("email"))).alias("key"), "bucket", "row_no") \
        .where(F.col("key").contains("@"))
    by_name = r.select("brand", F.lit("name").alias("kind"), name_key(F.col("broker_name")).alias("key"),
                       "bucket", "row_no").where(F.col("key") != F.lit(""))
    both = by_email.unionByName(by_name)
    agg = both.groupBy("brand", "kind", "key").agg(
        F.array_sort(F.collect_set("bucket")).alias("agencies"),
        F.count(F.lit(1)).alias("rows"), F.max_by("bucket", "row_no").alias("winner"))
    return agg.where(F.size("agencies") >= 2)

