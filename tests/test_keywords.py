"""Keyword rules and brand needles: a quick look for their words first never changes what they find."""

from dataclasses import replace

from pyspark.sql import functions as F

from inquirydesk.operators.brand import match_brand, needle_pattern
from inquirydesk.operators.broker import keyword_bucket, needed_words
from inquirydesk.rules import RuleSet

NO_RULES = RuleSet((), (), (), (), (), (), ())
PATTERNS = [r"\bnorth\s*gate\b|gateway", r"\bb\.?l\.?a\b|blue\W*lamp", r"colou?r", r"(?i)HARBOR", r"\bkeel fran\b", r"[xyz]{3}"]
TEXTS = ["", None, "north gate", "northgate", "north\u00a0gate", "norths gate", "the gateway", "b.l.a", "bla", "blah", "blue -- lamp",
         "color", "colour", "harbor", "keel fran", "keel  fran", "xyz", "\u00e9north gate", "north gate\u00e9"]


def test_needed_words():
    assert needed_words(PATTERNS[0]) == ["north", "gateway"]
    assert needed_words(PATTERNS[1]) == ["bla", "bl.a", "b.la", "b.l.a", "blue"]
    assert [needed_words(p) for p in (PATTERNS[2], PATTERNS[3], PATTERNS[5])] == [[], [], []]


def test_rules_find_what_their_patterns_match(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    for pattern in PATTERNS:
        found = keyword_bucket(F.col("t"), replace(NO_RULES, keywords=((1, "found", pattern),))).isNotNull()
        plain = F.coalesce(F.col("t").rlike("(?U)" + pattern), F.lit(False))
        assert texts.where(found != plain).count() == 0, pattern


def test_needles_find_what_their_patterns_match(spark):
    texts = spark.createDataFrame([("a@shop.example",), ("a@xshop.example",), ("a@my-shop.example",), ("a@shop.examples",), (None,)], "t string")
    found = match_brand(F.col("t"), replace(NO_RULES, needles=((1, "Shop", "Shop.example"),))).isNotNull()
    plain = F.coalesce(F.col("t").rlike(needle_pattern("Shop.example")), F.lit(False))
    assert texts.where(found != plain).count() == 0 and texts.where(found).count() == 2


def test_keywords_are_searched_only_in_texts_with_their_words(spark):
    rules = replace(NO_RULES, keywords=((1, "Gate", PATTERNS[0]),))
    plan = spark.range(1).select(keyword_bucket(F.col("id").cast("string"), rules))._jdf.queryExecution().analyzed().toString()
    assert plan.lower().index("contains(") < plan.index("RLIKE")
