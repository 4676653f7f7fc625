"""Hand-traced text cases for the column functions and per-message operators."""

from pyspark.sql import functions as F

from inquirydesk.functions.text import (clean_territory, html_to_text, name_key, normalize_text,
                                        title_case)
from inquirydesk.operators import broker as K
from inquirydesk.operators import envelope as E
from inquirydesk.operators import territory as T
from inquirydesk.operators.brand import match_brand
from inquirydesk.operators.roster import body_candidates, first_per_email


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_reply_and_forward_prefixes(spark):
    assert one(spark, E.reply_flag, "RE: x") and one(spark, E.reply_flag, "re - x")
    assert one(spark, E.reply_flag, "Re-check")
    assert one(spark, E.forward_flag, "FW: RE: x") and not one(spark, E.reply_flag, "FW: RE: x")
    assert one(spark, E.forward_flag, "Fwd- x")
    assert not one(spark, E.reply_flag, "Regarding x") and not one(spark, E.forward_flag, "Regarding x")


def test_brand_needles(spark):
    from inquirydesk.rules import RuleSet

    rules = RuleSet(brands=(("Alpha", True),), needles=((1, "Alpha", "alpha.example"),), keywords=(),
                    domains=(), buckets=(), aliases=(), agency_keywords=())

    def hit(v):
        return one(spark, lambda c: match_brand(F.lower(c), rules), v)

    for text in ["a@mail.alpha.example", "a@my-alpha.example", "a@alpha.example.org"]:
        assert hit(text) == "Alpha", text
    for text in ["a@notalpha.example", "a@alpha.examples"]:
        assert hit(text) is None, text


def test_others_label(spark):
    def label(v):
        return one(spark, K.others_label, v)

    assert label("z@abc-partners.example") == "ABC Partners"
    assert label("z@mail.acme.example") == "Mail"
    assert label("z@localhost") == "Unknown"
    assert label("") == "Unknown"


def test_normalize_and_name_keys(spark):
    assert one(spark, normalize_text, "Ａ​B") == "a b"
    assert one(spark, normalize_text, None) == ""
    assert one(spark, name_key, "José O'Neil") == "jos o neil"


def test_html_to_text(spark):
    html = "<p>Hi</p><p><b>From:</b> A &lt;a@b.example&gt;</p>"
    assert one(spark, html_to_text, html) == "Hi\n From: A <a@b.example>"
    assert one(spark, html_to_text, "<SCRIPT>x</script>a&nbsp;b<br/>c") == "a b\nc"
    assert one(spark, html_to_text, None) == ""


def test_sender_candidates(spark):
    text = "Hi\n From: A <a@b.example>"
    got = one(spark, lambda c: body_candidates(c), text)
    assert [(r["email"], r["name"]) for r in got] == [("a@b.example", "")]
    got = one(spark, lambda c: body_candidates(c), 'From: "Jo Lee" <JO@indie.example>')
    assert [(r["email"], r["name"]) for r in got] == [("jo@indie.example", "Jo Lee")]
    df = spark.createDataFrame([("From: A <x@y.example>\nFrom: B <x@y.example>",)], "v string")
    df = df.withColumn("c", body_candidates(F.col("v"))).withColumn("f", first_per_email(F.col("c")))
    assert [(r["email"], r["name"]) for r in df.collect()[0]["f"]] == [("x@y.example", "A")]


def test_subject_territory(spark):
    def terr(v):
        return one(spark, lambda c: T.subject_territory(normalize_text(c)), v)

    assert terr("Check in O'Fallon, MO") == "O'Fallon, Mo"
    assert terr("New lead Austin, TX") == "New Lead Austin, Tx"
    assert terr("Check in Austin, Texas") == ""
    assert terr("Check 3rd street, tx ok") == " Street, Tx"


def test_label_and_near_keyword(spark):
    t = one(spark, lambda c: T.text_territory(c, False), "Location: Reno\nDesired territories: waco; tyler")
    assert t == "Waco"
    assert one(spark, lambda c: T.text_territory(c, False), "territory - Austin, Texas") == "Austin, Te"
    assert one(spark, lambda c: T.text_territory(c, False), "Location: / tbd") == ""
    assert one(spark, lambda c: T.text_territory(c, False), "nothing here") is None


def test_anywhere_is_linear_on_long_text(spark):
    long_text = ("word " * 5000) + "then Reno, NV."
    assert one(spark, lambda c: T.text_territory(c, True), long_text).endswith("Reno, Nv")
    assert one(spark, lambda c: T.text_territory(c, True), "a" * 30000) is None


def test_title_case_and_clean(spark):
    assert one(spark, title_case, "d'alene-x 3rd") == "D'Alene-X 3Rd"
    assert one(spark, clean_territory, "  boise, id / nampa") == "Boise, Id"
