"""Blanks and line breaks of converted bodies."""

from inquirydesk.functions.text import html_to_text
from inquirydesk.operators.territory import label_capture


def test_blanks_of_bodies(spark):
    texts = spark.createDataFrame([("a b  c\td \t e\r\nf\r\r\r\rg",)], "t string")
    assert texts.select(html_to_text("t")).collect()[0][0] == "a b c d e\n\nf\n\ng"


def test_labels_in_any_case(spark):
    texts = spark.createDataFrame([("x LOCATION: a",), ("dEsired  Territory : b",), ("Territories requested: c",), ("at territory:\n",), ("no label",)], "t string")
    assert [r[0] for r in texts.select(label_capture(texts.t)).collect()] == ["a", "b", "c", None, None]


def test_line_breaks_within_tags(spark):
    texts = spark.createDataFrame([("a</p<br>>b",), ("a</P <BR /><br>\n>b",), ("a</p<br>b",), ("a<br</p>>b",)], "t string")
    assert [r[0] for r in texts.select(html_to_text("t")).collect()] == ["a\nb", "a\nb", "a</p\nb", "a b"]
