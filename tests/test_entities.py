"""HTML references are decoded as the standard library decodes them, without Python workers."""

import html
from html.entities import html5

from pyspark.sql import functions as F

from inquirydesk.functions.text import html_to_text
from inquirydesk.functions.udfs import unescape_entities

# Made-up texts with usual, rare, broken and nested references.
TEXTS = [
    None, "", "plain", "&", "a & b", "&&", "&;", "&amp;lt;", "&amp;amp;", "&&lt;", "&lt;b&gt; &quot;x&quot;&nbsp;&mdash;&#39;",
    "AT&T", "&copy 2020", "&notit;", "&notin;", "&ampfoo", "&lt", "x&#x41;&#X42&#67z", "&#0;&#13;&#128;&#x9f;&#129;&#1;",
    "&#xD800;&#x110000;&#99999999999999999999999;&#xFFFFFFFFFFFFFFFFFF;", "&#xFFFE;&#x1FFFF;&#xFDD0;", "&#x1F600; &#128512",
    "&#;", "&#x;", "&#xg", "&unknown;", "&" + "a" * 40 + ";", "\n&eacute;\n&amp", "&amp;nbsp;&rsquo;", "&lt&nbsp;;", "&#00000000065;", "&é;",
]


def test_same_as_standard_library(spark):
    texts = TEXTS + [f"x&{n}y" for n in html5] + [f"&#{n};" for n in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string").repartition(4)
    got = {r.k: r.out for r in df.select("k", unescape_entities(F.col("text")).alias("out")).collect()}
    wrong = {t: got[k] for k, t in enumerate(texts) if got[k] != (None if t is None else html.unescape(t))}
    assert not wrong


def test_bodies_stay_out_of_python(spark):
    plan = spark.range(1).select(html_to_text(F.col("id").cast("string")))._jdf.queryExecution().toString()
    assert "Python" not in plan
