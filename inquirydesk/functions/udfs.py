"""Unicode NFKC and HTML entity decoding, the two functions Spark SQL lacks.

Both run on the JVM, so texts never travel to Python workers.

* NFKC goes through ICU4J (bundled with Spark 4 for collations), called with ``java_method``; ASCII
  text is already in NFKC form, so only rows with other characters make the call.  ICU follows a
  newer Unicode version than some Python builds; only characters assigned in between can differ.
* HTML5 entity decoding (named references, numeric references and the legacy names accepted
  without ';') gives what ``html.unescape`` gives.  Texts with no references but the usual ones take
  plain replacements; others are cut at their references, each of which is looked up.
"""

from __future__ import annotations

import html
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"

# References of most texts.  The ampersand comes last, so that what it yields isn't decoded again.
USUAL = {name: html5[name] for name in ("nbsp;", "lt;", "gt;", "quot;", "mdash;", "ndash;")} | {"#39;": "'", "amp;": "&"}

_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
_UNUSUAL = rf"&(?!{'|'.join(USUAL)})[^\t\n\f <&;]"
_LEGACY = {name: text for name, text in html5.items() if name[-1] != ";"}
_LEGACY_START = "^(?:" + "|".join(sorted(_LEGACY, key=len, reverse=True)) + ")"

# Code points that a numeric reference doesn't stand for, with what it gives instead.
_REPLACED = {n: c for n in range(160) if (c := html.unescape(f"&#{n};")) != chr(n)}
_LAST_CODE_POINT = 0x10FFFF


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, however often ``result`` reads it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def replaced(text: Column, old: str, new: str) -> Column:
    """``text`` with ``new`` for each ``old``.  To see that a text lacks ``old`` is quicker than to replace it."""
    return let(text, lambda t: F.when(t.contains(old), F.replace(t, F.lit(old), F.lit(new))).otherwise(t))


def nfkc(col: Column) -> Column:
    """Unicode NFKC (compatibility composition) of a string column; null stays null."""
    composed = F.java_method(F.lit(_ICU_NORMALIZER), F.lit("compose"), col, F.lit(True))
    return F.when(col.rlike(r"[^\x00-\x7F]"), composed).otherwise(col)


def _lookup(table: dict, key: Column) -> Column:
    """The value of a string key in a fixed table, null if it has none.

    The table is one string: a map of this size would take the planner seconds.
    """
    entries = F.lit("\x01" + "\x01".join(f"{k}\x02{v}" for k, v in table.items()))
    entry = F.concat(F.lit("\x01"), key, F.lit("\x02"))
    value = F.call_function("substring_index", F.call_function("substring_index", entries, entry, F.lit(-1)), F.lit("\x01"), F.lit(1))
    return F.when(F.contains(entries, entry), value)


def _character(code_point: Column) -> Column:
    """What a numeric reference to a code point (null: too large) stands for."""
    n = code_point
    surrogate = (n >= 0xD800) & (n <= 0xDFFF)
    # Non-characters stand for nothing.
    none = ((n >= 0xFDD0) & (n <= 0xFDEF)) | (n % 0x10000 >= 0xFFFE)
    return (F.when(n.isNull() | (n > _LAST_CODE_POINT) | surrogate, F.lit("\ufffd"))
            .when(none, F.lit(""))
            .when(n < 160, F.coalesce(_lookup(_REPLACED, n.cast("string")), F.char(n)))
            .otherwise(F.java_method(F.lit("java.lang.Character"), F.lit("toString"), n)))


def _decoded(reference: Column) -> Column:
    """The text that one reference stands for; the reference itself if it is none."""
    digits = F.regexp_extract(reference, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
    padded = F.concat(F.lit("0"), digits)
    value = F.when(reference.rlike("^&#[xX]"), F.conv(padded, 16, 10)).otherwise(padded)
    number = F.when(F.length(digits) <= 7, value.cast("int"))
    name = F.substring(reference, 2, 40)
    start = F.regexp_extract(name, _LEGACY_START, 0)
    named = F.coalesce(_lookup(USUAL, name), _lookup(html5, name),
                       F.concat(_lookup(_LEGACY, start), F.substr(name, F.length(start) + 1)))
    return F.when(reference.startswith("&#"), let(number, _character)).otherwise(F.coalesce(named, reference))


def unescape_entities(col: Column) -> Column:
    """Decode HTML5 character references (named, numeric, legacy names without ';')."""
    def decoded(text: Column) -> Column:
        usual = text
        for name, value in USUAL.items():
            usual = replaced(usual, "&" + name, value)
        between = F.split(text, _REFERENCE, -1)
        after = F.slice(between, F.lit(2), F.size(between))
        each = F.zip_with(F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(0)), after, lambda r, rest: F.concat(_decoded(r), rest))
        return (F.when(~text.contains("&"), text).when(~text.rlike(_UNUSUAL), usual)
                .otherwise(F.concat(F.get(between, F.lit(0)), F.array_join(each, ""))))

    return let(col, decoded)
