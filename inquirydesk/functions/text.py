"""Column functions for text normalisation, all on the JVM.

Java regular expressions differ from the usual scripting-language defaults in a few ways that
matter here, so every pattern is written with explicit flags:

* ``(?U)`` makes ``\\s``, ``\\w`` and ``\\b`` Unicode-aware; the control characters
  U+001C..U+001F are added to white space by hand (``WS``).
* ``(?d)`` makes only ``\\n`` a line terminator for ``^``, ``$`` and ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .udfs import let, nfkc, replaced, unescape_entities

# Every character that counts as white space when stripping or collapsing text: the Unicode
# White_Space characters plus the four information separators U+001C..U+001F.
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WS_CHARS) + "]"

# Spaces that normalisation turns into a plain space before collapsing: no-break space, the
# typographic spaces U+2000..U+200A, zero-width space U+200B and word joiner U+2060.
SPECIAL_SPACES = r"[\x{a0}\x{2000}-\x{200b}\x{2060}]"

# Characters whose case defines title-case word starts (cased letters).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def s(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space (no-break space included, U+200B not)."""
    return F.btrim(s(col), F.lit(WS_CHARS))


def collapse_ws(col) -> Column:
    return F.regexp_replace(s(col), WS + "+", " ")


def normalize_text(col) -> Column:
    """NFKC, lower case, special spaces to a space, white space collapsed, stripped; null is ''."""
    text = F.lower(nfkc(s(col)))
    text = F.regexp_replace(text, SPECIAL_SPACES, " ")
    return F.coalesce(strip_ws(collapse_ws(text)), F.lit(""))


def name_key(col) -> Column:
    """Person-name comparison key: ASCII letters, digits and single spaces."""
    text = F.regexp_replace(normalize_text(col), "[^a-z0-9 ]", " ")
    return F.trim(F.regexp_replace(text, " +", " "))


def territory_key(col) -> Column:
    """Comparison key of a territory for inquiry deduplication."""
    text = F.regexp_replace(normalize_text(col), r"[^a-z0-9 ,.'\-]", " ")
    return F.trim(F.regexp_replace(text, " +", " "))


def title_case(col) -> Column:
    """Title case: a cased letter after any non-cased character is upper case, others lower."""
    runs = F.regexp_extract_all(s(col), F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    cap = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                               F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cap, "")


def clean_territory(col) -> Column:
    """Normalise, cut at the first | / ; or line break, strip, collapse and title-case."""
    text = F.regexp_extract(normalize_text(col), r"^[^|/;\n\r]*", 0)
    return title_case(collapse_ws(strip_ws(text)))


def html_to_text(col) -> Column:
    """Plain text of an HTML body with line breaks kept; null or '' gives ''."""
    text = s(col)
    text = F.regexp_replace(text, r"(?is)<(script|style).*?>.*?</\1>", " ")
    # The end of a paragraph may itself hold line breaks.
    text = F.regexp_replace(text, r"<(?iU)(?:/p(?:\s|<br\s*/?>)*+|br\s*/?)>", "\n")
    text = F.regexp_replace(text, r"<[^>]*+>", " ")
    text = replaced(unescape_entities(text), "\r", "\n")
    # A single space stays as it is.
    text = F.regexp_replace(text, r"[ \t](?:(?<=\t)|[ \t])[ \t]*+", " ")
    text = let(text, lambda t: F.when(t.contains("\n\n\n"), F.regexp_replace(t, "\n{3,}", "\n\n")).otherwise(t))
    return F.coalesce(strip_ws(text), F.lit(""))
