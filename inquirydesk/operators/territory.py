"""The territory a message asks about, from the subject, the preview or the full body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.text import clean_territory, title_case


def subject_territory(subject_norm: Column) -> Column:
    """A place after the word 'in', else any bounded place; title-cased, not trimmed; '' if none."""
    after_in = F.nullif(F.regexp_extract(subject_norm, P.PLACE_AFTER_IN, 1), F.lit(""))
    bounded = F.nullif(F.regexp_extract(subject_norm, P.PLACE_BOUNDED, 1), F.lit(""))
    return F.coalesce(title_case(F.coalesce(after_in, bounded)), F.lit(""))


def label_capture(text: Column) -> Column:
    """The rest of the line after the most specific label in the text; null when it has none.

    One pass lists the labels that occur.  Only texts with a label are read again, for its value.
    """
    words = [P.label_words(phrase) for phrase in P.PLACE_LABELS]
    # Most positions are ruled out by their first two letters alone.
    first, second = ("".join(sorted({phrase[i] + phrase[i].upper() for phrase in P.PLACE_LABELS})) for i in (0, 1))
    labels = F.regexp_extract_all(text, F.lit(rf"(?=[{first}][{second}])(?iU)({'|'.join(words)})\s*:\s*(?=[^\r\n])"), 1)

    def rank(label: Column) -> Column:
        return F.coalesce(*[F.when(label.rlike(f"(?iU)^{w}$"), F.lit(i)) for i, w in enumerate(words)])

    values = F.array(*[F.lit(rf"(?iU){w}\s*:\s*([^\r\n]+)") for w in words])
    return F.call_function("regexp_extract", text, F.get(values, F.array_min(F.transform(labels, rank))), F.lit(1))


def near_keyword_capture(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, P.NEAR_KEYWORD, 1), F.lit(""))


def anywhere_capture(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, P.PLACE_BOUNDED, 1), F.lit(""))


def text_territory(text: Column, with_anywhere: bool) -> Column:
    """Territory from a preview (labels, then near 'territory') or a body (also a bare place).

    Null when no pattern matches; otherwise the cleaned capture, which may be ''.
    """
    raw = raw_text_territory(text, with_anywhere)
    return F.when(raw.isNotNull(), clean_territory(raw))


def raw_text_territory(text: Column, with_anywhere: bool) -> Column:
    """The uncleaned capture of ``text_territory`` (null when no pattern matches)."""
    t = F.coalesce(text, F.lit(""))
    raw = F.coalesce(label_capture(t), near_keyword_capture(t))
    return F.coalesce(raw, anywhere_capture(t)) if with_anywhere else raw


def with_text_territory(df: DataFrame, text_col: str, out: str, with_anywhere: bool,
                        when: Column | None = None) -> DataFrame:
    """``text_territory`` as two projections: the raw capture is computed once into a column
    and only then cleaned (the cleaning reads it several times)."""
    raw = raw_text_territory(F.col(text_col), with_anywhere)
    if when is not None:
        raw = F.when(when, raw)
    df = df.withColumn(f"_{out}_raw", raw)
    cleaned = F.when(F.col(f"_{out}_raw").isNotNull(), clean_territory(F.col(f"_{out}_raw")))
    return df.withColumn(out, cleaned).drop(f"_{out}_raw")
