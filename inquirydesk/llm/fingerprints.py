"""Order-independent document fingerprints that can be updated paragraph by paragraph.

The fingerprint of a text is the sum, modulo powers of two, of one wide vector per paragraph:

* four lanes modulo 2^32 hold hashes of the whole paragraph; equal texts, and texts with the same
  paragraphs in another order, agree in them, and others don't;
* 64 lanes modulo 2^16 hold +1 or -1 for each pair of neighbouring words of the paragraph, with
  signs hashed from the pair.  Their distance estimates how much of two texts differs.

Because fingerprints are sums, that of an edited text follows from the old one by adding the
vectors of new paragraphs and subtracting those of removed ones (``added``, ``removed``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_32 = 0xFFFFFFFF
LOW_16 = 0xFFFF
#: One bit for each of the two counters that share a 64-bit sum.
TWO_COUNTERS = 0x0000000100000001
WORDS = 32


def _paragraph_lanes(paragraphs: Column) -> list[Column]:
    def total(half: int, seed: int) -> Column:
        hashed = F.transform(paragraphs, lambda p: F.shiftright(F.xxhash64(p, F.lit(seed)), 32 * half).bitwiseAND(F.lit(LOW_32)))
        return F.aggregate(hashed, F.lit(0).cast("long"), lambda a, h: (a + h).bitwiseAND(F.lit(LOW_32)))

    return [total(half, seed) for seed in (0, 1) for half in (0, 1)]


def _word_pairs(paragraphs: Column) -> Column:
    """A hash for each word of each paragraph together with the word after it."""
    def pairs(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))

    return F.flatten(F.transform(paragraphs, pairs))


def fingerprints(texts: DataFrame, keys: list[str], paragraphs: Column | None = None) -> DataFrame:
    """``keys`` with ``lanes`` (array of long, 32 bits in each) for each row's text; see ``as_text``.

    The paragraphs are the lines of ``text`` unless given as an array column; a null text counts as
    empty, and an empty array gives zero in all lanes.  Rows that are equal in the keys must be
    copies of one text; they give one row.
    """
    if paragraphs is None:
        paragraphs = F.split(F.coalesce("text", F.lit("")), "\n")
    hashed = texts.select(*keys, paragraphs.alias("paragraphs_"))
    # The paragraph lanes are worked out before the word pairs are unfolded, once per text.
    hashed = hashed.select(
        *keys, _word_pairs(F.col("paragraphs_")).alias("pairs_"), *[lane.alias(f"exact_{i}") for i, lane in enumerate(_paragraph_lanes(F.col("paragraphs_")))]
    )
    rows = hashed.select(*keys, *[f"exact_{i}" for i in range(4)], F.posexplode_outer("pairs_").alias("at_", "pair_"))
    # Two counters share each sum; with more sums, Spark's generated code is too long to be compiled.
    sums = [F.sum(F.shiftrightunsigned("pair_", i).bitwiseAND(F.lit(TWO_COUNTERS))).alias(f"pair_{i}") for i in range(WORDS)]
    summed = rows.groupBy(*keys).agg(
        F.count("pair_").alias("n_"), F.count(F.when(F.col("at_") == 0, 1)).alias("copies_"), *[F.max(f"exact_{i}").alias(f"exact_{i}") for i in range(4)], *sums
    )

    def signs(counters: Column) -> Column:
        """Twice the +1s less all, for both counters: sums of signs modulo 2^16; repeated rows count once."""
        def lane(counter: Column) -> Column:
            return ((counter * 2 - F.col("n_")) / F.greatest("copies_", F.lit(1))).cast("long").bitwiseAND(F.lit(LOW_16))

        return lane(counters.bitwiseAND(F.lit(LOW_32))).bitwiseOR(F.shiftleft(lane(F.shiftrightunsigned(counters, 32)), 16))

    whole = F.array(*[f"exact_{i}" for i in range(4)])
    counted = F.array(*[F.coalesce(f"pair_{i}", F.lit(0)) for i in range(WORDS)])
    return summed.select(*keys, F.concat(whole, F.transform(counted, signs)).alias("lanes"))


def as_text(lanes: Column) -> Column:
    """The fingerprint as a string of hex digits."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def _combined(a: Column, b: Column, sign: int) -> Column:
    """Lane by lane, without carries from one lane into the next."""
    def halves(x: Column, y: Column) -> Column:
        low = (x + y * sign).bitwiseAND(F.lit(LOW_16))
        high = (F.shiftright(x, 16) + F.shiftright(y, 16) * sign).bitwiseAND(F.lit(LOW_16))
        return low.bitwiseOR(F.shiftleft(high, 16))

    def lane(x: Column, y: Column) -> Column:
        return (x + y * sign).bitwiseAND(F.lit(LOW_32))

    return F.concat(F.zip_with(F.slice(a, 1, 4), F.slice(b, 1, 4), lane), F.zip_with(_signs(a), _signs(b), halves))


def _signs(lanes: Column) -> Column:
    return F.slice(lanes, 5, WORDS)


def added(lanes: Column, more: Column) -> Column:
    """Lanes of a text after inserting the paragraphs whose lanes are ``more``."""
    return _combined(lanes, more, 1)


def removed(lanes: Column, less: Column) -> Column:
    """Lanes of a text after deleting the paragraphs whose lanes are ``less``."""
    return _combined(lanes, less, -1)


def _square(two: Column) -> Column:
    """The sum of the squares of two signed 16-bit lanes."""
    low, high = F.shiftright(F.shiftleft(two, 48), 48), F.shiftright(F.shiftleft(two, 32), 48)
    return low * low + high * high


def likeness(a: Column, b: Column) -> Column:
    """About the share of word pairs that two texts have in common, 0 to 1, from their lanes alone."""
    def total(signs: Column) -> Column:
        return F.aggregate(signs, F.lit(0).cast("long"), lambda s, x: s + _square(x))

    apart, both = total(_signs(removed(a, b))), total(_signs(a)) + total(_signs(b))
    return F.when(a == b, F.lit(1.0)).when(both == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))
