"""Text as arrays of letters, for work on every position of a text at once.

Texts are compared by their letters and digits in lower case; all else is left out, so that line
breaks, spacing and punctuation don't hide a match.  Positions lead back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Characters handled at a time: keeps the arrays of a task at a few dozen megabytes.
CHUNK = 1 << 20
#: Stands between two texts; never part of a pattern.
BORDER = 1
_MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(1)
def _fold() -> np.ndarray:
    """For every code point: its lower-case letter or digit, or 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalnum():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    table[BORDER] = BORDER
    return table


def codes(text: str) -> np.ndarray:
    """The folded code point of every character; 0 where it is neither letter nor digit."""
    return _fold()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gram_hashes(letters: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash for each run of ``q`` letters."""
    if len(letters) < q:
        return np.zeros(0, np.uint64)
    width, power, h = 1, _MULTIPLIER, letters.astype(np.uint64)
    total, done, total_power = None, 0, 1
    # Runs of 1, 2, 4, ... letters are joined as the binary digits of q ask for.
    while width <= q:
        if q & width:
            if total is None:
                total = h
            else:
                n = min(len(total), len(h) - done)
                total = total[:n] * np.uint64(power) + h[done : done + n]
            done += width
        n = len(h) - width
        if 2 * width <= q:
            h = h[:n] * np.uint64(power) + h[width:]
        width, power = 2 * width, power * power % (1 << 64)
    return mixed(total[: len(letters) - q + 1])


def chunks(texts: list[str], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """Cut or join texts to chunks of about ``CHUNK`` characters.

    Yields for each chunk the number of its texts, the position in the chunk and in the text where
    each begins (rows of one array), and the joined characters.  Parts of a long text overlap by
    ``overlap`` characters, so each match of up to that length lies whole in one part.
    """
    held, size, parts = [], 0, []

    def joined() -> tuple[np.ndarray, np.ndarray, str]:
        lengths = np.array([len(p) + 1 for p in parts])
        return np.array(held).reshape(-1, 2), np.concatenate([[0], np.cumsum(lengths)]), chr(BORDER).join(parts) + chr(BORDER)

    for i, text in enumerate(texts):
        step = max(CHUNK, 2 * overlap)
        for start in range(0, max(1, len(text) - overlap), step):
            part = text[start : start + step + overlap]
            if parts and size + len(part) > CHUNK:
                yield joined()
                held, size, parts = [], 0, []
            held.append((i, start))
            parts.append(part)
            size += len(part)
    if parts:
        yield joined()
