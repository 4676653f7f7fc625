"""Token ids of many words or texts in one array, with the start and size of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text encoded at a time.
TEXT_BYTES = 4 << 20


def joined(ids: np.ndarray, start: np.ndarray, size: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The ``chosen`` pieces of ``ids`` one after the other."""
    sizes = size[chosen]
    ends = np.cumsum(sizes)
    return ids[np.arange(sizes.sum()) + np.repeat(start[chosen] - ends + sizes, sizes)]


def pieces(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joined ids with the start and size of each part."""
    size = np.array([len(p) for p in parts], np.int64)
    return np.concatenate([np.zeros(0, "<u4"), *parts]), np.cumsum(size) - size, size


def together(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.concatenate([a[0], b[0]]), np.concatenate([a[1], len(a[0]) + b[1]]), np.concatenate([a[2], b[2]])


def portions(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about ``TEXT_BYTES`` together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, TEXT_BYTES + (ends[at - 1] if at else 0))))
        yield slice(at, to)
        at = to
