"""Find known passages in texts despite small edits, by shared q-grams and banded alignment.

A passage of m letters that occurs with at most k edits shares at least m + 1 - q(k + 1) of its
q-grams with the text, all within k + 1 neighbouring diagonals (text position less passage
position).  Shared q-grams are therefore counted in overlapping bands of diagonals; only regions
that reach the bound are aligned, and only those within the edit budget are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from .letters import chunks, codes, gram_hashes

SLOT_BITS = 22


@dataclass
class Match:
    text: int
    passage: int
    start: int
    end: int
    edits: int
    letters: int


class PassageIndex:
    """The q-grams of a block of passages, each with all its places."""

    def __init__(self, passages: list[str], edit_share: float, q: int, kept=None):
        """``kept`` may thin out the q-grams: it takes their hashes and returns the places to keep."""
        self.q, self.passages = q, []
        places = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for i, passage in enumerate(passages):
            folded = codes(passage)
            letters = folded[folded > 0]
            self.passages.append(letters)
            grams = gram_hashes(letters, q)
            at = np.arange(len(grams)) if kept is None else kept(grams)
            places.append((grams[at], np.full(len(at), i), at))
        grams, owner, at = (np.concatenate(x) for x in zip(*places))
        order = np.argsort(grams, kind="stable")
        self.owner, self.at = owner[order], at[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.lengths = np.array([len(p) for p in self.passages], np.int64)
        self.budget = (self.lengths * edit_share).astype(np.int64)
        self.kept_all = kept is None
        self.needed = np.maximum(1, self.lengths + 1 - q * (self.budget + 1)) if self.kept_all else np.ones(len(passages), np.int64)
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[(self.grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True
        # The longest stretch of text that a passage can match, with room for what lies between letters.
        self.reach = int(4 * (self.lengths + self.budget).max(initial=0) + 64)

    def matches(self, texts: list[str]) -> Iterator[Match]:
        seen = set()
        for held, starts, joined in chunks(texts, self.reach):
            for part, m in self._in_chunk(starts, joined):
                i, offset = (int(x) for x in held[part])
                m.text, m.start, m.end = i, m.start + offset, m.end + offset
                if (key := (i, m.passage, m.start, m.end)) not in seen:
                    seen.add(key)
                    yield m

    def _in_chunk(self, starts: np.ndarray, joined: str) -> Iterator[tuple[int, Match]]:
        folded = codes(joined)
        where = np.flatnonzero(folded)
        letters = folded[where]
        grams = gram_hashes(letters, self.q)
        hits = np.flatnonzero(self.slots[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
        if not len(hits) or not len(self.grams):
            return
        found = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        same = self.grams[found] == grams[hits]
        hits, found = hits[same], found[same]
        # One row for each shared q-gram and each of its places in the passages.
        times = self.count[found]
        row = np.repeat(np.arange(len(hits)), times)
        place = self.first[found][row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        owner = self.owner[place]
        width = self.budget[owner] + 1
        span = len(letters) + int(self.lengths.max()) + 1
        band = (hits[row] - self.at[place] + int(self.lengths.max())) // width
        keys, counts = np.unique(owner * span + band, return_counts=True)
        # Band b with its neighbour b + 1 covers any k + 1 neighbouring diagonals.
        after = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
        both = counts + np.where(keys[after] == keys + 1, counts[after], 0)
        before = np.minimum(np.searchsorted(keys, keys - 1), len(keys) - 1)
        lone = keys[before] != keys - 1
        owner = keys // span
        good = np.flatnonzero((both >= self.needed[owner]) & (lone | (both >= counts[before] + counts) | (counts[before] + counts < self.needed[owner])))
        owner, band = owner[good], keys[good] % span
        begin = band * (self.budget[owner] + 1) - int(self.lengths.max())
        borders = np.searchsorted(where, starts)
        part = np.searchsorted(borders, np.clip(begin + self.lengths[owner] // 2, 0, len(letters) - 1), side="right") - 1
        for i, lo, p in zip(owner.tolist(), begin.tolist(), part.tolist()):
            k, passage = int(self.budget[i]), self.passages[i]
            first, last = int(borders[p]), int(borders[p + 1]) - 1
            region = letters[max(lo - k, first) : min(lo + len(passage) + 3 * k + 2, last)]
            edits, a, b = aligned(passage, region, k)
            if edits <= k:
                a, b = a + max(lo - k, first), b + max(lo - k, first)
                yield p, Match(0, i, int(where[a] - starts[p]), int(where[b - 1] - starts[p]) + 1, edits, len(passage))


def aligned(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int]:
    """The least edits that turn ``passage`` into a stretch of ``region``, and that stretch.

    The region is hardly longer than the passage, so its whole width is the band.  Costs and
    starts are carried in one number: edits * 2^32 + start.
    """
    m, n = len(passage), len(region)
    if not m or n < m - budget:
        return budget + 1, 0, 0
    if n >= m:
        windows = np.lib.stride_tricks.sliding_window_view(region, m)
        if len(same := np.flatnonzero((windows == passage).all(axis=1))):
            return 0, int(same[0]), int(same[0]) + m
    edit = np.int64(1) << 32
    steps = np.arange(n + 1) * edit
    row = np.arange(n + 1, dtype=np.int64)  # no edits yet; a stretch may start anywhere
    for letter in passage:
        new = row + edit
        np.minimum(new[1:], row[:-1] + np.where(region == letter, 0, edit), out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() >= (budget + 1) * edit:
            return budget + 1, 0, 0
    end = int(np.argmin(row >> 32))
    start = int(row[end] & 0xFFFFFFFF)
    return int(row[end] >> 32), min(start, max(end - 1, 0)), max(end, 1)
