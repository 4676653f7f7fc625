"""Find parts of whole licence texts in documents, of any length from about a sentence on.

Runs of letters that a document shares with a licence are chained in order; the chain gives the
span in the document and the share of the licence that is there.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

import numpy as np

from .letters import CHUNK, codes, gram_hashes

#: Shared runs have at least so many letters, and a part of a licence so many in all.
RUN, LEAST = 24, 80
#: More letters of other text than this end a part.
GAP = 400
SLOT_BITS = 22


@dataclass
class Part:
    license: str
    start: int
    end: int
    shared: int
    coverage: float


def license_texts() -> list[tuple[str, str]]:
    """Name and wording of every licence that comes with this package."""
    found = (f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found)


class TextIndex:
    """Every run of ``RUN`` letters of the licences, with all its places."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.names = [name for name, _ in texts]
        letters = [(c := codes(text))[c > 0] for _, text in texts]
        self.lengths = [len(x) for x in letters]
        grams = [gram_hashes(x, RUN) for x in letters]
        self.owner = np.concatenate([np.full(len(g), i) for i, g in enumerate(grams)])
        self.at = np.concatenate([np.arange(len(g)) for g in grams])
        joined = np.concatenate(grams)
        order = np.argsort(joined, kind="stable")
        self.grams, self.owner, self.at = joined[order], self.owner[order], self.at[order]
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[(self.grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True

    def parts(self, text: str) -> list[Part]:
        """The parts of licences in ``text``, without those that another licence explains better."""
        folded = codes(text)
        where = np.flatnonzero(folded)
        letters, hits, found = folded[where], [], []
        for i in range(0, len(letters), CHUNK):
            grams = gram_hashes(letters[i : i + CHUNK + RUN - 1], RUN)
            near = np.flatnonzero(self.slots[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
            if len(near):
                first, last = (np.searchsorted(self.grams, grams[near], side) for side in ("left", "right"))
                times = last - first
                row = np.repeat(np.arange(len(near)), times)
                hits.append(near[row] + i)
                found.append(first[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times))
        if not sum(map(len, hits)):
            return []
        at, place = np.concatenate(hits), np.concatenate(found)
        owner, shift = self.owner[place], at - self.at[place]
        order = np.lexsort((at, shift, owner))
        at, owner, shift = at[order], owner[order], shift[order]
        # Neighbouring hits on one diagonal are one run.
        begins = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(owner) != 0)])
        ends = np.r_[begins[1:], len(at)] - 1
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for o, a, b, s in zip(owner[begins].tolist(), at[begins].tolist(), (at[ends] + RUN).tolist(), shift[begins].tolist()):
            runs.setdefault(o, []).append((a, b, s))
        parts = [
            Part(self.names[o], a, b, shared, shared / self.lengths[o])
            for o, of_one in runs.items() for a, b, shared in _chains(sorted(of_one)) if shared >= LEAST
        ]
        kept: list[Part] = []
        for p in sorted(parts, key=lambda p: (-p.shared, -p.coverage, p.start, p.license)):
            over = [k for k in kept if p.start < k.end and k.start < p.end]
            # A part that stands in several licences alike is reported for each, unless one is there almost whole.
            if all((p.start, p.end, p.shared) == (k.start, k.end, k.shared) and k.coverage < 0.9 for k in over):
                kept.append(p)
        return [Part(p.license, int(where[p.start]), int(where[p.end - 1]) + 1, p.shared, p.coverage) for p in kept]


def _chains(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start, end and shared letters of the best chains of runs (start, end, shift), which don't overlap."""
    chains = []
    while runs:
        best, before, first = [], [], 0
        longest = max(b - a for a, b, _ in runs)
        for j, (a, b, s) in enumerate(runs):
            while runs[first][0] + longest + GAP < a:
                first += 1
            total, previous = b - a, -1
            for i in range(first, j):
                _, end, shift = runs[i]
                gain = b - a - max(0, end - a, (end - shift) - (a - s))
                if a - end <= GAP and 0 < gain and best[i] + gain > total:
                    total, previous = best[i] + gain, i
            best.append(total)
            before.append(previous)
        j = max(range(len(runs)), key=best.__getitem__)
        shared, end = best[j], runs[j][1]
        if shared < LEAST:
            break
        while before[j] >= 0:
            j = before[j]
        start = runs[j][0]
        chains.append((start, end, shared))
        runs = [r for r in runs if r[1] <= start or r[0] >= end]
    return chains
