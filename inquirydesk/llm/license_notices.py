"""Find licence texts and notices in documents and report which, where, and how much of each is there.

Whole licences are held against the documents by ``license_texts``, so any part of them is found.
For short notices, winnowed fingerprints form an inverted index.  A document that shares a
fingerprint is aligned with the notice around that place.  The alignment forgives small edits, but
the licence is named by the words and the version that the document itself gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import TextIndex, license_texts
from .passages import PassageIndex

#: Notices as they are commonly worded, up to the version.
NOTICES = [
    "Released under the MIT license.",
    "Licensed under the MIT License.",
    "Released under the BSD license.",
    "Licensed under the BSD License.",
    "Licensed under the ISC License.",
    "Licensed under the zlib License.",
    "Licensed under the Apache License",
    "Licensed under the Eclipse Public License",
    "Licensed under the Mozilla Public License",
    "licensed under the GNU General Public License",
    "licensed under the GNU Lesser General Public License",
    "licensed under the GNU Affero General Public License",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "This Source Code Form is subject to the terms of the Mozilla Public License",
    "Licensed under CC BY",
    "Licensed under CC BY-NC",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
]
_VERSION = r"(?:[^\d.]{0,80}?\bv[a-z]*\.?\s*(?P<version>\d+(?:\.\d+)*))?"
#: What the words of a notice name: a pattern, and the name that its clause and version are added to.
NAMES = [(re.compile(pattern, re.I), name) for pattern, name in [
    (r"\bLesser\W+General\W+Public\b" + _VERSION, "LGPL"),
    (r"\bLibrary\W+General\W+Public\b" + _VERSION, "LGPL"),
    (r"\bAffero\W+General\W+Public\b" + _VERSION, "AGPL"),
    (r"\bGNU\W+General\W+Public\b" + _VERSION, "GPL"),
    (r"\bMozilla\W+Public\b" + _VERSION, "MPL"),
    (r"\bEclipse\W+Public\b" + _VERSION, "EPL"),
    (r"\bApache\b" + _VERSION, "Apache"),
    (r"\bCC[ -](?P<clauses>BY(?:-(?:NC|SA|ND))*)\b(?:[ -]v?(?P<version>\d+(?:\.\d+)*))?", "CC"),
    (r"\bMIT\b", "MIT"),
    (r"\bBSD\b", "BSD"),
    (r"\bISC\b", "ISC"),
    (r"\bzlib\b", "Zlib"),
    (r"\bwaived\s+all\s+copyright\b", "CC0-1.0"),
]]
#: Characters after a notice in which its version may stand.
TAIL = 120
#: From this coverage on, a part of a whole text says more than a notice in it.
SAYS_MORE = 0.1
#: With grams of 8 letters in windows of 8, any 15 letters in common share a fingerprint.
GRAM, WINDOW = 8, 8
EDIT_SHARE = 0.15
SCHEMA = "doc_id long, license string, start long, end long, coverage double"


def winnowed(grams: np.ndarray) -> np.ndarray:
    """The places of the smallest hash in each window (the last of equals)."""
    if not len(grams):
        return np.zeros(0, np.int64)
    width = min(WINDOW, len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams[::-1], width)
    return np.unique(len(grams) - 1 - (windows.argmin(axis=1) + np.arange(len(windows))))


def named(text: str, start: int, end: int) -> tuple[str, int] | None:
    """The licence that the notice at ``start`` to ``end`` names, and where its name and version end."""
    stretch = text[start : end + TAIL]
    for pattern, name in NAMES:
        m = pattern.search(stretch)
        if m and start + m.start() < end:
            said = m.groupdict()
            version = said.get("version")
            if version and "." not in version:
                version += ".0"
            return "-".join(filter(None, (name, (said.get("clauses") or "").upper(), version))), max(end, start + m.end())
    return None


def license_notices(documents: DataFrame) -> DataFrame:
    """One row per licence text or notice found: where it stands and the share of its letters that are there.

    Of texts that overlap, the one with the most letters in common is reported; of notices, the one
    with the fewest edits, then the longest.  A part that several licences share gives a row for each.
    Null and empty texts hold none.  Equal rows give equal results.
    """
    wordings = license_texts()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, whole = PassageIndex(NOTICES, EDIT_SHARE, GRAM, winnowed), TextIndex(wordings)
        for batch in batches:
            ids, texts, found = batch["doc_id"].tolist(), batch["text"].tolist(), {}
            for m in index.matches(texts):
                found.setdefault(m.text, []).append(m)
            rows = []
            for i, text in enumerate(texts):
                parts = whole.parts(text)
                kept = [(p.license, p.start, p.end, p.coverage) for p in parts if p.coverage >= SAYS_MORE]
                for m in sorted(found.get(i, []), key=lambda m: (m.edits, -m.letters, m.start, m.passage)):
                    name = named(text, m.start, m.end)
                    if name and all(name[1] <= a or m.start >= b for _, a, b, _ in kept):
                        kept.append((name[0], m.start, name[1], 1 - m.edits / m.letters))
                taken = list(kept)
                kept += [(p.license, p.start, p.end, p.coverage) for p in parts if p.coverage < SAYS_MORE and all(p.end <= a or p.start >= b for _, a, b, _ in taken)]
                rows += [(ids[i], *k) for k in kept]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "coverage"])

    return documents.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInPandas(scan, SCHEMA)
