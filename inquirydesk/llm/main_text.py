"""Extract the main text of web pages as the best-scoring contiguous run of words and tags.

Every word and tag of a page has a weight: its log-odds of standing in the main text rather than
around it, counted on pages whose markup labels the main text (``<article>``, ``<main>``).  A
word's weight depends on the kind of block it stands in.  One scan finds the run of highest total
weight; blocks of other kinds inside that run, such as adverts and forms, are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Tags within a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose kind holds for all that stands in them.
CONTAINERS = frozenset("address article aside body button details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements and words of class names that mark what surrounds a text.
AROUND = frozenset("aside button dialog footer form menu nav".split())
AROUND_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu nav navbar navigation newsletter "
    "notice pagination popup promo promoted related reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
LABELS = frozenset(("article", "main"))
#: Pages whose labels are counted at most.
LABELLED_PAGES = 2000
#: Adverts and the like within a labelled text are left out later and don't end it.
NESTED = {"word nested": 0.0, "tag nested": 0.0}
#: Weights of kinds that no labelled page shows.
UNSEEN = {"word text": 1.0, "word around": -2.0, "tag": -0.5} | NESTED


def parts(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The tags and stretches of text of a page: (kind, text, starts a block, in a labelled element).

    Unclosed and stray tags are tolerated: an end tag closes the nearest element of its name, if any.
    """
    open_: list[tuple[str, bool]] = []
    around, labelled, breaks = 0, 0, True
    for m in TOKEN.finditer(html):
        closing, name, rest, text = m.group(2, 3, 4, 5)
        if text is not None:
            yield "word text" if not around else "word nested" if labelled else "word around", text, breaks, labelled > 0
            breaks = False
            continue
        if name is None:
            continue
        name = name.lower()
        breaks = breaks or name not in INLINE
        if name not in CONTAINERS:
            yield "tag nested" if around and labelled else f"tag {name}", "", breaks, labelled > 0
            continue
        if closing:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if at is not None:
                for gone, was_around in open_[at:]:
                    around -= was_around
                    labelled -= gone in LABELS
                del open_[at:]
            yield "tag nested" if labelled and (around or name in AROUND) else f"tag {name}", "", True, labelled > 0
            continue
        words = {w for n in NAMES.findall(rest) for w in re.split(r"[^a-z]+", "".join(n).lower())} if rest else set()
        # A heading block inside the main text belongs to it; a page's own header doesn't.
        marks = name in AROUND or name == "header" and not labelled or name not in LABELS and name != "body" and bool(words & AROUND_NAMES)
        yield "tag nested" if labelled and (around or marks) else f"tag {name}", "", True, labelled > 0
        if not rest.endswith("/"):
            open_.append((name, marks))
            around += marks
            labelled += name in LABELS


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch["html"]:
            for kind, text, _, labelled in parts(html):
                (inside if labelled else outside)[kind] += len(text.split()) if kind.startswith("word") else 1
    kinds = sorted(inside.keys() | outside.keys())
    if kinds:
        yield pd.DataFrame({"kind": kinds, "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})


def learned_weights(pages: DataFrame, at_most: int = LABELLED_PAGES) -> dict[str, float]:
    """Log-odds of each kind of word and tag, from about ``at_most`` pages that label their main text."""
    labelled = pages.where(F.lower("html").rlike(r"<(article|main)\b")).select("html")
    share = min(1.0, at_most / max(1, pages.count()))
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    counts = sample.mapInPandas(_counted, "kind string, inside long, outside long").groupBy("kind").sum("inside", "outside").collect()
    a, b = (sum(r[i] for r in counts) + len(counts) + 1 for i in (1, 2))
    learned = {r[0]: math.log((r[1] + 1) / a) - math.log((r[2] + 1) / b) for r in counts}
    return UNSEEN | {k: min(v, -0.1) if k.startswith("tag") else v for k, v in learned.items()} | NESTED


def main_text(html: str, weights: dict[str, float]) -> str:
    """The blocks of the best run, one per line, with white space reduced to single spaces."""
    found = [p for p in parts(html)]
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    word, tag = weights["word text"], weights["tag"]
    for i, (kind, text, _, _) in enumerate(found):
        if text:
            total += (max(word, 0.1) if kind == "word text" else weights[kind]) * len(text.split())
        else:
            total += weights.get(kind, tag)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks: list[list[str]] = [[]]
    broken = False
    for kind, text, breaks, _ in found[slice(*region)]:
        broken = broken or breaks
        if text and kind == "word text":
            if broken:
                blocks.append([])
            broken = False
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.  Null and empty pages give an empty text."""
    weights = learned_weights(pages) if weights is None else weights

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Lists, since a column that is passed on as it came may be in several pieces.
            yield pd.DataFrame({"page_id": batch["page_id"].tolist(), "url": batch["url"].tolist(), "text": [main_text(html, weights) for html in batch["html"]]}, dtype=object)

    kinds = {c: t for c, t in pages.dtypes}
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    # The id travels as text, so that a missing one stays missing.
    rows = rows.withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(extract, "page_id string, url string, text string")
    return rows.select(F.col("page_id").cast(kinds["page_id"]).alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
