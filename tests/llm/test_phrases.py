"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from inquirydesk.llm import phrases

COLUMNS = "text string, lang string, n long, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    total, counts = Counter(), defaultdict(Counter)
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if frequent[p[i : i + k]] <= a}
        ranked = []
        for p, a in frequent.items():
            score, cut = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made up: two languages and none, few words so that runs repeat, stops and blanks in odd places, equal rows."""
    r = random.Random(7)
    vocabulary = ["alpha", "Beta", "gamma", "ÉTÉ", "東京", "x y", "d'or", "e-f", "zeta"]
    def text():
        return "".join(r.choice(vocabulary[: r.randint(2, 9)]) + r.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ; "]) for _ in range(r.randint(1, 120)))
    made = [(text(), r.choice(["en", "fr", None]), 1, "x") for _ in range(150)]
    return made + made[:9] + [(None, "en", 1, "x"), ("", "fr", 1, "x"), (None, None, None, None), (" \t\n..", "en", 1, "x"), ("only here", "xx", 1, "x")]


@pytest.mark.parametrize("least, top", [(4, 2000), (30, 5)])
def test_collocations_equal_plain_count(spark, rows, least, top):
    found = phrases.collocations(spark.createDataFrame(rows, COLUMNS), least, top).collect()
    assert sorted(map(tuple, found)) == plain(rows, least, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_long_texts_are_cut_after_stops_only(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 20)
    text = "one two, three four five six seven eight nine ten. eleven\ntwelve"
    parts = list(phrases._parts(text))
    assert "".join(parts) == text and len(parts) > 2
    assert all(part[-1] in phrases.STOPS for part in parts[:-1])


def test_summary_keeps_every_frequent_key():
    r = np.random.default_rng(3)
    keys = np.concatenate([r.integers(0, 1 << 40, 60_000), np.repeat(np.arange(50), 100), np.repeat(np.arange(50, 90), 40)]).astype(np.uint64)
    r.shuffle(keys)
    summary = phrases.Summary(100, capacity=phrases.ROOM * len(keys) // 100)
    for part in np.array_split(keys, 300):
        summary.merge(*np.unique(part, return_counts=True))
    kept = set(summary.survivors().tolist())
    assert set(range(50)) <= kept and not kept & set(range(50, 90))
    assert summary.taken <= 50 and len(summary.keys) <= summary.capacity < 11_000


def test_many_small_files_are_counted_in_few_tasks(spark):
    """Each task sends nearly all frequent phrases, so their number mustn't grow with that of the input's parts."""
    texts = spark.range(200, numPartitions=200).selectExpr("'en' lang", "'a b' text")
    assert phrases._in_few_tasks(texts).rdd.getNumPartitions() <= phrases.COUNTING_TASKS * spark.sparkContext.defaultParallelism
