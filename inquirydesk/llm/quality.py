"""Score documents for training use with two classifiers that teach each other (co-training).

Both are logistic regressions over the terms that tell most.  One sees only the words and the look of the text, the other only what is known about the
page: source, language and size.  In each round, each labels the unlabelled documents that it is
sure of, and the other learns from them.  In the end both are calibrated on labelled documents that
neither has seen, and their evidence is added up to one probability for every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The models are fitted on about this many labelled and unlabelled documents; all are scored.
LABELLED_ROWS, UNLABELLED_ROWS = 16_000, 8_000
ROUNDS = 2
#: A view passes on labels that it gives at least this probability.
SURE = 0.98
#: Documents of at least this probability of being fit for training are kept.
KEEP_FROM = 0.5
#: Each view uses the terms with the largest likelihood ratio, from this one on (chance reaches it once in a thousand terms).
#: The test also holds for words that no fit document has; the penalty of the regression keeps weak terms small.
TERMS, TELLING = 1000, 10.83
BLOCK_ROWS = 2048
#: Words also count by their first letters, so that rare forms of one word add up.
STEM = 5
VIEWS = ("words", "page")
OTHER = re.compile(r"[^\w\s]")


def word_terms(text: str) -> set[str]:
    """The distinct words of a text and their beginnings, and how much of it is neither letters nor blanks, or capitals."""
    size = max(len(text), 1)
    terms = set(OTHER.sub(" ", text.lower()).split())
    terms |= {f"{word[:STEM]}*" for word in terms if len(word) > STEM}
    terms.add(f"\tother {round(10 * len(OTHER.findall(text)) / size)}")
    terms.add(f"\tcapitals {round(10 * sum(map(str.isupper, text)) / size)}")
    return terms


def page_terms(source: str | None, language: str | None, size: int) -> set[str]:
    return {f"source {source}", f"language {language}", f"size {size.bit_length()}"}


@dataclass
class View:
    """The weight of each term for a document being fit for training."""

    weights: dict[str, float]
    bias: float

    def margin(self, terms: set[str]) -> float:
        return self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & terms))


@dataclass
class QualityModel:
    views: dict[str, View]
    #: Constant and weight of each view's margin, from labelled documents that the views haven't seen.
    calibration: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return _logistic(np.column_stack([np.ones(len(margins)), margins]) @ self.calibration)

    def _scored(self, texts: pd.Series, sources: pd.Series, languages: pd.Series) -> np.ndarray:
        words, page = (self.views[name] for name in VIEWS)
        margins = [(words.margin(word_terms(t)), page.margin(page_terms(s, g, len(t)))) for t, s, g in zip(texts, sources, languages)]
        return self.probabilities(np.array(margins).reshape(-1, 2))

    def probability(self) -> Column:
        """The score of a row of documents, as a column: for filters that keep the row as it is."""
        def score(texts: pd.Series, sources: pd.Series, languages: pd.Series) -> pd.Series:
            return pd.Series(self._scored(texts, sources, languages))

        return F.pandas_udf(score, "double")(*_facts())

    def scores(self, documents: DataFrame) -> DataFrame:
        """doc_id, quality_score (0 to 1) and fit_for_training for every row; nulls count as empty."""
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"doc_id": np.array(batch["doc_id"].tolist(), object), "quality_score": self._scored(batch["text"], batch["source"], batch["lang"])})

        kind = dict(documents.dtypes)["doc_id"]
        rows = documents.select(F.col("doc_id").cast("string"), *_facts()).mapInPandas(score, "doc_id string, quality_score double")
        return rows.select(F.col("doc_id").cast(kind).alias("doc_id"), "quality_score", (F.col("quality_score") >= KEEP_FROM).alias("fit_for_training"))


def _facts() -> list[Column]:
    return [F.coalesce("text", F.lit("")).alias("text"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")]]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _regression(x: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic regression by Newton's method: the constant, then the weight of each column.

    Rows are widened block by block, so a large ``x`` of single bytes stays small.
    """
    b, ridge = np.zeros(x.shape[1] + 1), penalty * np.eye(x.shape[1] + 1)
    ridge[0, 0] = 1e-3
    for _ in range(12):
        slope, curvature = -ridge @ b, ridge.copy()
        for i in range(0, len(x), BLOCK_ROWS):
            rows = np.column_stack([np.ones(len(x[i : i + BLOCK_ROWS]), np.float32), x[i : i + BLOCK_ROWS]]).astype(np.float32)
            p = _logistic(rows @ b)
            slope += (labels[i : i + BLOCK_ROWS] - p) @ rows
            curvature += (rows.T * (p * (1 - p)).astype(np.float32)) @ rows
        step = np.linalg.solve(curvature, slope)
        b = b + step
        if np.abs(step).max() < 1e-5:
            break
    return b


def _likelihood_ratio(fit: float, unfit: float) -> Column:
    """How far the ``p`` fit and ``n`` unfit documents with a term are from the shares of all (G-test of the 2x2 counts)."""
    total, having = fit + unfit, F.col("p") + F.col("n")
    cells = [(seen, group * documents / max(total, 1.0)) for group, with_term in ((fit, F.col("p")), (unfit, F.col("n"))) for seen, documents in ((with_term, having), (group - with_term, total - having))]
    return 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def _learned(rows: DataFrame, view: str) -> View:
    fit, unfit = (x or 0.0 for x in rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).head())
    counts = rows.select(F.explode(view).alias("term"), "label").groupBy("term").agg(F.sum("label").alias("p"), F.sum(1 - F.col("label")).alias("n"))
    telling = counts.withColumn("ratio", _likelihood_ratio(fit, unfit)).where(F.col("ratio") >= TELLING)
    terms = [r.term for r in telling.orderBy(F.desc("ratio"), "term").limit(TERMS).collect()]
    at = {t: i for i, t in enumerate(terms)}

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.zeros((len(batch), len(at)), bool)
            for i, found in enumerate(batch["terms"]):
                x[i, [at[t] for t in found]] = True
            yield pd.DataFrame({"label": batch["label"], "terms": [bits.tobytes() for bits in np.packbits(x, axis=1)]})

    # The fitting sample is bounded, and only one bit for each of these terms is gathered.
    chosen = rows.select("label", F.array_intersect(view, F.array(*map(F.lit, terms)).cast("array<string>")).alias("terms"))
    sample = chosen.mapInPandas(marked, "label double, terms binary").collect()
    x = np.frombuffer(b"".join(r.terms for r in sample), np.uint8).reshape(len(sample), (len(terms) + 7) // 8)
    weights = _regression(np.unpackbits(x, axis=1, count=len(terms)), np.array([r.label for r in sample]), 1.0) if sample else np.zeros(1)
    return View(dict(zip(terms, weights[1:].tolist())), float(weights[0]))


def _about(rows: DataFrame, total: int, wanted: int) -> DataFrame:
    """A share of the rows by a hash of their id: about ``wanted``, the same in every run."""
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, wanted / max(total, 1))) + 1)


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["page"] = [list(page_terms(s, g, len(t))) for s, g, t in zip(batch["source"], batch["lang"], batch["text"])]
        batch["words"] = [list(word_terms(t)) for t in batch["text"]]
        yield batch[["label", "held_out", "words", "page"]]


def _margins(rows: DataFrame, views: dict[str, View]) -> DataFrame:
    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in VIEWS:
                batch[f"{name}_margin"] = [views[name].margin(set(terms)) for terms in batch[name]]
            yield batch

    return rows.mapInPandas(margins, "label double, held_out boolean, words array<string>, page array<string>, words_margin double, page_margin double")


def fitted(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views and their calibration.

    A document is fit for training if ``labels`` gives it quality 1 and doesn't call it toxic; rows
    without a quality label aren't used.  Without any labels, every document scores 0.5.
    """
    fit = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", fit.alias("label")).dropDuplicates(["doc_id"])
    labelled = _about(known, known.count(), LABELLED_ROWS)
    total = documents.count()
    # Labelled documents of the sample, and unlabelled ones; the sample's ids are few.
    sampled = documents.select("doc_id", *_facts()).join(F.broadcast(labelled.withColumn("chosen", F.lit(True))), "doc_id", "left")
    pool = _about(sampled.where("chosen is null"), total, UNLABELLED_ROWS)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(4)) == 0
    rows = sampled.where("chosen").unionByName(pool).select("label", held_out.alias("held_out"), "text", "source", "lang")
    # Copies of one text would count as independent evidence.
    rows = rows.dropDuplicates(["text"]).mapInPandas(_terms, "label double, held_out boolean, words array<string>, page array<string>").persist()
    seen = rows.where("label is not null and not held_out")
    views = {name: _learned(seen, name) for name in VIEWS}
    for _ in range(rounds):
        guesses = _margins(rows.where("label is null"), views)
        taught = {}
        for name, other in (VIEWS, VIEWS[::-1]):
            sure = guesses.where(F.abs(f"{other}_margin") >= float(np.log(SURE / (1 - SURE)))).withColumn("label", (F.col(f"{other}_margin") > 0).cast("double"))
            taught[name] = _learned(seen.unionByName(sure.select(*seen.columns)), name)
        views = taught
    unseen = np.array([list(r) for r in _margins(rows.where("label is not null and held_out"), views).select("words_margin", "page_margin", "label").collect()]).reshape(-1, 3)
    rows.unpersist()
    return QualityModel(views, _regression(unseen[:, :2], unseen[:, 2], 0.1))


def without_unfit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are fit for training, with all their columns; each row is judged on its own."""
    return documents.where(fitted(documents, labels).probability() >= KEEP_FROM)
