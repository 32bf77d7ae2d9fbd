"""Toxicity categories by a chain of linear classifiers.

Terms (words, word beginnings and runs of symbols) that go most clearly with or
against a category are picked from a bounded sample of labelled documents. One
logistic model per category then reads which of them a text holds, and also what
the models before it in the chain say. While the chain is fitted, those earlier
probabilities come from models that did not see the row (out-of-fold
predictions), so that later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import frugal
from candlewick.llm.samples import labelled_sample

_WORD = re.compile(r"\w+|[^\w\s]{2,}")
_BEGINNINGS = (4, 5)


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words of the whole text and their beginnings, which end in ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in _BEGINNINGS for w in words if len(w) > n}


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept first."""
    x = np.hstack([np.ones((len(x), 1)), x])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass(frozen=True)
class Chain:
    """The terms that the models read, and one model per category in chain order."""

    categories: list[str]
    terms: dict[str, int]
    models: list[np.ndarray]

    def features(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.terms)))
        for row, text in enumerate(texts):
            x[row, [self.terms[t] for t in terms(text) & self.terms.keys()]] = 1
        return x

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One column per category, each predicted with the columns before it."""
        x = self.features(texts)
        for model in self.models:
            x = np.hstack([x, _chance(x, model)[:, None]])
        return x[:, len(self.terms) :]


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``labels``; ``folds`` numbers the rows' parts for out-of-fold predictions."""
    models = []
    for y in labels.T:
        models.append(fit_logistic(x, y))
        earlier = np.zeros(len(y))
        for fold in np.unique(folds):
            inside = folds == fold
            earlier[inside] = _chance(x[inside], fit_logistic(x[~inside], y[~inside]))
        x = np.hstack([x, earlier[:, None]])
    return models


def telling_terms(sample: DataFrame, categories: list[str], count: int) -> list[str]:
    """The terms whose presence deviates most from a category's overall share, ``count`` in all."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frugal(batches):
            seen = [Counter() for _ in range(len(categories) + 1)]
            labels = zip(*(c.to_pylist() for c in batch.columns[1:]))
            for text, marks in zip(batch.column(0), labels):
                found = terms(text.as_py())
                for counts, mark in zip(seen, (1, *marks)):
                    if mark:
                        counts.update(found)
            columns = [list(seen[0]), *([counts[t] for t in seen[0]] for counts in seen)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(columns)], ["term", "n", *categories])

    kinds = ", ".join(f"`{c}` long" for c in categories)
    counts = sample.select("text", *categories).mapInArrow(tally, f"term string, n long, {kinds}")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in categories))
    rows = sample.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    shares = [(total or 0) / max(1, rows[0]) for total in rows[1:]]
    surprise = [
        F.abs(F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9) + 1) for c, share in zip(categories, shares)
    ]
    each = -(-count // len(categories))
    best = (counts.orderBy(F.desc(s), "term").select("term").limit(each).collect() for s in surprise)
    return sorted({row.term for found in best for row in found})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    sample_rows: int = 10_000,
    term_count: int = 400,
    id_column: str = "doc_id",
) -> Chain:
    """Fit the chain on at most ``sample_rows`` labelled documents.

    ``labels`` has the id and one 0/1 column per category, in chain order; rows
    with a null label are ignored. Without any labelled row every probability
    is one half. The sample's term indicators are all that reaches Spark's driver.
    """
    known = labels.select(id_column, *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    sample = labelled_sample(docs, known, id_column, sample_rows)
    chosen = Chain(categories, {t: k for k, t in enumerate(telling_terms(sample, categories, term_count))}, [])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frugal(batches):
            found = [[chosen.terms[t] for t in terms(text.as_py()) & chosen.terms.keys()] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.int32()))], ["fold", *categories, "found"])

    kinds = ", ".join(f"`{c}` int" for c in categories)
    fold = F.pmod(F.xxhash64(id_column), F.lit(5)).cast("int").alias("fold")
    rows = sample.select("text", fold, *categories).mapInArrow(mark, f"fold int, {kinds}, found array<int>").toPandas()
    x = np.zeros((len(rows), len(chosen.terms)))
    for row, found in enumerate(rows["found"]):
        x[row, list(found)] = 1
    models = fit_chain(x, rows[categories].to_numpy(dtype=float), rows["fold"].to_numpy())
    return Chain(categories, chosen.terms, models)


def score_toxicity(docs: DataFrame, chain: Chain, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and the probability of each category, as ``<category>_score``.

    Score columns replace kept ones of the same name. Null and empty texts hold
    no term and get the probabilities of a text without any sign.
    """
    names = [f"{c}_score" for c in chain.categories]
    kept = [c for c in keep if c not in names]
    given = [*dict.fromkeys([text_column, *kept])]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frugal(batches):
            texts = batch.column(given.index(text_column))
            chances = [chain.probabilities(texts.slice(k, 1000).to_pylist()) for k in range(0, batch.num_rows, 1000)]
            found = np.vstack([np.zeros((0, len(names))), *chances])
            columns = [*(batch.column(given.index(c)) for c in kept), *map(pa.array, found.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *names])

    selected = docs.select(given)
    fields = [f"`{c}` {selected.schema[c].dataType.simpleString()}" for c in kept]
    return selected.mapInArrow(score, ", ".join([*fields, *(f"`{n}` double" for n in names)]))
