"""Language identification with Kneser-Ney character models.

Spark counts the character n-grams of each language over a bounded sample of
labelled texts. From the counts come interpolated Kneser-Ney probabilities, kept
per n-gram order in an array sorted by the n-gram's hash, with one column of log
probabilities per language. A text gets the language whose model gives it the
lowest cross-entropy per character. Texts set aside from the sample calibrate how
sure an answer is, and from which cross-entropy on a text fits no known language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
_SPACE = 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of the text in lower case; each run of other characters is one space."""
    data = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    points = np.concatenate([[_SPACE], np.where(_LETTER[data], data, _SPACE), [_SPACE]])
    return points[np.append(True, (points[1:] != _SPACE) | (points[:-1] != _SPACE))]


def _hashed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the n-grams of 1, 2, ... characters; ``columns`` holds their characters, newest first."""
    value, out = np.zeros(len(columns[0]), np.uint64), []
    for column in columns:
        value = (value ^ column.astype(np.uint64)) * _PRIME
        value ^= value >> np.uint64(29)
        out.append(value)
    return out


def _gram_hashes(grams: pd.Index) -> np.ndarray:
    size = len(grams[0])
    points = np.array(grams, dtype=f"<U{size}").view("<u4").reshape(-1, size)
    return _hashed(list(points.T[::-1]))[-1]


def ngram_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts ``n`` of every ``gram`` of ``order`` characters per ``lang``, over the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                read = " " * (order - 2) + letters(text.as_py()).astype("<u4").tobytes().decode("utf-32-le")
                counts.update((lang, read[i : i + order]) for i in range(len(read) - order + 1))
            columns = [[lang for lang, _ in counts], [gram for _, gram in counts], list(counts.values())]
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "gram", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Order:
    """The n-grams of one length: sorted hashes and, per language, what each adds as an n-gram and as a context."""

    keys: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


@dataclass(frozen=True)
class LanguageModels:
    """Models of all languages, and how their cross-entropies are read."""

    langs: list[str]
    orders: list[Order]
    unseen: np.ndarray
    sharpness: float = 1.0
    limit: float = float("inf")

    def entropy(self, text: str | None) -> np.ndarray:
        """Cross-entropy of the text per character, in nats, under each language's model."""
        points, size = letters(text), len(self.orders)
        padded = np.concatenate([np.full(size - 1, _SPACE), points])
        hashes = _hashed([padded[size - 1 - k : len(padded) - k] for k in range(size)])
        total, left = np.zeros(len(self.langs)), np.arange(1, len(points))
        for k in reversed(range(size)):
            at, seen = self.orders[k].find(hashes[k][left])
            total += self.orders[k].logs[at[seen]].sum(axis=0, dtype=float)
            left = left[~seen]
            if not len(left):
                break
            if k:
                at, seen = self.orders[k - 1].find(hashes[k - 1][left - 1])
                total += self.orders[k - 1].backoff[at[seen]].sum(axis=0, dtype=float)
        return -(total + len(left) * self.unseen) / max(1, len(points) - 1)

    def answer(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text fits that language's model."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        cost = self.entropy(text)
        best = int(cost.argmin())
        return self.langs[best], float(1 / np.exp(-self.sharpness * (cost - cost[best])).sum()), bool(cost[best] <= self.limit)


def kneser_ney(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from the counts (``lang``, ``gram``, ``n``) of the longest n-grams.

    Shorter n-grams count the different characters seen before them. The
    discount comes from the numbers of n-grams seen once and twice.
    """
    langs = sorted(counts["lang"].unique())
    if not langs:
        return LanguageModels([], [], np.zeros(0))
    tables = [counts.set_index("gram").pivot(columns="lang", values="n").reindex(columns=langs).fillna(0)]
    while len(tables[0].index[0]) > 1:
        tables.insert(0, (tables[0] > 0).groupby(tables[0].index.str[1:]).sum())
    lower, context_share, orders = None, [], []
    for table in tables:
        once, twice = (table == 1).sum(), (table == 2).sum()
        discount = ((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.9)
        context = table.index.str[:-1]
        total, kinds = table.groupby(context).sum(), (table > 0).groupby(context).sum()
        share = (discount * kinds / total).where(total > 0, 1.0)
        if lower is None:
            lower = pd.DataFrame(1 / (len(table) + 1), index=[""], columns=langs)
            unseen = np.log((share * lower).to_numpy()[0])
        own = (table - discount).clip(lower=0) / total.reindex(context).where(lambda t: t > 0, 1.0).to_numpy()
        chance = own + share.reindex(context).to_numpy() * lower.reindex(table.index.str[1:]).to_numpy()
        context_share.append(share)
        lower = chance
        orders.append(chance)
    built = []
    for k, chance in enumerate(orders):
        longer = context_share[k + 1].reindex(chance.index).fillna(1.0) if k + 1 < len(orders) else chance * 0 + 1
        keys = _gram_hashes(chance.index)
        order = np.argsort(keys)
        built.append(Order(keys[order], np.log(chance.to_numpy())[order].astype(np.float32), np.log(longer.to_numpy())[order].astype(np.float32)))
    return LanguageModels(langs, built, unseen)


def _answered(docs: DataFrame, keep: str, answer: Callable[[str | None], tuple], fields: dict[str, pa.DataType], schema: str) -> DataFrame:
    """The column ``keep`` and what ``answer`` says about each ``text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(answer(t.as_py()) for t in batch.column(1)))) or [[]] * len(fields)
            found = [pa.array(c, t) for c, t in zip(columns, fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], [keep, *fields])

    selected = docs.select(keep, "text")
    return selected.mapInArrow(read, f"`{keep}` {selected.schema[keep].dataType.simpleString()}, {schema}")


def fit_languages(docs: DataFrame, texts_per_language: int = 1_000, order: int = ORDER, accepted: float = 0.999) -> LanguageModels:
    """Fit models on at most ``texts_per_language`` whole texts of each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows that lack text or lang
    are ignored. A fifth of the sample is set aside: the share ``accepted`` of it
    must fit its language, which sets the limit for rejecting a text, and the
    confidence is sharpened until it is as likely as possible to be right there.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    draw = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy(draw, "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("turn_", F.row_number().over(first)).where(F.col("turn_") <= texts_per_language)
    sample = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("aside_", F.col("turn_") % 5 == 0)
    models = kneser_ney(ngram_counts(sample.where("NOT aside_"), order).toPandas())
    if not models.langs:
        return models

    aside = _answered(sample.where("aside_"), "lang", lambda t: (models.entropy(t).tolist(),), {"cost": pa.list_(pa.float64())}, "cost array<double>").toPandas()
    aside = aside[aside["lang"].isin(models.langs)]
    if aside.empty:
        return models
    cost = np.array(aside["cost"].tolist())
    right = cost[np.arange(len(cost)), [models.langs.index(x) for x in aside["lang"]]]

    def surprise(sharpness: float) -> float:
        return float(np.log(np.exp(-sharpness * (cost - right[:, None])).sum(axis=1)).mean())

    return replace(models, sharpness=min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=surprise), limit=float(np.quantile(right, accepted)))


def identify(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``fits``.

    ``lang_pred`` is the likeliest language, or ``und`` for a text that is null or
    has no letter. ``score`` is the confidence in it. ``fits`` is false where even
    the best model finds the text stranger than its own language's texts.
    """
    fields = {"lang_pred": pa.string(), "score": pa.float64(), "fits": pa.bool_()}
    return _answered(docs, id_column, models.answer, fields, "lang_pred string, score double, fits boolean")
