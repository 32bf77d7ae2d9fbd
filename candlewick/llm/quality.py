"""Document quality: boosted trees over statistics of the whole text.

A text is reduced to a fixed vector of statistics (:data:`STATISTICS`). A
histogram gradient-boosted tree model is fitted on a bounded sample of labelled
documents and flattened into plain arrays, so that a batch of documents walks
down all trees at once with a few numpy gathers per level.

Null and empty texts have zero for every statistic and are scored like any
other. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.samples import labelled_sample

STATISTICS = (
    "log_bytes",
    "log_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "distinct_words",
    "repeated_neighbours",
    "top_word",
    "upper_letters",
    "digits",
    "punctuation",
    "symbols",
    "non_ascii_bytes",
    "white_space",
    "log_lines",
    "distinct_lines",
    "words_ending_in_symbols",
)

_LETTERS = [c for c in range(128) if chr(c).isalpha()]
_UPPER = [c for c in _LETTERS if chr(c).isupper()]
_DIGITS = list(b"0123456789")
_PUNCTUATION = list(b".,;:!?'\"-()")
_SPACE = list(b" \t\n\r\x0b\x0c")
_SYMBOLS = [c for c in range(33, 127) if c not in {*_LETTERS, *_DIGITS, *_PUNCTUATION}]


def _byte_classes() -> np.ndarray:
    classes = np.zeros((256, 6))
    for k, members in enumerate((_UPPER, _DIGITS, _PUNCTUATION, _SYMBOLS, range(128, 256), _SPACE)):
        classes[list(members), k] = 1
    return classes


_CLASSES = _byte_classes()
_WORD_END_SYMBOLS = frozenset(_SYMBOLS + list(b"!?"))


def text_statistics(text: str | None) -> list[float]:
    """The values of :data:`STATISTICS` for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [float(np.log1p(len(data)))] + [0.0] * (len(STATISTICS) - 1)
    n, size = len(words), len(data)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / size
    counts = Counter(words)
    lines = data.split(b"\n")
    return [
        float(np.log1p(size)),
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        float(max(map(len, counts))),
        len(counts) / n,
        sum(map(eq, words, words[1:])) / n,
        max(counts.values()) / n,
        *shares.tolist(),
        float(np.log1p(len(lines))),
        len(set(lines)) / len(lines),
        sum(c for w, c in counts.items() if w[-1] in _WORD_END_SYMBOLS) / n,
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees laid end to end: one entry per node, leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows = np.arange(len(x))[:, None]
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        for _ in range(self.depth):
            goes_left = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(goes_left, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.1,
    min_rows: int = 10,
    ridge: float = 1.0,
) -> Trees:
    """Fit boosted trees for a 0/1 label; splits are chosen on quantile histograms.

    With no rows, or only one label present, the model answers with the
    smoothed share of label 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) if len(x) else np.zeros(1) for f in range(width)]
    codes = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], axis=1)
    cells = codes + np.arange(width) * bins
    nodes: list[list[float]] = []
    roots: list[int] = []
    raw = np.full(len(y), base)

    def grow(rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, levels: int) -> int:
        at = len(nodes)
        g, h = gradient[rows].sum(), hessian[rows].sum()
        nodes.append([0, np.inf, at, at, rate * g / (h + ridge)])
        if not levels or len(rows) < 2 * min_rows:
            raw[rows] += nodes[at][4]
            return at
        flat = cells[rows].ravel()
        sums = [
            np.bincount(flat, np.repeat(w[rows], width), width * bins).reshape(width, bins).cumsum(axis=1)
            for w in (gradient, hessian, np.ones(len(y)))
        ]
        gl, hl, nl = sums
        gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
        gain[(nl < min_rows) | (len(rows) - nl < min_rows)] = 0
        f, b = divmod(int(gain.argmax()), bins)
        if gain[f, b] <= 1e-6:
            raw[rows] += nodes[at][4]
            return at
        below = codes[rows, f] <= b
        left = grow(rows[below], gradient, hessian, levels - 1)
        right = grow(rows[~below], gradient, hessian, levels - 1)
        nodes[at] = [f, edges[f][b], left, right, 0.0]
        return at

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-raw))
        roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), depth))
    table = np.array(nodes or [[0, np.inf, 0, 0, 0.0]])
    return Trees(
        table[:, 0].astype(np.int64),
        table[:, 1],
        table[:, 2].astype(np.int64),
        table[:, 3].astype(np.int64),
        table[:, 4],
        np.array(roots or [0]),
        depth,
        base,
    )


def with_statistics(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` and an array ``statistics`` for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_statistics(t.as_py()) for t in batch.column(0)]
            column = pa.array(values, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], column], [*keep, "statistics"])

    selected = docs.select(F.col(text_column).alias("text_"), *keep)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in selected.schema.fields[1:]]
    return selected.mapInArrow(measure, ", ".join([*fields, "statistics array<double>"]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", sample_rows: int = 20_000
) -> Trees:
    """Fit the model on at most ``sample_rows`` labelled documents.

    Rows with a null label are ignored. Only the statistics and labels of the
    sample reach Spark's driver.
    """
    known = labels.select(id_column, F.col(label_column).alias("label_")).dropna()
    sample = labelled_sample(docs, known, id_column, sample_rows)
    rows = with_statistics(sample, ["label_", id_column]).orderBy(id_column, "label_").toPandas()
    x = np.array(rows["statistics"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["label_"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: Trees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.array([text_statistics(t.as_py()) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(x))], [id_column, "score"])

    selected = docs.select(id_column, text_column)
    kind = selected.schema[id_column].dataType.simpleString()
    return selected.mapInArrow(score, f"`{id_column}` {kind}, score double")
