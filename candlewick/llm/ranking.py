"""Ranked lexical search with geometric blocks in every posting list.

Documents are scored by how often they hold a query's terms, long documents less.
The rows of a Spark partition are indexed in shards of bounded size. In a shard the
documents are clustered by the terms they hold, and every term's posting list is
cut into blocks of similar documents. A block stores the highest impact that any of
its documents has in each coordinate (Bruch et al., 2024). The inner product of a
query with that summary is the most that a document of the block can score, so a
block is skipped only if it cannot reach the query's k-th best score, and the result
is exact. The best of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import byte_table, frugal, slices, split_words

#: Terms are runs of letters, digits and characters outside ASCII.
_TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_BYTES_AT_ONCE = 6 << 20
_BLOCK_DOCS = 64


def term_counts(docs: DataFrame, terms: list[bytes], id_column: str, text_column: str) -> DataFrame:
    """For each document its id, its number of terms ``n``, and which of ``terms`` it holds how often."""
    known = pa.array(terms, pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, _BYTES_AT_ONCE):
            words = split_words(batch.column(1), _TABLE)
            term = pc.index_in(words.distinct, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)[words.code]
            held = term >= 0
            pairs, times = np.unique(words.text[held] * len(terms) + term[held], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (pairs % max(1, len(terms)), times)]
            total = np.bincount(words.text, minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), *lists], ["id", "n", "terms", "times"])

    selected = docs.select(F.col(id_column).cast("long").alias("id"), text_column)
    return selected.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all spans, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockedIndex:
    """Impacts of some documents on ``width`` terms, and the blocks of every posting list."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, width: int) -> None:
        """Document ``d`` holds ``terms[ends[d]:ends[d + 1]]`` with these impacts."""
        doc = np.repeat(np.arange(len(ids)), np.diff(ends))
        self.ids, self.impacts = ids, np.zeros((len(ids), width), np.int32)
        self.impacts[doc, terms] = impacts
        # Documents with similar terms get similar projections, whose signs number their cluster.
        directions = np.random.default_rng(0).standard_normal((width, 12))
        rarity = np.log1p(len(ids) / (1 + np.bincount(terms, minlength=width)))
        sketch = np.zeros((len(ids), 12))
        for k in range(12):
            sketch[:, k] = np.bincount(doc, impacts * rarity[terms] * directions[terms, k], len(ids))
        cluster = (sketch > np.median(sketch, axis=0)) @ (1 << np.arange(12)) if len(ids) else np.zeros(0, int)
        order = np.lexsort((cluster[doc], terms))
        self.posting = doc[order]
        listed = terms[order]
        first = np.flatnonzero(np.diff(listed, prepend=-1))
        place = np.arange(len(listed)) - np.repeat(first, np.diff(np.append(first, len(listed))))
        self.starts = np.flatnonzero(place % _BLOCK_DOCS == 0)
        self.sizes = np.diff(np.append(self.starts, len(listed)))
        self.lists = np.searchsorted(listed[self.starts], np.arange(width + 1))
        self.summary = np.zeros((len(self.starts), width), np.int32)
        for summary, start, size in zip(self.summary, self.starts, self.sizes):
            self.impacts[self.posting[start : start + size]].max(axis=0, out=summary)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents above 0, best first, smaller ids first among equals."""
        blocks = _spans(self.lists[terms], self.lists[terms + 1] - self.lists[terms])
        bounds = self.summary[np.ix_(blocks, terms)].astype(np.int64) @ weights
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        seen = np.zeros(len(self.ids), bool)
        ids, scores, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 4
        while at < len(blocks) and bounds[at] >= max(1, scores[-1] if len(scores) == k else 1):
            chosen = blocks[at : at + step]
            before = seen.copy()
            seen[self.posting[_spans(self.starts[chosen], self.sizes[chosen])]] = True
            docs = np.flatnonzero(seen & ~before)
            ids = np.append(ids, self.ids[docs])
            scores = np.append(scores, self.impacts[np.ix_(docs, terms)].astype(np.int64) @ weights)
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            at, step = at + step, step * 2
        return ids[scores > 0], scores[scores > 0]


def _ranked(docs: DataFrame, items: list[tuple[object, list[bytes]]], k: int, kind: str, columns: dict[str, str], shard_docs: int, group_items: int) -> DataFrame:
    """The ``k`` best documents for each of a bounded number of items."""
    terms = sorted({term for _, held in items for term in held})
    held = term_counts(docs, terms, columns["id"], columns["text"]).checkpoint()
    documents, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(terms), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    number = {term: place for place, term in enumerate(terms)}
    asked = [np.array(sorted(number[term] for term in own), np.int64) for _, own in items]
    groups = [range(start, min(start + group_items, len(items))) for start in range(0, len(items), group_items)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            rows = rows.combine_chunks()
            ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
            sizes = pc.list_value_length(rows["terms"]).to_numpy()
            term = pc.list_flatten(rows["terms"]).to_numpy().astype(np.int64)
            times = pc.list_flatten(rows["times"]).to_numpy().astype(np.int64)
            damping = 20 * (50 + 50 * n * documents // max(1, length))
            impact = 1_000_000_000 * times // (1000 * times + np.repeat(damping, sizes))
            for group in groups:
                own = np.unique(np.concatenate([asked[q] for q in group]))
                place = np.full(len(terms), -1)
                place[own] = np.arange(len(own))
                used = place[term] >= 0
                ends = np.append(0, np.cumsum(np.bincount(np.repeat(np.arange(len(ids)), sizes)[used], minlength=len(ids))))
                index = BlockedIndex(ids, ends, place[term[used]], impact[used], len(own))
                for q in group:
                    found, scores = index.best(place[asked[q]], weight[asked[q]], k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), q, np.int32)), pa.array(found), pa.array(scores)], ["item", "doc_id", "score"])

        waiting, count = [], 0
        for batch in frugal(batches):
            for start in range(0, batch.num_rows, shard_docs):
                waiting.append(batch.slice(start, shard_docs))
                count += waiting[-1].num_rows
                if count >= shard_docs:
                    yield from answer(pa.Table.from_batches(waiting))
                    waiting, count = [], 0
        if count:
            yield from answer(pa.Table.from_batches(waiting))

    indexed = held.where("id IS NOT NULL AND size(terms) > 0")
    found = indexed.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(place, item) for place, (item, _) in enumerate(items)], f"item int, item_id {kind}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 50,
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_docs: int = 4096,
    group_items: int = 256,
    block_items: int = 10_000,
) -> DataFrame:
    """The ``k`` highest-scoring documents for the text of every item.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``;
    its impact grows with its occurrences in a document, up to a limit, and falls
    with the document's length against the average. All other arithmetic is in whole
    numbers. Returns the item's id, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores go to the smaller id. Items without a term that any document holds have no
    row. Every row of ``items`` is a search of its own, also if ids repeat. Null texts
    have no terms; documents without an id count in the statistics but are not found.

    Items are a query set: they are taken in blocks of ``block_items``, each in one
    pass over the documents.
    """
    kind = items.schema[item_column].dataType.simpleString()
    columns = {"id": id_column, "text": text_column}
    results, block = [], []

    def finish() -> None:
        results.append(_ranked(docs, block, k, kind, columns, shard_docs, group_items).checkpoint())

    for item, text in items.select(item_column, text_column).toLocalIterator():
        block.append((item, split_words(pa.array([text], pa.string()), _TABLE).distinct.to_pylist()))
        if len(block) == block_items:
            finish()
            block = []
    if block or not results:
        finish()
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionByName(more)
    return ranked
