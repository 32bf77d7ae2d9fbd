"""Search, shards and mixtures on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

from candlewick.llm import mixing, search, sharding


def test_search_equals_brute_force_for_any_split(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-9, 9) if rng.random() < 0.6 else 0 for _ in range(rng.choice([5, 8]))]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(5)]
    vectors = spark.createDataFrame(rows + [(999, None), (None, [1])], "id long, vector array<long>")
    expected = {}
    for q, v in rows[::20]:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:4]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    for shard_rows in (40, 10_000):
        found = search.top_k(vectors.where("id % 20 = 0"), vectors, 4, shard_rows=shard_rows, block_rows=7).collect()
        assert {(r.query_id, r.rank): (r.id, r.score) for r in found if (r.query_id, r.rank) in expected} == expected
    huge = spark.createDataFrame([(1, [3_000_000_000, 1]), (2, [3_000_000_000, 1]), (3, [3_000_000_000, 0])], "id long, vector array<long>")
    best = search.top_k(huge.where("id = 1"), huge, 9).collect()
    assert [(r.id, r.score) for r in sorted(best, key=lambda r: r.rank)] == [(2, 9 * 10**18 + 1), (3, 9 * 10**18)]
    assert search.top_k(vectors.limit(0), vectors, 3).count() == 0


def test_a_repeated_query_id_is_asked_once(spark):
    vectors = spark.createDataFrame([(1, [1, 0]), (2, [5, 1]), (3, [4, 9])], "id long, vector array<long>")
    asked = spark.createDataFrame([(1, [1, 0]), (1, [1, 0]), (1, [2, 7])], "id long, vector array<long>")
    assert [tuple(r) for r in search.top_k(asked, vectors, 3).orderBy("rank").collect()] == [(1, 1, 2, 5), (1, 2, 3, 4)]


def test_shards_are_even_and_mixed_alike(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PIECE", 50)
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", "x") for i in range(601)] + [(1, "big", "x")] * 3
    found = sharding.stratified_shards(spark.createDataFrame(rows, "doc_id long, source string, shard string"), 8).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source in ("big", "small", None):
        parts = Counter(r.shard for r in found if r.source == source)
        assert max(parts.values()) - min(parts.values()) <= 3
    assert sharding.stratified_shards(spark.createDataFrame([], "doc_id long, source string"), 8).count() == 0


def test_mixture_reaches_its_weights_also_for_large_repetition(spark):
    rows = [(i, "t" * 9, "big") for i in range(6000)] + [(10_000 + i, "t" * 9, "tiny") for i in range(40)]
    rows += [(20_000, None, None), (20_001, "", None), (30_000, "left out", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("tiny", 1.0), (None, 0.001), ("none", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    found = mixed.collect()
    counts = Counter(r.source for r in found)
    assert abs(counts["big"] - 3020) < 250 and abs(counts["tiny"] - 3020) < 250 and counts["none"] == 0
    copies = Counter(r.doc_id for r in found)
    assert len({(r.doc_id, r.copy) for r in found}) == len(found)
    spread = [copies[10_000 + i] for i in range(40)]
    assert 55 < sum(spread) / 40 < 96 and len(set(spread)) > 10
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
