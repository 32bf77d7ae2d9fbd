"""Repeated lines, collocations and ranked search against plain Python versions of each."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewick.llm.line_dedup import drop_repeated_lines
from candlewick.llm.phrases import PhraseTrie, collocations
from candlewick.llm.ranking import BlockedIndex, rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Made-up rows with nulls, repeats, ties and odd white space.
ROWS = [
    (1, "Shared line number one\nown line\n\t Shared LINE number one ", "en"),
    (2, "shared line number one\nshort\nZwei Zeilen, Ä und ä", "de"),
    (3, "short\n\n  shared line number one\r", "en"),
    (4, None, None),
    (5, "", "en"),
    (6, "zwei zeilen, Ä und ä\nzwei zeilen, ä und ä", "de"),
    (6, "short\nown line", "en"),
    (7, "the big cat. the big cat the big dog; " * 30 + "a " * 5000, "en"),
    (7, "the big cat. the big cat the big dog; " * 30 + "a " * 5000, "en"),
    (None, "own line that nobody shares\nshared line number one", None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """The rows above, with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, lang string, n_dropped string")


@pytest.fixture(scope="module")
def given_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def plain_lines(rows):
    keys = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            keys[line.translate(LOWER).strip(" \t\n\x0b\x0c\r")].add((doc is None, doc or 0))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        key = [line.translate(LOWER).strip(" \t\n\x0b\x0c\r") for line in lines]
        kept = [x for x, k in zip(lines, key) if len(k) < 10 or len(keys[k]) < 2 or min(keys[k]) == (doc is None, doc or 0)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


def test_repeated_lines_equal_plain_python(odd_docs, given_docs):
    for docs in (odd_docs, given_docs):
        found = drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
        assert Counter(map(tuple, found)) == plain_lines([(r.doc_id, r.text) for r in docs.collect()])


def test_line_shared_by_most_documents_is_kept_once(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('the very same line\\n', id) AS text")
    found = drop_repeated_lines(docs)
    assert found.where("n_dropped = 0").count() == 1 and found.where("text = cast(doc_id AS string)").count() == 2999
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def plain_phrases(rows, min_count, top):
    counts = defaultdict(Counter)
    words = Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            held = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(held)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(held[k : k + size]) for k in range(len(held) - size + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < min_count:
                continue
            if len(phrase) == 2 and any(100 * n >= 50 * a for p, n in f.items() if len(p) == 3 and n >= min_count and phrase in (p[:2], p[1:])):
                continue
            cut = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-cut[0], -a, " ".join(phrase).encode(), f[phrase[: cut[1]]], f[phrase[cut[1] :]]))
        rows.sort()
        out += [(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(rows[:top])]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [5, 100_000])
def test_collocations_equal_plain_python(odd_docs, given_docs, trie_phrases):
    for docs in (odd_docs, given_docs.limit(120)):
        rows = [(r.text, r.lang) for r in docs.collect()]
        found = collocations(docs.coalesce(2), min_count=3, top=300, trie_phrases=trie_phrases)
        assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 3, 300)


def test_collocations_of_nothing(odd_docs):
    assert collocations(odd_docs.limit(0)).count() == 0


def test_trie_finds_its_phrases_and_no_other():
    keys = [b"en\ta", b"en\ta b", b"en\tb", b"en\ta b a", b"de\tb", b"en\tb b"]
    trie = PhraseTrie(keys)
    langs, words = trie.langs.to_pylist(), trie.words.to_pylist()

    def state(path):
        at = trie.step(np.zeros(1, int), np.array([langs.index(path[0])]))
        for word in path[1:]:
            at = trie.step(at, np.array([len(langs) + words.index(word)]))
        return int(at[0])

    assert [state([b"en", b"a", b"b", b"a"]), state([b"de", b"b"])] == [trie.states[3], trie.states[4]]
    assert state([b"de", b"a"]) == state([b"en", b"b", b"a"]) == state([b"de", b"b", b"b"]) == -1
    assert len(set(trie.states)) == len(keys)


def plain_ranking(items, docs, k):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    held = [(doc, Counter(term.findall((text or "").translate(LOWER)))) for doc, text in docs]
    number = sum(1 for _, c in held if c)
    length = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        asked = set(term.findall((text or "").translate(LOWER)))
        rows = []
        for doc, c in held:
            score = 0
            for t in asked & c.keys():
                m = 50 + 50 * c.total() * number // length
                score += math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0 and doc is not None:
                rows.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(rows)[:k])]
    return Counter(out)


@pytest.mark.parametrize("shard_docs, group_items, block_items", [(8192, 256, 10_000), (40, 7, 90)])
def test_ranking_equals_plain_python(spark, data_root, odd_docs, given_docs, shard_docs, group_items, block_items):
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    found = rank_documents(items, given_docs, 9, shard_docs=shard_docs, group_items=group_items, block_items=block_items)
    rows = [(r.doc_id, r.text) for r in given_docs.collect()]
    assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == plain_ranking([(r.item_id, r.text) for r in items.collect()], rows, 9)

    odd = [(1, "Shared line"), (1, "shared LINE"), (2, None), (None, "ä zwei"), (3, "...")]
    found = rank_documents(spark.createDataFrame(odd, "item_id long, text string"), odd_docs, 4, shard_docs=shard_docs)
    assert Counter(map(tuple, found.collect())) == plain_ranking(odd, [row[:2] for row in ROWS], 4)
    assert rank_documents(items.limit(0), given_docs).count() == rank_documents(items, given_docs.limit(0)).count() == 0


def test_blocks_are_skipped_only_if_they_cannot_compete():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 12, 3000)
    terms = np.concatenate([np.sort(rng.choice(60, n, replace=False)) for n in sizes])
    impacts = rng.integers(1, 1000, len(terms))
    ends = np.append(0, np.cumsum(sizes))
    index = BlockedIndex(np.arange(3000), ends, terms, impacts, 60)
    dense = np.zeros((3000, 60), np.int64)
    dense[np.repeat(np.arange(3000), sizes), terms] = impacts
    for _ in range(20):
        asked, weights = np.sort(rng.choice(60, 5, replace=False)), rng.integers(0, 50, 5)
        scores = dense[:, asked] @ weights
        best = np.lexsort((np.arange(3000), -scores))[:10]
        ids, found = index.best(asked, weights, 10)
        assert ids.tolist() == best[scores[best] > 0].tolist() and found.tolist() == scores[best][scores[best] > 0].tolist()
