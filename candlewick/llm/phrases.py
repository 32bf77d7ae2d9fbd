"""Phrases whose words stand together more often than chance, per language.

Counting is level-wise: words and pairs first, then longer phrases, but only where
both phrases inside them that are one word shorter reached the least count. Most
occurrences belong to few phrases. Those are learnt from a bounded sample and sent
to every task as a double-array trie, with one root per language. Numpy moves the
states of all text positions through it level by level, and the accepting states
are counted in one array per task, so that common phrases leave a task as one row.
The trie has a fixed size and cannot hold the long tail of a large corpus. What
falls out of it is counted per slice and summed by a shuffle. The counts are exact
whatever the trie holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import byte_table, slices, split_words

_TABLE = byte_table(b"\t", b".,;:!?\x0a\x0b\x0c\x0d")
_BYTES_AT_ONCE = 2 << 20
_SIEVE_BITS = 27
_TRIES, _CROWD = 30, 200


class PhraseTrie:
    """Double-array trie over language and words.

    The child of state ``s`` by label ``c`` is ``base[s] + c`` if ``check`` of that
    slot is ``s``. Labels number the languages first and then the words.
    """

    def __init__(self, keys: list[bytes]) -> None:
        """``keys`` are ``language TAB word SPACE word ...``; the beginnings of a phrase must be among them."""
        paths = [(key.rpartition(b"\t")[0], *key.rpartition(b"\t")[2].split(b" ")) for key in keys]
        self.langs = pa.array(sorted({path[0] for path in paths}), pa.binary())
        # Words are numbered as they come, frequent ones first, so that most children lie close together.
        self.words = pa.array(dict.fromkeys(word for path in paths for word in path[1:]), pa.binary())
        labels = [{v: k for k, v in enumerate(self.langs.to_pylist())}, {v: k + len(self.langs) for k, v in enumerate(self.words.to_pylist())}]
        children = defaultdict(set)
        for path in paths:
            for k in range(len(path)):
                children[path[:k]].add(path[k])
        alphabet = len(self.langs) + len(self.words)
        # A place for a state's children is looked for among the gaps first, and behind the last child if many tries fail.
        end, rng = 1, np.random.default_rng(0)
        self.base, self.check = np.zeros(alphabet + 3, np.int64), np.full(alphabet + 3, -1, np.int64)
        self.check[0] = -2
        state = {(): 0}
        for path in sorted(children, key=lambda p: (len(p), -len(children[p]), p)):
            names = sorted(children[path], key=labels[bool(path)].get)
            label = np.array([labels[bool(path)][name] for name in names])
            for base in (rng.integers(1 - label[0], max(2, end) - label[0], _TRIES) if len(names) < _CROWD else ()):
                if (self.check[base + label] == -1).all():
                    break
            else:
                base = end - label[0]
            end = max(end, base + label[-1] + 1)
            if end + alphabet > len(self.check):
                more = end + alphabet
                self.base = np.append(self.base, np.zeros(more, np.int64))
                self.check = np.append(self.check, np.full(more, -1, np.int64))
            self.base[state[path]], self.check[base + label] = base, state[path]
            state.update(((*path, name), int(base + c)) for name, c in zip(names, label))
        self.base, self.check = (v[: end + alphabet].astype(np.int32) for v in (self.base, self.check))
        self.keys = pa.array(keys, pa.binary())
        self.states = np.array([state[path] for path in paths], np.int64)

    def step(self, state: np.ndarray, label: np.ndarray) -> np.ndarray:
        """The states that ``label`` leads to; -1 where there is none."""
        to = np.where((state >= 0) & (label >= 0), np.clip(self.base[state] + label, 0, len(self.check) - 1), 0)
        return np.where(self.check[to] == state, to, -1)


@dataclass(frozen=True)
class Sieve:
    """A bitmap of hashed phrases of one length: what it does not hold was not frequent."""

    bits: np.ndarray

    def holds(self, keys: pa.Array) -> np.ndarray:
        slot = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys.to_pylist()), np.uint64, len(keys)) >> np.uint64(64 - _SIEVE_BITS)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _sieve(phrases: DataFrame) -> Sieve:
    """Hash the ``phrase`` column into a bitmap, whose size does not depend on the number of phrases."""
    slot = F.shiftrightunsigned(F.xxhash64("phrase"), 64 - _SIEVE_BITS)
    marked = phrases.select(F.shiftright(slot, 6).alias("place"), F.expr("1L").alias("one"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    words = marked.groupBy("place").agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("bits")).toArrow()
    bits = np.zeros(1 << (_SIEVE_BITS - 6), np.uint64)
    bits[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return Sieve(bits)


def count_phrases(
    texts: DataFrame, sizes: list[int], trie: PhraseTrie | None = None, sieve: Sieve | None = None
) -> DataFrame:
    """Occurrences of all phrases of ``sizes`` words in the columns ``lang`` and ``text``.

    Returns ``phrase`` (``lang TAB words``), ``size`` and ``n``. With a sieve for
    phrases one word shorter, phrases are only counted where it holds both of
    those inside. An empty phrase of size 0 counts all words of a language.
    """
    trie = trie or PhraseTrie([])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(trie.base), np.int64)

        def rows(phrases: pa.Array, size: object, n: np.ndarray) -> pa.RecordBatch:
            size = np.broadcast_to(np.asarray(size, np.int32), len(phrases)).copy()
            return pa.RecordBatch.from_arrays([phrases.cast(pa.string()), pa.array(size), pa.array(n.astype(np.int64))], ["phrase", "size", "n"])

        for batch in slices(batches, 1, _BYTES_AT_ONCE):
            words = split_words(batch.column(1), _TABLE)
            langs = batch.column(0).cast(pa.binary()).dictionary_encode()
            lang = langs.indices.to_numpy(zero_copy_only=False)[words.text].astype(np.int64)
            if 1 in sizes:
                all_words = np.bincount(lang, minlength=len(langs.dictionary))
                yield rows(pc.binary_join_element_wise(langs.dictionary, b"", b"\t"), 0, all_words)

            def tally(at: np.ndarray, size: int) -> tuple[np.ndarray, pa.Array]:
                """The distinct phrases of ``size`` words that start at ``at``, and which of them each one is."""
                number, names = lang[at], langs.dictionary
                for k in range(size):
                    number, distinct = pd.factorize(number * len(words.distinct) + words.code[at + k])
                    first, last = np.divmod(distinct, len(words.distinct))
                    names = pc.binary_join_element_wise(names.take(pa.array(first)), words.distinct.take(pa.array(last)), b" " if k else b"\t")
                return number, names

            known = pc.index_in(words.distinct, value_set=trie.words).cast(pa.int64())
            label = pc.add(known, len(trie.langs)).fill_null(-1).to_numpy(zero_copy_only=False)[words.code]
            root = pc.index_in(langs.dictionary, value_set=trie.langs).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)[lang]
            at, state = np.arange(len(lang)), trie.step(np.zeros(len(lang), np.int64), root)
            for size in range(1, max(sizes) + 1):
                whole = at + size - 1 < len(lang)
                at, state = at[whole], state[whole]
                whole = words.piece[at] == words.piece[at + size - 1]
                at, state = at[whole], state[whole]
                state = trie.step(state, label[at + size - 1])
                if size not in sizes or not len(at):
                    continue
                seen += np.bincount(state[state >= 0], minlength=len(seen))
                rest = at[state < 0]
                if sieve is not None and len(rest):
                    parts = np.unique(np.append(rest, rest + 1))
                    number, names = tally(parts, size - 1)
                    frequent = sieve.holds(names)[number]
                    rest = rest[frequent[np.searchsorted(parts, rest)] & frequent[np.searchsorted(parts, rest + 1)]]
                if len(rest):
                    number, names = tally(rest, size)
                    yield rows(names, size, np.bincount(number))
        counts = seen[trie.states]
        found = np.flatnonzero(counts)
        keys = trie.keys.take(pa.array(found))
        yield rows(keys, pc.count_substring(keys, b" ").to_numpy(zero_copy_only=False) + 1, counts[found])

    found = texts.select("lang", "text").mapInArrow(count, "phrase string, size int, n long")
    return found.groupBy("phrase", "size").agg(F.sum("n").alias("n"))


def common_phrases(texts: DataFrame, most_words: int, sample_docs: int, phrases: int) -> PhraseTrie:
    """A trie of the ``phrases`` most frequent phrases of about ``sample_docs`` texts.

    A phrase is never more frequent than its beginning, so that every phrase comes
    with its beginnings.
    """
    sample = texts.sample(min(1.0, sample_docs / max(1, texts.count())), seed=1)
    counts = count_phrases(sample, [*range(1, most_words + 1)]).where("n > 1 AND size > 0")
    best = counts.orderBy(F.desc("n"), "size", "phrase").limit(phrases)
    return PhraseTrie([row.phrase.encode() for row in best.select("phrase").collect()])


def collocations(
    docs: DataFrame,
    min_count: int = 10,
    most_words: int = 3,
    top: int = 2000,
    absorbed_percent: int = 50,
    lang_column: str = "lang",
    text_column: str = "text",
    sample_docs: int = 5_000,
    trie_phrases: int = 100_000,
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than chance their parts meet.

    Texts end phrases at punctuation and line ends; A-Z are lower-cased. A phrase of
    count ``a`` cut into parts of counts ``l`` and ``r`` scores ``1000000 * a * a / (l * r)``,
    rounded down, and its lowest-scoring cut counts; among equal ones the earliest.
    Phrases inside a longer one with ``absorbed_percent`` of their count are left
    out. Equal scores are ranked by count, then phrase. ``n`` counts the language's
    words. Null languages are named ``und``; null texts are empty; repeated rows
    count each time. ``sample_docs`` and ``trie_phrases`` bound the trie and do not
    change the result.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    trie = common_phrases(texts, most_words, sample_docs, trie_phrases)
    enough = F.col("size").isin(0) | (F.col("n") >= min_count)
    frequent = count_phrases(texts, [1, 2], trie).where(enough).checkpoint()
    for size in range(3, most_words + 1):
        sieve = _sieve(frequent.where(F.col("size") == size - 1))
        frequent = frequent.unionByName(count_phrases(texts, [size], trie, sieve).where(enough).checkpoint())

    phrase = F.substring_index("phrase", "\t", -1)
    lang = F.expr("left(phrase, length(phrase) - 1 - length(substring_index(phrase, '\t', -1)))")
    words = frequent.where("size = 0").select(lang.alias("lang"), F.col("n").alias("words_"))
    counts = frequent.where("size > 0").select(lang.alias("lang"), phrase.alias("phrase"), "size", "n")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("left_"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right_"))
    for side, name in (("left_", "l"), ("right_", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Counts are taken as decimals: their products may pass 64 bits.
    a, l, r = (f"cast({c} AS decimal(19,0))" for c in "alr")
    scored = cuts.select("*", F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})").alias("score"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a")
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(F.isnull("longer") | (F.col("longer") * 100 < F.col("a") * absorbed_percent))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words_").alias("n"), "score")
