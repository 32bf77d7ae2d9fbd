"""Text operators on small made-up documents, odd rows included."""

from __future__ import annotations

import base64
import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from candlewick.llm import bpe, exact_dedup, language, licences, quality, simhash, toxicity

DOCS = "doc_id long, text string"


def _words(rng: random.Random, count: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


# -- near and exact copies ------------------------------------------------------


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_pair_within_the_radius_agrees_on_a_mask(radius):
    masks, rng = simhash.covering_masks(radius), random.Random(radius)
    for _ in range(3000):
        difference = sum(1 << p for p in rng.sample(range(64), rng.randint(0, radius)))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("small_group", [64, 1])
@pytest.mark.parametrize("radius", [1, 2, 3])
def test_near_links_connect_the_same_groups_as_all_pairs(spark, radius, small_group):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for p in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << p
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = simhash.connected_components(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), radius, small_group))
    found = {r.node: r.root for r in found.collect()}
    assert {p: found.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_near_duplicates_group_copies_and_leave_others_alone(spark):
    rng = random.Random(1)
    text = _words(rng, 4000)
    rows = [(1, text), (2, text + " end"), (3, _words(rng, 300)), (4, None), (5, ""), (6, " \n"), (7, text.upper()), (7, text.upper())]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, 7: 1}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_exact_duplicates_keep_one_row_of_each_text(spark):
    rows = [(1, "Aa", "x"), (3, "aA", "y"), (2, "b", "x"), (4, None, None), (5, "", "x"), (6, "É", "x"), (7, "é", "x"), (2, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    for digest in (exact_dedup.sha256_hex, lambda text: exact_dedup.F.lit("all texts clash")):
        found = exact_dedup.exact_duplicates(docs, digest=digest).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [
            (1, 3, 2), (2, 2, 2), (2, 2, 2), (3, 3, 2), (4, 5, 2), (5, 5, 2), (6, 6, 1), (7, 7, 1)
        ]
        assert Counter(r.doc_id for r in found if r.kept) == {2: 1, 3: 1, 5: 1, 6: 1, 7: 1}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


# -- tokens -----------------------------------------------------------------------


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, Path(path).read_bytes().splitlines())}
    exact = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    signs = "ab é   \n\t'sll12³.,<|endoftext|>漢字🙂ÀÿZ"
    texts = [None, "", " ", "  a  b ", "a  b", "it's we'll", "x" * 700, "".join(rng.choices("aeiounth", k=100_000)), *("".join(rng.choices(signs, k=60)) for _ in range(300))]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    vocabulary = bpe.Vocabulary.read(path)
    found = bpe.decode(bpe.encode(rows, vocabulary, ["doc_id", "token_ids"]), vocabulary).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.token_ids == exact.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode(rows.limit(0), vocabulary, ["doc_id"]).count() == 0


def test_decoding_new_runs_of_tokens_costs_about_as_much_as_repeated_ones(spark):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    spelling = dict(zip(vocabulary.ids.tolist(), vocabulary.tokens))
    seconds = {}
    for kind, token in {"repeated": "x % 1000", "new": "pmod(hash(x, id), 50000)"}.items():
        rows = spark.range(6, numPartitions=1).selectExpr("id", f"transform(sequence(1, 500000), x -> int({token})) AS token_ids").cache()
        texts = {r.id: b"".join(map(spelling.get, r.token_ids)) for r in rows.where("id < 2").collect()}
        assert {r.id: bytes(r.decoded) for r in bpe.decode(rows.where("id < 2"), vocabulary).collect()} == texts
        rows.count()
        start = time.perf_counter()
        bpe.decode(rows, vocabulary).selectExpr("sum(length(decoded))").collect()
        seconds[kind] = time.perf_counter() - start
        rows.unpersist()
    assert seconds["new"] < 3 * seconds["repeated"] + 1, seconds


def test_ids_that_stand_for_nothing_decode_to_no_bytes(spark):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    a, b = vocabulary.byte_tokens()[[ord("a"), ord("b")]].tolist()
    lists = [None, [], [a, None, b], [-1, 900_000, b], [None], [b, a]]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, token_ids array<int>").coalesce(1)
    found = {r.doc_id: bytes(r.decoded) for r in bpe.decode(rows, vocabulary).collect()}
    assert found == {0: b"", 1: b"", 2: b"ab", 3: b"b", 4: b"", 5: b"ba"}


# -- classifiers ------------------------------------------------------------------


def test_quality_separates_prose_from_repetition(spark):
    rng = random.Random(7)
    rows = [(i, _words(rng, 80) if i % 2 else " ".join([_words(rng, 2)] * 40), i % 2) for i in range(240)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "word " * 200_000)], DOCS)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 160] + [(900, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 160)
    assert found[900] == found[901] and found[902] < 0.5 and all(0 <= s <= 1 for s in found.values())
    untaught = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, untaught).collect()} == {0.5}


def test_languages_are_told_apart(spark):
    rng = random.Random(9)
    alphabets = {"aa": "abcdeé", "bb": "bdfghi", "cc": "жзиклм"}
    rows = [(i, _words(rng, 60, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", None), (902, "12 + 3", "bb"), (903, "xyz " * 50, None)], f"{DOCS}, lang string")
    models = language.fit_languages(docs.where("doc_id < 90 OR doc_id >= 900"))
    found = {r.doc_id: r for r in language.identify(docs, models).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.9 for i, _, lang in rows if i >= 90)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and not found[903].fits
    none = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}


def test_character_probabilities_add_up_to_one():
    grams = language.pd.DataFrame([("x", "aba", 3), ("x", "abb", 1), ("x", "bab", 2), ("y", "bba", 4)], columns=["lang", "gram", "n"])
    models = language.kneser_ney(grams)
    total = np.exp(models.orders[0].logs.astype(float)).sum(axis=0) + np.exp(models.unseen)
    assert np.allclose(total, 1)


def test_toxic_texts_are_found_and_others_left_alone(spark):
    # "grubbel" stands in for an insult; it is made up for this test.
    rng = random.Random(11)
    rows = [(i, _words(rng, 50) + (f" grubbel{rng.choice('abcdef')} " if i % 4 == 0 else " ") + _words(rng, 50), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], DOCS).withColumn("insult_score", exact_dedup.F.lit("old"))
    labels = spark.createDataFrame([(i, y, i % 8 == 0) for i, _, y in rows if i < 280], "doc_id long, insult boolean, other boolean")
    chain = toxicity.fit_toxicity(docs, labels, ["other", "insult"])
    found = {r.doc_id: r.insult_score for r in toxicity.score_toxicity(docs, chain, docs.columns).collect()}
    assert all((found[i] >= 0.5) == y for i, _, y in rows if i >= 280)
    assert found[900] == found[901] < 0.5
    untaught = toxicity.fit_toxicity(docs, labels.limit(0), ["other", "insult"])
    assert {r.insult_score for r in toxicity.score_toxicity(docs, untaught, ["doc_id"]).collect()} == {0.5}


# -- licences -----------------------------------------------------------------------


def test_licences_come_from_the_notice_or_the_nearest_directory(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/main.py", "print(1)"),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\nprint(1)"),
        ("a/other.py", None),
        ("a/talk.txt", "The licence of the poet is to bend words as far as they go"),
        (None, "x"),
    ]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: (r.licence, r.found_in) for r in licences.scan_licences(files).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"),
        "a/b/c/main.py": ("GPL-3.0", "a/b"),
        "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
        "a/other.py": ("MIT", ""),
        "a/talk.txt": ("MIT", ""),
        None: (None, None),
    }
    assert licences.scan_licences(files.limit(0)).count() == 0


GNU_HEADER = """\
    {name} - sorts marbles by colour
    Copyright (C) 2021  A. Maker

    This program is free software{stop} you can redistribute it and/or modify
    it under the terms of the GNU {licence} as published by
    the Free Software Foundation{comma} either version {version} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {licence} for more details.

    You should have received a copy of the GNU {licence}
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
MPL_HEADER = """\
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


def test_standard_headers_are_read_as_a_whole(spark):
    def gnu(licence, version):
        stop, comma = (";", ";") if version.startswith("2") else (":", ",")
        return GNU_HEADER.format(name="marbles", licence=licence, version=version, stop=stop, comma=comma)

    def hashed(text):
        return "#!/bin/sh\n" + "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()) + "sort marbles\n"

    texts = {
        "GPL-3.0": gnu("General Public License", "3"),
        "GPL-2.0": gnu("General Public License", "2"),
        "LGPL-2.1": gnu("Lesser General Public License", "2.1"),
        "LGPL-3.0": gnu("Lesser General Public License", "3"),
        "AGPL-3.0": gnu("Affero General Public License", "3"),
    }
    rows = [(f"{k}.sh", hashed(t)) for k, t in texts.items()] + [(f"{k}.c", f"/*\n{t}*/\nint main;\n") for k, t in texts.items()]
    manual = "".join(f" * Drawer {n} takes marbles whose shade lies near number {n * 7}.\n" for n in range(80))
    rows += [("MPL-2.0.c", MPL_HEADER + "int main;\n"), ("MPL-2.0.h", f"/*\n{manual} */\n\n{MPL_HEADER}\nint main;\n")]
    rows += [("GPL-3.0.h", f"/*\n{manual} *\n{texts['GPL-3.0']}*/\nint main;\n")]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: r.licence for r in licences.scan_licences(files).collect()}
    assert found == {path: path.rsplit(".", 1)[0] for path, _ in rows}


def test_full_licence_texts_cover_the_files_below_them(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    texts = {p.stem: p.read_text("utf-8") for p in folder.iterdir()}
    texts["BSD-3-Clause"] = texts["BSD-3-Clause"].replace("the copyright holder", "the University").replace("COPYRIGHT HOLDERS", "REGENTS")
    rows = [("LICENSE", "Released under the MIT License.")]
    for licence, text in texts.items():
        unwrapped = text.replace("\n\n", "\0").replace("\n", " ").replace("\0", "\n\n")
        rows += [(f"{licence}/a/COPYING", text), (f"{licence}/b/LICENSE.txt", f"Copyright 2021 A. Maker\r\n\r\n{unwrapped}")]
        rows += [(f"{licence}/a/src/main.py", "print(1)"), (f"{licence}/b/main.py", None)]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: r.licence for r in licences.scan_licences(files).collect()}
    assert len(texts) == len(licences.FULL_TEXTS)
    assert found == {path: path.split("/")[0] if "/" in path else "MIT" for path, _ in rows}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    words = "the quick brown fox jumps over the quick brown dog".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The QUICK brown\tfox jumps over the quick brown dog", 3) & (2**64 - 1) == expected


def test_every_covering_mask_finds_links_that_no_other_finds(spark, monkeypatch):
    rng = random.Random(3)
    bases = [rng.getrandbits(63) for _ in range(21)]
    apart = [1 << p | 1 << q for p in range(7) for q in range(p)]
    pairs = {(min(b, b ^ d), max(b, b ^ d)) for b, d in zip(bases, apart)}
    prints = spark.createDataFrame([(p,) for pair in pairs for p in pair], "fingerprint long")
    masks = simhash.covering_masks(2)
    for small_group in (64, 1):
        assert {tuple(sorted(r)) for r in simhash.near_links(prints, 2, small_group).collect()} == pairs
    for missing in masks:
        monkeypatch.setattr(simhash, "covering_masks", lambda radius: [m for m in masks if m != missing])
        assert simhash.near_links(prints, 2).count() < len(pairs)
