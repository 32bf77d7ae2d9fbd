"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each text becomes one 64-bit fingerprint. To find all fingerprints within a few
bits of each other, :func:`covering_masks` builds ``2^(r+1) - 1`` bit masks with
the property that any two fingerprints at most ``r`` bits apart agree on at
least one whole mask (Pagh, 2016). Only fingerprints that agree on a mask are compared.

Where few fingerprints agree on a mask, they are compared pair by pair. A large group
is dealt out again by its remaining bits: every fingerprint is placed on all values
within ``r // 2`` flipped bits outside the mask, and on one flipped bit more where
``r`` is odd, one side at a time. Two fingerprints meet on such a value exactly when
they are at most ``r`` bits apart, and the number that can meet on one value is fixed
by the word length, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import frugal
from candlewick.llm.components import connected_components

BITS = 64
HASH_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle; one without words, or null, is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words)))
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else iter([b" ".join(words)])
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, _BLOCK):
        size = min(_BLOCK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for _, s in zip(range(size), shingles)), "<u8", size)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks such that two words at most ``radius`` bits apart agree on one of them.

    Each bit position gets a non-zero vector of ``radius + 1`` bits. Mask ``v``
    holds the positions whose vector has an odd overlap with ``v``. The vectors
    of ``radius`` differing positions always leave some ``v`` that overlaps none
    of them oddly.
    """
    size = (1 << (radius + 1)) - 1
    return [
        sum(1 << p for p in range(bits) if ((p % size + 1) & v).bit_count() % 2) for v in range(1, size + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(masks: list[int], flipped: int) -> Column:
    """For the row's ``mask``: all words with at most ``flipped`` bits set, none of them in the mask."""
    def words(mask: int) -> str:
        free = [p for p in range(BITS) if not mask >> p & 1]
        return ", ".join(f"{_signed(sum(1 << p for p in chosen))}L" for n in range(flipped + 1) for chosen in combinations(free, n))

    return F.expr(f"array({', '.join(f'array({words(m)})' for m in masks)})[mask]")


def near_links(prints: DataFrame, radius: int, small_group: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect the fingerprints at most ``radius`` bits apart.

    ``prints`` has one distinct ``fingerprint`` per row. Fingerprints within the
    radius are linked directly or through others within it, so the components
    are those of all such pairs. Groups of at most ``small_group`` fingerprints that
    agree on a mask are compared pair by pair; the result does not depend on it.
    """
    masks = covering_masks(radius)
    keys = F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for k, m in enumerate(masks)))
    tables = prints.select("fingerprint", F.explode(keys).alias("at")).select("fingerprint", "at.*")
    sizes = tables.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    agreeing = tables.join(sizes, ["mask", "key"]).checkpoint()

    groups = agreeing.where(F.col("size") <= small_group).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
    pairs = groups.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    close = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))

    large = agreeing.where(F.col("size") > small_group)

    def placed(flipped: int) -> DataFrame:
        flip = F.explode(_flips(masks, flipped)).alias("flip")
        return large.select("mask", "fingerprint", flip).select("mask", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))

    if radius % 2:
        near = placed(radius // 2).groupBy("mask", "value").agg(F.min("fingerprint").alias("a"))
        met = placed(radius // 2 + 1).join(near, ["mask", "value"]).select("a", F.col("fingerprint").alias("b"))
    else:
        members = placed(radius // 2).groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("members"))
        met = members.where(F.size("members") > 1).select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    return close.union(met.where("a <> b")).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, directly or in a chain.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (a signed
    64-bit number) and ``component_id``, the smallest id in the group. Texts that
    are null or hold no word share the fingerprint 0. Ids must not be null for a
    group to be named after them; repeated rows share a group.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frugal(batches):
            values = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [id_column, "fingerprint"])

    selected = docs.select(id_column, text_column)
    kind = selected.schema[id_column].dataType.simpleString()
    prints = selected.mapInArrow(hashed, f"`{id_column}` {kind}, fingerprint bigint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_")).checkpoint()
    roots = connected_components(near_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    names = rooted.groupBy("root").agg(F.min("first_").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
