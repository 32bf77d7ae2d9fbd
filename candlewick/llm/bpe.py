"""Byte-level BPE encoding and decoding with recursive queries.

In every Spark partition the distinct pieces of the texts, as the tokenizer's
pattern splits them, go to an in-process DuckDB as rows of token and position. A
recursive query joins neighbouring tokens to the merge table and contracts the
leftmost pair of lowest rank in every piece, until no piece has a pair left.
Each text then takes its pieces from those results, and a partition keeps those of its
first texts for the later ones. Decoding joins tokens to their bytes and lays them out
in order, so that a text is one stretch of the result.

A recursive step copies a whole piece, so that the work grows with the square of its
length. The few pieces longer than a word are contracted one pair at a time in place.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import slices

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BYTES_AT_ONCE = 2 << 20
_TOKENS_AT_ONCE = 1 << 18
_PIECES_AT_ONCE = 10_000
_KEPT_BYTES = 16 << 20
_LONG_PIECE = 256
_NONE = (1 << 20) - 1

# A token row holds its position, the token after it and that token's position.
# The best pair of a piece is packed into one number, rank first, then position,
# so that its minimum is the leftmost pair of lowest rank. The left token of the
# pair goes; the right one takes the merged token's place.
ENCODE_SQL = f"""
WITH RECURSIVE tokens AS (
    SELECT piece, position, token, follower, after, false AS final FROM start
    UNION ALL
    SELECT t.piece, t.position,
        CASE WHEN t.position = best_after THEN merged ELSE t.token END,
        CASE WHEN t.after = best_position THEN merged ELSE t.follower END,
        CASE WHEN t.after = best_position THEN best_after ELSE t.after END,
        merged IS NULL
    FROM tokens t JOIN (
        SELECT piece, best >> 44 AS merged, (best >> 22) & {(1 << 22) - 1} AS best_position, best & {(1 << 22) - 1} AS best_after
        FROM (
            SELECT piece, min((merges.merged << 44) | (position << 22) | after) AS best
            FROM tokens LEFT JOIN merges ON pair = ((token << 20) | follower)
            WHERE NOT final GROUP BY piece
        )
    ) USING (piece)
    WHERE merged IS NULL OR t.position <> best_position
)
SELECT piece, list(token::INTEGER ORDER BY position) AS ids FROM tokens WHERE final GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT coalesce(bytes, ''::BLOB) AS bytes
FROM tokens LEFT JOIN vocabulary USING (token) ORDER BY position
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by rank, and every pair of tokens that merges into another one."""

    tokens: list[bytes]
    ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one token a line, in base 64, and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        joined = [
            (ranks[t[:k]] << 20 | ranks[t[k:]], rank)
            for t, rank in ranks.items()
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        ]
        pairs = np.array(joined, np.int64).reshape(-1, 2)
        return cls(list(ranks), np.array(list(ranks.values()), np.int64), pairs[:, 0], pairs[:, 1])

    def byte_tokens(self) -> np.ndarray:
        """The token of each single byte."""
        ranks = dict(zip(self.tokens, self.ids))
        return np.array([ranks[bytes([b])] for b in range(256)])


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "128MB"})


def _merge(db: duckdb.DuckDBPyConnection, pieces: pa.Array, byte_tokens: np.ndarray) -> pa.Array:
    """Token lists of non-empty ``pieces`` (binary), in their order."""
    sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    token = byte_tokens[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
    position = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    follower = np.append(token[1:], _NONE)
    follower[np.cumsum(sizes) - 1] = _NONE
    piece = np.repeat(np.arange(len(pieces)), sizes)
    start = pa.table({"piece": piece, "position": position, "token": token, "follower": follower, "after": position + 1})
    db.register("start", start)
    return db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()


def contract(token: list[int], merges: dict[int, int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left; the work hardly grows faster than the piece."""
    before, after = [*range(-1, len(token) - 1)], [*range(1, len(token)), -1]

    def rank(at: int) -> int | None:
        return merges.get(token[at] << 20 | token[after[at]]) if after[at] >= 0 else None

    pairs = [(merged, at) for at in range(len(token)) if (merged := rank(at)) is not None]
    heapq.heapify(pairs)
    while pairs:
        merged, at = heapq.heappop(pairs)
        if token[at] < 0 or rank(at) != merged:
            continue
        gone = after[at]
        token[at], token[gone], after[at] = merged, -1, after[gone]
        if after[at] >= 0:
            before[after[at]] = at
        for changed in (before[at], at):
            if changed >= 0 and (found := rank(changed)) is not None:
                heapq.heappush(pairs, (found, changed))
    return [t for t in token if t >= 0]


class _Kept:
    """Token lists of earlier slices of a partition, up to a number of bytes."""

    def __init__(self) -> None:
        self.keys, self.values = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def look_up(self, wanted: pa.Array, compute: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
        """A list for each of the distinct keys ``wanted``; only those not kept are computed."""
        place = pc.index_in(wanted, value_set=self.keys)
        new = wanted.filter(place.is_null())
        added = pa.array(np.arange(len(self.keys), len(self.keys) + len(new)), pa.int32())
        keys, values = pa.concat_arrays([self.keys, new]), pa.concat_arrays([self.values, compute(new)])
        if keys.nbytes + values.nbytes <= _KEPT_BYTES:
            self.keys, self.values = keys, values
        return values.take(pc.replace_with_mask(place, place.is_null(), added))


def _runs(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """Cut ``data`` before each of ``starts`` and number the distinct runs of bytes."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()


def _word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where texts start, and spaces after a character that is surely no white space.

    No piece of the split pattern reaches over such a space, so that the runs
    between can be split on their own. Latin letters with accents start with 0xC3.
    """
    before, second = np.append(0, data[:-1]), np.append([0, 0], data[:-2])[: len(data)]
    cut = (data == 0x20) & (((before > 0x20) & (before < 0x7F)) | (second == 0xC3))
    cut[texts[texts < len(data)]] = True
    return np.flatnonzero(cut)


def _regroup(lists: pa.ListArray, ends: np.ndarray) -> pa.ListArray:
    """Join consecutive lists; ``ends`` counts the lists up to each new one, from 0."""
    sizes = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
    return pa.ListArray.from_arrays(sizes[ends].astype(np.int32), lists.flatten())


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns ``keep`` of every row, and the ``token_ids`` of its whole text.

    A kept column that is already named ``token_ids`` is replaced. ``pattern`` must start a new piece at a space that follows a character other
    than white space. Special tokens are never produced; their strings are
    ordinary text. Null and empty texts have no tokens.
    """
    kept = [c for c in keep if c != "token_ids"]
    given = [*dict.fromkeys([text_column, *kept])]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db, split, byte_tokens = _connect(), regex.compile(pattern), vocabulary.byte_tokens()
        db.register("merges_", pa.table({"pair": vocabulary.pairs, "merged": vocabulary.merged}))
        db.execute("CREATE TABLE merges AS SELECT * FROM merges_")
        known = pa.array(vocabulary.tokens, pa.binary())
        kept_words, pairs = _Kept(), {}

        def merged(pieces: pa.Array) -> pa.ListArray:
            """Token lists of distinct pieces; a piece that is a token itself stays whole."""
            whole = pc.index_in(pieces, value_set=known)
            long = pc.and_(whole.is_null(), pc.greater(pc.binary_length(pieces), _LONG_PIECE))
            short = pc.and_not(whole.is_null(), long)
            rest = pieces.filter(short)
            lists = [_merge(db, rest.slice(k, _PIECES_AT_ONCE), byte_tokens) for k in range(0, len(rest), _PIECES_AT_ONCE)]
            if pc.any(long).as_py():
                pairs.update(zip(vocabulary.pairs.tolist(), vocabulary.merged.tolist()) if not pairs else ())
                contracted = [contract(byte_tokens[np.frombuffer(p, np.uint8)].tolist(), pairs) for p in pieces.filter(long).to_pylist()]
                lists.append(pa.array(contracted, pa.list_(pa.int32())))
            single = vocabulary.ids[whole.drop_null().to_numpy()].astype(np.int32)
            lists.append(pa.ListArray.from_arrays(np.arange(len(single) + 1, dtype=np.int32), single))
            places = [np.flatnonzero(mask.to_numpy(zero_copy_only=False)) for mask in (short, long, whole.is_valid())]
            return pa.concat_arrays([part.cast(pa.list_(pa.int32())) for part in lists]).take(pa.array(np.argsort(np.concatenate(places))))

        def encoded(words: pa.Array) -> pa.ListArray:
            """Token lists of distinct words, each of which may hold several pieces."""
            parts = [split.findall(w.decode()) for w in words.to_pylist()]
            pieces = pa.array([p.encode() for part in parts for p in part], pa.binary()).dictionary_encode()
            return _regroup(merged(pieces.dictionary).take(pieces.indices), np.append(0, np.cumsum([*map(len, parts)])).astype(np.int64))

        for batch in slices(batches, given.index(text_column), _BYTES_AT_ONCE):
            texts = pc.fill_null(batch.column(given.index(text_column)), "").cast(pa.binary())
            ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
            data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            starts = _word_starts(data, ends[:-1])
            words = _runs(data, starts)
            by_word = kept_words.look_up(words.dictionary, encoded)
            ids = _regroup(by_word.take(words.indices), np.searchsorted(starts, ends))
            yield pa.RecordBatch.from_arrays([*(batch.column(given.index(c)) for c in kept), ids], [*kept, "token_ids"])

    selected = docs.select(given)
    fields = [f"`{c}` {selected.schema[c].dataType.simpleString()}" for c in kept]
    return selected.mapInArrow(tokenize, ", ".join([*fields, "token_ids array<int>"]))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``, the bytes that ``token_ids`` stand for.

    Null counts as no tokens. Ids outside the vocabulary stand for no bytes. A
    column that is already named ``decoded`` is replaced.
    """
    given = [c for c in encoded.columns if c != "decoded"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = _connect()
        db.register("vocabulary_", pa.table({"token": vocabulary.ids, "bytes": pa.array(vocabulary.tokens, pa.binary())}))
        db.execute("CREATE TABLE vocabulary AS SELECT token::INTEGER AS token, bytes FROM vocabulary_")

        def spelled(token: pa.Array) -> pa.Array:
            """The bytes of each token."""
            db.register("tokens", pa.table({"position": np.arange(len(token)), "token": token}))
            return db.sql(DECODE_SQL).to_arrow_table()["bytes"].cast(pa.binary()).combine_chunks()

        for batch in slices(batches, given.index("token_ids"), _TOKENS_AT_ONCE, pc.list_value_length):
            lists = batch.column(given.index("token_ids"))
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
            token = lists.flatten()
            blocks = [spelled(token.slice(k, _TOKENS_AT_ONCE)) for k in range(0, len(token), _TOKENS_AT_ONCE)]
            by_text = pa.ListArray.from_arrays(ends.astype(np.int32), pa.concat_arrays([*blocks, pa.array([], pa.binary())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(by_text, b"")], [*given, "decoded"])

    selected = encoded.select(*given)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in selected.schema]
    return selected.mapInArrow(join, ", ".join([*fields, "decoded binary"]))
