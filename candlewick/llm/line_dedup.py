"""Lines that repeat across documents, dropped from all but one of them.

Every line is reduced to a key and its 128-bit hash. The documents per hash are
counted, and lines found in too many lose their place everywhere but in the
document with the smallest id. What crosses the network for that is hashes and
positions; each text is moved once, to be put together again from the lines that
stay.

A line that very many documents share would make one hot join key. The lines with
more than a ten-thousandth of all occurrences are fewer than ten thousand, so they
are looked up in a broadcast table, and only the others are joined by hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.exact_dedup import lower_ascii

_WHITE = " \t\n\x0b\x0c\r"
_COMMON = 10_000


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.btrim(lower_ascii(line), F.lit(_WHITE))


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 10,
    key: Callable[[Column], Column] = line_key,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines whose key has ``min_chars`` code points or more and is found in ``min_docs`` documents or more.

    The document with the smallest id keeps all its copies of such a line. Returns
    the columns of ``docs`` with the text made of the lines that stay, and
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of the
    same names. A null or empty text is one empty line. Rows that share an id are
    one document; rows without an id are another, which comes last.
    """
    lines = F.split(F.coalesce(text_column, F.lit("")), "\n", -1)
    owner = F.struct(F.isnull(id_column).alias("unnamed"), F.col(id_column).alias("id"))
    # Rows that share an id may differ in text, so a row is known by both.
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    placed = docs.select(row.alias("row_"), owner.alias("owner_"), F.posexplode(F.transform(lines, key)).alias("position", "key"))
    hashed = placed.where(F.length("key") >= min_chars).select(
        "row_", "owner_", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )

    counts = hashed.groupBy("h1", "h2").agg(
        F.count("*").alias("copies"), F.min("owner_").alias("keeper"), F.countDistinct("owner_").alias("docs")
    )
    repeated = counts.where(F.col("docs") >= min_docs).select("h1", "h2", "copies", "keeper").checkpoint()
    copies = repeated.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(repeated.where(F.col("copies") > copies // _COMMON))
    others = repeated.where(F.col("copies") <= copies // _COMMON)
    found = hashed.join(common, ["h1", "h2"]).unionByName(hashed.join(common, ["h1", "h2"], "left_anti").join(others, ["h1", "h2"]))
    dropped = found.where("owner_ <> keeper").groupBy("row_").agg(F.collect_set("position").alias("dropped_"))

    given = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The lines are split before the join, so that no expression after it splits a text once for each line.
    parted = docs.select(*given, row.alias("row_"), lines.alias("lines_")).drop(text_column)
    both = parted.join(dropped, "row_", "left")
    count = F.size("lines_")
    stay = F.array_except(F.sequence(F.lit(0), count - 1), "dropped_")
    text = F.when(F.isnull("dropped_"), F.array_join("lines_", "\n")).otherwise(
        F.array_join(F.transform(stay, lambda place: F.get("lines_", place)), "\n")
    )
    columns = [text.alias(c) if c == text_column else F.col(c) for c in given]
    return both.select(
        *columns, count.cast("long").alias("n_lines"), F.when(F.isnull("dropped_"), 0).otherwise(F.size("dropped_")).cast("long").alias("n_dropped")
    )
