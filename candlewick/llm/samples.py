"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(id_column: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id written as text, modulo ``folds``.

    A null id falls into fold 0.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_column: str, rows: int, text_column: str = "text"
) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of the id.

    Returns the columns of ``labels`` and the text. The chosen ids are at most
    ``rows`` small rows, so joining them by broadcast is safe at any corpus size.
    """
    chosen = labels.orderBy(F.xxhash64(id_column), id_column).limit(rows)
    return docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
