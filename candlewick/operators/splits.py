"""Share splits found in a price history, and earlier prices restated for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.indicators import over_series, positioned_chunks
from candlewick.operators.sequence import OWN, running

#: Shares given for one in common splits; their reciprocals are reverse splits.
SPLIT_RATIOS = (2, 3, 4, 5, 10)


def split_adjusted(bars: DataFrame, price: str = "price", ratios: Sequence[int] = SPLIT_RATIOS, tolerance: float = 0.1) -> DataFrame:
    """Add ``split_ratio`` and ``adjusted_price`` to ``bars`` (unique ``ticker_id``, ``fetched_at``).

    A bar has a split if the price before it is a ratio times its own, give or take
    ``tolerance`` as a share. The adjusted price is the price divided by the ratios of
    all later splits of the ticker. Prices must be positive. The product over later bars
    is taken month by month and carried backward, so no task holds a ticker's whole history.
    """
    q = f"(lag({price}) {over_series()} / {price})"
    sizes = [f"{r}D" for r in ratios] + [f"(1D / {r})" for r in ratios]
    fits = " ".join(f"WHEN _q / {s} BETWEEN {1 - tolerance}D AND {1 + tolerance}D THEN {s}" for s in sizes)
    found = (
        positioned_chunks(bars, 1).selectExpr(*bars.columns, OWN, f"{q} AS _q").where(F.col(OWN))
        .selectExpr(*bars.columns, f"CASE {fits} END AS split_ratio", "-unix_micros(fetched_at) AS _back")
    )
    month = -(F.year("fetched_at") * 12 + F.month("fetched_at"))
    onward = running(found, ["ticker_id"], ["_back"], "split_ratio", month, "_onward", "product")
    # The product includes the bar's own split, which does not touch its own price.
    later = F.coalesce("_onward", F.lit(1.0)) / F.coalesce("split_ratio", F.lit(1.0))
    return onward.select(*bars.columns, "split_ratio", (F.col(price) / later).alias("adjusted_price"))
