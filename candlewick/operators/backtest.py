"""A trading rule made of two alerts, tried on each ticker's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.alerts import fired_alerts
from candlewick.operators.indicators import over_series
from candlewick.operators.sequence import OWN, POSITION, running, running_max_before

_BLOCK_ROWS = 4096


def rule_signals(series: DataFrame, enter: str, leave: str) -> DataFrame:
    """Price, previous price and ``signal`` of each bar: buy, sell or, where neither or both alerts fire, null.

    A signal is twice the bar's position, plus 1 to buy. So the highest signal so far is
    the latest one, and whether it is odd says whether the rule holds the ticker.
    """
    fired = fired_alerts([enter, leave])
    return (
        series.selectExpr("ticker_id", POSITION, OWN, "adj_close AS price", f"lag(adj_close) {over_series()} AS price_before", f"{fired} AS fired")
        .where(F.col(OWN))
        .selectExpr("ticker_id", POSITION, "price", "price_before",
                    f"CASE WHEN size(fired) = 1 THEN 2 * {POSITION} + int(fired[0].alert_type = '{enter}') END AS signal")
    )


def signal_backtest(signals: DataFrame) -> DataFrame:
    """Trades, returns and the worst fall per ticker for the rows of :func:`rule_signals`.

    Purchases and sales are made at the price of the bar that signals them, without
    costs; what is held at the last bar is sold there. The rule's state, its value and
    the highest value so far are folded over blocks of bars with a carry between them,
    so that no task holds a ticker's whole history. ``signals`` is read more than once:
    pass it materialised.
    """
    key, order, block = ["ticker_id"], [POSITION], F.floor(F.col(POSITION) / _BLOCK_ROWS)
    bars = running_max_before(signals, key, order, "signal", block, "_latest")
    bars = bars.selectExpr(
        "ticker_id", POSITION, "price", "price_before",
        "coalesce(_latest % 2 = 1, false) AS held", "coalesce(coalesce(signal, _latest) % 2 = 1, false) AS holds",
    ).selectExpr(
        "*",
        "IF(held, double(price) / double(price_before), 1D) AS _step",
        f"IF(holds AND NOT held, struct({POSITION}, price), NULL) AS _purchase",
    ).checkpoint()
    bars = running(bars, key, order, "_purchase", block, "_bought", "max")
    bars = running(bars, key, order, "_step", block, "value", "product").checkpoint()
    bars = running(bars, key, order, "value", block, "_peak", "max")
    gains = F.col("price") > F.col("_bought.price")
    last, first = (lambda c: F.max_by(c, POSITION)), (lambda c: F.min_by(c, POSITION))
    return bars.groupBy("ticker_id").agg(
        F.count("_purchase").alias("trades"),
        (F.count_if(F.col("held") & ~F.col("holds") & gains) + last(F.col("holds") & gains).cast("long")).alias("wins"),
        (last("value") - 1).alias("strategy_return"),
        (last(F.col("price").cast("double")) / first(F.col("price").cast("double")) - 1).alias("hold_return"),
        F.max(1 - F.col("value") / F.col("_peak")).alias("max_drawdown"),
    )
