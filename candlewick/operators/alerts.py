"""The seven alert rules and the alert mart.

Each rule maps a bar of the indicator metrics to at most one alert row
``(ticker_id, fetched_at, alert_type, metric_value, threshold)``. Rules read
the rounded indicators, compare strictly and never fire on null; a bar may
raise several alerts. All rules are evaluated in one pass over the metrics
(an array of candidate alerts, filtered and inlined), not as seven scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlewick.schemas import ALERT_TYPES

_METRIC = "DECIMAL(14,4)"


def _candidate(name: str, fired: str, metric: str | None, threshold: int | None) -> str:
    metric_sql = "NULL" if metric is None else metric
    threshold_sql = "NULL" if threshold is None else str(threshold)
    return (
        f"named_struct('alert_type', '{name}', "
        f"'metric_value', CAST({metric_sql} AS {_METRIC}), "
        f"'threshold', CAST({threshold_sql} AS {_METRIC}), "
        f"'fired', {fired})"
    )


# The seven rules: name, firing condition, metric and threshold. Comparisons
# are strict and a null operand never fires.
_RULES = {
    "rsi_overbought": _candidate("rsi_overbought", "rsi_14 > 70", "rsi_14", 70),
    "rsi_oversold": _candidate("rsi_oversold", "rsi_14 < 30", "rsi_14", 30),
    "volume_spike": _candidate("volume_spike", "volume_zscore > 3", "volume_zscore", 3),
    "bb_upper_breach": _candidate("bb_upper_breach", "adj_close > bb_upper", None, None),
    "bb_lower_breach": _candidate("bb_lower_breach", "adj_close < bb_lower", None, None),
    "macd_bullish_cross": _candidate(
        "macd_bullish_cross", "prev_histogram < 0 AND macd_histogram > 0", "macd_histogram", 0
    ),
    "macd_bearish_cross": _candidate(
        "macd_bearish_cross", "prev_histogram > 0 AND macd_histogram < 0", "macd_histogram", 0
    ),
}


def fired_alerts(types: Sequence[str] = ALERT_TYPES) -> str:
    """SQL for the array of alerts of the given types that a row of the metrics raises."""
    unknown = [t for t in types if t not in _RULES]
    if unknown:
        raise ValueError(f"unknown alert types: {unknown}")
    return f"filter(array({', '.join(_RULES[t] for t in types)}), c -> c.fired)"


def alerts(metrics: DataFrame, types: Sequence[str] = ALERT_TYPES) -> DataFrame:
    """Alert rows raised by ``metrics`` for the given alert types."""
    return metrics.selectExpr("ticker_id", "fetched_at", f"inline({fired_alerts(types)})").select("ticker_id", "fetched_at", "alert_type", "metric_value", "threshold")
