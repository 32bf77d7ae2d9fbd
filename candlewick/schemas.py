"""Declared schemas of the input tables and the marts.

Schemas are declared, never inferred. Prices are ``decimal(12,4)`` as the bar
table stores them; indicator columns are decimals sized to what the
formulas can produce.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)

TICKER_DIM = T.StructType([
    T.StructField("ticker_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

TICKER_SEED = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

VENDOR_BARS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

STORED_BARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("adj_close", PRICE),
    T.StructField("volume", T.LongType()),
])

WATCHLISTS = T.StructType([
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SESSION_CALENDAR = T.StructType([
    T.StructField("session_date", T.DateType()),
    T.StructField("open_at", T.TimestampType()),
    T.StructField("close_at", T.TimestampType()),
])

ALERT_SENDS = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("ticker_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

TABLES = {
    "ticker_dim": TICKER_DIM,
    "ticker_seed": TICKER_SEED,
    "vendor_bars": VENDOR_BARS,
    "stored_bars": STORED_BARS,
    "watchlists": WATCHLISTS,
    "session_calendar": SESSION_CALENDAR,
    "alert_sends": ALERT_SENDS,
}

# Columns of a bar as the bar table holds it (the loader's row id is not kept).
BAR_COLUMNS = [
    "ticker_id", "fetched_at", "ingested_at",
    "open", "high", "low", "close", "adj_close", "volume",
]
BAR_KEY = ["ticker_id", "fetched_at"]
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]

BAR_TABLE = T.StructType([f for f in STORED_BARS.fields if f.name in BAR_COLUMNS])

PRICE_MART_COLUMNS = [
    "ticker_id", "fetched_at", "open", "high", "low", "close",
    "adj_close", "volume", "daily_return",
]

INDICATOR_COLUMNS = [
    "sma_20", "sma_50", "ema_12", "ema_26", "rsi_14", "macd_value",
    "macd_signal", "bb_upper", "bb_middle", "bb_lower", "volume_zscore",
    "volatility_20",
]

INDICATOR_MART = T.StructType([
    T.StructField("ticker_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("sma_20", T.DecimalType(12, 4)),
    T.StructField("sma_50", T.DecimalType(12, 4)),
    T.StructField("ema_12", T.DecimalType(12, 4)),
    T.StructField("ema_26", T.DecimalType(12, 4)),
    T.StructField("rsi_14", T.DecimalType(6, 2)),
    T.StructField("macd_value", T.DecimalType(14, 4)),
    T.StructField("macd_signal", T.DecimalType(14, 4)),
    T.StructField("bb_upper", T.DecimalType(14, 4)),
    T.StructField("bb_middle", T.DecimalType(14, 4)),
    T.StructField("bb_lower", T.DecimalType(14, 4)),
    T.StructField("volume_zscore", T.DecimalType(8, 4)),
    T.StructField("volatility_20", T.DecimalType(20, 6)),
])

ALERT_COLUMNS = ["ticker_id", "fetched_at", "alert_type", "metric_value", "threshold"]

# The seven alert names the alert mart may hold.
ALERT_TYPES = [
    "rsi_overbought",
    "rsi_oversold",
    "volume_spike",
    "bb_upper_breach",
    "bb_lower_breach",
    "macd_bullish_cross",
    "macd_bearish_cross",
]
