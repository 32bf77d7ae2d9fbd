"""candlewick: hourly OHLCV price-bar analytics on Spark.

The library cleans landed vendor bars, loads them idempotently into a
month-partitioned bar table, builds the price, indicator and alert marts,
checks data quality and serves dashboard queries. Every step is a
DataFrame transformation, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
