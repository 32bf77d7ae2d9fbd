"""Share splits and volume ranks against plain loops, and ranks kept month by month."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from candlewick.operators.indicators import stage_prices
from candlewick.operators.splits import SPLIT_RATIOS, split_adjusted
from candlewick.operators.volume_ranks import hourly_volumes, month_summaries, volume_ranks
from candlewick.plans import history
from candlewick.sources.tables import read_table

UTC = timezone.utc


def test_splits_equal_a_loop_over_bars(spark):
    """Made-up prices over four months with several splits each way, and steps that fit no ratio."""
    rng, rows = random.Random(5), []
    for ticker in (1, 2, 3):
        price = 400.0
        for n in range(700 if ticker < 3 else 1):
            price *= rng.choice([1.01, 0.99, 1.0]) if n % 97 else rng.choice([1 / 2, 3, 1 / 10, 5, 0.7, 1.3])
            rows.append((ticker, datetime(2025, 1, 30, tzinfo=UTC) + timedelta(hours=4 * n), price))
    expected = {}
    ratios = [r for n in SPLIT_RATIOS for r in (float(n), 1 / n)]
    for ticker in (1, 2, 3):
        own, later = [r for r in rows if r[0] == ticker], 1.0
        for before, (_, at, price) in reversed(list(zip([None, *own], own))):
            fits = [r for r in ratios if before and 0.9 <= before[2] / price / r <= 1.1]
            expected[ticker, at.replace(tzinfo=None)] = (fits[0] if fits else None, price / later)
            later *= fits[0] if fits else 1.0
    found = split_adjusted(spark.createDataFrame(rows, "ticker_id long, fetched_at timestamp, price double")).collect()
    assert len(found) == len(rows) and len({r.split_ratio for r in found}) > 3
    for r in found:
        ratio, price = expected[r.ticker_id, r.fetched_at]
        assert r.split_ratio == pytest.approx(ratio) and r.adjusted_price == pytest.approx(price, rel=1e-9)


def check_ranks(rows, error: float) -> None:
    groups = defaultdict(list)
    for r in rows:
        groups[r.ticker_id, r.hour].append(r)
    for group in groups.values():
        for month in {r.month for r in group}:
            peers = sorted(r.volume for r in group if r.month <= month)
            own = sorted((r for r in group if r.month == month), key=lambda r: r.volume)
            for r in own:
                assert r.peers == len(peers) and abs(r.volume_rank - bisect_right(peers, r.volume) / len(peers)) <= error
            assert [r.volume_rank for r in own] == sorted(r.volume_rank for r in own)
            assert len({(r.volume, r.volume_rank) for r in own}) == len({r.volume for r in own})


def test_ranks_of_months_added_later_equal_one_run(spark, data_root, tmp_path):
    stored = read_table(spark, f"{data_root}/sf0.001", "stored_bars")
    whole = history.volume_hour_ranks(spark, f"{data_root}/sf0.001", f"{tmp_path}/whole").collect()
    check_ranks(whole, 0.01)
    assert len(whole) == stage_prices(stored).count()
    months = sorted({r.month for r in whole})
    cut = datetime.strptime(months[len(months) // 2], "%Y_%m").replace(tzinfo=UTC)
    stored.where(F.col("fetched_at") < cut).write.parquet(f"{tmp_path}/early/stored_bars.parquet")
    # The later table lacks the earlier months: nothing but the summaries can stand in for them.
    stored.where(F.col("fetched_at") >= cut).write.parquet(f"{tmp_path}/late/stored_bars.parquet")
    first = history.volume_hour_ranks(spark, f"{tmp_path}/early", f"{tmp_path}/ranks").collect()
    both = history.volume_hour_ranks(spark, f"{tmp_path}/late", f"{tmp_path}/ranks").collect()
    assert 0 < len(first) < len(whole) and set(first) <= set(both) and set(both) == set(whole)
    again = history.volume_hour_ranks(spark, f"{tmp_path}/late", f"{tmp_path}/ranks", since=months[-1])
    assert set(again.collect()) == set(whole)


def test_ranks_beyond_the_size_of_a_sketch(spark, tmp_path):
    """Made-up bars of one hour, many more than the sketch holds, with ties and negative volumes."""
    bars = spark.range(60_000).select(
        F.lit(1).cast("long").alias("ticker_id"), F.timestamp_micros(F.lit(1_735_830_000_000_000) + F.col("id") % 2 * 86_400_000_000 * 40 + F.col("id")).alias("fetched_at"),
        (F.pmod(F.hash("id"), F.lit(9000)) - 50).cast("long").alias("volume"),
    )
    volumes = hourly_volumes(bars)
    month_summaries(volumes).write.parquet(f"{tmp_path}/summaries")
    check_ranks(volume_ranks(volumes, spark.read.parquet(f"{tmp_path}/summaries")).collect(), 0.01)
