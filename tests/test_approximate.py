"""Approximate market estimates stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from listingkit.plans import history_jobs as HJ
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_tolerance(spark, folder):
    base = data_dir(folder)
    got = {(r.region, r.mark_model, r.month): r for r in HJ.market_price_quantiles(spark, base).collect()}
    from listingkit.plans import listing_jobs as LJ
    rows = LJ.listing_clean(spark, base).join(
        spark.read.parquet(f"{base}/search_snapshots.parquet").select("snapshot_id", "captured_at"), "snapshot_id"
    ).where("price_with_discount is not null").selectExpr(
        "region", "mark_model", "trunc(captured_at, 'month') as month", "price_with_discount as p").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.region, r.mark_model, r.month), []).append(r.p)
    assert set(groups) == set(got)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        out = got[key]
        assert out.n == n
        for q, value in ((0.1, out.p10), (0.5, out.p50), (0.9, out.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, (key, q, value)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1, (key, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ads_within_five_percent(spark, folder):
    base = data_dir(folder)
    got = {(r.region, r.mark, r.month): r.distinct_links for r in HJ.market_distinct_ads(spark, base).collect()}
    exact = duck(base).sql("""
        SELECT s.region, s.mark, CAST(date_trunc('month', s.captured_at) AS DATE) AS month, count(DISTINCT a.link)
        FROM listing_ads a JOIN search_snapshots s USING (snapshot_id)
        WHERE a.error IS NULL AND a.link IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for region, mark, month, n in exact:
        assert abs(got[(region, mark, month)] - n) <= 0.05 * n
