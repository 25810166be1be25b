"""Price alerts, time on the market, used prices, job checks and refreshed
contacts against rows worked out by hand.  All names and numbers are made up
for the test."""

from __future__ import annotations

import datetime as dt

from listingkit.operators import jobs

SEARCH = ("авто.ру", "Город", "Aster", "https://auto.example/s")
SNAPSHOTS = "snapshot_id string, captured_at timestamp_ntz, site string, region string, mark string, search_url string"


def day(n, hour=0):
    return dt.datetime(2026, 3, n, hour)


def snapshots(spark, *rows):
    return spark.createDataFrame([(*row, *SEARCH) for row in rows], SNAPSHOTS)


def test_report_job_check(spark):
    other = (*SEARCH[:3], "https://auto.example/empty")
    rows = [(1, "Да", "Alfa", *SEARCH), (2, None, "Alfa", *SEARCH), (3, "да", "Alfa", "сайт", *SEARCH[1:]), (4, "да", "Alfa", *SEARCH[:3], "?"),
            (5, "да", "Alfa", *other), (6, "да", None, *SEARCH), (7, "да", "Beta", *SEARCH)]
    report_jobs = spark.createDataFrame(rows, "job_id long, active string, client_dealer string, site string, region string, mark string, search_url string")
    snaps = snapshots(spark, ("s1", day(1)), ("s2", day(2))).union(spark.createDataFrame([("s3", day(3), *other)], SNAPSHOTS))
    ads = spark.createDataFrame([("s1", "Alfa", "1 000 ₽", None), ("s1", "Beta", "Цена не указана", None), ("s1", None, "5", None), ("s3", "Alfa", "5", "timeout")],
                                "snapshot_id string, dealer string, price_with_discount string, error string")
    found = {r.job_id: (r.status, r.snapshots, r.last_captured_at) for r in jobs.report_job_check(report_jobs, snaps, ads).collect()}
    assert found == {1: ("ok", 2, day(2)), 2: ("inactive", 2, day(2)), 3: ("unknown_site", 0, None), 4: ("no_snapshot", 0, None),
                     5: ("no_ads", 1, day(3)), 6: ("client_absent", 2, day(2)), 7: ("client_unpriced", 2, day(2))}
