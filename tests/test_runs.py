"""Scheduled runs take up what is new, publish their results at once, and
leave everything else as it was.

Ads, pages and phone numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from listingkit.plans import history_jobs as HJ
from listingkit.plans import listing_jobs as LJ
from listingkit.plans import page_jobs as PJ
from listingkit.plans import runs
from listingkit.sources.editions import Editions
from tests.compare import rows_of_spark
from tests.conftest import data_dir

DAY = dt.datetime(2026, 3, 1)
CONTACT = ('<html><body><div class="OfferPhone__showPhoneText">x</div>'
           '<div class="SellerPopup__phoneNumber">{}</div></body></html>').format


def bag(df, columns):
    return Counter(rows_of_spark(df.select(*columns))[1])


def link(i):
    return f"https://auto.example/cars/new/sale/{i}/"


def test_daily_run_writes_what_the_jobs_return(spark, scratch_dir):
    sample, out = data_dir("sf0.01"), os.path.join(scratch_dir, "out")
    run = runs.run_daily(spark, sample, out)
    scheduled = run.read("report_files").select("job_id").distinct()
    for name, job in {"comparisons": LJ.competitor_report, "price_ranges": LJ.price_range_report}.items():
        expected = job(spark, sample).join(scheduled, "job_id", "left_semi")
        assert bag(run.read(name).join(scheduled, "job_id", "left_semi"), expected.columns) == bag(expected, expected.columns)
    for name, job in {"history": LJ.listing_clean, "goods_price_lists": PJ.goods_price_report, "market_totals": PJ.market_size_report,
                      "market_mark_counts": PJ.market_mark_counts}.items():
        expected = job(spark, sample)
        assert bag(run.read(name), expected.columns) == bag(expected, expected.columns) != Counter()
    assert {"Марка, модель", "Разница цены со скидками", "row_no"} <= set(run.read("comparison_files").columns)
    details = [f for _, _, files in os.walk(run.path("ad_details")) for f in files if f.endswith(".csv")]
    assert details
    pending = HJ.pending_contact_links(spark, sample)
    again = runs.run_daily(spark, sample, out)
    assert again.written("history").count() == 0
    assert bag(again.read("report_files"), ["job_id", "run_date", "comparison_rows"]) == bag(run.read("report_files"), ["job_id", "run_date", "comparison_rows"])
    assert again.read("pending_contacts").count() <= pending.count()


def test_parts_that_became_empty_are_empty(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "job_id long, v string")
    read = lambda: sorted((str(r.job_id), r.v) for r in Editions(spark, scratch_dir).read("t").collect())
    for kept, covers, expected in [("true", None, [("1", "x"), ("2", "y"), ("None", "z")]), ("false", rows.where("job_id = 1"), [("2", "y"), ("None", "z")]),
                                   ("job_id = 1", None, [("1", "x")]), ("false", None, [])]:
        edition = Editions(spark, scratch_dir)
        edition.write("t", rows.where(kept), ["job_id"], ["v"], covers)
        edition.publish()
        assert read() == expected
    assert Editions(spark, scratch_dir).read("other") is None
