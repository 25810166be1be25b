"""Streams resume without loss or repeats; history reruns replace dates;
report outputs are rewritten per job and date.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from listingkit.operators import listing as L
from listingkit.sources import history as H
from listingkit.sources import sinks
from listingkit.sources.tables import LISTING_ADS, PAGE_CAPTURES, SEARCH_SNAPSHOTS
from listingkit.streaming import ingest as S

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def ad(snapshot, seq, price, ingested, dealer="Beta", error=None):
    return (snapshot, seq, "M1", "Base", "1.5 л", "2024", dealer, f"{price} ₽", f"{price} ₽", False,
            f"https://auto.example/{snapshot}/{seq}", "Новый", "В наличии", [], ["t"], 3, error, ingested)


def snapshots(spark):
    return spark.createDataFrame([("a", "авто.ру", "Город", "Aster", "u", T0),
                                  ("b", "авто.ру", "Город", "Aster", "u", T0 + dt.timedelta(days=1))],
                                 SEARCH_SNAPSHOTS)


def write_file(spark, rows, schema, folder, name):
    """One Parquet file dropped into a landing folder, as an upstream writer would."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)
    return path


def test_ads_stream_keeps_one_copy_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table, checkpoint = os.path.join(scratch_dir, "ads"), os.path.join(scratch_dir, "cp")
    first = [ad("a", 1, 100, T0), ad("a", 2, 200, T0), ad("a", 2, 200, T0)]
    # A re-delivered copy and a row that arrives days late.
    late = [ad("a", 1, 100, T0), ad("a", 3, 300, T0 + dt.timedelta(days=5)), ad("b", 1, 50, T0, error="timeout")]
    write_file(spark, first, LISTING_ADS, landing, "part1")
    S.ingest_ads(spark, landing, table, checkpoint).awaitTermination()
    S.ingest_ads(spark, landing, table, checkpoint).awaitTermination()  # restart with nothing new
    write_file(spark, late, LISTING_ADS, landing, "part2")
    S.ingest_ads(spark, landing, table, checkpoint).awaitTermination()
    got = sorted((r.snapshot_id, r.seq, r.error) for r in S.read_ads_table(spark, table).collect())
    assert got == [("a", 1, None), ("a", 2, None), ("a", 3, None), ("b", 1, "timeout")]


def test_contact_stream_takes_each_page_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "pages")
    log, checkpoint = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cp")

    def page(pid, body):
        return (pid, None, "авто.ру", f"https://auto.example/cars/new/sale/x/{pid}/", None, None, T0,
                f"<html><head><title>t</title></head><body>{body}</body></html>")

    write_file(spark, [page(1, "<p>sold</p>")], PAGE_CAPTURES, landing, "p1")
    S.capture_contacts(spark, landing, log, checkpoint).awaitTermination()
    write_file(spark, [page(2, '<div class="OfferPhone__showPhoneText">x</div>'
                               '<div class="SellerPopup__phoneNumber">+7 000 000-00-01</div>')],
               PAGE_CAPTURES, landing, "p2")
    S.capture_contacts(spark, landing, log, checkpoint).awaitTermination()
    S.capture_contacts(spark, landing, log, checkpoint).awaitTermination()
    got = sorted((r.page_id, r.status, r.phone, r.logged_at) for r in spark.read.parquet(log).collect())
    assert got == [(1, "sold", None, T0), (2, "ok", "+7 000 000-00-01", T0)]


def test_history_merges_late_rows_and_reruns_replace(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    snaps = snapshots(spark)
    early = spark.createDataFrame([ad("a", 1, 100, T0), ad("b", 1, 70, T0)], LISTING_ADS)
    late = spark.createDataFrame([ad("a", 2, 90, T0 + dt.timedelta(days=4))], LISTING_ADS)
    everything = early.unionByName(late)
    H.append_history(early, early, snaps, path)
    assert H.read_history(spark, path).count() == 2
    H.append_history(late, everything, snaps, path)
    H.append_history(late, everything, snaps, path)
    got = H.read_history(spark, path)
    want = L.listing_clean(everything, snaps)
    assert got.count() == 3
    assert sorted(got.select(*L.LISTING_COLUMNS).collect()) == sorted(want.collect())
    dates = {(r.snapshot_id, r.capture_date) for r in got.collect()}
    assert dates == {("a", dt.date(2026, 3, 2)), ("b", dt.date(2026, 3, 3))}


def test_details_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    df = spark.createDataFrame([(1, dt.date(2026, 3, 2), 1, 1.5, "первая\nвторая", ["a", "b"])],
                               "job_id long, run_date date, row_no long, volume double, description string, tags array<string>")
    sinks.write_details_csv(df, path, ["job_id", "run_date"], ["row_no"])
    files = [f for root, _, fs in os.walk(path) for f in fs if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.option("header", True).option("sep", ";").option("multiLine", True).csv(path).collect()
    assert [(r.volume, r.description, r.tags) for r in back] == [("1,5", "первая\nвторая", "a | b")]


def test_page_stream_records_give_the_same_ads(spark, scratch_dir):
    from collections import Counter

    from listingkit.operators import cards as CD
    from listingkit.sources.tables import Tables
    from tests.compare import rows_of_spark
    from tests.conftest import data_dir

    base = data_dir("sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    pages = Tables(spark, base).page_captures.orderBy("page_id").collect()
    half = len(pages) // 2
    write_file(spark, [tuple(r) for r in pages[:half]], PAGE_CAPTURES, landing, "part1")
    S.ingest_pages(spark, landing, out, checkpoint).awaitTermination()
    write_file(spark, [tuple(r) for r in pages[half:]], PAGE_CAPTURES, landing, "part2")
    S.ingest_pages(spark, landing, out, checkpoint).awaitTermination()
    S.ingest_pages(spark, landing, out, checkpoint).awaitTermination()
    report = spark.read.parquet(os.path.join(out, "pages"))
    assert report.count() == len(pages) == report.select("page_id").distinct().count()
    streamed = Counter(rows_of_spark(S.raw_ads_from_records(spark, out))[1])
    batch = Counter(rows_of_spark(CD.ads_from_pages(Tables(spark, base).page_captures))[1])
    assert streamed == batch and sum(batch.values()) > 1000
