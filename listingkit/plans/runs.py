"""Scheduled runs that write the reports a data team delivers.

A run takes up what is new since the last one: stored ads by the time they
were stored, contacts by their place in the log, pages by the stream's
checkpoint in the output folder.  Every capture date that new ads touch is
ranked once, stored in the listing history, and all reports are made from
there.  The results become visible together at the end of the run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingkit.operators import contacts as C
from listingkit.operators import export as X
from listingkit.operators import jobs as J
from listingkit.operators import listing as L
from listingkit.operators import offers as O
from listingkit.operators import report as R
from listingkit.plans import page_jobs as PJ
from listingkit.plans import params as P
from listingkit.session import run_folder, work_dir
from listingkit.sources import history as H
from listingkit.sources import sinks
from listingkit.sources.editions import Editions
from listingkit.sources.lookup import read_lookup
from listingkit.sources.tables import Tables, table_path
from listingkit.streaming import ingest as S

#: Runs whose contacts are kept apart before they are merged.
CONTACT_RUNS = 8


def store_listings(run: Editions, t: Tables, again: tuple[dt.date, ...] = ()) -> DataFrame:
    """Store the ads of every capture date that new ads touch; returns these dates.

    ``again`` names further dates to work out anew.
    """
    done = run.read("listing_progress")
    stored_until = done.first()[0] if done is not None else None
    new = t.listing_ads if stored_until is None else t.listing_ads.where(F.col("ingested_at") > F.lit(stored_until))
    snapshots = t.search_snapshots.select("snapshot_id", F.to_date("captured_at").alias("capture_date"))
    dates = new.select("snapshot_id").distinct().join(snapshots, "snapshot_id").select("capture_date").union(
        snapshots.where(F.col("capture_date").isin(*again)).select("capture_date")).distinct().checkpoint()

    ads = t.listing_ads.join(snapshots.join(dates, "capture_date", "left_semi"), "snapshot_id", "left_semi")
    ranked = L.ranked_rows(ads).checkpoint()
    run.write("history", H.dated(L.clean_listing(ranked, t.search_snapshots), t.search_snapshots), ["capture_date"], ["snapshot_id", "seq"], dates)
    run.write("rejects", L.extraction_rejects(ranked).join(snapshots, "snapshot_id"), ["capture_date"], ["snapshot_id", "seq"], dates)
    until = t.listing_ads.agg(F.max("ingested_at").alias("stored_until")).withColumn("table", F.lit("listing_ads"))
    run.write("listing_progress", until, ["table"], ["stored_until"])
    return dates


def write_comparisons(run: Editions, t: Tables, listing: DataFrame, dates: DataFrame, mode: str) -> DataFrame:
    """Comparisons and price ranges of the jobs of a mode, and a file for each job and date.

    ``listing`` is the stored history of the ``dates``.

    The file shows the date's latest snapshot with ads.  ``report_files``
    lists the files and tells whether all files of a recipient list are
    there; its counts are taken from what was written.
    """
    jobs = J.active_jobs(t.report_jobs, mode)
    snapshots = t.search_snapshots.withColumn("run_date", F.to_date("captured_at")).join(
        dates.select(F.col("capture_date").alias("run_date")), "run_date", "left_semi")
    fan_out = J.fan_out_to_clients(jobs, snapshots)
    dated = fan_out.select("job_id", "snapshot_id", F.to_date("captured_at").alias("run_date"))
    covered = dated.select("run_date", "job_id").distinct()
    keys = ["run_date", "job_id"]

    # Ads of searches that no job follows are left out before anything is moved.
    # Jobs times dates are few next to ads, so these lists go to the ads.
    followed = listing.join(F.broadcast(fan_out.select("snapshot_id").distinct()), "snapshot_id", "left_semi")
    report = R.competitor_report(O.dealer_offers(followed), fan_out).join(dated, ["job_id", "snapshot_id"])
    compared = run.write("comparisons", report, keys, ["snapshot_id", "row_no"], covered)
    ranges = R.price_range_report(O.dealer_price_ranges(followed), fan_out).join(dated, ["job_id", "snapshot_id"])
    run.write("price_ranges", ranges, keys, ["snapshot_id", "row_no"], covered)

    with_ads = fan_out.join(followed.select("snapshot_id").distinct(), "snapshot_id", "left_semi").withColumn("run_date", F.to_date("captured_at"))
    latest = with_ads.groupBy(*keys).agg(F.max_by("snapshot_id", F.struct("captured_at", "snapshot_id")).alias("snapshot_id"))
    chosen = F.broadcast(latest.checkpoint())
    shown = listing.join(chosen, "snapshot_id", "left_semi")
    sheets = {"listing_files": shown.drop("capture_date", "captured_at").join(L.listing_row_order(shown), ["snapshot_id", "seq"]).join(chosen, "snapshot_id"),
              "comparison_files": compared.join(chosen, ["job_id", "snapshot_id", "run_date"])}
    counts = {}
    for name, sheet in sheets.items():
        texts = X.localize(sheet.drop("seq", "snapshot_id"), X.REPORT_LABELS)
        typed = texts.withColumns({c: F.col(c).cast(sheet.schema[c].dataType) for c in (*keys, "row_no")})
        counts[name] = run.write(name, typed, keys, ["row_no"], covered).groupBy(*keys).agg(F.count("*").alias(name))

    expected = jobs.groupBy("emails").agg(F.count("*").alias("expected"))
    stem = J.comparison_stem(F.date_format("run_date", "dd.MM.yyyy"))
    files = chosen.join(jobs.select("job_id", "client", "site", "emails"), "job_id").join(counts["listing_files"], keys).join(
        counts["comparison_files"], keys, "left").join(expected, "emails", "left")
    there = F.count("*").over(Window.partitionBy("run_date", "emails"))
    return run.write("report_files", files.select(
        "run_date", "job_id", "snapshot_id", stem.alias("file"), F.col("listing_files").alias("listing_rows"),
        F.coalesce("comparison_files", F.lit(0)).alias("comparison_rows"), "emails",
        F.coalesce(there == F.col("expected"), F.lit(False)).alias("ready")), keys, ["file"], covered)


def write_page_reports(run: Editions, t: Tables, run_date: dt.date) -> None:
    """Market sizes, counts per make, goods price lists and ad details from the captured pages."""
    spark = run.spark
    on_date = lambda report: report.withColumn("capture_date", F.to_date("captured_at"))
    run.write("market_totals", on_date(PJ.market_size_report(spark, t.base)), ["capture_date"], ["job_id", "page_id"])
    run.write("market_mark_counts", on_date(PJ.market_mark_counts(spark, t.base)), ["capture_date"], ["job_id", "page_id", "row_no"])
    run.write("goods_price_lists", PJ.goods_price_report(spark, t.base), ["run_date"], ["job_id", "row_no"])
    details = PJ.ad_details_report(spark, t.base).withColumn("run_date", F.lit(run_date))
    sinks.write_details_csv(details, run.path("ad_details"), ["job_id", "run_date"], ["row_no"])
    run.add("ad_details", details.schema, ["job_id", "run_date"],
            J.active_jobs(t.detail_tasks).select("job_id", F.lit(run_date).alias("run_date")))


def write_contacts(run: Editions, t: Tables, run_date: dt.date, lookup: str | None = None) -> None:
    """Log the contacts of newly captured pages, then report those of the standard selection.

    Each run adds the last entry of every link it has news of; after
    ``CONTACT_RUNS`` runs these are merged.  ``lookup`` names a cp1251 CSV
    file of contacts known before the first run.
    """
    spark, state = run.spark, os.path.join(run.folder, "contact_capture")
    S.capture_contacts(spark, table_path(t.base, "page_captures"), os.path.join(state, "log"), os.path.join(state, "checkpoint"),
                       single_file=True).awaitTermination()
    captured = S.captured_contacts(spark, os.path.join(state, "log"))
    done, known = run.read("contact_progress"), run.read("contacts")
    upto = done.first() if done is not None else None
    news = C.contact_entries(
        t.contact_log if upto is None else t.contact_log.where(F.col("log_seq") > F.lit(upto.log_seq)),
        captured if upto is None else captured.where(F.col("batch_id") > F.lit(upto.batch_id)),
        read_lookup(spark, lookup) if lookup and upto is None else None, run.edition)
    this_run = spark.createDataFrame([(run.edition,)], "run string")
    runs = known.select("run").distinct() if known is not None else this_run.limit(0)
    merge = runs.count() >= CONTACT_RUNS
    entries = C.last_entries(known.drop("run").unionByName(news)) if merge else news
    written = run.write("contacts", entries.withColumn("run", F.lit(run.edition)), ["run"], ["link"], runs.union(this_run) if merge else this_run)
    current = C.last_entries((written if merge or known is None else known.unionByName(written)).drop("run"))
    last = lambda rows, c: rows.agg(F.coalesce(F.max(c), F.lit(-1)).alias(c)).withColumn("log", F.lit("contacts"))
    run.write("contact_progress", last(t.contact_log, "log_seq").join(last(captured, "batch_id"), "log"), ["log"], ["log_seq"])

    ads = C.selected_ads(run.read("history", unpublished=True), P.SCAN_AFTER, P.SCAN_BEFORE, P.SCAN_REGION, P.SCAN_MARK, P.SCAN_MODEL)
    name = J.contact_report_name(P.SCAN_MARK, P.SCAN_MODEL, run_date)
    run.write("contact_report", C.contact_report(ads, current).withColumn("file", F.lit(name)), ["file"], ["snapshot_id", "seq"],
              spark.createDataFrame([(name,)], "file string"))
    run.write("pending_contacts", C.pending_links(ads, current, P.EXCLUDE_DEALER).withColumn("file", F.lit(name)), ["file"], ["link"],
              spark.createDataFrame([(name,)], "file string"))


def run_daily(spark: SparkSession, base: str, out: str, lookup: str | None = None,
              run_date: dt.date = P.RUN_DATE, again: tuple[dt.date, ...] = ()) -> Editions:
    """All scheduled reports of a run, into one output folder.

    ``again`` names capture dates to work out anew though no new ads touch them.
    """
    work_dir(spark)
    run, t = Editions(spark, out), Tables(spark, base)
    dates = store_listings(run, t, again)
    write_comparisons(run, t, run.written("history"), dates, "schedule")
    write_page_reports(run, t, run_date)
    write_contacts(run, t, run_date, lookup)
    run.publish()
    return run


def run_on_request(spark: SparkSession, base: str, out: str, dates: tuple[dt.date, ...] = ()) -> Editions:
    """The reports of on-request jobs, from the history that scheduled runs stored.

    Without ``dates`` they are written for every stored capture date.
    """
    work_dir(spark)
    run, t = Editions(spark, out), Tables(spark, base)
    stored = run.read("history")
    if stored is None:
        raise ValueError(f"no scheduled run has stored a listing history under {out}")
    listing = stored.where(F.col("capture_date").isin(*dates)) if dates else stored
    write_comparisons(run, t, listing, listing.select("capture_date").distinct(), "on_request")
    run.publish()
    return run


def scheduled_report_run(spark: SparkSession, base: str) -> DataFrame:
    """The comparison files of all scheduled jobs and dates, and whose files are complete."""
    work_dir(spark)
    run, t = Editions(spark, run_folder(spark, "scheduled_reports")), Tables(spark, base)
    dates = store_listings(run, t)
    write_comparisons(run, t, run.written("history"), dates, "schedule")
    run.publish()
    return run.read("report_files").select("run_date", "job_id", "snapshot_id", "file", "listing_rows", "comparison_rows", "emails", "ready")
