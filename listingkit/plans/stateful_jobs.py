"""Jobs that keep state between runs: streams, the listing history and
written reports.  They work in a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) and return what they stored."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from listingkit.operators import contacts as C
from listingkit.operators import export as X
from listingkit.plans import page_jobs as PJ
from listingkit.plans import params as P
from listingkit.session import run_folder
from listingkit.sources import history as H
from listingkit.sources import sinks
from listingkit.sources.tables import Tables, table_path
from listingkit.streaming import ingest as S


def listing_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stored ad rows streamed into an ads table holding one copy of each ad."""
    folder = run_folder(spark, "listing_stream_ingest")
    table = os.path.join(folder, "ads")
    S.ingest_ads(spark, table_path(base, "listing_ads"), table, os.path.join(folder, "checkpoint"),
                  single_file=True).awaitTermination()
    return S.read_ads_table(spark, table)


def incremental_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Captured pages streamed into a per-page status report and raw ad records."""
    folder = run_folder(spark, "incremental_page_ingest")
    S.ingest_pages(spark, table_path(base, "page_captures"), folder, os.path.join(folder, "checkpoint"),
                  single_file=True).awaitTermination()
    return spark.read.parquet(os.path.join(folder, "pages")).select("page_id", "snapshot_id", "status", "extractor")


def incremental_contact_capture(spark: SparkSession, base: str) -> DataFrame:
    """Captured ad pages streamed into the contact log, each page once."""
    folder = run_folder(spark, "incremental_contact_capture")
    log = os.path.join(folder, "contact_log")
    S.capture_contacts(spark, table_path(base, "page_captures"), log, os.path.join(folder, "checkpoint"),
                  single_file=True).awaitTermination()
    return S.captured_contacts(spark, log).drop("batch_id")


def contact_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The current contact of every link after logging the newly captured ad pages."""
    return C.refreshed_contacts(Tables(spark, base).contact_log, incremental_contact_capture(spark, base))


def listing_history_append(spark: SparkSession, base: str) -> DataFrame:
    """The listing history after storing the ad rows month by month of their
    arrival, then rerunning the last month; late rows are merged into their
    snapshot's date and reruns replace dates instead of adding copies."""
    t = Tables(spark, base)
    path = os.path.join(run_folder(spark, "listing_history"), "history")
    ads = t.listing_ads.withColumn("_month", F.trunc("ingested_at", "month"))
    months = [r[0] for r in ads.select("_month").distinct().orderBy("_month").collect()]
    runs = months + months[-1:]
    for month in runs:
        new_rows = ads.where(F.col("_month") == F.lit(month)).drop("_month")
        stored = ads.where(F.col("_month") <= F.lit(month)).drop("_month")
        H.append_history(new_rows, stored, t.search_snapshots, path)
    return H.read_history(spark, path)


def details_csv_export(spark: SparkSession, base: str, run_date: dt.date = P.RUN_DATE) -> DataFrame:
    """Each active detail task's ad details written as a semicolon CSV per
    task and run date; returns the written rows as read back."""
    path = os.path.join(run_folder(spark, "details_csv"), "details")
    details = PJ.ad_details_report(spark, base).withColumn("run_date", F.lit(run_date))
    sinks.write_details_csv(details, path, ["job_id", "run_date"], ["row_no"])
    written = StructType([StructField(c, StringType()) for c in details.columns if c not in ("job_id", "run_date")]
                         + [StructField("job_id", LongType()), StructField("run_date", DateType())])
    return (spark.read.schema(written).option("header", True).option("sep", ";").option("multiLine", True)
            .option("escape", '"')
            .csv(path))


def report_column_widths(spark: SparkSession, base: str) -> DataFrame:
    """Display width of every column of each client's comparison sheet."""
    from listingkit.plans import listing_jobs as LJ

    return X.column_widths(LJ.competitor_report(spark, base), ["job_id", "snapshot_id"])


def localized_export(spark: SparkSession, base: str) -> DataFrame:
    """Export view of the competitor report with Russian headers."""
    from listingkit.plans import listing_jobs as LJ

    return X.localize(LJ.competitor_report(spark, base), X.REPORT_LABELS)


def localized_market_export(spark: SparkSession, base: str) -> DataFrame:
    """Export view of the per-make market counts with Russian headers."""
    return X.localize(PJ.market_mark_counts(spark, base), X.COUNT_LABELS)
