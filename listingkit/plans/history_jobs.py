"""Jobs over the listing history: trends, market estimates, audits, contacts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from listingkit.operators import contacts as C
from listingkit.operators import jobs as J
from listingkit.operators import listing as L
from listingkit.operators import offers as O
from listingkit.operators import report as R
from listingkit.operators import trends as T
from listingkit.plans import params as P
from listingkit.sources.tables import Tables


def _listing(t: Tables) -> DataFrame:
    return L.listing_clean(t.listing_ads, t.search_snapshots)


def client_gap_history(spark: SparkSession, base: str) -> DataFrame:
    """Per client job and day: the client's price against the cheapest competitor."""
    t = Tables(spark, base)
    fan_out = J.fan_out_to_clients(t.report_jobs, t.search_snapshots)
    report = R.competitor_report(O.dealer_offers(_listing(t)), fan_out)
    return T.client_gap_history(report, fan_out)


def dealer_stock_history(spark: SparkSession, base: str) -> DataFrame:
    """Per region, dealer and day: distinct ads shown and those in stock."""
    t = Tables(spark, base)
    return T.dealer_stock_history(_listing(t), t.search_snapshots)


def new_and_gone_ads(spark: SparkSession, base: str) -> DataFrame:
    """Ads appearing, disappearing or staying between consecutive snapshots."""
    t = Tables(spark, base)
    return T.new_and_gone_ads(t.listing_ads, t.search_snapshots)


def ad_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every asking-price change of an ad between its successive snapshots."""
    t = Tables(spark, base)
    return T.ad_price_changes(_listing(t), t.search_snapshots)


def dealer_market_share(spark: SparkSession, base: str) -> DataFrame:
    """Each dealer's ranked share of every snapshot's ads."""
    return T.dealer_market_share(_listing(Tables(spark, base)))


def market_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price percentiles per region, model and month."""
    t = Tables(spark, base)
    return T.market_price_quantiles(_listing(t), t.search_snapshots)


def market_distinct_ads(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct ads per region, make and month."""
    t = Tables(spark, base)
    return T.market_distinct_ads(t.listing_ads, t.search_snapshots)


def listing_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot, counts of stored rows with report-affecting defects."""
    t = Tables(spark, base)
    return T.listing_quality_audit(t.listing_ads, t.search_snapshots)


def dealer_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Dealer names differing only in letter case or surrounding spaces."""
    return T.dealer_name_variants(Tables(spark, base).listing_ads)


def latest_contact(spark: SparkSession, base: str) -> DataFrame:
    """The current contact value and status of every logged ad link."""
    return C.latest_contact(Tables(spark, base).contact_log)


def listing_history_scan(spark: SparkSession, base: str, after: dt.date = P.SCAN_AFTER,
                         before: dt.date = P.SCAN_BEFORE, region: str = P.SCAN_REGION,
                         mark: str = P.SCAN_MARK, model: str | None = P.SCAN_MODEL) -> DataFrame:
    """Stored ads of one region and make captured within a date range.

    Positions are per snapshot, so only the selected snapshots are ranked:
    the snapshot filter is applied to the raw rows before any shuffle.
    """
    t = Tables(spark, base)
    chosen = C.selected_snapshots(t.search_snapshots, after, before, region)
    ads = t.listing_ads.join(chosen, "snapshot_id", "left_semi")
    listing = L.listing_clean(ads, t.search_snapshots)
    return C.scan_history(listing, t.search_snapshots, after, before, region, mark, model)


def pending_contact_links(spark: SparkSession, base: str, exclude: str = P.EXCLUDE_DEALER) -> DataFrame:
    """Links of the selection that still need a contact look-up."""
    return C.pending_links(listing_history_scan(spark, base), Tables(spark, base).contact_log, exclude)


def contact_report(spark: SparkSession, base: str) -> DataFrame:
    """The selection's ads with the contact value held for each."""
    return C.contact_report(listing_history_scan(spark, base), latest_contact(spark, base))


def dealer_discount_depth(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and dealer: how often and how deeply list prices are discounted."""
    return T.dealer_discount_depth(_listing(Tables(spark, base)))


def days_on_market(spark: SparkSession, base: str) -> DataFrame:
    """Per region and model: how long ads stay listed before they disappear."""
    t = Tables(spark, base)
    return T.days_on_market(_listing(t), t.search_snapshots)


def used_price_check(spark: SparkSession, base: str, band: int = P.MILEAGE_BAND) -> DataFrame:
    """Every used car's price beside the usual price at similar age and mileage."""
    t = Tables(spark, base)
    return T.used_price_check(_listing(t), t.search_snapshots, band)
