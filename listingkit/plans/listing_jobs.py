"""Jobs over stored ads: cleaned listing, offers, client comparisons, reports.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators import jobs as J
from listingkit.operators import listing as L
from listingkit.operators import offers as O
from listingkit.operators import report as R
from listingkit.operators import rivalry as V
from listingkit.operators import trends as T
from listingkit.plans import params as P
from listingkit.sources.tables import Tables


def listing_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed, ranked listing of every stored ad with its search region."""
    t = Tables(spark, base)
    return L.listing_clean(t.listing_ads, t.search_snapshots)


def extraction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Failed extractions with the snapshot position they held."""
    return L.extraction_rejects(L.ranked_rows(Tables(spark, base).listing_ads))


def listing_row_order(spark: SparkSession, base: str) -> DataFrame:
    """Display order of each snapshot's listing sheet."""
    t = Tables(spark, base)
    return L.listing_row_order(L.listing_clean(t.listing_ads, t.search_snapshots))


def dealer_offers(spark: SparkSession, base: str) -> DataFrame:
    """Each dealer's cheapest ad per configuration, stock counts and price rank."""
    return O.dealer_offers(listing_clean(spark, base))


def client_price_gap(spark: SparkSession, base: str, client: str = P.CLIENT) -> DataFrame:
    """Every offer's price difference to one client's offer, per configuration."""
    return O.client_price_gap(dealer_offers(spark, base), client)


def client_search_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Each active report job paired with every snapshot of its search."""
    t = Tables(spark, base)
    return J.fan_out_to_clients(t.report_jobs, t.search_snapshots)


def distinct_searches(spark: SparkSession, base: str) -> DataFrame:
    """The distinct searches behind the active report jobs."""
    return J.distinct_searches(Tables(spark, base).report_jobs)


def _reported_listing(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned listing of the snapshots that a report job uses; the others are never ranked."""
    t = Tables(spark, base)
    ads = t.listing_ads.join(client_search_fan_out(spark, base).select("snapshot_id"), "snapshot_id", "left_semi")
    return L.listing_clean(ads, t.search_snapshots)


def competitor_report(spark: SparkSession, base: str) -> DataFrame:
    """Comparison with each active job's client over all snapshots of its search."""
    return R.competitor_report(O.dealer_offers(_reported_listing(spark, base)), client_search_fan_out(spark, base))


def comparison_flags(spark: SparkSession, base: str) -> DataFrame:
    """Client row and cheaper/dearer marks of the competitor report."""
    return R.comparison_flags(competitor_report(spark, base), client_search_fan_out(spark, base))


def group_start_flags(spark: SparkSession, base: str) -> DataFrame:
    """First report row of every configuration block."""
    return R.group_start_flags(competitor_report(spark, base))


def dealer_price_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per configuration and dealer: price range, stock counts, cheapest link."""
    return O.dealer_price_ranges(listing_clean(spark, base))


def price_range_report(spark: SparkSession, base: str) -> DataFrame:
    """Each job's dealer price ranges where its client also sells."""
    return R.price_range_report(O.dealer_price_ranges(_reported_listing(spark, base)), client_search_fan_out(spark, base))


def repeat_suppression(spark: SparkSession, base: str) -> DataFrame:
    """Printed-sheet blanking of repeated models and configurations."""
    return R.repeat_suppression(price_range_report(spark, base))


def report_names(spark: SparkSession, base: str, run_date: dt.date = P.RUN_DATE) -> DataFrame:
    """File name stems of every job's report on a run date."""
    t = Tables(spark, base)
    return J.report_names(t.report_jobs, t.detail_tasks, run_date)


def delivery_manifest(spark: SparkSession, base: str, run_date: dt.date = P.RUN_DATE) -> DataFrame:
    """Which comparison files of a run date each recipient list can receive."""
    t = Tables(spark, base)
    fan_out = J.fan_out_to_clients(t.report_jobs, t.search_snapshots)
    todays = fan_out.where(F.to_date("captured_at") == F.lit(run_date))
    # A job's comparison has rows exactly when one of its snapshots holds an ad.
    with_ads = t.listing_ads.where(F.col("error").isNull()).select("snapshot_id")
    produced = todays.join(with_ads, "snapshot_id", "left_semi").select("job_id")
    return J.delivery_manifest(t.report_jobs, produced, run_date)


def task_link_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per start link of each active detail task."""
    return J.task_link_explode(Tables(spark, base).detail_tasks)


def client_rank_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per job and snapshot: configurations the client offers, leads on price, is undercut in."""
    fan_out = client_search_fan_out(spark, base)
    return R.client_rank_summary(competitor_report(spark, base), fan_out)


def new_undercuts(spark: SparkSession, base: str) -> DataFrame:
    """Price alerts: offers that newly undercut a job's client."""
    return T.new_undercuts(competitor_report(spark, base), client_search_fan_out(spark, base))


def report_job_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each report job can be compared with its client, or what stands in the way."""
    t = Tables(spark, base)
    return J.report_job_check(t.report_jobs, t.search_snapshots, t.listing_ads)


def client_rivals(spark: SparkSession, base: str) -> DataFrame:
    """The dealers each client competes with: how often, how often cheaper, and by what margin."""
    return V.client_rivals(competitor_report(spark, base), client_search_fan_out(spark, base))


def client_assortment_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Configurations that other dealers sell in a client's search but the client never offered."""
    return V.client_assortment_gaps(_reported_listing(spark, base), client_search_fan_out(spark, base))


def promotion_positions(spark: SparkSession, base: str) -> DataFrame:
    """Whether ads with paid promotions stand higher in search results than ads without."""
    return V.promotion_positions(listing_clean(spark, base), Tables(spark, base).search_snapshots)
