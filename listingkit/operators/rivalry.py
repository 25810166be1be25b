"""Where clients stand among the dealers of their searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingkit.operators.listing import CONFIG


def client_rivals(report: DataFrame, fan_out: DataFrame) -> DataFrame:
    """Per job, the dealers that sell the client's configurations, the most frequent first.

    They meet where both have a price and the client's is above 0.  Unnamed
    dealers are left out.
    """
    clients = fan_out.select("job_id", "client_dealer").distinct()
    gap = F.col("price_with_discount_difference")
    client_price = F.col("price_with_discount") - gap
    meetings = report.join(clients, "job_id").where((client_price > 0) & (F.col("dealer") != "") & (F.col("dealer") != F.col("client_dealer")))
    rivals = meetings.groupBy("job_id", "dealer").agg(
        F.count("*").alias("meetings"), F.count_if(gap < 0).alias("cheaper"), F.avg(100.0 * gap / client_price).alias("mean_gap_percent"))
    order = Window.partitionBy("job_id").orderBy(F.desc("meetings"), F.desc("cheaper"), "dealer")
    return rivals.withColumn("rank", F.row_number().over(order).cast("long"))


def client_assortment_gaps(listing: DataFrame, fan_out: DataFrame) -> DataFrame:
    """Per job, the configurations of its search that the client never offered.

    ``gone_ads`` counts the ads last shown before the job's latest snapshot.
    """
    shown = fan_out.select("job_id", "snapshot_id", "client_dealer", "captured_at")
    rows = listing.select("snapshot_id", F.struct(*CONFIG).alias("config"), "dealer", "link", "price_with_discount").join(shown, "snapshot_id")
    offered = rows.groupBy("job_id", "config").agg(
        F.count_if(F.col("dealer") == F.col("client_dealer")).alias("own"),
        F.count_distinct(F.when(F.col("dealer") != "", F.col("dealer"))).alias("dealers"),
        F.min("price_with_discount").alias("lowest_price")).where("own = 0")
    linked = rows.where("link is not null")
    last_shown = linked.groupBy("job_id", "link").agg(F.max("captured_at").alias("last_shown"))
    latest = shown.groupBy("job_id").agg(F.max("captured_at").alias("latest"))
    ads = linked.select("job_id", "config", "link").distinct().join(last_shown, ["job_id", "link"]).join(latest, "job_id").groupBy(
        "job_id", "config").agg(F.count("*").alias("ads"), F.count_if(F.col("last_shown") < F.col("latest")).alias("gone_ads"))
    none = F.lit(0).cast("long")
    return offered.join(ads, ["job_id", "config"], "left").select(
        "job_id", "config.*", "dealers", F.coalesce("ads", none).alias("ads"), F.coalesce("gone_ads", none).alias("gone_ads"), "lowest_price")


def promotion_positions(listing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per site, region and set of paid promotions: ads and their mean place in the results.

    Places run from just above 0 at the top to 1 at the bottom of a search.
    """
    services = F.array_sort(F.array_distinct(F.array_compact("services")))
    promotions = F.coalesce(F.array_join(services, " | "), F.lit(""))
    by_search = listing.groupBy("snapshot_id", promotions.alias("promotions")).agg(
        F.count("*").alias("ads"), F.sum("position_total").alias("positions"))
    lengths = listing.groupBy("snapshot_id").agg(F.max("position_total").alias("length"))
    placed = by_search.join(lengths, "snapshot_id").join(snapshots.select("snapshot_id", "site", "region"), "snapshot_id", "left")
    return placed.groupBy("site", "region", "promotions").agg(
        F.sum("ads").alias("ads"), (F.sum(F.col("positions") / F.col("length")) / F.sum("ads")).alias("mean_position"))
