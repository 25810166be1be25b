"""Dealer offers per vehicle configuration and the client comparison.

Per snapshot, configuration and dealer the cheapest ad is kept whole, with
the dealer's stock counts.  Both come from one hash aggregation, so the hot
groups of a large dealer are combined map-side before the shuffle.  Later
steps work on offers, at most one row per configuration and dealer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions import text as tx
from listingkit.operators.listing import CONFIG, GROUP, LISTING_COLUMNS

OFFER_COLUMNS = [*LISTING_COLUMNS, "stock", "for_order", "position_price"]

COMPARISON_COLUMNS = [
    "snapshot_id", "mark_model", "complectation", "modification", "year", "dealer",
    "price_with_discount", "price_no_discount", "price_with_discount_difference",
    "price_no_discount_difference", "position_price", "position_actual", "link", "stock",
    "for_order", "with_nds", "condition", "services", "tags", "photos", "region",
]


def _count_if_or_null(cond: Column) -> Column:
    return tx.null_if_zero(F.count_if(cond)).cast("long")


def stock_counts() -> list[Column]:
    """Aggregates counting in-stock and on-order ads; 0 becomes NULL."""
    status = F.col("in_stock")
    return [
        _count_if_or_null(status == F.lit(tx.IN_STOCK)).alias("stock"),
        _count_if_or_null(status.isin(tx.IN_TRANSIT, tx.TO_ORDER)).alias("for_order"),
    ]


def cheapest_first() -> Column:
    """Sort key of an ad among a dealer's ads: price (unpriced last), then position."""
    return F.struct(F.col("price_with_discount").isNull(), F.col("price_with_discount"),
                    F.col("position_total"))


def dealer_offers(listing: DataFrame) -> DataFrame:
    """One whole row per configuration and dealer: its cheapest ad, stock counts
    and price rank among the configuration's dealers."""
    keep = [c for c in LISTING_COLUMNS if c not in (*GROUP, "dealer")]
    offers = listing.groupBy(*GROUP, "dealer").agg(
        F.min_by(F.struct(*keep), cheapest_first()).alias("best"), *stock_counts())
    offers = offers.select(*GROUP, "dealer", "best.*", "stock", "for_order")
    rank = Window.partitionBy(*GROUP).orderBy(F.col("price_with_discount").asc_nulls_last(), "position_total")
    known_year = F.col("year").isNotNull()
    return offers.select(
        *[F.when(known_year, F.col(c)).alias(c) if c in ("stock", "for_order") else F.col(c)
          for c in LISTING_COLUMNS + ["stock", "for_order"]],
        F.when(known_year, F.row_number().over(rank)).cast("long").alias("position_price"),
    )


def _difference(price: str, client_price: Column) -> Column:
    return (F.col(price) - client_price).cast("long")


def client_price_gap(offers: DataFrame, client: str) -> DataFrame:
    """Each offer with its price difference to one client's offer in the same
    configuration: negative means the competitor is cheaper."""
    cfg = Window.partitionBy(*GROUP)
    is_client = F.col("dealer") == F.lit(client)
    return offers.select(
        *COMPARISON_COLUMNS[:8],
        _difference("price_with_discount", F.max(F.when(is_client, F.col("price_with_discount"))).over(cfg))
        .alias("price_with_discount_difference"),
        _difference("price_no_discount", F.max(F.when(is_client, F.col("price_no_discount"))).over(cfg))
        .alias("price_no_discount_difference"),
        *COMPARISON_COLUMNS[10:],
    ).select(*COMPARISON_COLUMNS)


def dealer_price_ranges(listing: DataFrame) -> DataFrame:
    """Per configuration and dealer: lowest prices, highest list price, stock
    counts and the link of the cheapest ad."""
    return listing.groupBy(*GROUP, "dealer").agg(
        F.min("price_with_discount").alias("min_price_with_discount"),
        F.min("price_no_discount").alias("min_price_no_discount"),
        F.max("price_no_discount").alias("max_price"),
        *stock_counts(),
        F.min_by("link", cheapest_first()).alias("link"),
    )


__all__ = ["dealer_offers", "client_price_gap", "dealer_price_ranges", "CONFIG", "GROUP",
           "OFFER_COLUMNS", "COMPARISON_COLUMNS"]
