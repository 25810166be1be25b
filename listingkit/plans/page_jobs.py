"""Jobs over captured pages: validation, routing, extraction and the reports
built from extracted records (market size, goods price lists, completeness)."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingkit.operators import extract as E
from listingkit.operators import jobs as J
from listingkit.operators import market as M
from listingkit.operators import pages as PG
from listingkit.plans import params as P
from listingkit.sources.tables import Tables


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).page_captures


def page_status(spark: SparkSession, base: str) -> DataFrame:
    """Every captured page labelled ok, not_found, challenge, login_wall, withdrawn or truncated."""
    return PG.page_status(_pages(spark, base))


def page_routing(spark: SparkSession, base: str) -> DataFrame:
    """The card extractor of every captured search page of a known site."""
    return PG.page_routing(_pages(spark, base))


def local_page_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Search pages up to and including the first that ends the local results."""
    return E.local_page_cutoff(_pages(spark, base))


def page_totals_extract(spark: SparkSession, base: str) -> DataFrame:
    """Advertised ad count, last page number and end flag of search and category pages."""
    return E.page_totals_extract(_pages(spark, base))


def mark_count_extract(spark: SparkSession, base: str) -> DataFrame:
    """Makes and their advertised counts listed on category pages."""
    return E.mark_count_extract(_pages(spark, base))


def category_link_extract(spark: SparkSession, base: str) -> DataFrame:
    """Ordered subcategory links of board category pages."""
    return E.category_link_extract(_pages(spark, base))


def description_extract(spark: SparkSession, base: str) -> DataFrame:
    """Seller descriptions of auto-site ad pages."""
    return E.description_extract(_pages(spark, base))


def sale_attribute_unpack(spark: SparkSession, base: str) -> DataFrame:
    """Make, model, price, power, gearbox, engine type and year from ad pages' sale attributes."""
    return E.sale_attribute_unpack(_pages(spark, base))


def ad_spec_columns(spark: SparkSession, base: str) -> DataFrame:
    """Labelled specification and discount rows of ad pages as columns."""
    return E.ad_spec_columns(_pages(spark, base))


def card_promotions(spark: SparkSession, base: str) -> DataFrame:
    """Paid promotions, badges and photo counts of auto-site listing cards."""
    return E.card_promotions(_pages(spark, base))


def contact_extract(spark: SparkSession, base: str) -> DataFrame:
    """Seller phone, sold or failed look-up read from captured ad pages."""
    return E.contact_extract(_pages(spark, base))


def goods_extract(spark: SparkSession, base: str) -> DataFrame:
    """Goods cards of board goods searches."""
    return E.goods_extract(_pages(spark, base))


def ad_link_extract(spark: SparkSession, base: str) -> DataFrame:
    """Ordered ad links of cabinet, listing and board car-search pages."""
    return E.ad_link_extract(_pages(spark, base))


def layout_break_watch(spark: SparkSession, base: str) -> DataFrame:
    """Per day and page kind, valid search pages that yield no ads."""
    return E.layout_break_watch(_pages(spark, base))


def page_failures(spark: SparkSession, base: str) -> DataFrame:
    """Captured pages on which an extraction fails, with its message."""
    from listingkit.operators import cards as CD

    def cards(kind, extraction, *more):
        routed = F.col("snapshot_id").isNotNull() & (PG.extractor_expr(F.col("site"), F.col("url")) == kind)
        return chosen(extraction, routed, *more)

    def chosen(extraction, *conditions):
        where = reduce(Column.__and__, [*conditions, PG.is_ok()])
        return lambda pages, read: extraction(pages, read=partial(read, where=where))

    return E.page_failures(_pages(spark, base), {
        "autoru_card_extract": cards("autoru_cards", CD.autoru_cards),
        "autoru_commercial_extract": cards("autoru_commercial", partial(CD.autoru_cards, commercial=True)),
        "avito_card_extract": cards("avito_cards", CD.avito_cards),
        "avito_car_extract": cards("avito_cars", CD.avito_car_ads, F.col("page_no").isNull()),
        "autoru_detail_extract": chosen(CD.autoru_details, F.col("url").contains("/sale/")),
        "page_totals_extract": E.page_totals_extract, "category_mark_counts": E.category_mark_counts,
        "category_link_extract": E.category_link_extract, "goods_extract": E.goods_extract, "ad_link_extract": E.ad_link_extract,
        "contact_extract": E.contact_records})


def search_capture_plan(spark: SparkSession, base: str) -> DataFrame:
    """The URLs to open next for every active search: its models, or local results first."""
    t = Tables(spark, base)
    return M.search_capture_plan(J.distinct_searches(t.report_jobs), E.model_links(t.page_captures))


def capture_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Captured pages per site, day and status."""
    pages = _pages(spark, base)
    return M.capture_status_summary(PG.with_status(pages).select("site", "captured_at", "status"))


def snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Stored ads of each snapshot against the site's advertised count."""
    t = Tables(spark, base)
    # Only pages of a snapshot can carry its advertised count.
    search_pages = t.page_captures.where(F.col("snapshot_id").isNotNull())
    return M.snapshot_completeness(t.listing_ads, search_pages, E.page_totals_extract(search_pages))


def market_size_report(spark: SparkSession, base: str) -> DataFrame:
    """Advertised total of each active category job's captured page."""
    t = Tables(spark, base)
    pages = t.page_captures
    jobs_urls = J.active_jobs(t.count_jobs).select("url")
    captured = pages.join(jobs_urls, "url", "left_semi")
    statuses = PG.with_status(captured).select("page_id", "url", "captured_at", "status")
    return M.market_size_report(t.count_jobs, statuses, E.page_totals_extract(captured))


def market_mark_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-make counts of each active category job's captures with the category totals."""
    t = Tables(spark, base)
    jobs_urls = J.active_jobs(t.count_jobs).select("url")
    captured = t.page_captures.join(jobs_urls, "url", "left_semi")
    return M.market_mark_counts(t.count_jobs, E.category_mark_counts(captured))


def market_size_trend(spark: SparkSession, base: str) -> DataFrame:
    """Change of each category job's advertised total between captures."""
    return M.market_size_trend(market_size_report(spark, base))


def goods_price_report(spark: SparkSession, base: str) -> DataFrame:
    """Each goods job's offers per capture date, cheapest first."""
    t = Tables(spark, base)
    pages = t.page_captures.where(F.col("url").contains("zapchasti_i_aksessuary"))
    return M.goods_price_report(t.goods_jobs, pages, E.goods_extract(pages))


def oversized_search_split(spark: SparkSession, base: str, cap: int = P.SPLIT_CAP) -> DataFrame:
    """Leaf category searches covering each active category job's market."""
    from listingkit.session import work_dir

    work_dir(spark)
    t = Tables(spark, base)
    roots = J.active_jobs(t.count_jobs).select("job_id", "url")
    # Stored, since every level of the split looks into both.
    links = E.category_link_extract(t.page_captures).checkpoint()
    searches = roots.select("url").union(links.select("link"))
    captured = t.page_captures.join(searches, "url", "left_semi")
    ok = PG.ok_pages(captured).select("page_id", "url", "captured_at")
    latest = Window.partitionBy("url").orderBy(F.col("captured_at").desc(), F.col("page_id").desc())
    last_ok = ok.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").select("page_id", "url")
    totals = E.page_totals_extract(captured).select("page_id", F.col("advertised_count").alias("total_count"))
    captures = last_ok.join(totals, "page_id", "left").checkpoint()
    return M.oversized_search_split(roots, captures, links, cap)


# -- ad records from pages ------------------------------------------------------

def _routed_ok(spark: SparkSession, base: str, kind: str) -> DataFrame:
    pages = _pages(spark, base).where(F.col("snapshot_id").isNotNull())
    routed = pages.where(PG.extractor_expr(F.col("site"), F.col("url")) == F.lit(kind))
    return PG.ok_pages(routed)


def autoru_card_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw ad rows of auto-site car listing pages."""
    from listingkit.operators import cards as CD

    return CD.autoru_cards(_routed_ok(spark, base, "autoru_cards"), commercial=False)


def autoru_commercial_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw ad rows of auto-site commercial listing pages."""
    from listingkit.operators import cards as CD

    return CD.autoru_cards(_routed_ok(spark, base, "autoru_commercial"), commercial=True)


def avito_card_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw ad rows of board commercial-vehicle search pages."""
    from listingkit.operators import cards as CD

    return CD.avito_cards(_routed_ok(spark, base, "avito_cards"))


def avito_car_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw ad rows of board car ad pages."""
    from listingkit.operators import cards as CD

    pages = _routed_ok(spark, base, "avito_cars").where(F.col("page_no").isNull())
    return CD.avito_car_ads(pages)


def autoru_detail_extract(spark: SparkSession, base: str) -> DataFrame:
    """Twenty-two fields per auto-site ad page, with its link."""
    from listingkit.operators import cards as CD

    return CD.autoru_details(PG.ok_pages(_pages(spark, base).where(F.col("url").contains("/sale/"))))


def competitor_report_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """The competitor report computed from captured search pages."""
    from listingkit.operators import cards as CD
    from listingkit.operators import listing as L
    from listingkit.operators import offers as O
    from listingkit.operators import report as R

    t = Tables(spark, base)
    raw = CD.ads_from_pages(t.page_captures)
    listing = L.listing_clean(raw, t.search_snapshots, CD.SEQ_BUCKET)
    return R.competitor_report(O.dealer_offers(listing), J.fan_out_to_clients(t.report_jobs, t.search_snapshots))


def ad_details_report(spark: SparkSession, base: str) -> DataFrame:
    """Per active detail task, the details of every ad reached from its start links."""
    from listingkit.operators import cards as CD

    t = Tables(spark, base)
    report = CD.ad_details_report(t.detail_tasks, t.page_captures)
    w = Window.partitionBy("job_id").orderBy("_order")
    return report.withColumn("row_no", F.row_number().over(w).cast("long")).drop("_order")
