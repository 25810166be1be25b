"""Every job by name, for the command line and the tests."""

from __future__ import annotations

from listingkit.plans import history_jobs as HJ
from listingkit.plans import listing_jobs as LJ
from listingkit.plans import page_jobs as PJ
from listingkit.plans import runs as RU
from listingkit.plans import stateful_jobs as SJ

JOBS = {
    "listing_clean": LJ.listing_clean,
    "extraction_rejects": LJ.extraction_rejects,
    "listing_row_order": LJ.listing_row_order,
    "dealer_offers": LJ.dealer_offers,
    "client_price_gap": LJ.client_price_gap,
    "client_search_fan_out": LJ.client_search_fan_out,
    "distinct_searches": LJ.distinct_searches,
    "competitor_report": LJ.competitor_report,
    "comparison_flags": LJ.comparison_flags,
    "group_start_flags": LJ.group_start_flags,
    "dealer_price_ranges": LJ.dealer_price_ranges,
    "price_range_report": LJ.price_range_report,
    "repeat_suppression": LJ.repeat_suppression,
    "report_names": LJ.report_names,
    "delivery_manifest": LJ.delivery_manifest,
    "task_link_explode": LJ.task_link_explode,
    "client_gap_history": HJ.client_gap_history,
    "dealer_stock_history": HJ.dealer_stock_history,
    "new_and_gone_ads": HJ.new_and_gone_ads,
    "ad_price_changes": HJ.ad_price_changes,
    "dealer_market_share": HJ.dealer_market_share,
    "market_price_quantiles": HJ.market_price_quantiles,
    "market_distinct_ads": HJ.market_distinct_ads,
    "listing_quality_audit": HJ.listing_quality_audit,
    "dealer_name_variants": HJ.dealer_name_variants,
    "latest_contact": HJ.latest_contact,
    "listing_history_scan": HJ.listing_history_scan,
    "pending_contact_links": HJ.pending_contact_links,
    "contact_report": HJ.contact_report,
    "page_status": PJ.page_status,
    "page_routing": PJ.page_routing,
    "local_page_cutoff": PJ.local_page_cutoff,
    "page_totals_extract": PJ.page_totals_extract,
    "mark_count_extract": PJ.mark_count_extract,
    "category_link_extract": PJ.category_link_extract,
    "description_extract": PJ.description_extract,
    "sale_attribute_unpack": PJ.sale_attribute_unpack,
    "ad_spec_columns": PJ.ad_spec_columns,
    "card_promotions": PJ.card_promotions,
    "contact_extract": PJ.contact_extract,
    "goods_extract": PJ.goods_extract,
    "ad_link_extract": PJ.ad_link_extract,
    "search_capture_plan": PJ.search_capture_plan,
    "capture_status_summary": PJ.capture_status_summary,
    "snapshot_completeness": PJ.snapshot_completeness,
    "market_size_report": PJ.market_size_report,
    "market_mark_counts": PJ.market_mark_counts,
    "market_size_trend": PJ.market_size_trend,
    "goods_price_report": PJ.goods_price_report,
    "oversized_search_split": PJ.oversized_search_split,
    "autoru_card_extract": PJ.autoru_card_extract,
    "autoru_commercial_extract": PJ.autoru_commercial_extract,
    "avito_card_extract": PJ.avito_card_extract,
    "avito_car_extract": PJ.avito_car_extract,
    "autoru_detail_extract": PJ.autoru_detail_extract,
    "competitor_report_from_pages": PJ.competitor_report_from_pages,
    "ad_details_report": PJ.ad_details_report,
    "listing_stream_ingest": SJ.listing_stream_ingest,
    "incremental_page_ingest": SJ.incremental_page_ingest,
    "incremental_contact_capture": SJ.incremental_contact_capture,
    "listing_history_append": SJ.listing_history_append,
    "details_csv_export": SJ.details_csv_export,
    "report_column_widths": SJ.report_column_widths,
    "localized_export": SJ.localized_export,
    "localized_market_export": SJ.localized_market_export,
    "client_rank_summary": LJ.client_rank_summary,
    "dealer_discount_depth": HJ.dealer_discount_depth,
    "days_on_market": HJ.days_on_market,
    "used_price_check": HJ.used_price_check,
    "new_undercuts": LJ.new_undercuts,
    "report_job_check": LJ.report_job_check,
    "contact_refresh": SJ.contact_refresh,
    "client_rivals": LJ.client_rivals,
    "client_assortment_gaps": LJ.client_assortment_gaps,
    "promotion_positions": LJ.promotion_positions,
    "layout_break_watch": PJ.layout_break_watch,
    "page_failures": PJ.page_failures,
    "scheduled_report_run": RU.scheduled_report_run,
}
