"""Plan shapes: shuffles of the report core, Python only in extraction, and
no window or sort that funnels a whole table through one partition."""

from __future__ import annotations

import re

import pytest

from listingkit.plans import catalog
from tests.conftest import data_dir

STATEFUL = {"listing_stream_ingest", "incremental_page_ingest", "incremental_contact_capture",
            "listing_history_append", "details_csv_export", "contact_refresh", "scheduled_report_run"}
EXTRACTION = {"local_page_cutoff", "page_totals_extract", "mark_count_extract", "category_link_extract",
              "description_extract", "sale_attribute_unpack", "ad_spec_columns", "card_promotions",
              "contact_extract", "goods_extract", "ad_link_extract", "snapshot_completeness",
              "market_size_report", "market_mark_counts", "market_size_trend", "goods_price_report",
              "oversized_search_split", "autoru_card_extract", "autoru_commercial_extract",
              "avito_card_extract", "avito_car_extract", "autoru_detail_extract",
              "competitor_report_from_pages", "ad_details_report", "localized_market_export",
              "search_capture_plan", "layout_break_watch", "page_failures"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["competitor_report", "price_range_report", "listing_row_order", "dealer_offers"])
def test_planning_a_ranking_starts_no_job_and_never_sorts_whole_ads_by_snapshot(spark, name):
    spark.sparkContext.setJobGroup(name, name)
    plan = plan_of(catalog.JOBS[name](spark, data_dir("sf0.01")))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
    # Sorts by the ads' order run within buckets of it.
    windows = re.findall(r"Window \[row_number\(\) windowspecdefinition\(([^)]*seq#\d+L? ASC)", plan)
    assert windows and all("_rank_bucket" in w for w in windows)


@pytest.mark.parametrize("name", ["listing_clean", "dealer_offers", "competitor_report", "price_range_report"])
def test_rankings_scan_the_ads_once(spark, name):
    df = catalog.JOBS[name](spark, data_dir("sf0.01"))
    df.collect()
    executed = plan_of(df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan.*listing_ads", executed)) == 1
    shuffles = len(re.findall(r"(?<!\], )Exchange hashpartitioning", executed))
    assert shuffles <= (2 if name == "listing_clean" else 5)


@pytest.mark.parametrize("name", sorted(set(catalog.JOBS) - STATEFUL))
def test_no_single_partition_and_python_only_in_extraction(spark, name):
    plan = plan_of(catalog.JOBS[name](spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
    has_python = any(k in plan for k in ("MapInArrow", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"))
    assert has_python == (name in EXTRACTION) or (name in EXTRACTION and "Scan ExistingRDD" in plan)
